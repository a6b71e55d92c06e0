"""Words and word shingles of whole batches of texts, as 64-bit hashes.

A word is a run of characters other than space and the control characters tab to carriage
return.  All functions work on the bytes of an Arrow text column at once: a running sum of
weighted bytes gives the hash of every word as a difference, so no word becomes a Python object.
Temporary arrays cover about a megabyte of text at a time, however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from caskbook.llm.cluster import free_memory

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C1B
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse, modulo 2**64."""
    size = max(SLICE_BYTES, 1 << (n - 1).bit_length())
    if size not in _powers:
        pair = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            pair.append(np.multiply.accumulate(factors))
        if size > SLICE_BYTES:
            return pair[0], pair[1]
        _powers[size] = (pair[0], pair[1])
    return _powers[size]


@dataclass(frozen=True)
class Words:
    """Hashes of the words of several texts; text ``i`` owns ``hashes[offsets[i]:offsets[i + 1]]``.

    ``starts`` and ``ends`` are the words' byte positions in the joined texts.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a text column and each text's offsets; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def hash_words(texts: pa.Array | pa.ChunkedArray, *, lower: bool = True) -> Words:
    """Hash every word of every text; ``lower`` treats A-Z as a-z."""
    raw, text_ends = text_bytes(texts)
    breaks = np.zeros(len(raw) + 1, dtype=bool)
    breaks[text_ends] = True
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    at = 0
    while at < len(raw):
        end = min(len(raw), at + SLICE_BYTES)
        while end < len(raw) and not (_SPACE[raw[end]] or breaks[end]):
            # Only a word longer than a whole slice makes this step long.
            ahead = _SPACE[raw[end : end + SLICE_BYTES]] | breaks[end : end + len(raw[end : end + SLICE_BYTES])]
            end += int(ahead.argmax()) if ahead.any() else len(ahead)
        part = raw[at:end]
        inside = ~_SPACE[part]
        before = np.empty(len(part), dtype=bool)
        before[0] = True
        before[1:] = ~inside[:-1] | breaks[at + 1 : end]
        after = np.empty(len(part), dtype=bool)
        after[-1] = True
        after[:-1] = ~inside[1:] | breaks[at + 1 : end]
        first = np.flatnonzero(inside & before)
        last = np.flatnonzero(inside & after) + 1
        powers, inverse = _powers_of_base(len(part))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        weighted = (_LOWER[part] if lower else part).astype(np.uint64)
        weighted += np.uint64(1)
        weighted *= powers[: len(part)]
        np.cumsum(weighted, out=sums[1:])
        found.append((mix((sums[last] - sums[first]) * inverse[first]), first + at, last + at))
        at = end
    if found:
        hashes, starts, ends = (np.concatenate(x) for x in zip(*found))
    else:
        hashes, starts, ends = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return Words(hashes, np.searchsorted(starts, text_ends), starts, ends)


def _run_hashes(hashes: np.ndarray, starts: np.ndarray | slice, width: int) -> np.ndarray:
    total = np.full(1, width, dtype=np.uint64)
    for k in range(width):
        word = hashes[k : len(hashes) - width + 1 + k] if isinstance(starts, slice) else hashes[starts + k]
        total = total * np.uint64(_BASE) + word
    return mix(total)


def shingle_runs(words: Words, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, in text order, and each text's offsets among them.

    A text of fewer words has one run, its whole word sequence; a text without words has none.
    """
    count = np.diff(words.offsets)
    sizes = np.where(count >= width, count - width + 1, np.minimum(count, 1))
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    runs = np.empty(offsets[-1], dtype=np.uint64)
    if len(words.hashes) >= width:
        everywhere = _run_hashes(words.hashes, slice(None), width)
        keep = np.ones(len(everywhere), dtype=bool)
        # Runs that begin in the last words of a text would reach into the next one.
        for k in range(1, width):
            at = words.offsets[1:] - k
            at = at[(at >= words.offsets[:-1]) & (at < len(keep))]
            keep[at] = False
        runs[np.repeat(count >= width, sizes)] = everywhere[keep]
    for short in range(1, width):
        own = count == short
        if own.any():
            runs[offsets[:-1][own]] = _run_hashes(words.hashes, words.offsets[:-1][own], short)
    return runs, offsets


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, letters A-Z in lower case."""
    runs, offsets = shingle_runs(hash_words(texts), width)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        own = np.sort(runs[a:b])
        yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) > 1 else own


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold about ``size`` bytes, or one text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, ends = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(ends, ends[at] + size, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end
        free_memory()
