"""Encoding texts to the ids of a SentencePiece BPE model, and decoding them.

The model merges neighbouring pieces in the order of their scores.  Its result has two useful
properties: every prefix of a text has exactly one last piece, and a piece can follow another only
if merging the two texts alone gives the same two pieces.  So one pass over all vocabulary matches,
which an automaton finds, fills a table with the last piece of each prefix; walking back from the
end of the table gives the ids.  No vocabulary piece has a space mark behind another character,
and usually none has both letters and other characters, so words and the signs between them are
encoded apart and recent ones are kept.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property
from hashlib import sha256
from weakref import proxy

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskbook.llm.cluster import kept, ship_code
from caskbook.llm.words import pieces
from caskbook.sources.tables import read_table

SPACE = "▁"
KEPT_WORDS = 150_000
KEPT_PAIRS = 200_000

_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
_LETTER = r"[^\W\d_²³¹¼½¾]"
_LETTERS_OR_SIGNS = re.compile(f"{SPACE}*{_LETTER}+|{SPACE}*(?:(?!{_LETTER})[^{SPACE}])+|{SPACE}+")
_OTHER = -1
_NEVER = float("-inf")


class RecentSegments(dict[str, bytes]):
    """The ids of segments as 32-bit numbers; a segment that is missing is encoded.

    Segments met lately stay in two tables; when this one is full it replaces the older.
    """

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, segment: str) -> bytes:
        ids = self.older.get(segment)
        if ids is None:
            ids = array("i", self.encode(segment)).tobytes()
        if len(self) >= KEPT_WORDS:
            self.older = dict(self)
            self.clear()
        self[segment] = ids
        return ids


class Followers(dict[int, bool]):
    """Which pieces may follow one piece, as far as this has been asked."""

    __slots__ = ("ask", "piece", "size")

    def __init__(self, ask: Callable[[int, int], bool], piece: int, size: int):
        super().__init__()
        self.ask, self.piece, self.size = ask, piece, size

    def __missing__(self, right: int) -> bool:
        fits = self.ask(self.piece, right)
        self[right] = fits
        return fits


class PieceCodec:
    """Encoder and decoder of one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {*self.byte_ids, library.unk_id()} | {i for i in range(size) if library.is_control(i) or library.is_unused(i)}
        self.pieces = [library.id_to_piece(i) for i in range(size)]
        self.scores = [library.get_score(i) for i in range(size)]
        self.ids = {piece: i for i, piece in enumerate(self.pieces) if i not in special}
        self.decoded = ["" if i in special else p.replace(SPACE, " ") for i, p in enumerate(self.pieces)]
        self.decoded = [p.encode() for p in self.decoded]
        for value, i in enumerate(self.byte_ids):
            self.decoded[i] = bytes([value])
        self.decoded[library.unk_id()] = " ⁇ ".encode()
        self.automaton = ahocorasick.Automaton()
        # Python never frees a circle of references through the automaton, so what it holds must not hold the codec.
        own = proxy(self)
        fits = lambda left, right: own.fits(left, right)
        self.followers: list[Followers] = []
        self.other = Followers(fits, _OTHER, 1)
        self.asked = 0
        self.first_parts: dict[int, tuple[tuple[str, float], ...]] = {}
        self.last_parts: dict[int, tuple[tuple[str, float], ...]] = {}
        # Pieces with a common beginning or end have most of these parts in common, so equal ones are stored once.
        same: dict[tuple[str, float], tuple[str, float]] = {}
        for piece, i in self.ids.items():
            parts, firsts, lasts = self.merged(piece)
            self.first_parts[i] = tuple(same.setdefault(part, part) for part in firsts)
            self.last_parts[i] = tuple(same.setdefault(part, part) for part in lasts)
            if len(parts) == 1:
                followers = Followers(fits, i, len(piece))
                self.followers.append(followers)
                self.automaton.add_word(piece, (len(piece), i, followers))
        self.automaton.make_automaton()
        # Where no piece has letters beside other characters, no merge is lost by cutting texts there.
        self.cut_at_signs = all(len(_LETTERS_OR_SIGNS.findall(piece)) == 1 for piece in self.ids)
        self.segments = (_LETTERS_OR_SIGNS if self.cut_at_signs else _WORDS).findall
        self.recent = RecentSegments(lambda segment: own.encode_segment(segment))
        self.decimals = [str(i) for i in range(size)]

    def merged(self, text: str) -> tuple[list[str], list[tuple[str, float]], list[tuple[str, float]]]:
        """Merge the best-scored pair, the leftmost of equals, until none is left.

        Returns the parts, and the parts that stood first and last on the way, each with the score
        of the merge that ended it.
        """
        parts = list(text)
        firsts: list[tuple[str, float]] = []
        lasts: list[tuple[str, float]] = []
        while len(parts) > 1:
            found = [(self.scores[i], -at) for at, pair in enumerate(zip(parts, parts[1:])) if (i := self.ids.get("".join(pair))) is not None]
            if not found:
                break
            score, at = max(found)
            at = -at
            if at == 0:
                firsts.append((parts[0], score))
            if at == len(parts) - 2:
                lasts.append((parts[-1], score))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts, [*firsts, (parts[0], _NEVER)], [*lasts, (parts[-1], _NEVER)]

    def fits(self, left: int, right: int) -> bool:
        """Whether ``right`` may follow ``left``: no merge across their border ever comes first."""
        self.asked += 1
        if self.asked > KEPT_PAIRS:
            self.asked = 0
            for followers in (self.other, *self.followers):
                followers.clear()
        if left == _OTHER:
            return True
        before, after = self.last_parts[left], self.first_parts[right]
        i = j = 0
        while True:
            (a, until_a), (b, until_b) = before[i], after[j]
            across = self.ids.get(a + b)
            if across is not None and self.scores[across] > until_a and self.scores[across] >= until_b:
                return False
            if until_a == until_b == _NEVER:
                return True
            if until_a >= until_b:
                i += 1
            else:
                j += 1

    def encode_segment(self, text: str) -> list[int]:
        """Ids of one segment with its leading space marks."""
        last = [self.other] * len(text)
        filled = -1
        for end, (size, piece, followers) in self.automaton.iter(text):
            # Longer matches come first; only one of those that end here fits.
            if end != filled and (size > end or last[end - size][piece]):
                last[end] = followers
                filled = end
        ids: list[int] = []
        end = len(text) - 1
        while end >= 0:
            found = last[end]
            if found.piece == _OTHER:
                ids.extend(self.byte_ids[b] for b in reversed(text[end].encode()))
            else:
                ids.append(found.piece)
            end -= found.size
        ids.reverse()
        return ids

    def encode_array(self, text: str) -> np.ndarray:
        """Ids of a whole text, without begin or end ids."""
        segments = self.segments(SPACE + text.replace(" ", SPACE)) if text else []
        return np.frombuffer(b"".join(map(self.recent.__getitem__, segments)), dtype=np.int32)

    @cached_property
    def kinds(self) -> np.ndarray:
        """Of each character: 0 for spaces and their marks, else equal numbers where no segment ends between two."""
        kinds = np.ones(sys.maxunicode + 1, dtype=np.uint8)
        if self.cut_at_signs:
            characters = str(np.arange(len(kinds), dtype="<u4"), "utf-32-le", "surrogatepass")
            for letters in re.finditer(f"{_LETTER}+", characters):
                kinds[letters.start() : letters.end()] = 2
        kinds[[ord(" "), ord(SPACE)]] = 0
        return kinds

    def encode_texts(self, texts: list[str]) -> list[np.ndarray]:
        """What ``encode_array`` gives for each text; a segment that they have many times is looked up once."""
        sizes = np.array([len(text) + 1 if text else 0 for text in texts], dtype=np.int64)
        if not sizes.any():
            return [np.zeros(0, dtype=np.int32) for _ in texts]
        codes = np.frombuffer("".join([" " + text for text in texts if text]).encode("utf-32-le"), dtype=np.uint32)
        kinds = self.kinds[codes]
        begins = np.ones(len(codes), dtype=bool)
        begins[1:] = (kinds[1:] != kinds[:-1]) & (kinds[:-1] != 0)
        ends = np.cumsum(sizes)
        begins[ends[ends < len(codes)]] = True
        starts = np.flatnonzero(begins)
        bounds = pa.py_buffer(np.append(starts, len(codes)) * codes.itemsize)
        segments = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, bounds, pa.py_buffer(codes)]).dictionary_encode()
        place, distinct = segments.indices.to_numpy(), segments.dictionary
        _, bounds, data = distinct.buffers()
        cuts = (np.frombuffer(bounds, dtype=np.int64)[: len(distinct) + 1] // codes.itemsize).tolist()
        joined = str(data, "utf-32-le").replace(" ", SPACE)
        found = [self.recent[joined[a:b]] for a, b in zip(cuts, cuts[1:])]
        ids = np.frombuffer(b"".join(found), dtype=np.int32)
        counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found)) // ids.itemsize
        firsts = np.cumsum(counts) - counts
        # The ids of each segment lie together, so their places are its first place and those after it.
        own = counts[place]
        after = np.cumsum(own)
        ids = ids[np.repeat(firsts[place] - after + own, own) + np.arange(after[-1])]
        return np.split(ids, np.append(0, after)[np.searchsorted(starts, ends[:-1])])

    def encode(self, text: str) -> list[int]:
        return self.encode_array(text).tolist()

    def ids_text(self, ids: list[int]) -> str:
        """Decimal ids joined by commas."""
        return ",".join(map(self.decimals.__getitem__, ids))

    def decode_bytes(self, ids: list[int]) -> bytes:
        """UTF-8 text of the ids; the space that encoding puts first is taken off."""
        text = b"".join(map(self.decoded.__getitem__, ids))
        return text[1:] if text[:1] == b" " else text

    def decode(self, ids: list[int]) -> str:
        return self.decode_bytes(ids).decode("utf-8", errors="replace")


def codec(model: bytes) -> PieceCodec:
    """The codec of a model, which a Python process keeps while it encodes."""
    return kept(("codec", sha256(model).digest()), lambda: PieceCodec(model))


def read_model(tokenizer_dir: str, name: str = "piece_bpe_32k.model") -> bytes:
    with open(f"{tokenizer_dir}/{name}", "rb") as file:
        return file.read()


def encoded(text: Column, model: bytes) -> Column:
    """The ids of a text column as ``array<int>``; null counts as empty."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(model)
        for texts in batches:
            yield pa.array([own.encode(t.as_py() or "") for t in texts], pa.list_(pa.int32()))

    return F.arrow_udf(encode, "array<int>")(text)


def decoded(ids: Column, model: bytes) -> Column:
    """The text of an ``array<int>`` column of ids; null stays null."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(model)
        for rows in batches:
            yield pa.array([None if not r.is_valid else own.decode(r.as_py()) for r in rows], pa.string())

    return F.arrow_udf(decode, "string")(ids)


def round_trip(text: Column, model: bytes) -> Column:
    """Token count and digests of a text's ids and of the text that they decode to.

    A struct of ``n_tokens``, ``ids_sha256`` (decimal ids joined by commas) and
    ``decoded_sha256`` (UTF-8 text); null counts as empty text, which has no ids.
    """

    def check(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(model)
        for texts in batches:
            counts, ids_digests, text_digests = [], [], []
            for text in texts:
                ids = own.encode(text.as_py() or "")
                counts.append(len(ids))
                ids_digests.append(sha256(own.ids_text(ids).encode()).hexdigest())
                text_digests.append(sha256(own.decode_bytes(ids)).hexdigest())
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                names=["n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return F.arrow_udf(check, "n_tokens long, ids_sha256 string, decoded_sha256 string")(text)


def encode_documents(documents: DataFrame, model: bytes) -> DataFrame:
    """Every document's ``doc_id``, token count and digests; see ``round_trip``."""
    ship_code(documents.sparkSession)
    return documents.select("doc_id", round_trip(F.col("text"), model).alias("coded")).select("doc_id", "coded.*")


def tokenised(documents: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, the text's ``ids`` and ``decoded_sha256``, the digest of the text they decode to."""
    ship_code(documents.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        # The ids of a few megabytes of text at a time keep tasks small.
        for batch in pieces(batches):
            ids = [own.encode_array(t.as_py() or "") for t in batch.column("text")]
            digests = [sha256(own.decode_bytes(i.tolist())).hexdigest() for i in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(digests, pa.string())], names=["doc_id", "ids", "decoded_sha256"]
            )

    texts = documents.select("doc_id", "text")
    return texts.mapInArrow(encode, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded_sha256 string")


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode the whole table ``documents``."""
    return encode_documents(read_table(spark, folder, "documents"), read_model(tokenizer_dir or os.environ["TOKENIZER_DIR"]))
