"""Search for benchmark items inside documents, by containment.

Items are short and documents long, so their Jaccard similarity says little.  Items are therefore
divided by size, and for each size class the documents are read through windows a little longer
than its items, where an item that is contained has a high similarity.  A window and an item that
agree in any of 64 minima are candidates, and the exact share of the item's five-word shingles
that the whole document holds decides.  Items of fewer than five words are looked up among all runs
of as many words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskbook.llm.cluster import packed, ship_code, stored, unpacked
from caskbook.llm.words import SHINGLE_WORDS, hash_words, mix, pieces, shingle_runs, shingle_sets
from caskbook.sources.tables import read_table

MINIMA = 64
CONTAINED = 0.8
BLOCK_BYTES = 32 << 20
"""Items are searched in blocks of about this much text, so each fits in every task."""

_SEEDS = [(int(x) | 1) for x in mix(np.arange(1, MINIMA + 1, dtype=np.uint64))]


def _halved(values: np.ndarray, times: int) -> np.ndarray:
    """Minima of blocks of ``2**times`` values; the last block may be shorter."""
    for _ in range(times):
        if len(values) % 2:
            values = np.append(values, values[-1:])
        values = np.minimum(values[0::2], values[1::2])
    return values


class ItemSearch:
    """Benchmark items, prepared for search in documents."""

    def __init__(self, items: pa.Table):
        self.ids = items["item_id"].to_pylist()
        self.sets = [s for b in items.select(["text"]).to_batches() for p in pieces(iter([b])) for s in shingle_sets(p.column("text"))]
        n_words = [n for b in items.select(["text"]).to_batches() for p in pieces(iter([b])) for n in np.diff(hash_words(p.column("text")).offsets).tolist()]
        self.short: dict[int, dict[int, list[int]]] = {}
        for i, n in enumerate(n_words):
            if 0 < n < SHINGLE_WORDS:
                self.short.setdefault(n, {}).setdefault(int(self.sets[i][0]), []).append(i)
        sizes = np.array([len(s) if n >= SHINGLE_WORDS else 0 for s, n in zip(self.sets, n_words)], dtype=np.int64)
        self.classes = []
        for power in sorted({int(n).bit_length() - 1 for n in sizes if n}):
            own = np.flatnonzero((sizes >= 1 << power) & (sizes < 2 << power))
            minima = np.array([[(self.sets[i] * np.uint64(seed)).min() for i in own] for seed in _SEEDS], dtype=np.uint64)
            order = np.argsort(minima, axis=1, kind="stable")
            self.classes.append((power, own, np.take_along_axis(minima, order, axis=1), order))

    def candidates(self, runs: np.ndarray, ends: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of text number and item number that agree in some minimum."""
        found: set[tuple[int, int]] = set()
        if not self.classes or not len(runs):
            return found
        for turn, seed in enumerate(_SEEDS):
            blocks, halved = runs * np.uint64(seed), 0
            for power, own, minima, order in self.classes:
                # Six blocks of half the class's size: any run of 2.5 times that size lies in one window.
                half = max(0, power - 1)
                blocks, halved = _halved(blocks, half - halved), half
                windows = blocks
                for step in range(1, 6):
                    windows = np.minimum(windows, np.append(blocks[step:], np.full(min(step, len(blocks)), blocks[-1])))
                at = np.searchsorted(minima[turn], windows)
                hits = np.flatnonzero(minima[turn][np.minimum(at, len(own) - 1)] == windows)
                for window, first in zip(hits.tolist(), at[hits].tolist()):
                    start, stop = window << half, min((window + 6) << half, len(runs))
                    texts = range(int(np.searchsorted(ends, start, side="right")), int(np.searchsorted(ends, stop - 1, side="right")) + 1)
                    while first < len(own) and minima[turn][first] == windows[window]:
                        found.update((text, int(own[order[turn][first]])) for text in texts)
                        first += 1
        return found

    def matches(self, texts: pa.Array) -> list[list[dict]]:
        """For each text the contained items and the share of their shingles that it holds."""
        words = hash_words(texts)
        runs, offsets = shingle_runs(words)
        result: list[list[dict]] = [[] for _ in range(len(texts))]
        held: dict[int, np.ndarray] = {}
        for text, item in sorted(self.candidates(runs, offsets[1:])):
            if text not in held:
                held = {text: np.unique(runs[offsets[text] : offsets[text + 1]])}
            common = np.isin(self.sets[item], held[text], assume_unique=True).sum() if len(held[text]) else 0
            share = float(common) / len(self.sets[item])
            if share >= CONTAINED:
                result[text].append({"item_id": self.ids[item], "containment": share})
        for width, items in self.short.items():
            runs, offsets = shingle_runs(words, width)
            at = np.flatnonzero(np.isin(runs, np.array(list(items), dtype=np.uint64)))
            owners = np.searchsorted(offsets, at, side="right") - 1
            for text, run in sorted(set(zip(owners.tolist(), runs[at].tolist()))):
                result[text] += [{"item_id": self.ids[item], "containment": 1.0} for item in items[run]]
        return result


def _searched(items: pa.Table) -> Callable[[Column], Column]:
    """A function of a text column that lists the items which each text contains."""

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = ItemSearch(items)
        for column in batches:
            rows: list[list[dict]] = []
            for piece in pieces(iter([pa.RecordBatch.from_arrays([column], names=["text"])]), size=1 << 20):
                rows += own.matches(piece.column("text"))
            yield pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])))

    return F.arrow_udf(search, "array<struct<item_id: bigint, containment: double>>")


def with_benchmark_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``benchmark_items``, an array of ``item_id`` and ``containment``, to every document.

    An item counts if the document holds at least 0.8 of its distinct five-word shingles, with A-Z
    in lower case.  An item of fewer words counts if the document holds its words in a row.  Null, empty
    and blank items and texts match nothing; repeated items are all listed.
    """
    ship_code(documents.sparkSession)
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    matched = documents.withColumn("benchmark_items", F.expr("cast(array() as array<struct<item_id: bigint, containment: double>>)"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        found = _searched(part)(F.col("text"))
        matched = matched.withColumn("benchmark_items", F.concat("benchmark_items", found))
        if block + 1 < blocks:
            matched = stored(matched)
    return matched


def without_benchmark_items(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    matched = with_benchmark_items(packed(documents), items)
    return unpacked(matched.where(F.size("benchmark_items") == 0), documents.columns)


def document_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the table ``documents`` that contain items of ``benchmark``: one row per pair."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    matched = with_benchmark_items(documents, read_table(spark, folder, "benchmark"))
    return matched.select("doc_id", F.explode("benchmark_items").alias("found")).select("doc_id", "found.item_id", "found.containment")
