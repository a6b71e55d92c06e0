"""The main text of web pages, found by a recurrent network that labels every block of a page.

A page becomes the sequence of its text blocks.  Each is described by the markup around it and by hashed
words, and a bidirectional LSTM decides from the whole sequence which blocks belong to the main text.  The
network is trained on made-up pages of known build, always the same, so equal pages give equal texts
whatever table they are in.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskbook.llm.cluster import ship_code
from caskbook.llm.page_blocks import Block, page_blocks
from caskbook.llm.practice_pages import MARK, practice_page
from caskbook.llm.recurrent import SequenceLabeller
from caskbook.llm.words import hash_words
from caskbook.sources.tables import read_table

PATH_BUCKETS = 192
WORD_BUCKETS = 64
STATE_SIZE = 24
PRACTICE_PAGES = 4000
EPOCHS = 5

_SLICE_CHARS = 4 << 20
_MEASURES = 6


def features(blocks: list[Block]) -> np.ndarray:
    """One row for each block: names on its path, its own element, hashed words, and its size and links."""
    x = np.zeros((len(blocks), PATH_BUCKETS + WORD_BUCKETS + _MEASURES), dtype=np.float32)
    known: dict[tuple, list[int]] = {}
    for row, block in enumerate(blocks):
        if block.path not in known:
            names = {name for element in block.path for name in element}
            names.add(f"<{block.path[-1][0]}>" if block.path else "<>")
            known[block.path] = [crc32(name.encode()) % PATH_BUCKETS for name in names if name != MARK]
        x[row, known[block.path]] = 1
    if blocks:
        words = hash_words(pa.array([b.text for b in blocks], pa.large_string()))
        count = np.diff(words.offsets)
        cell = np.repeat(np.arange(len(blocks)), count) * WORD_BUCKETS + (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64)
        held = np.bincount(cell, minlength=len(blocks) * WORD_BUCKETS).reshape(-1, WORD_BUCKETS)
        x[:, PATH_BUCKETS:-_MEASURES] = held / np.maximum(count, 1)[:, None]
        size = np.array([len(b.text) for b in blocks])
        linked = np.array([b.link_chars for b in blocks]) / size
        x[:, -_MEASURES:] = np.stack([np.log1p(size) / 5, np.log1p(count) / 4, linked, linked > 0.5, count < 5, count > 20], axis=1)
    return x


def practice(seeds: range) -> list[tuple[np.ndarray, np.ndarray]]:
    """Features and labels of made-up pages."""
    pages = [page_blocks(practice_page(seed)) for seed in seeds]
    return [(features(p), np.array([bool(b.path) and MARK in b.path[-1] for b in p], dtype=np.float32)) for p in pages if p]


def trained_labeller(pages: int = PRACTICE_PAGES, epochs: int = EPOCHS) -> SequenceLabeller:
    """The labeller, trained on the first so many made-up pages."""
    labeller = SequenceLabeller(PATH_BUCKETS + WORD_BUCKETS + _MEASURES, STATE_SIZE)
    labeller.train(practice(range(pages)), epochs)
    return labeller


def main_texts(pages: list[str], labeller: SequenceLabeller) -> list[str]:
    """The main text of each page: its main blocks in page order, one on a line."""
    blocks = [page_blocks(page) for page in pages]
    lengths = np.array([len(b) for b in blocks], dtype=np.int64)
    main = labeller.probabilities(features([b for own in blocks for b in own]), lengths) > 0.5
    ends = np.cumsum(lengths)
    return ["\n".join(b.text for b, keep in zip(own, main[end - len(own) : end]) if keep) for own, end in zip(blocks, ends)]


def extracted(html: Column, labeller: bytes) -> Column:
    """``text`` and ``n_chars`` of a column of pages, with a pickled labeller; null counts as an empty page."""

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = pickle.loads(labeller)
        for batch in batches:
            texts: list[str] = []
            waiting: list[str] = []
            size = 0
            for page in batch:
                waiting.append(page.as_py() or "")
                size += len(waiting[-1])
                if size >= _SLICE_CHARS:
                    texts += main_texts(waiting, own)
                    waiting, size = [], 0
            texts += main_texts(waiting, own)
            yield pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["text", "n_chars"])

    return F.arrow_udf(extract, "text string, n_chars long")(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``, its code points.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are left out.  White space in a
    block is one space and blocks are joined by line feeds; nothing else is dropped or cut.  A null or
    empty page, or one without main text, gives an empty text.
    """
    spark = pages.sparkSession
    ship_code(spark)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(trained_labeller())], pa.binary())], names=["labeller"])

    labeller = bytes(spark.range(1, numPartitions=1).mapInArrow(train, "labeller binary").first().labeller)
    return pages.select("page_id", "url", extracted(F.col("html"), labeller).alias("main")).select("page_id", "url", "main.*")


def document_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of the whole table ``pages``."""
    return extract_pages(read_table(spark, folder, "pages"))
