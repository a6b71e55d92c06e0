"""Token sequences in a fixed random order, in files that can be read from any place.

Every text is encoded and ended.  The texts of a task follow each other in sequences of one length,
so only the last sequence of a task is padded; a text can reach over several sequences, and a sequence
can hold the ends and beginnings of several texts.  A keyed permutation of the
numbers 0 to N-1 gives each sequence its slot in the training order: a Feistel network shuffles
the next larger power of four, and numbers that fall outside are shuffled again until they fall
inside.  Slots fill shards of equal size, one file each, with records of equal length.  Slot ``s``
is therefore record ``s % shard_rows`` of shard ``s // shard_rows``, and a reader can resume anywhere.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskbook.llm.cluster import shared_folder, ship_code, shuffles_removed, stored
from caskbook.llm.pieces_bpe import codec, read_model
from caskbook.llm.words import mix, pieces
from caskbook.sources.tables import read_table

SEQUENCE_TOKENS = 512
SHARD_ROWS = 65_536
RECORD_END = "\0\0"
"""Two zero bytes end each record, so a record takes ``2 * SEQUENCE_TOKENS + 2`` bytes."""

WRITING_TURNS = 3
"""Shards are written in so many turns; only the tokens of one turn are in shuffle files at a time."""

END_ID = 2
PADDING_ID = 0
_TURNS = 6


def permuted(numbers: np.ndarray, total: int, key: int) -> np.ndarray:
    """The slots of some of the numbers 0 to ``total - 1``; all of them give each slot once."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    slots = numbers.astype(np.uint64)
    outside = np.ones(len(slots), dtype=bool)
    while outside.any():
        left, right = slots[outside] >> half, slots[outside] & mask
        for turn in range(_TURNS):
            left, right = right, left ^ (mix(right + np.uint64((key * 1_000_003 + turn * 0x9E3779B97F4A7C15) % 2**64)) & mask)
        slots[outside] = (left << half) | right
        outside = slots >= np.uint64(total)
    return slots.astype(np.int64)


def _slot(number: Column, total: int, key: int) -> Column:
    def permute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for numbers in batches:
            yield pa.array(permuted(numbers.to_numpy(zero_copy_only=False), total, key))

    # Spark repeats a deterministic function below a filter on its result.
    return F.arrow_udf(permute, "long").asNondeterministic()(number)


class _Packing:
    """Texts one after another in sequences of ``SEQUENCE_TOKENS``."""

    def __init__(self) -> None:
        self.tokens: list[np.ndarray] = []
        self.places: list[dict[str, int | None]] = []
        self.filled = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple[bytes, list[dict[str, int | None]]]]:
        """Take one text and give the sequences that it fills."""
        part = start = 0
        while start < len(ids):
            own = ids[start : start + SEQUENCE_TOKENS - self.filled]
            self.places.append({"doc_id": doc_id, "part": part, "first": self.filled, "n_tokens": len(own)})
            self.tokens.append(own)
            self.filled += len(own)
            part, start = part + 1, start + len(own)
            if self.filled == SEQUENCE_TOKENS:
                yield self.take()

    def take(self) -> tuple[bytes, list[dict[str, int | None]]]:
        full = np.concatenate(self.tokens).astype("<u2").tobytes(), self.places
        self.tokens, self.places, self.filled = [], [], 0
        return full


_PLACES = pa.list_(pa.struct([("doc_id", pa.int64()), ("part", pa.int64()), ("first", pa.int64()), ("n_tokens", pa.int64())]))
_SEQUENCES = "tokens binary, places array<struct<doc_id: long, part: long, first: long, n_tokens: long>>"


def token_sequences(documents: DataFrame, model: bytes) -> DataFrame:
    """``tokens`` (16-bit numbers, not padded) of each sequence and the ``places`` of the texts in it.

    A place has ``doc_id``, ``part`` (0 for the beginning of a text), ``first`` (number of tokens
    before it) and ``n_tokens``.  A null or empty text has only its end token.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, packing = codec(model), _Packing()
        rows: list[tuple[bytes, list[dict[str, int | None]]]] = []

        def batch_of(rows: list[tuple[bytes, list[dict[str, int | None]]]]) -> pa.RecordBatch:
            tokens, places = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(tokens, pa.binary()), pa.array(places, _PLACES)], names=["tokens", "places"])

        for batch in pieces(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), own.encode_texts(texts)):
                for row in packing.add(doc_id, np.append(ids, np.int32(END_ID))):
                    rows.append(row)
                    if len(rows) == 1024:
                        yield batch_of(rows)
                        rows = []
        if packing.filled:
            rows.append(packing.take())
        if rows:
            yield batch_of(rows)

    ship_code(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, _SEQUENCES)


def write_training_order(documents: DataFrame, model: bytes, folder: str, key: int = 1) -> DataFrame:
    """Write the shards to ``folder`` (``shard=0``, ``shard=1``, ...) and return where each text is.

    One row for each sequence that a text reaches into: ``doc_id``, ``part``, ``n_tokens``, ``slot``, ``shard``
    and ``byte_offset`` of these tokens in the shard's file.  ``folder`` may be in any store that Spark writes
    to and must be new.
    """
    sequences = stored(token_sequences(documents, model).withColumn("row", F.monotonically_increasing_id()))
    # A row's number is its place in its task plus the rows of all tasks before; one count per task comes here.
    task = F.shiftright("row", 33)
    before, starts = 0, []
    for found in sorted(sequences.groupBy(task.alias("task")).count().collect()):
        starts.append((found["task"], before))
        before += found["count"]
    starts = documents.sparkSession.createDataFrame(starts, "task long, before long")
    numbered = sequences.join(F.broadcast(starts), task == F.col("task")).withColumn("number", F.col("before") + F.col("row").bitwiseAND(F.lit((1 << 33) - 1)))
    placed = numbered.withColumn("slot", _slot(F.col("number"), before, key)).withColumn("shard", F.floor(F.col("slot") / SHARD_ROWS))
    # Shards are ranges of slots and their number is known, so no sample of the rows is needed to find the ranges.
    shards = before // SHARD_ROWS + 1
    at_once = -(-shards // WRITING_TURNS)
    padded = F.rpad("tokens", 2 * SEQUENCE_TOKENS, F.lit(bytes([PADDING_ID])))
    with shuffles_removed(documents.sparkSession):
        for first in range(0, shards, at_once):
            in_turn = placed.where(F.col("shard").between(first, first + at_once - 1)).select("shard", "slot", "tokens")
            in_order = in_turn.repartitionById(at_once, (F.col("shard") - first).cast("int")).sortWithinPartitions("shard", "slot")
            records = in_order.select("shard", padded.cast("string").alias("value"))
            records.write.mode("append" if first else "error").partitionBy("shard").option("lineSep", RECORD_END).text(folder)
    offset = (F.col("slot") % SHARD_ROWS) * (2 * SEQUENCE_TOKENS + len(RECORD_END)) + 2 * F.col("place.first")
    each = placed.select("slot", "shard", F.explode("places").alias("place"))
    return each.select("place.doc_id", "place.part", "place.n_tokens", "slot", "shard", offset.alias("byte_offset"))


def document_training_order(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the whole table ``documents`` in training order to the shared folder."""
    out = f"{shared_folder(spark)}/{uuid.uuid4().hex}"
    return write_training_order(read_table(spark, folder, "documents"), read_model(tokenizer_dir or os.environ["TOKENIZER_DIR"]), out)
