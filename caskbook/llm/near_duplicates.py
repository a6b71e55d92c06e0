"""Groups of near-duplicate documents by fast similarity sketching, banding and exact checks.

Every text becomes the set of its distinct five-word shingles.  A sketch of such a set has a
fixed number of coordinates; round after round, each element is hashed to one coordinate, and the
first round that reaches a coordinate decides its value.  After as many rounds as there are
coordinates, every round serves one coordinate with all elements, so each one is filled, also for
tiny sets.  Two sketches agree in a coordinate with the probability of the sets' Jaccard
similarity, and the number of agreements is concentrated around it.

Coordinates are joined into bands.  Texts that share a band are candidates, and a candidate pair
counts only if the full sets confirm it.  In each bucket all members are first compared with the
one that shares most buckets, the centre of a group of copies.  Only members that this leaves in
different groups are compared with each other, and of those only the ones that can have a link at
all: shingles that no other open text holds only add to the union, and Jaccard distance is a metric,
so the distances to the centre must be close.  Last, an odd sketch of a set has one bit for each of
its cells, which tells whether the cell holds an odd number of shingles.  Every shingle that only one
of two sets has flips one bit, so at least as many shingles differ as bits do.  No test loses a link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskbook.llm.cluster import packed, ship_code, small_side, stored, unpacked
from caskbook.llm.components import components
from caskbook.llm.words import mix, pieces, shingle_sets
from caskbook.sources.tables import read_table

BAND_ROWS = 7
MISSED = 1e-6
"""A pair just similar enough for a link shares no band in at most so many cases."""

LINK_PERCENT = 85
REPEAT_PERCENT = 80
"""Of texts that are linked from this similarity on, ``without_near_duplicates`` leaves one."""

ODD_WORDS = 8
"""An odd sketch has so many words of 64 bits."""

_UNSET = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOW = np.uint64(0xFFFFFFFF)


def fast_similarity_sketch(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` coordinates for each non-empty set of 64-bit hashes."""
    sketch = np.full((len(sets), size), _UNSET, dtype=np.uint64)
    flat = sketch.reshape(-1)
    elements = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * size):
        if not len(elements):
            break
        drawn = mix(elements + np.uint64((turn + 1) * 0xD1B54A32D192ED03 & 0xFFFFFFFFFFFFFFFF))
        place = ((drawn >> np.uint64(32)) * np.uint64(size) >> np.uint64(32)).astype(np.int64) if turn < size else turn - size
        np.minimum.at(flat, owner * size + place, np.uint64(turn << 32) | (drawn & _LOW))
        if turn < 8 or turn % 8 == 0:
            # A full sketch stays as it is in later rounds, so when it is taken out is free to choose.
            still = (sketch == _UNSET).any(axis=1)[owner]
            elements, owner = elements[still], owner[still]
    return sketch


def band_keys(sketch: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A 64-bit key for each band of each sketch; keys of different bands differ."""
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(sketch), bands)).copy()
    for row in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C1B) + sketch[:, row : bands * rows : rows])
    return keys.view(np.int64)


def bands_needed(link_percent: int) -> int:
    """How many bands find links from this similarity on: 36 for 85%, 59 for 80%."""
    return ceil(log(MISSED) / log1p(-((link_percent / 100) ** BAND_ROWS)))


_SKETCHED = "doc_id long, text_key long, n_shingles long, node binary, bands array<long>"


def _sketched(bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that gives each text its node and the keys of so many bands."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, size=2 << 20):
            sets = list(shingle_sets(batch.column("text")))
            full = [s for s in sets if len(s)]
            keys = iter(band_keys(fast_similarity_sketch(full, bands * BAND_ROWS), bands, BAND_ROWS))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(keys) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                ],
                names=["doc_id", "text_key", "n_shingles", "node", "bands"],
            )

    return sketch


def odd_sketch(hashes: np.ndarray) -> np.ndarray:
    """For each of ``64 * ODD_WORDS`` cells one bit: whether an odd number of the hashes falls into it."""
    cells = ((hashes >> np.uint64(32)) * np.uint64(64 * ODD_WORDS) >> np.uint64(32)).astype(np.int64)
    return np.packbits(np.bincount(cells, minlength=64 * ODD_WORDS) & 1).view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        sets = list(shingle_sets(batch.column("text")))
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("node"),
                pa.array([s.tobytes() for s in sets], pa.binary()),
                pa.array([odd_sketch(s) for s in sets], pa.list_(pa.int64())),
            ],
            names=["node", "shingles", "odd"],
        )


def _single_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for owner, packed_set in zip(batch.column("owner").to_pylist(), batch.column("shingles")):
            own = np.frombuffer(packed_set.as_buffer(), dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), owner)), pa.array(own)], names=["owner", "shingle"])


def _lone_shingles(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """How many shingles of each of the nodes no other of them holds: ``node``, ``odd`` and ``alone``."""
    asked = sets.join(nodes.select("node").distinct(), "node", "left_semi").select("node", "odd", "shingles", F.xxhash64("node").alias("owner"))
    held = asked.select("owner", "shingles").mapInArrow(_single_shingles, "owner long, shingle long")
    holders = held.groupBy("shingle").agg(F.min("owner").alias("owner"), F.max("owner").alias("last"))
    alone = holders.where("owner = last").groupBy("owner").agg(F.count("*").alias("alone"))
    return asked.select("node", "odd", "owner").join(alone, "owner", "left").select("node", "odd", F.coalesce("alone", F.lit(0)).alias("alone"))


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        common = []
        for a, b in zip(batch.column("a_set"), batch.column("b_set")):
            x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (a, b))
            x, y = (x, y) if len(x) <= len(y) else (y, x)
            at = np.searchsorted(y, x)
            common.append(int((y[np.minimum(at, len(y) - 1)] == x).sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), batch.column("n_a"), batch.column("n_b"), pa.array(common, pa.int64())],
            names=["a", "b", "n_a", "n_b", "common"],
        )


def _compared(pairs: DataFrame, sets: DataFrame, link_percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` with the exact Jaccard distance and whether it makes a link."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("a_set"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("b_set"))
    size = lambda c: (F.octet_length(c) / 8).cast("long")
    joined = pairs.select("a", "b").join(other, "b").join(one, "a")
    counted = joined.select("a", "b", "a_set", "b_set", size("a_set").alias("n_a"), size("b_set").alias("n_b")).mapInArrow(
        _overlaps, "a binary, b binary, n_a long, n_b long, common long"
    )
    union = F.col("n_a") + F.col("n_b") - F.col("common")
    return counted.select(
        "a", "b", (1 - F.col("common") / union).alias("distance"), (100 * F.col("common") >= link_percent * union).alias("linked")
    )


def _possible_links(rows: DataFrame, link_percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes in one band but different parts, without those that cannot have a link."""
    a, b = rows.alias("a"), rows.alias("b")
    reach = 1 - link_percent / 100 + 1e-9
    # At least so many shingles are in one of the two sets only; a link allows (1 - s) / (1 + s) of both sizes together.
    differing = sum((F.bit_count(F.col("a.odd")[i].bitwiseXOR(F.col("b.odd")[i])) for i in range(ODD_WORDS)), F.lit(0))
    return (
        a.join(b, F.col("a.band") == F.col("b.band"))
        .where("a.part < b.part and a.node <> a.centre and b.node <> b.centre")
        .where(F.abs(F.col("a.distance") - F.col("b.distance")) <= reach)
        .where(100 * F.least("a.shared", "b.shared") >= link_percent * (F.greatest("a.shared", "b.shared") + F.col("a.alone") + F.col("b.alone")))
        .where((100 + link_percent) * differing <= (100 - link_percent) * (F.col("a.n") + F.col("b.n")))
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
        .distinct()
    )


def _grouped(documents: DataFrame, link_percent: int) -> DataFrame:
    """The columns of ``near_duplicate_groups`` but ``kept``, and ``group``, which no two groups share.

    ``group`` is the smallest node of the group, null for a text without a word.
    """
    spark = documents.sparkSession
    ship_code(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    rows = stored(texts.mapInArrow(_sketched(bands_needed(link_percent)), _SKETCHED))

    classes = rows.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"),
        F.min(F.struct("doc_id", "text_key")).alias("example"),
        F.first("bands").alias("bands"),
        F.first("n_shingles").alias("n"),
    )
    classes = stored(classes)
    in_bands = classes.select("node", "n", F.explode("bands").alias("band"))
    crowded = in_bands.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    members = stored(in_bands.join(crowded, "band"))

    weight = members.groupBy("node").agg(F.sum("members").alias("weight"))
    weighted = members.join(weight, "node")
    centres = weighted.groupBy("band").agg(F.max(F.struct("weight", "node")).node.alias("centre"))
    placed = stored(members.join(centres, "band").select("band", "node", "n", "centre"))

    wanted = classes.join(placed.select("node").distinct(), "node").select("node", "example.doc_id", "example.text_key")
    wanted = small_side(stored(wanted))
    examples = texts.join(wanted, texts.doc_id.eqNullSafe(wanted.doc_id) & (texts.text_key == wanted.text_key))
    # Repeated rows give the same set several times; one of each is enough.
    sets = stored(examples.select("node", "text").mapInArrow(_sets, "node binary, shingles binary, odd array<long>").dropDuplicates(["node"]))

    to_centre = placed.where("node <> centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct()
    tested = stored(_compared(to_centre, sets, link_percent))
    links = tested.where("linked").select("a", "b")
    groups = components(links)

    distance = tested.select(F.col("a").alias("centre"), F.col("b").alias("node"), "distance")
    apart = (
        placed.join(distance, ["centre", "node"], "left")
        .join(groups, "node", "left")
        .select("band", "node", "n", "centre", F.coalesce("distance", F.lit(0.0)).alias("distance"), F.coalesce("component", "node").alias("part"))
    )
    mixed = apart.groupBy("band").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least <> most").select("band")
    open_rows = stored(apart.join(mixed, "band"))
    open_rows = stored(open_rows.join(_lone_shingles(open_rows, sets), "node").withColumn("shared", F.col("n") - F.col("alone")))
    rest = _possible_links(open_rows, link_percent)
    more = stored(_compared(rest, sets, link_percent).where("linked").select("a", "b"))
    if not more.isEmpty():
        groups = components(links.unionByName(more))

    named = classes.select("node", "first_id").join(groups, "node")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("group_id"))
    grouped = named.join(smallest, "component").select("node", "component", "group_id")
    own = classes.select("node", "first_id").join(grouped, "node", "left").select(
        "node", F.coalesce("component", "node").alias("group"), F.coalesce("group_id", "first_id").alias("group_id")
    )
    return (
        rows.select("doc_id", "n_shingles", "node", "text_key")
        .join(own, "node", "left")
        .select("doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("group_id")).alias("component_id"), "text_key", "group")
    )


def near_duplicate_groups(documents: DataFrame, link_percent: int = LINK_PERCENT) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``link_percent`` / 100.

    Takes ``doc_id`` and ``text``; letters A-Z count as lower case.  Returns one row per input
    row: ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (smallest ``doc_id`` of
    its group), ``kept`` (whether it has that id) and ``text_key`` (``xxhash64`` of the text, which
    tells rows with the same id apart).  A text of fewer than five words has one shingle, the whole
    of it.  A null, empty or blank text has none and forms its own group.  A null ``doc_id`` counts
    as the greatest id.  Repeated rows are one group and all have its smallest id.
    """
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return _grouped(documents, link_percent).select("doc_id", "n_shingles", "component_id", kept, "text_key")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One row of every group of near duplicates, with all columns; texts are linked from 0.8 on.

    The row with the group's smallest ``doc_id`` stays; of several rows with that id, one.  A null id
    counts as the greatest, and unrelated texts with the same id all stay.  Texts without a word are
    no duplicates of each other.
    """
    columns = documents.columns
    documents = packed(documents)
    groups = _grouped(documents, REPEAT_PERCENT).where("group is not null")
    texts = stored(groups.groupBy("group", "doc_id", "text_key").agg(F.count("*").alias("rows")))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    first = texts.groupBy("group").agg(F.min(order).alias("first"), F.count("*").alias("texts")).where("texts > 1")
    placed = texts.join(small_side(stored(first)), "group", "left").withColumn("stays", F.col("first").isNull() | order.eqNullSafe(F.col("first")))
    # Of a repeated row that stays, all copies are taken out here and one is put back below.
    gone = placed.where("not stays or rows > 1").select(F.col("doc_id").alias("group_id"), F.col("text_key").alias("group_key"), "stays")
    gone = small_side(stored(gone))
    several = gone.where("stays").drop("stays")
    same = lambda keys: documents.doc_id.cast("long").eqNullSafe(keys.group_id) & (F.xxhash64(documents.text) == keys.group_key)
    alone = documents.join(gone, same(gone), "left_anti")
    if not several.isEmpty():
        one_of_each = documents.join(several, same(several)).dropDuplicates(["group_id", "group_key"])
        alone = alone.unionByName(one_of_each.select("doc_id", "text", "others"))
    return unpacked(alone, columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole table ``documents``."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
