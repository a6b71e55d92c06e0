"""What the text jobs need from a cluster: code on the executors, shared tables, checked broadcasts."""

from __future__ import annotations

import ctypes
import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000
"""Narrow tables of at most so many rows may be broadcast; beyond it both sides are shuffled."""

BATCH_ROWS = 1_000
"""So many texts at most go to a Python process at a time."""

_PACKAGE = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def ship_code(spark: SparkSession) -> None:
    """Give every executor this package, so that caches of its modules outlive single tasks."""
    context = spark.sparkContext
    if getattr(context, "_caskbook_shipped", False):
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="caskbook-"), "caskbook_code.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(_PACKAGE):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(_PACKAGE)))
    context.addPyFile(archive)
    context._caskbook_shipped = True


def small_batches(spark: SparkSession) -> None:
    """Let Python processes get at most ``BATCH_ROWS`` rows at a time from now on; a smaller setting stays.

    Spark and Python each hold whole batches, and next to long texts the usual 10,000 rows take much of an
    executor's memory.  The setting stays, since a table's work begins only when the caller writes it.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)


_kept: dict[object, object] = {}


def kept(key: object, make: Callable[[], Any]) -> Any:
    """What ``make`` gives, kept by this Python process for later tasks.

    Python processes outlive the stages that they work for, so only the latest object is kept and the memory
    of earlier ones is given back.
    """
    if key not in _kept:
        _kept.clear()
        free_memory()
        _kept[key] = make()
    return _kept[key]


def free_memory() -> None:
    """Give memory that nothing uses any more back to the machine."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def shared_folder(spark: SparkSession) -> str:
    """The folder that driver and executors share: ``spark.checkpoint.dir``.

    Where it is unset, a folder in the warehouse, which they share too, takes its place.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints")
    return context.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared folder and read it from there.

    Later steps neither repeat its work nor depend on the executors that did it.
    """
    path = f"{shared_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the shuffle files of each query that runs inside as soon as the query ends."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def small_side(df: DataFrame) -> DataFrame:
    """Mark a stored narrow table for broadcast if its row count allows it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def packed(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one, ``others``, whatever their names."""
    rest = [F.col(f"`{name}`") for name in documents.columns if name not in ("doc_id", "text")]
    return documents.select("doc_id", "text", F.struct(*rest, F.lit(True).alias("_")).alias("others"))


def unpacked(documents: DataFrame, columns: list[str]) -> DataFrame:
    """The named columns of a table that ``packed`` has made."""
    return documents.select(*(F.col(c) if c in ("doc_id", "text") else F.col(f"others.`{c}`").alias(c) for c in columns))
