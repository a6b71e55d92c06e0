"""An append-only sink for streaming aggregations in update mode.

Every micro-batch writes the groups it changed, with their full running values, to a folder
of its own: ``<root>/batch_id=<n>/attempt=<time>``.  Nothing is ever overwritten or deleted.
A batch replayed after a failure writes the same rows again under a new attempt, because
Structured Streaming replays the same offsets from the same saved state.  The current table
is therefore the row of each key from its latest batch (and latest attempt), which makes the
sink exactly-once without transactions.  :func:`compact` writes the current rows back into the
log as a snapshot so that readers can skip every older batch folder.
"""

from __future__ import annotations

import contextlib
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_writer(root: str):
    """A foreachBatch function appending each batch's updated rows under ``root``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = time.time_ns()
        batch.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/batch_id={batch_id}/attempt={attempt}")

    return write


def _compacted_through(spark: SparkSession, root: str) -> int | None:
    try:
        marks = spark.read.parquet(f"{root.rstrip('/')}_compactions")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    return marks.agg(F.max("batch_id")).first()[0]


def current_rows(spark: SparkSession, root: str, keys: list[str], values: list[str]) -> DataFrame:
    """The latest row of every key in an update log written by :func:`batch_writer`.

    After a :func:`compact`, only the snapshot's batch and later ones are read (partition
    pruning on batch_id), so reads stay proportional to recent activity.
    """
    log = spark.read.parquet(root)
    since = _compacted_through(spark, root)
    if since is not None:
        log = log.where(F.col("batch_id") >= since)
    latest = F.max_by(F.struct(*values), F.struct("batch_id", "attempt"))
    return log.groupBy(*keys).agg(latest.alias("v")).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, root: str, keys: list[str], values: list[str]) -> int | None:
    """Write the current rows as a snapshot inside the log, at its latest batch id.

    The snapshot is a new attempt of that batch, so it wins over every earlier row of a key and
    loses to any later batch.  Older folders are left in place; readers simply skip them.
    Returns the batch id compacted through.
    """
    log = spark.read.parquet(root)
    latest = log.agg(F.max("batch_id")).first()[0]
    if latest is None:
        return None
    rows = current_rows(spark, root, keys, values)
    rows.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/batch_id={latest}/attempt={time.time_ns()}")
    mark = spark.createDataFrame([(int(latest), time.time_ns())], "batch_id bigint, compacted_at bigint")
    mark.write.mode("errorifexists").parquet(f"{root.rstrip('/')}_compactions/at={time.time_ns()}")
    return int(latest)


def stream_of_table(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files as a stream, new files in modification-time order."""
    schema = spark.read.parquet(folder).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


@contextlib.contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Use ``n`` shuffle (and so state-store) partitions for streaming queries started inside.

    A stateful query fixes its number of state partitions when it first starts and keeps it in
    its checkpoint; size it to the feed rather than to the session's batch workloads.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)
