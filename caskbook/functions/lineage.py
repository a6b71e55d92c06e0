"""Cutting the lineage of small intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the cluster's checkpoint folder and read it from there.

    Used for small results that several later steps read, so their inputs are not scanned
    again and a lost executor does not replay the whole plan.  Without a configured checkpoint
    folder (``spark.checkpoint.dir``) the result is kept by the executors instead.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df.persist()
