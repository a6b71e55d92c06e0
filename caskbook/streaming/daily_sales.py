"""Per-vendor daily sales totals maintained from the sales feed as a stream.

A line counts for its sales day ``ds`` (the YYYY-MM-DD at the start of SalesDate) when it
arrives before the midnight that starts ``ds + 8`` days, that is at most seven days after the
sales day ends.  The rule uses only the line's own columns, so the totals do not depend on
how the feed is cut into micro-batches.  Lines without a day, or arriving later, go to a side
output with the reason.

Totals are a stateful streaming aggregation per (VendorNo, sales day) in update mode.  State is one
row per vendor and day, as small as the result.  There is no watermark: a single line with a day
far ahead would make it drop every line after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caskbook.functions.columns import money_sum, sales_day
from caskbook.streaming.updates import batch_writer, current_rows, state_partitions

LATE_DAYS = 7
TOTAL_KEYS = ["VendorNo", "ds"]
TOTAL_VALUES = ["SalesDollars", "SalesQuantity", "n_lines"]
SIDE_COLUMNS = ["InventoryId", "VendorNo", "Brand", "SalesDate", "SalesQuantity", "SalesDollars", "LoadedAt"]


def accepted(ds: Column, loaded_at: Column, late_days: int = LATE_DAYS) -> Column:
    """True when the line arrived before midnight starting ds + late_days + 1 (UTC)."""
    deadline = (F.unix_date(ds).cast("bigint") + late_days + 1) * 86400
    return ds.isNotNull() & (F.unix_seconds(loaded_at) < deadline)


def tag_lines(lines: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Lines with their sales day ``ds`` and ``reason`` (null when the line counts)."""
    ds = sales_day("SalesDate")
    with_day = lines.withColumn("ds", ds)
    reason = F.when(F.col("ds").isNull(), "no_day").when(
        ~accepted(F.col("ds"), F.col("LoadedAt"), late_days), "late"
    )
    return with_day.withColumn("reason", reason)


def daily_totals(tagged: DataFrame) -> DataFrame:
    """Streaming (or batch) totals per vendor and day over the counted lines."""
    return tagged.where(F.col("reason").isNull()).groupBy("VendorNo", "ds").agg(
        money_sum("SalesDollars").alias("SalesDollars"),
        F.sum("SalesQuantity").alias("SalesQuantity"),
        F.count("*").alias("n_lines"),
    )


def diverted_lines(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reason").isNotNull()).select(*SIDE_COLUMNS, "ds", "reason")


def start(
    feed: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    *,
    available_now: bool = True,
    partitions: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the totals stream and the side-output stream over a streaming sales DataFrame.

    Totals are appended as per-batch updates under ``<output_dir>/totals``; diverted lines go
    to a Parquet file sink at ``<output_dir>/diverted``.  Each query keeps its progress under
    ``checkpoint_dir``, so a restart resumes where it stopped.  ``partitions`` sets the number
    of state partitions on first start (the session's shuffle partitions otherwise).
    """
    tagged = tag_lines(feed)
    totals = (
        daily_totals(tagged)
        .writeStream.outputMode("update")
        .foreachBatch(batch_writer(f"{output_dir}/totals"))
        .option("checkpointLocation", f"{checkpoint_dir}/totals")
    )
    side = (
        diverted_lines(tagged)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{output_dir}/diverted")
        .option("checkpointLocation", f"{checkpoint_dir}/diverted")
    )
    if available_now:
        totals, side = totals.trigger(availableNow=True), side.trigger(availableNow=True)
    with state_partitions(feed.sparkSession, partitions):
        return totals.start(), side.start()


def current_totals(spark, output_dir: str) -> DataFrame:
    """The maintained totals: one row per vendor and day with at least one counted line."""
    return current_rows(spark, f"{output_dir}/totals", TOTAL_KEYS, TOTAL_VALUES)


DAILY_TOTALS_SQL = f"""
WITH lines AS (
    SELECT *, CASE WHEN regexp_matches(SalesDate, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                   THEN CAST(try_strptime(substr(SalesDate, 1, 10), '%Y-%m-%d') AS DATE) END AS ds
    FROM retail_sales
)
SELECT VendorNo, ds, CAST(SUM(SalesDollars) AS DOUBLE) AS SalesDollars,
       CAST(SUM(SalesQuantity) AS BIGINT) AS SalesQuantity, COUNT(*) AS n_lines
FROM lines
WHERE ds IS NOT NULL AND epoch(LoadedAt) < (CAST(ds - DATE '1970-01-01' AS BIGINT) + {LATE_DAYS + 1}) * 86400
GROUP BY VendorNo, ds
"""
