"""Running vendor-and-brand sales totals over the sales feed read as a stream.

The sales half of the vendor summary, kept current as lines arrive: every line counts,
whatever its date or lateness.  The state is one row per (VendorNo, Brand), bounded by the
product catalogue, so no watermark is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caskbook.functions.columns import money_sum
from caskbook.streaming.updates import batch_writer, current_rows, state_partitions

KEYS = ["VendorNo", "Brand"]
VALUES = ["TotalSalesQuantity", "TotalSalesDollars", "TotalSalesPrice", "TotalExciseTax"]


def running_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*KEYS).agg(
        F.sum("SalesQuantity").alias("TotalSalesQuantity"),
        money_sum("SalesDollars").alias("TotalSalesDollars"),
        money_sum("SalesPrice").alias("TotalSalesPrice"),
        money_sum("ExciseTax").alias("TotalExciseTax"),
    )


def start(
    feed: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    *,
    available_now: bool = True,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start the totals stream; per-batch updates go under ``<output_dir>/totals``.

    ``partitions`` sets the number of state partitions on first start.
    """
    writer = (
        running_totals(feed)
        .writeStream.outputMode("update")
        .foreachBatch(batch_writer(f"{output_dir}/totals"))
        .option("checkpointLocation", f"{checkpoint_dir}/totals")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with state_partitions(feed.sparkSession, partitions):
        return writer.start()


def current_totals(spark, output_dir: str) -> DataFrame:
    return current_rows(spark, f"{output_dir}/totals", KEYS, VALUES)


SALES_TOTALS_SQL = """
SELECT VendorNo, Brand, CAST(SUM(SalesQuantity) AS BIGINT) AS TotalSalesQuantity,
       CAST(SUM(SalesDollars) AS DOUBLE) AS TotalSalesDollars, CAST(SUM(SalesPrice) AS DOUBLE) AS TotalSalesPrice,
       CAST(SUM(ExciseTax) AS DOUBLE) AS TotalExciseTax
FROM retail_sales GROUP BY VendorNo, Brand
"""
