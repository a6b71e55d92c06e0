"""Reports built on the vendor-by-brand summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskbook.operators import summary as S
from caskbook.sources.store import default_store_dir, replace_table
from caskbook.sources.tables import load_raw_tables


def summary_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned summary of the raw tables in ``folder``, as a lazy plan."""
    return S.vendor_sales_summary(load_raw_tables(spark, folder))


def filtered_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The consistent summary rows every business analysis starts from."""
    return S.consistent_rows(summary_frame(spark, folder))


def vendor_sales_summary(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Build the summary and replace stored table ``vendor_sales_summary`` with it.

    Rows are stored in descending order of TotalPurchaseDollars with the declared column types.
    Returns the stored table.
    """
    store = store_dir or default_store_dir(spark)
    typed = summary_frame(spark, folder).select(
        *[F.col(name).cast(dtype).alias(name) for name, dtype in S.SUMMARY_SCHEMA]
    )
    ordered = typed.orderBy(F.col("TotalPurchaseDollars").desc())
    return replace_table(ordered, "vendor_sales_summary", store)


def filtered_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the summary with GrossProfit, ProfitMargin and TotalSalesQuantity all above 0."""
    return filtered_frame(spark, folder)
