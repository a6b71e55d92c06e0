"""Profiling, data-quality and drill-down reports over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskbook.operators import procurement as PR
from caskbook.operators import profiling as P
from caskbook.operators import quality as Q
from caskbook.plans.summary_jobs import summary_frame
from caskbook.sources.store import default_store_dir, new_version_path, replace_view
from caskbook.sources.tables import load_raw_tables


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.table_row_counts(load_raw_tables(spark, folder))


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    return P.table_preview(load_raw_tables(spark, folder).purchase_prices)


def schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.schema_profile(load_raw_tables(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.null_counts(load_raw_tables(spark, folder))


def distinct_vendor_names(spark: SparkSession, folder: str) -> DataFrame:
    return P.distinct_vendor_names(load_raw_tables(spark, folder).purchases)


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.distinct_counts(load_raw_tables(spark, folder))


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return P.key_violations(load_raw_tables(spark, folder), summary_frame(spark, folder))


def vendor_drilldown(spark: SparkSession, folder: str, vendor: int = P.DEFAULT_VENDOR) -> DataFrame:
    return P.vendor_drilldown(load_raw_tables(spark, folder), vendor)


def vendor_purchases_by_price(spark: SparkSession, folder: str, vendor: int = P.DEFAULT_VENDOR) -> DataFrame:
    return P.vendor_purchases_by_price(load_raw_tables(spark, folder).purchases, vendor)


def vendor_sales_by_brand(spark: SparkSession, folder: str, vendor: int = P.DEFAULT_VENDOR) -> DataFrame:
    return P.vendor_sales_by_brand(load_raw_tables(spark, folder).retail_sales, vendor)


def purchase_totals_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    t = load_raw_tables(spark, folder)
    return P.purchase_totals_by_brand(t.purchases, t.purchase_prices)


def vendor_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return P.vendor_name_variants(load_raw_tables(spark, folder))


def invoice_line_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = load_raw_tables(spark, folder)
    return P.invoice_line_reconciliation(t.purchases, t.vendor_invoice)


def unmatched_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = load_raw_tables(spark, folder)
    return P.unmatched_sales(t.retail_sales, t.purchases, t.purchase_prices)


def sales_feed_validation(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Check every sales line once and publish views ``sales_clean`` and ``sales_quarantine``.

    The checked lines are written in one pass to a new version of ``sales_feed_checked``,
    partitioned by status (clean or quarantine), so each view reads only its own partition.  Returns
    the quarantine rows: one per failing line and failed rule, with the reason.
    """
    store = store_dir or default_store_dir(spark)
    t = load_raw_tables(spark, folder)
    checked = Q.checked_sales_lines(t.retail_sales, t.purchase_prices)
    location = new_version_path(store, "sales_feed_checked")
    status = F.when(F.size("reasons") == 0, "clean").otherwise("quarantine")
    checked.withColumn("status", status).write.partitionBy("status").parquet(location)
    source = "parquet.`" + location.replace("`", "``") + "`"
    line_columns = ", ".join(f"`{c}`" for c in t.retail_sales.columns)
    replace_view(spark, "sales_clean", f"SELECT {line_columns} FROM {source} WHERE status = 'clean'")
    quarantine_columns = ", ".join(f"`{c}`" for c in Q.QUARANTINE_COLUMNS)
    return replace_view(
        spark,
        "sales_quarantine",
        f"SELECT {quarantine_columns}, explode(reasons) AS reason FROM {source} WHERE status = 'quarantine'",
    )


def purchase_cost_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Products bought at more than one unit cost, with earliest and latest cost."""
    return PR.purchase_cost_changes(load_raw_tables(spark, folder).purchases)


def vendor_payment_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Days from invoice to payment and from order to invoice, per vendor."""
    return PR.vendor_payment_terms(load_raw_tables(spark, folder).vendor_invoice)


def receiving_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Days from order to receipt per vendor, one count per purchase order."""
    return PR.receiving_lead_time(load_raw_tables(spark, folder).purchases)


def store_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, purchases, gross profit and margin per store and classification."""
    t = load_raw_tables(spark, folder)
    return PR.store_sales_summary(t.retail_sales, t.purchases)
