"""Business-question reports over the vendor summary, one function per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caskbook.functions.lineage import materialize
from caskbook.operators import analysis as A
from caskbook.plans.summary_jobs import filtered_frame, summary_frame
from caskbook.sources.store import default_store_dir, new_version_path


def _export_frame(spark: SparkSession, folder: str) -> DataFrame:
    return A.analysis_export(filtered_frame(spark, folder))


def vendor_analysis_export(spark: SparkSession, folder: str, export_dir: str | None = None) -> DataFrame:
    """Write the consistent rows with unit price, order size and unsold value as CSV.

    The CSV folder (with a header row) goes to a fresh folder under ``export_dir``, by default
    ``<warehouse>/exports/vendor_analysis_export``.  Returns the exported rows.
    """
    base = export_dir or f"{default_store_dir(spark)}/exports"
    rows = materialize(_export_frame(spark, folder))
    rows.write.option("header", True).option("escape", '"').csv(new_version_path(base, "vendor_analysis_export"))
    return rows


def brand_performance(spark: SparkSession, folder: str) -> DataFrame:
    return A.brand_performance(filtered_frame(spark, folder))


def vendor_performance(spark: SparkSession, folder: str) -> DataFrame:
    return A.vendor_performance(filtered_frame(spark, folder))


def quantile_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return A.quantile_thresholds(filtered_frame(spark, folder))


def promotion_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return A.promotion_candidates(filtered_frame(spark, folder))


def brand_scatter(spark: SparkSession, folder: str) -> DataFrame:
    return A.brand_scatter(filtered_frame(spark, folder))


def order_size_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return A.order_size_buckets(filtered_frame(spark, folder))


def bulk_unit_price(spark: SparkSession, folder: str) -> DataFrame:
    return A.bulk_unit_price(_export_frame(spark, folder))


def total_unsold_capital(spark: SparkSession, folder: str) -> DataFrame:
    return A.total_unsold_capital(_export_frame(spark, folder))


def locked_capital_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    return A.locked_capital_by_vendor(_export_frame(spark, folder))


def purchase_contribution(spark: SparkSession, folder: str) -> DataFrame:
    return A.purchase_contribution(filtered_frame(spark, folder))


def pareto_cumulative(spark: SparkSession, folder: str) -> DataFrame:
    return A.pareto_cumulative(filtered_frame(spark, folder))


def top_vendor_dependence(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_vendor_dependence(filtered_frame(spark, folder))


def contribution_with_other(spark: SparkSession, folder: str) -> DataFrame:
    return A.contribution_with_other(filtered_frame(spark, folder))


def top_vendors_by_sales(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_vendors_by_sales(filtered_frame(spark, folder))


def top_brands_by_sales(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_brands_by_sales(filtered_frame(spark, folder))


def top_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.top_category_counts(filtered_frame(spark, folder))


def low_turnover_vendors(spark: SparkSession, folder: str) -> DataFrame:
    return A.low_turnover_vendors(filtered_frame(spark, folder))


def sales_margin_segments(spark: SparkSession, folder: str) -> DataFrame:
    return A.sales_margin_segments(filtered_frame(spark, folder))


def vendor_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return A.vendor_scorecard(summary_frame(spark, folder))
