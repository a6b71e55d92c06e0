"""Approximate one-pass summaries of the sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caskbook.operators import sketches as SK
from caskbook.sources.tables import read_table


def approx_vendor_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return SK.approx_vendor_sales_quantiles(read_table(spark, folder, "retail_sales"))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return SK.approx_distinct_counts(read_table(spark, folder, "retail_sales"))


def approx_top_brands(spark: SparkSession, folder: str) -> DataFrame:
    return SK.approx_top_brands(read_table(spark, folder, "retail_sales"))
