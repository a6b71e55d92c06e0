"""Distribution, correlation and significance reports over the vendor summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caskbook.functions.lineage import materialize
from caskbook.operators import analysis as A
from caskbook.operators import stats as ST
from caskbook.operators.summary import consistent_rows
from caskbook.plans.summary_jobs import filtered_frame, summary_frame


def _distribution_values(spark: SparkSession, folder: str) -> DataFrame:
    summary = materialize(summary_frame(spark, folder))
    filtered = consistent_rows(summary)
    return ST.distribution_sources(summary, filtered, A.sales_margin_segments(filtered))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return ST.describe_numeric(summary_frame(spark, folder))


def numeric_histograms(spark: SparkSession, folder: str) -> DataFrame:
    return ST.histograms(_distribution_values(spark, folder))


def kde_curves(spark: SparkSession, folder: str) -> DataFrame:
    return ST.kde_curves(_distribution_values(spark, folder))


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    summary = materialize(summary_frame(spark, folder))
    return ST.box_stats(ST.box_values(summary, A.analysis_export(consistent_rows(summary))))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return ST.correlation_matrix(filtered_frame(spark, folder))


def margin_confidence_interval(spark: SparkSession, folder: str) -> DataFrame:
    return ST.margin_confidence_interval(A.sales_margin_segments(filtered_frame(spark, folder)))


def margin_welch_t_test(spark: SparkSession, folder: str) -> DataFrame:
    return ST.margin_welch_t_test(A.sales_margin_segments(filtered_frame(spark, folder)))
