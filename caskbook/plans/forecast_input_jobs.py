"""Reports on the forecast inputs: daily series, chosen vendors, calendars and features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskbook.functions.lineage import materialize
from caskbook.operators import forecast_inputs as FI
from caskbook.sources.tables import read_table


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "retail_sales")


def daily_vendor_sales(spark: SparkSession, folder: str) -> DataFrame:
    return FI.daily_vendor_sales(_sales(spark, folder))


def top_forecast_vendors(spark: SparkSession, folder: str, n: int = FI.DEFAULT_TOP_VENDORS) -> DataFrame:
    return FI.top_forecast_vendors(_sales(spark, folder), n)


def _daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals, kept so that the reports below read the sales lines once."""
    return materialize(FI.daily_vendor_sales(_sales(spark, folder)))


def forecast_coverage(
    spark: SparkSession, folder: str, n: int = FI.DEFAULT_TOP_VENDORS, horizon: int = FI.DEFAULT_HORIZON
) -> DataFrame:
    daily = _daily(spark, folder)
    vendors = FI.top_forecast_vendors(daily, n)
    return FI.series_coverage(FI.dated_vendor_days(daily, vendors), vendors, horizon)


def _calendar(daily: DataFrame, n: int = FI.DEFAULT_TOP_VENDORS, horizon: int = FI.DEFAULT_HORIZON) -> DataFrame:
    vendors = FI.top_forecast_vendors(daily, n)
    days = FI.dated_vendor_days(daily, vendors)
    return FI.forecast_calendar(days, FI.series_coverage(days, vendors, horizon), horizon)


def forecast_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return _calendar(_daily(spark, folder))


def holiday_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Holidays from the earliest sales day of any vendor to the last forecast date."""
    daily = _daily(spark, folder)
    first = daily.agg(F.min("ds")).scalar()
    return FI.holiday_calendar(_calendar(daily).agg(first.alias("first_day"), F.max("ds").alias("last_day")))


def seasonal_features(spark: SparkSession, folder: str) -> DataFrame:
    return FI.seasonal_features(_calendar(_daily(spark, folder)))
