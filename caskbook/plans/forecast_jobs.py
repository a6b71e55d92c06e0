"""The vendor sales forecast job and its companion reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caskbook.operators import forecast as FC
from caskbook.operators import forecast_inputs as FI
from caskbook.sources.store import default_store_dir, new_version_path, replace_table
from caskbook.sources.tables import read_table


def _plan(spark: SparkSession, folder: str, **options) -> FC.ForecastPlan:
    return FC.ForecastPlan(read_table(spark, folder, "retail_sales"), **options)


def run_forecast(
    spark: SparkSession,
    folder: str,
    store_dir: str | None = None,
    export_dir: str | None = None,
    n: int = FI.DEFAULT_TOP_VENDORS,
    horizon: int = FI.DEFAULT_HORIZON,
    target: str = "SalesDollars",
    mode: str = "multiplicative",
) -> DataFrame:
    """Forecast, store and export daily sales of the n largest vendors.

    Stores ``vendor_sales_forecast`` (replacing the previous version), writes one CSV file per
    vendor and target under ``export_dir`` (default ``<warehouse>/exports/forecasts``), and
    stores two reports: ``vendor_forecast_coverage`` (last history and forecast day per vendor)
    and ``vendor_forecast_summary`` (per-vendor totals after the last sales day of all vendors).
    Returns the stored forecast.  Reruns give the same numbers: the simulation is seeded by vendor.
    """
    store = store_dir or default_store_dir(spark)
    exports = export_dir or f"{default_store_dir(spark)}/exports/forecasts"
    plan = _plan(spark, folder, n=n, horizon=horizon, target=target, mode=mode)
    stored = replace_table(plan.forecast(), "vendor_sales_forecast", store)
    FC.export_forecast_files(stored, exports).collect()
    replace_table(FC.horizon_coverage(stored, plan.series), "vendor_forecast_coverage", store)
    replace_table(
        FC.forecast_summary(stored, plan.last_sales_day(), target, horizon), "vendor_forecast_summary", store
    )
    return stored


def vendor_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Sales dollars, 90 days, multiplicative seasonality, ten largest vendors."""
    return run_forecast(spark, folder)


def forecast_quantity_additive(spark: SparkSession, folder: str) -> DataFrame:
    """Daily units with additive seasonality; vendors still chosen by sales dollars."""
    return run_forecast(spark, folder, target="SalesQuantity", mode="additive")


def forecast_components(spark: SparkSession, folder: str) -> DataFrame:
    """Trend, weekly, yearly and holiday parts of each vendor's fitted dollar forecast."""
    return _plan(spark, folder).components()


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy per vendor when refitting on all but the last 90 days of its series."""
    return FC.backtest(_plan(spark, folder))


def export_dir_for(spark: SparkSession, name: str) -> str:
    """A fresh export folder under the warehouse, for one run of a file export."""
    return new_version_path(f"{default_store_dir(spark)}/exports", name)
