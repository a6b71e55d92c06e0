"""Daily vendor sales forecasts as one Spark plan.

Steps: choose the n vendors with the largest sales dollars, build each one's daily series,
skip vendors with fewer than 14 series days, lay out each kept vendor's history dates plus
the horizon after its own last day, attach US holidays, then fit and predict every vendor in
parallel with ``applyInPandas`` (one vendor per group, one row per day).  Predictions are
floored at 0 and tagged with the vendor's name on its earliest series day and the target.

The grouped map sees only the pre-aggregated series, so a group is at most a few hundred rows
whatever the sales volume; a vendor holding a large share of all lines still yields one row
per day.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskbook.functions.lineage import materialize
from caskbook.functions.shipping import ship_by_value
from caskbook.operators import forecast_inputs as FI
from caskbook.operators.forecast_model import fit_and_predict
from caskbook.sources.named_files import write_named_csv

MODES = ("multiplicative", "additive")
MODEL_SCHEMA = (
    "VendorNo bigint, ds date, yhat double, yhat_lower double, yhat_upper double, "
    "trend double, weekly double, yearly double, holidays double"
)
FORECAST_COLUMNS = ["ds", "VendorNo", "VendorName", "Target", "yhat", "yhat_lower", "yhat_upper"]


def holidays_by_date(holidays: DataFrame) -> DataFrame:
    """Holiday names per date; at most a few per date, a few dozen dates per year."""
    return holidays.groupBy("ds").agg(F.sort_array(F.collect_set("holiday")).alias("holidays"))


def model_input(calendar: DataFrame, series: DataFrame, holidays: DataFrame) -> DataFrame:
    """(VendorNo, ds, y, holidays) rows: y on history dates, null on dates to predict."""
    values = series.select("VendorNo", "ds", "y")
    return calendar.join(values, ["VendorNo", "ds"], "left").join(
        F.broadcast(holidays_by_date(holidays)), "ds", "left"
    ).select("VendorNo", "ds", F.when(~F.col("is_future"), F.col("y")).alias("y"), "holidays")


def run_model(inputs: DataFrame, mode: str = "multiplicative") -> DataFrame:
    """Fit and predict every vendor group; one output row per input row."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")

    def fit_group(group: pd.DataFrame) -> pd.DataFrame:
        return fit_and_predict(group, mode)

    return inputs.groupBy("VendorNo").applyInPandas(fit_group, MODEL_SCHEMA)


def display_names(series: DataFrame) -> DataFrame:
    """Each vendor's name on its earliest series day."""
    return series.groupBy("VendorNo").agg(F.min_by("VendorName", "ds").alias("VendorName"))


class ForecastPlan:
    """The lazily built pieces of one forecast run, shared by the forecast reports."""

    def __init__(
        self,
        retail_sales: DataFrame,
        n: int = FI.DEFAULT_TOP_VENDORS,
        horizon: int = FI.DEFAULT_HORIZON,
        target: str = "SalesDollars",
        mode: str = "multiplicative",
    ):
        self.target, self.mode, self.horizon = target, mode, horizon
        # One pass over the sales lines: totals per vendor, name spelling and day (dated or
        # not), small enough to keep and reuse for the vendor choice, the series and the bounds.
        self.daily = materialize(FI.daily_vendor_sales(retail_sales))
        self.vendors = FI.top_forecast_vendors(self.daily, n)
        self.series = materialize(FI.series_from_daily(self.daily, self.vendors, target))
        days = self.series.select("VendorNo", "ds")
        self.coverage = FI.series_coverage(days, self.vendors, horizon)
        self.calendar = FI.forecast_calendar(days, self.coverage, horizon)
        first = self.daily.agg(F.min("ds")).scalar()
        bounds = self.calendar.agg(first.alias("first_day"), F.max("ds").alias("last_day"))
        self.holidays = FI.holiday_calendar(bounds)

    def model_output(self) -> DataFrame:
        return run_model(model_input(self.calendar, self.series, self.holidays), self.mode)

    def forecast(self, model_output: DataFrame | None = None) -> DataFrame:
        out = model_output if model_output is not None else self.model_output()
        return out.join(display_names(self.series), "VendorNo").select(
            "ds", "VendorNo", "VendorName", F.lit(self.target).alias("Target"), "yhat", "yhat_lower", "yhat_upper"
        )

    def components(self) -> DataFrame:
        return self.model_output().select("VendorNo", "ds", "trend", "weekly", "yearly", "holidays")

    def last_sales_day(self):
        """The latest sales day of any vendor, as a scalar subquery."""
        return self.daily.agg(F.max("ds")).scalar()


def forecast_summary(forecast: DataFrame, last_day, target: str = "SalesDollars", horizon: int = FI.DEFAULT_HORIZON):
    """Per-vendor totals of yhat over dates after ``last_day`` (one day for all vendors)."""
    name = f"Forecasted_{target}_{horizon}d"
    return (
        forecast.where(F.col("ds") > last_day)
        .groupBy("VendorNo", "VendorName")
        .agg(F.sum("yhat").alias(name))
        .orderBy(F.desc(name), F.asc("VendorNo"))
    )


def forecast_vs_actual(forecast: DataFrame, series: DataFrame) -> DataFrame:
    """Actual daily values beside predictions and bounds (y null on future dates)."""
    return forecast.join(series.select("VendorNo", "ds", "y"), ["VendorNo", "ds"], "left").select(
        "VendorNo", "ds", "y", "yhat", "yhat_lower", "yhat_upper"
    )


def horizon_coverage(forecast: DataFrame, series: DataFrame) -> DataFrame:
    """Last history day and last forecast day per vendor."""
    hist = series.groupBy("VendorNo").agg(F.max("ds").alias("last_history_day"))
    fut = forecast.groupBy("VendorNo").agg(F.max("ds").alias("last_forecast_day"))
    return hist.join(fut, "VendorNo")


def backtest(plan: ForecastPlan, holdout: int = FI.DEFAULT_HORIZON) -> DataFrame:
    """Refit each vendor on series days up to its last day minus ``holdout`` and score the rest.

    Vendors with fewer than 14 training days give no row.
    """
    last = plan.series.groupBy("VendorNo").agg(F.max("ds").alias("last_day"))
    tagged = plan.series.join(last, "VendorNo").withColumn(
        "is_test", F.col("ds") > F.date_sub("last_day", holdout)
    )
    counts = tagged.groupBy("VendorNo").agg(
        F.count_if(~F.col("is_test")).alias("n_train_days"), F.count_if("is_test").alias("n_test_days")
    )
    kept = counts.where(F.col("n_train_days") >= FI.MIN_SERIES_DAYS)
    inputs = (
        tagged.join(kept.select("VendorNo"), "VendorNo", "left_semi")
        .join(F.broadcast(holidays_by_date(plan.holidays)), "ds", "left")
        .select("VendorNo", "ds", F.when(~F.col("is_test"), F.col("y")).alias("y"), "holidays")
    )
    scored = run_model(inputs, plan.mode).join(tagged.where("is_test").select("VendorNo", "ds", "y"), ["VendorNo", "ds"])
    inside = (F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))
    metrics = scored.groupBy("VendorNo").agg(
        F.avg(F.abs(F.col("y") - F.col("yhat"))).alias("mae"), F.avg(inside.cast("double")).alias("coverage")
    )
    return kept.join(metrics, "VendorNo", "left").select("VendorNo", "n_train_days", "n_test_days", "mae", "coverage")


def export_forecast_files(forecast: DataFrame, folder: str) -> DataFrame:
    """Write one CSV file per vendor and target into ``folder`` and list the files written.

    ``folder`` may be on any storage that Spark writes to.  A file replaces that of an earlier run.
    ``forecast`` is read twice, so pass a stored one if it is costly.
    """
    vendor = F.regexp_replace(F.col("VendorNo").cast("string"), "/", "_")
    name = F.concat_ws("_", vendor, "Target", F.lit("forecast.csv"))
    write_named_csv(forecast.select(FORECAST_COLUMNS), folder, name, order_by=["ds"])
    return forecast.groupBy(name.alias("file_name"), "VendorNo", "Target").agg(F.count("*").alias("n_rows"))


ship_by_value(__name__)
