from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from caskbook.operators import forecast as FC
from caskbook.operators import forecast_inputs as FI
from caskbook.operators.forecast_model import fit_and_predict
from caskbook.plans import forecast_jobs as J


def _planted(days=1095, seed=7, mode="multiplicative"):
    # A made-up series: linear trend times (or plus) a weekly pattern, with seeded noise.
    rng = np.random.default_rng(seed)
    ds = pd.date_range("2022-01-01", periods=days, freq="D")
    trend = 100 + 0.05 * np.arange(days)
    week = np.array([0.3, -0.1, -0.2, -0.1, 0.0, 0.1, 0.0])[ds.dayofweek]
    if mode == "multiplicative":
        y = trend * (1 + week) + rng.normal(0, 2, days)
    else:
        y = trend + 30 * week + rng.normal(0, 2, days)
    return ds, y, trend, week


@pytest.mark.parametrize("mode", ["multiplicative", "additive"])
def test_planted_trend_and_weekly_pattern_recovered(mode):
    ds, y, trend, week = _planted(mode=mode)
    future = pd.date_range(ds[-1] + pd.Timedelta(days=1), periods=90, freq="D")
    group = pd.DataFrame(
        {
            "VendorNo": 1,
            "ds": list(ds.date) + list(future.date),
            "y": list(y) + [None] * 90,
            "holidays": [[] for _ in range(len(ds) + 90)],
        }
    )
    out = fit_and_predict(group, mode)
    hist = out.iloc[: len(ds)]
    assert np.max(np.abs(hist.trend.to_numpy() - trend)) < 3
    weekly = hist.weekly.to_numpy()
    expected = week if mode == "multiplicative" else 30 * week
    assert np.max(np.abs(weekly - expected)) < 0.03 * (1 if mode == "multiplicative" else 30)
    inside = ((y >= hist.yhat_lower) & (y <= hist.yhat_upper)).mean()
    assert 0.92 <= inside <= 0.98
    if mode == "multiplicative":
        law = np.maximum(out.trend * (1 + out.weekly + out.yearly + out.holidays), 0)
    else:
        law = np.maximum(out.trend + out.weekly + out.yearly + out.holidays, 0)
    np.testing.assert_allclose(law, out.yhat, rtol=1e-12, atol=1e-9)
    fut = out.iloc[len(ds):]
    assert abs(fut.trend.mean() - (100 + 0.05 * (len(ds) + 45))) < 5
    assert (out.yhat_lower <= out.yhat_upper).all() and (out.yhat_lower >= 0).all()
    again = fit_and_predict(group, mode)
    pd.testing.assert_frame_equal(out, again)


def _sales_rows(spark, vendor_days):
    # Made-up sales lines: one line per vendor and day with a fixed amount.
    rows = []
    for vendor, days, start in vendor_days:
        for i in range(days):
            d = dt.date(2024, 1, 1) + dt.timedelta(days=start + i)
            rows.append((vendor, f"V{vendor}", d.isoformat(), 10.0 + (i % 7), 1 + i % 3))
    return spark.createDataFrame(rows, "VendorNo bigint, VendorName string, SalesDate string, SalesDollars double, SalesQuantity bigint")


def test_short_series_get_no_rows_and_horizon_follows_own_last_day(spark):
    sales = _sales_rows(spark, [(1, 13, 0), (2, 14, 0), (3, 40, 10)])
    plan = FC.ForecastPlan(sales, n=10, horizon=90)
    fc = plan.forecast().toPandas()
    counts = fc.groupby("VendorNo").size().to_dict()
    assert 1 not in counts and counts[2] == 14 + 90 and counts[3] == 40 + 90
    assert (fc.yhat >= 0).all() and (fc.yhat_lower <= fc.yhat_upper).all()
    cov = {r.VendorNo: r for r in plan.coverage.collect()}
    assert cov[1].eligible is False and cov[1].forecast_end is None and cov[2].eligible is True


def test_two_spellings_on_one_day_take_the_smaller_name(spark):
    # Made-up lines: one vendor under two spellings on the same day.
    rows = [(5, "ACME", "2024-03-01", 10.0, 1), (5, "ACME CO", "2024-03-01", 99.0, 1)]
    sales = spark.createDataFrame(rows, "VendorNo bigint, VendorName string, SalesDate string, SalesDollars double, SalesQuantity bigint")
    series = FI.vendor_series(sales, FI.top_forecast_vendors(sales)).collect()
    assert [(r.VendorName, r.y) for r in series] == [("ACME", 10.0)]


def test_summary_uses_the_global_last_day(spark):
    forecast = spark.createDataFrame(
        [(1, "a", dt.date(2025, 1, 1) + dt.timedelta(days=i), 1.0) for i in range(120)]
        + [(2, "b", dt.date(2024, 12, 2) + dt.timedelta(days=i), 1.0) for i in range(120)]
        + [(3, "c", dt.date(2024, 10, 3) + dt.timedelta(days=i), 1.0) for i in range(90)],
        "VendorNo bigint, VendorName string, ds date, yhat double",
    )
    last = F.lit(dt.date(2025, 1, 30))
    got = {r.VendorNo: r.Forecasted_SalesDollars_90d for r in FC.forecast_summary(forecast, last).collect()}
    assert got == {1: 90.0, 2: 60.0}


def test_forecast_job_stores_exports_and_reruns_identically(spark, sf01, scratch_dir):
    store, exports = f"{scratch_dir}/fstore", f"{scratch_dir}/fexports"
    first = J.run_forecast(spark, sf01, store_dir=store, export_dir=exports).toPandas()
    second = J.run_forecast(spark, sf01, store_dir=store, export_dir=exports).toPandas()
    key = ["VendorNo", "ds"]
    pd.testing.assert_frame_equal(
        first.sort_values(key).reset_index(drop=True), second.sort_values(key).reset_index(drop=True)
    )
    assert not first.duplicated(key).any()
    files = sorted(os.listdir(exports))
    assert files == sorted(f"{v}_SalesDollars_forecast.csv" for v in first.VendorNo.unique())
    one = pd.read_csv(os.path.join(exports, files[0]))
    assert list(one.columns) == FC.FORECAST_COLUMNS
    assert spark.table("vendor_forecast_coverage").count() == first.VendorNo.nunique()
    totals = spark.table("vendor_forecast_summary").toPandas()
    assert list(totals.columns) == ["VendorNo", "VendorName", "Forecasted_SalesDollars_90d"]


def test_components_and_backtest(spark, sf01):
    comp = J.forecast_components(spark, sf01).toPandas()
    fc = spark.table("vendor_sales_forecast").toPandas() if spark.catalog.tableExists("vendor_sales_forecast") else None
    assert set(comp.columns) == {"VendorNo", "ds", "trend", "weekly", "yearly", "holidays"}
    if fc is not None:
        merged = fc.merge(comp, on=["VendorNo", "ds"])
        law = np.maximum(merged.trend * (1 + merged.weekly + merged.yearly + merged.holidays), 0)
        np.testing.assert_allclose(law, merged.yhat, rtol=1e-9, atol=1e-9)
    bt = J.forecast_backtest(spark, sf01).toPandas()
    assert (bt.mae >= 0).all() and ((bt.coverage >= 0) & (bt.coverage <= 1)).all()
