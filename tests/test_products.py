from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from caskbook.operators import list_prices as L
from caskbook.operators import products as P
from caskbook.operators import store_days as D
from caskbook.plans import product_jobs as J
from caskbook.sources.tables import read_table
from comparing import assert_same_rows

CASES = [
    (J.product_abc_xyz, P.PRODUCT_ABC_XYZ_SQL),
    (J.price_response, P.PRICE_RESPONSE_SQL),
    (J.list_price_compliance, L.LIST_PRICE_COMPLIANCE_SQL),
    (J.price_list_history, L.PRICE_LIST_HISTORY_SQL),
    (J.store_day_alerts, D.STORE_DAY_ALERTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf01, odd, job, sql):
    for folder in (sf01, odd):
        assert_same_rows(job(spark, folder), sql, folder)


def sales(spark, *rows):
    """Lines given as vendor, brand, sales-day text, units and dollars."""
    lines = spark.createDataFrame([(v, b, 1, d, q, float(m)) for v, b, d, q, m in rows], "VendorNo long, Brand long, Store long, SalesDate string, SalesQuantity long, SalesDollars double")
    return lines.withColumn("SalesDollars", F.col("SalesDollars").cast("decimal(15,2)"))


def test_classes_of_products(spark):
    lines = sales(spark, (1, 1, "2024-01-05", 4, 80), (1, 1, "2024-02-05", 4, 0), (1, 2, "2024-02-01", 3, 15), (2, 1, "2024-01-31", 2, 5), (2, 2, "n/a", 1, -9))
    got = {(r.VendorNo, r.Brand): (r.CumSharePct, r.ValueClass, r.Variation, r.DemandClass) for r in P.product_abc_xyz(lines).collect()}
    assert got == {(1, 1): (80.0, "A", 0.0, "X"), (1, 2): (95.0, "B", 0.0, "X"), (2, 1): (100.0, "C", 1.0, "Y"), (2, 2): (100.0, "C", None, "Z")}


def test_half_the_price_and_four_times_the_units(spark):
    lines = sales(spark, (1, 1, "2024-01-01", 1, 8), (1, 1, "2024-01-02", 4, 16), (1, 1, "2024-01-03", -1, -8), (1, 2, "2024-01-01", 2, 6))
    got = {r.Brand: (r.n_days, r.AvgPrice, r.AvgUnits, r.PriceElasticity) for r in P.price_response(lines).collect()}
    assert got == {1: (2, 6.0, 2.5, -2.0), 2: (1, 3.0, 2.0, None)}


def test_applying_a_price_list_again_changes_nothing(spark, odd):
    history, prices = read_table(spark, odd, "price_history"), read_table(spark, odd, "purchase_prices")
    once = L.updated_price_history(history, prices, L.start_day(history))
    twice = L.updated_price_history(once, prices, L.start_day(once))
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_price_list_closes_opens_and_keeps(spark):
    new_year, day = date(2024, 1, 1), date(2026, 1, 1)
    history = spark.createDataFrame(
        [(1, 1, new_year, None, 2.0, 1.0), (1, 2, new_year, None, None, 1.0), (1, 3, new_year, None, 2.0, 1.0), (1, 4, new_year, new_year, 2.0, 1.0)],
        "VendorNumber long, Brand long, ValidFrom date, ValidTo date, Price double, PurchasePrice double",
    )
    prices = spark.createDataFrame([(1, 1, 3.0, 1.0), (1, 2, None, 1.0), (1, 4, 2.0, 1.0)], "VendorNumber long, Brand long, Price double, PurchasePrice double")
    got = {(r.Brand, r.ValidFrom): (r.ValidTo, r.Price) for r in L.updated_price_history(history, prices, L.start_day(history)).collect()}
    before = day - timedelta(1)
    assert got == {
        (1, new_year): (before, 2.0),
        (1, day): (None, 3.0),
        (2, new_year): (None, None),
        (3, new_year): (before, 2.0),
        (4, new_year): (new_year, 2.0),
        (4, day): (None, 2.0),
    }


def test_forecast_of_steady_sales_goes_on(spark):
    daily = [(1, 1, str(date(2024, 1, 1) + timedelta(d)), 2, 1) for d in range(300)]
    row, late = sorted(P.product_demand_forecast(sales(spark, *daily, (1, 2, daily[-1][2], 9, 1), (1, 2, None, 9, 1))).collect(), key=lambda r: r.Brand)
    assert row.ActualUnits == 180
    assert row.BacktestUnits == pytest.approx(180, abs=1e-3) and row.ForecastUnits == pytest.approx(180, abs=1e-3)
    assert late.ActualUnits == 9 and late.BacktestUnits is None and late.ForecastUnits > 9


def test_forecast_is_no_worse_than_repeating_and_does_not_look_ahead(spark, sf01):
    lines = read_table(spark, sf01, "retail_sales")
    day = F.try_to_date(F.substring("SalesDate", 1, 10), "yyyy-MM-dd")
    last = lines.agg(F.max(day)).first()[0]
    forecast = P.product_demand_forecast(lines).where("BacktestUnits is not null")
    ago = F.datediff(F.lit(last), day)
    repeated = lines.groupBy("VendorNo", "Brand").agg(F.coalesce(F.sum(F.when((ago >= 90) & (ago < 180), F.col("SalesQuantity"))), F.lit(0)).alias("units"))
    errors = forecast.join(repeated, ["VendorNo", "Brand"]).agg(F.avg(F.abs(F.expr("BacktestUnits - ActualUnits"))), F.avg(F.abs(F.expr("units - ActualUnits")))).first()
    assert errors[0] <= errors[1]
    known = lines.where((ago >= 90) | (ago == 0)).withColumn("SalesQuantity", F.when(ago == 0, 1000).otherwise(F.col("SalesQuantity")))
    changed = P.product_demand_forecast(known).where("BacktestUnits is not null").select("VendorNo", "Brand", "BacktestUnits")
    assert changed.exceptAll(forecast.select(*changed.columns)).isEmpty()
