from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from caskbook.operators import costing as C
from caskbook.operators import repeats as R
from caskbook.operators import stock as S
from caskbook.plans import stock_jobs as SJ


PURCHASE = (
    "VendorNumber bigint, Brand bigint, Store bigint, PONumber bigint, PODate date, ReceivingDate date, "
    "PurchasePrice decimal(15,2), Quantity bigint, Dollars decimal(15,2)"
)
SALE = (
    "VendorNo bigint, Brand bigint, Store bigint, SalesDate string, SalesQuantity bigint, SalesDollars decimal(15,2), "
    "SalesPrice decimal(15,2)"
)


def purchases(spark, *rows):
    """Lines given as vendor, brand, store, order, order day, receiving day (of May 2024), unit cost and units."""
    day = lambda d: d and date(2024, 5, d)
    full = [(v, b, s, po, day(o), day(r), c, q, None if q is None else c * q) for v, b, s, po, o, r, c, q in rows]
    return spark.createDataFrame(full, PURCHASE.replace("decimal(15,2)", "double")).select(
        *(F.col(c.split()[0]).cast(c.split()[1]) for c in PURCHASE.split(", ") if "(" not in c),
        *(F.col(c).cast("decimal(15,2)") for c in ("PurchasePrice", "Dollars")),
    )


def sales(spark, *rows):
    """Lines given as vendor, brand, store, sales-day text, units and unit price."""
    full = [(v, b, s, d, q, float(q * p), float(p)) for v, b, s, d, q, p in rows]
    return spark.createDataFrame(full, SALE.replace("decimal(15,2)", "double")).withColumns(
        {c: F.col(c).cast("decimal(15,2)") for c in ("SalesDollars", "SalesPrice")}
    )


def test_oldest_receipts_leave_first(spark):
    bought = purchases(
        spark,
        (1, 10, 1, 1, 1, 9, 3.0, 5),
        (1, 10, 1, 2, 1, 2, 2.0, 4),
        (1, 10, 1, 3, 1, None, 1.0, 1),
        (1, 11, 1, 4, 1, 3, 5.0, 2),
        (1, 12, 1, 5, 1, 3, 5.0, 2),
        (1, 13, 1, 6, 1, 3, 5.0, None),
    )
    sold = sales(spark, (1, 10, 1, "2024-05-20", 8, 9), (1, 10, 2, None, -1, 9), (1, 11, 1, "2024-05-20", 5, 9))
    rows = {r.Brand: tuple(r)[2:] for r in S.fifo_stock_valuation(bought, sold).collect()}
    # Seven of ten units go: the undated one, all four at 2, then two at 3.
    assert rows[10] == (10, 7, 1 + 8 + 6, 3, 9.0, date(2024, 5, 9), 0)
    assert rows[11] == (2, 5, 10.0, 0, 0.0, None, 3)
    assert rows[12] == (2, 0, 0.0, 2, 10.0, date(2024, 5, 3), 0)
    assert set(rows) == {10, 11, 12}


def test_ledger_ends_at_received_minus_sold(spark, sf01):
    bought = purchases(spark, (1, 10, 7, 1, 1, 2, 1.0, 5), (2, 10, 7, 2, 1, None, 1.0, 3), (1, 10, 7, 3, 1, 4, 1.0, None))
    sold = sales(spark, (1, 10, 7, "2024-05-02", 9, 1), (1, 10, 7, "2024-05-03 10:00:00", -2, 1), (1, 10, 7, "5/3/2024", 1, 1))
    rows = [tuple(r)[2:] for r in S.daily_stock_ledger(bought, sold).orderBy("ds").collect()]
    assert rows == [(None, 3, 1, 2), (date(2024, 5, 2), 5, 9, -2), (date(2024, 5, 3), 0, -2, 0), (date(2024, 5, 4), 0, 0, 0)]
    ledger = SJ.daily_stock_ledger(spark, sf01)
    ends = ledger.groupBy("Store", "Brand").agg(F.max_by("Balance", F.coalesce("ds", F.lit(date(1900, 1, 1)))).alias("end"), F.sum(F.col("Received") - F.col("Sold")).alias("net"))
    assert ends.where("end <> net").isEmpty()


def test_unknown_delivery_time_counts_as_none(spark):
    bought = purchases(spark, (1, 10, 1, 1, 1, 11, 2.0, 10), (1, 10, 1, 1, 1, 11, 2.0, 10), (1, 10, 1, 2, 1, 5, 2.0, 0), (2, 10, 1, 3, 1, None, 2.0, 1))
    sold = sales(spark, (1, 10, 1, "2024-05-31", 40, 1), (2, 10, 1, "2024-05-01", 20, 1), (1, 10, 1, "2024-01-01", -30, 1))
    prices = spark.createDataFrame([(10, 1, 2.5)], "Brand bigint, VendorNumber bigint, PurchasePrice double")
    plan = {r.VendorNo: r for r in S.replenishment_plan(sold, bought, prices, days=10).collect()}
    assert (plan[1].StockUnits, plan[1].DailyUnits, plan[1].LeadDays) == (10, 4.0, 7.0)
    assert plan[1].OrderUnits == 4.0 * 17 - 10 and plan[1].OrderDollars == 58 * 2.5
    assert (plan[2].StockUnits, plan[2].DailyUnits, plan[2].LeadDays, plan[2].OrderUnits) == (0, 0.0, 0.0, 0.0) and plan[2].OrderDollars is None


def test_spare_units_fill_the_largest_gaps_first(spark):
    bought = purchases(spark, (1, 10, 1, 1, 1, 1, 1.0, 10), (1, 10, 2, 1, 1, 1, 1.0, 4), (1, 10, 3, 1, 1, 1, 1.0, None))
    # Stores 4 and 5 sold 7 and 5 units that they never received.
    sold = sales(spark, (1, 10, 4, "2024-05-01", 7, 1), (2, 10, 5, "2024-05-01", 5, 1))
    moves = {(r.FromStore, r.ToStore): r.Units for r in S.store_transfer_plan(bought, sold).collect()}
    assert moves == {(1, 4): 7, (1, 5): 3, (2, 5): 2}


def test_all_freight_is_shared_or_stays_with_the_vendor(spark, sf01):
    bought = purchases(spark, (1, 10, 1, 1, 1, 1, 1.0, 30), (1, 11, 1, 1, 1, 1, 1.0, 10), (1, 12, 1, 2, 1, 1, 0.0, 5))
    invoices = spark.createDataFrame(
        [(1, 1, 8.0), (2, 1, 5.0), (3, 1, None), (4, 9, 2.5)], "PONumber bigint, VendorNumber bigint, Freight double"
    ).withColumn("Freight", F.col("Freight").cast("decimal(15,2)"))
    sold = sales(spark, (1, 10, 1, "2024-05-01", 10, 6))
    rows = {(r.VendorNumber, r.Brand): tuple(r)[2:] for r in C.landed_cost_summary(bought, invoices, sold).collect()}
    assert rows == {
        (1, 10): (30, 30.0, 6.0, 1.2, 60.0, 24.0),
        (1, 11): (10, 10.0, 2.0, 1.2, 0.0, -12.0),
        (1, 12): (5, 0.0, 0.0, 0.0, 0.0, 0.0),
        (1, None): (0, 0.0, 5.0, None, 0.0, -5.0),
        (9, None): (0, 0.0, 2.5, None, 0.0, -2.5),
    }
    shared = SJ.landed_cost_summary(spark, sf01).agg(F.sum("FreightCost")).first()[0]
    invoiced = spark.read.parquet(f"{sf01}/vendor_invoice.parquet").agg(F.sum("Freight")).first()[0]
    assert shared == pytest.approx(float(invoiced), rel=1e-9)


def test_ties_between_offers_go_to_the_smaller_vendor(spark):
    offers = spark.createDataFrame(
        [(10, 5, 2.0), (10, 3, 2.0), (10, 1, 9.0), (11, 1, 2.0), (11, 2, 0.0), (12, 1, 2.0), (12, 2, 3.0)],
        "Brand bigint, VendorNumber bigint, PurchasePrice double",
    ).withColumn("PurchasePrice", F.col("PurchasePrice").cast("decimal(15,2)"))
    bought = purchases(spark, (1, 10, 1, 1, 1, 1, 9.0, 2), (7, 10, 1, 1, 1, 1, 1.0, 4), (7, 10, 1, 1, 1, 1, 0.0, 4), (7, 10, 1, 1, 1, 1, 5.0, None))
    rows = {r.Brand: tuple(r)[1:] for r in C.supplier_switch_savings(offers, bought).collect()}
    assert rows == {10: (3, 3, 2.0, 6, 22.0, 14.0), 12: (2, 1, 2.0, 0, 0.0, 0.0)}


def test_a_line_sent_three_times_counts_two_extra(spark):
    bought = purchases(spark, *[(1, 10, 1, 1, 1, None, 2.0, 3)] * 3, (1, 10, 1, 1, None, 1, 2.0, 3), (2, 10, 1, 1, 1, 1, 2.0, 3), *[(3, 10, 1, 1, 1, 1, 2.0, None)] * 2)
    sold = sales(spark, (1, 10, 1, "2024-05-06", 1, 10), (1, 10, 1, "2024-05-06 ", 1, 10))
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in R.repeated_line_impact(bought, sold).collect()}
    assert rows == {("purchases", 1): (4, 2, 6, 12.0, 50.0), ("purchases", 3): (2, 1, 0, 0.0, 50.0)}
