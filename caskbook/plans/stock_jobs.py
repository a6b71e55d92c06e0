"""Stock, cost and order planning reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caskbook.operators import costing as C
from caskbook.operators import stock as S
from caskbook.sources.tables import load_raw_tables


def fifo_stock_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Cost of sales and value of stock per vendor and brand, oldest receipts leaving first."""
    t = load_raw_tables(spark, folder)
    return S.fifo_stock_valuation(t.purchases, t.retail_sales)


def daily_stock_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts, sales and running balance per store, brand and day."""
    t = load_raw_tables(spark, folder)
    return S.daily_stock_ledger(t.purchases, t.retail_sales)


def replenishment_plan(spark: SparkSession, folder: str, days: int = S.PLAN_DAYS) -> DataFrame:
    """Units to order per vendor and brand from stock, recent demand and delivery time."""
    t = load_raw_tables(spark, folder)
    return S.replenishment_plan(t.retail_sales, t.purchases, t.purchase_prices, days)


def store_transfer_plan(spark: SparkSession, folder: str, days: int = S.PLAN_DAYS) -> DataFrame:
    """Units to move from stores with more than they will sell to stores that run short."""
    t = load_raw_tables(spark, folder)
    return S.store_transfer_plan(t.purchases, t.retail_sales, days)


def landed_cost_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Purchase cost with shared freight, and profit after both, per vendor and brand."""
    t = load_raw_tables(spark, folder)
    return C.landed_cost_summary(t.purchases, t.vendor_invoice, t.retail_sales)


def supplier_switch_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Savings from buying every unit of a brand at its cheapest offer."""
    t = load_raw_tables(spark, folder)
    return C.supplier_switch_savings(t.purchase_prices, t.purchases)


def sales_discount_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Average price charged against the shelf price per vendor and brand."""
    t = load_raw_tables(spark, folder)
    return C.sales_discount_depth(t.retail_sales, t.purchase_prices)
