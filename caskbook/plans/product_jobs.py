"""Reports on products and their list prices, and on the sales feed of each store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caskbook.operators import list_prices as L
from caskbook.operators import products as P
from caskbook.operators import store_days as D
from caskbook.sources.store import default_store_dir, replace_table
from caskbook.sources.tables import load_raw_tables, read_table


def product_abc_xyz(spark: SparkSession, folder: str) -> DataFrame:
    """Value class and demand class of every product."""
    return P.product_abc_xyz(load_raw_tables(spark, folder).retail_sales)


def price_response(spark: SparkSession, folder: str) -> DataFrame:
    """Price elasticity of every product."""
    return P.price_response(load_raw_tables(spark, folder).retail_sales)


def product_demand_forecast(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Forecast the next 90 days of every product and replace stored table ``product_demand_forecast``."""
    forecast = P.product_demand_forecast(load_raw_tables(spark, folder).retail_sales)
    return replace_table(forecast, "product_demand_forecast", store_dir or default_store_dir(spark))


def list_price_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases and sales above and below the list prices of their day."""
    t = load_raw_tables(spark, folder)
    return L.list_price_compliance(read_table(spark, folder, "price_history"), t.purchases, t.retail_sales)


def price_list_history(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Apply the price list to the price history and replace stored table ``price_list_history``."""
    history = read_table(spark, folder, "price_history")
    updated = L.updated_price_history(history, load_raw_tables(spark, folder).purchase_prices, L.start_day(history))
    return replace_table(updated, "price_list_history", store_dir or default_store_dir(spark))


def store_day_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a store's sales feed is missing, thin or swollen."""
    return D.store_day_alerts(load_raw_tables(spark, folder).retail_sales)
