"""Checks on arriving sales lines: which lines the daily series and the summary can use.

Rules, each giving one quarantine row per failing line:

* ``bad_date`` - SalesDate is null or does not begin with a valid YYYY-MM-DD day;
* ``unknown_brand`` - the brand is on no price-list row;
* ``nonpositive_quantity`` - SalesQuantity is zero or negative.

The price-list brands are a bounded set, so the membership test is a join that adaptive
execution broadcasts; no line is shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskbook.functions.columns import sales_day

QUARANTINE_COLUMNS = ["InventoryId", "VendorNo", "Brand", "SalesDate", "SalesQuantity", "LoadedAt"]


def checked_sales_lines(retail_sales: DataFrame, purchase_prices: DataFrame) -> DataFrame:
    """Every sales line with ``reasons``, the array of rules it fails (empty when clean)."""
    listed = purchase_prices.select("Brand").distinct().withColumn("__listed", F.lit(True))
    lines = retail_sales.join(listed, "Brand", "left")
    reasons = F.array_compact(
        F.array(
            F.when(sales_day("SalesDate").isNull(), F.lit("bad_date")),
            F.when(F.col("__listed").isNull(), F.lit("unknown_brand")),
            F.when(F.col("SalesQuantity") <= 0, F.lit("nonpositive_quantity")),
        )
    )
    return lines.withColumn("reasons", reasons).drop("__listed")


def clean_sales_lines(checked: DataFrame) -> DataFrame:
    return checked.where(F.size("reasons") == 0).drop("reasons")


def quarantined_sales_lines(checked: DataFrame) -> DataFrame:
    """One row per failing line and failed rule."""
    return checked.select(*QUARANTINE_COLUMNS, F.explode("reasons").alias("reason"))


SALES_FEED_VALIDATION_SQL = """
WITH listed AS (SELECT DISTINCT Brand FROM purchase_prices), lines AS (
    SELECT s.*, l.Brand IS NOT NULL AS listed,
           CASE WHEN regexp_matches(SalesDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(substr(SalesDate, 1, 10), '%Y-%m-%d') END AS day
    FROM retail_sales s LEFT JOIN listed l ON s.Brand = l.Brand
)
SELECT InventoryId, VendorNo, Brand, SalesDate, SalesQuantity, LoadedAt, 'bad_date' AS reason
FROM lines WHERE day IS NULL
UNION ALL SELECT InventoryId, VendorNo, Brand, SalesDate, SalesQuantity, LoadedAt, 'unknown_brand'
FROM lines WHERE NOT listed
UNION ALL SELECT InventoryId, VendorNo, Brand, SalesDate, SalesQuantity, LoadedAt, 'nonpositive_quantity'
FROM lines WHERE SalesQuantity <= 0
"""
