"""Purchasing reports beyond the summary: cost changes and payment terms.

Both are single grouped aggregations over the raw lines, partially aggregated before the
shuffle, keyed by vendor (and brand), so a vendor holding a large share of the lines adds
only its partial sums to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskbook.functions.columns import signed_ratio
from caskbook.operators.summary import priced_purchases

LATE_PAYMENT_DAYS = 30


def purchase_cost_changes(purchases: DataFrame) -> DataFrame:
    """Products (vendor and brand) bought at more than one unit cost, earliest and latest cost.

    Orders are ordered by PODate; on a tie the earliest cost is the lower and the latest cost
    the higher one.  change_date is the first order date at the latest cost.
    """
    priced = priced_purchases(purchases).select(
        "VendorNumber", "Brand", "PODate", F.col("PurchasePrice").cast("double").alias("cost"), "Dollars"
    )
    per_cost = priced.groupBy("VendorNumber", "Brand", "cost").agg(
        F.min("PODate").alias("first_order"),
        F.max("PODate").alias("last_order"),
        F.sum("Dollars").alias("dollars"),
    )
    per_product = per_cost.groupBy("VendorNumber", "Brand").agg(
        F.count("*").alias("n_costs"),
        F.min(F.struct("first_order", "cost")).alias("earliest"),
        F.max(F.struct("last_order", "cost")).alias("latest"),
        F.sum("dollars").alias("dollars"),
    )
    changed = per_product.where(F.col("n_costs") >= 2)
    latest_cost = F.col("latest.cost")
    first_at_latest = per_cost.select(
        "VendorNumber", "Brand", F.col("cost").alias("latest_cost"), F.col("first_order").alias("change_date")
    )
    return changed.select(
        "VendorNumber",
        "Brand",
        "n_costs",
        F.col("earliest.cost").alias("earliest_cost"),
        latest_cost.alias("latest_cost"),
        (signed_ratio(latest_cost - F.col("earliest.cost"), F.col("earliest.cost")) * 100).alias("change_pct"),
        F.col("dollars").cast("double").alias("TotalPurchaseDollars"),
    ).join(first_at_latest, ["VendorNumber", "Brand", "latest_cost"], "left")


def vendor_payment_terms(vendor_invoice: DataFrame, late_days: int = LATE_PAYMENT_DAYS) -> DataFrame:
    """Days from invoice to payment per vendor, with the share paid after ``late_days`` days."""
    days = F.datediff("PayDate", "InvoiceDate")
    return vendor_invoice.groupBy("VendorNumber").agg(
        F.count("*").alias("n_invoices"),
        F.count_if(F.col("PayDate").isNull()).alias("n_unpaid"),
        F.avg(days).alias("avg_days_to_pay"),
        F.max(days).alias("max_days_to_pay"),
        F.avg(F.when(days.isNotNull(), (days > late_days).cast("double"))).alias("late_share"),
        F.avg(F.datediff("InvoiceDate", "PODate")).alias("avg_days_to_invoice"),
    )


def receiving_lead_time(purchases: DataFrame) -> DataFrame:
    """Days from order to receipt per vendor, counted once per purchase order.

    Lines of one order share vendor and dates, so each order is reduced to its (PODate,
    ReceivingDate) first; orders without either date are left out of the day statistics.
    """
    orders = purchases.groupBy("VendorNumber", "PONumber").agg(
        F.min("PODate").alias("PODate"), F.max("ReceivingDate").alias("ReceivingDate")
    )
    days = F.datediff("ReceivingDate", "PODate")
    return orders.groupBy("VendorNumber").agg(
        F.count("*").alias("n_orders"),
        F.avg(days).alias("avg_lead_days"),
        F.min(days).alias("min_lead_days"),
        F.max(days).alias("max_lead_days"),
    )


def store_sales_summary(retail_sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Sales against purchases per store and classification (1 spirits, 2 wine).

    Each side is summed per (Store, Classification) before a null-safe full outer join, so a
    store that only bought or only sold in a class still gets a row.
    """
    sold = retail_sales.groupBy("Store", "Classification").agg(
        F.count("*").alias("n_sales_lines"),
        F.sum("SalesQuantity").alias("SalesQuantity"),
        F.sum("SalesDollars").alias("SalesDollars"),
    )
    bought = purchases.groupBy(F.col("Store").alias("p_store"), F.col("Classification").alias("p_class")).agg(
        F.sum("Quantity").alias("PurchaseQuantity"), F.sum("Dollars").alias("PurchaseDollars")
    )
    on = F.col("Store").eqNullSafe(F.col("p_store")) & F.col("Classification").eqNullSafe(F.col("p_class"))
    both = sold.join(bought, on, "full_outer")
    sales = F.coalesce(F.col("SalesDollars"), F.lit(0)).cast("decimal(25,2)")
    cost = F.coalesce(F.col("PurchaseDollars"), F.lit(0)).cast("decimal(25,2)")
    return both.select(
        F.coalesce("Store", "p_store").alias("Store"),
        F.coalesce("Classification", "p_class").alias("Classification"),
        F.coalesce(F.col("n_sales_lines"), F.lit(0)).alias("n_sales_lines"),
        F.coalesce(F.col("SalesQuantity"), F.lit(0)).cast("bigint").alias("SalesQuantity"),
        sales.cast("double").alias("SalesDollars"),
        F.coalesce(F.col("PurchaseQuantity"), F.lit(0)).cast("bigint").alias("PurchaseQuantity"),
        cost.cast("double").alias("PurchaseDollars"),
        (sales - cost).cast("double").alias("GrossProfit"),
        (signed_ratio(sales - cost, sales) * 100).alias("ProfitMargin"),
    )


PURCHASE_COST_CHANGES_SQL = """
WITH priced AS (
    SELECT VendorNumber, Brand, PODate, CAST(PurchasePrice AS DOUBLE) AS cost, Dollars
    FROM purchases WHERE PurchasePrice > 0
), per_cost AS (
    SELECT VendorNumber, Brand, cost, MIN(PODate) AS first_order, MAX(PODate) AS last_order, SUM(Dollars) AS dollars
    FROM priced GROUP BY VendorNumber, Brand, cost
), per_product AS (
    SELECT VendorNumber, Brand, COUNT(*) AS n_costs,
           arg_min(cost, (first_order, cost)) AS earliest_cost,
           arg_max(cost, (last_order, cost)) AS latest_cost,
           SUM(dollars) AS dollars
    FROM per_cost GROUP BY VendorNumber, Brand
)
SELECT p.VendorNumber, p.Brand, p.n_costs, p.earliest_cost, p.latest_cost,
       (p.latest_cost - p.earliest_cost) / p.earliest_cost * 100 AS change_pct,
       CAST(p.dollars AS DOUBLE) AS TotalPurchaseDollars, c.first_order AS change_date
FROM per_product p JOIN per_cost c
  ON p.VendorNumber = c.VendorNumber AND p.Brand = c.Brand AND p.latest_cost = c.cost
WHERE p.n_costs >= 2
"""

VENDOR_PAYMENT_TERMS_SQL = f"""
SELECT VendorNumber, COUNT(*) AS n_invoices, COUNT(*) FILTER (WHERE PayDate IS NULL) AS n_unpaid,
       AVG(PayDate - InvoiceDate) AS avg_days_to_pay, MAX(PayDate - InvoiceDate) AS max_days_to_pay,
       AVG(CASE WHEN PayDate IS NOT NULL THEN CAST(PayDate - InvoiceDate > {LATE_PAYMENT_DAYS} AS DOUBLE) END) AS late_share,
       AVG(InvoiceDate - PODate) AS avg_days_to_invoice
FROM vendor_invoice GROUP BY VendorNumber
"""

RECEIVING_LEAD_TIME_SQL = """
WITH orders AS (
    SELECT VendorNumber, PONumber, MIN(PODate) AS PODate, MAX(ReceivingDate) AS ReceivingDate
    FROM purchases GROUP BY VendorNumber, PONumber
)
SELECT VendorNumber, COUNT(*) AS n_orders, AVG(ReceivingDate - PODate) AS avg_lead_days,
       MIN(ReceivingDate - PODate) AS min_lead_days, MAX(ReceivingDate - PODate) AS max_lead_days
FROM orders GROUP BY VendorNumber
"""

STORE_SALES_SUMMARY_SQL = """
WITH sold AS (
    SELECT Store, Classification, COUNT(*) AS n, SUM(SalesQuantity) AS q, SUM(SalesDollars) AS d
    FROM retail_sales GROUP BY Store, Classification
), bought AS (
    SELECT Store, Classification, SUM(Quantity) AS q, SUM(Dollars) AS d FROM purchases GROUP BY Store, Classification
), both_sides AS (
    SELECT COALESCE(s.Store, b.Store) AS Store, COALESCE(s.Classification, b.Classification) AS Classification,
           COALESCE(s.n, 0) AS n_sales_lines, CAST(COALESCE(s.q, 0) AS BIGINT) AS SalesQuantity,
           CAST(COALESCE(s.d, 0) AS DECIMAL(25,2)) AS sd, CAST(COALESCE(b.q, 0) AS BIGINT) AS PurchaseQuantity,
           CAST(COALESCE(b.d, 0) AS DECIMAL(25,2)) AS pd
    FROM sold s FULL OUTER JOIN bought b
      ON s.Store IS NOT DISTINCT FROM b.Store AND s.Classification IS NOT DISTINCT FROM b.Classification
)
SELECT Store, Classification, n_sales_lines, SalesQuantity, CAST(sd AS DOUBLE) AS SalesDollars, PurchaseQuantity,
       CAST(pd AS DOUBLE) AS PurchaseDollars, CAST(sd - pd AS DOUBLE) AS GrossProfit,
       CASE WHEN sd = 0 THEN CASE WHEN sd - pd > 0 THEN 'Infinity'::DOUBLE WHEN sd - pd < 0 THEN '-Infinity'::DOUBLE END
            ELSE CAST(sd - pd AS DOUBLE) / CAST(sd AS DOUBLE) * 100 END AS ProfitMargin
FROM both_sides
"""
