"""Cost and price reports: freight in unit costs, cheaper suppliers, discounts from the shelf price.

Lines are summed per product and unit price before they meet the price list or the invoices, so the
joins move sums instead of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _no_money(c: str):
    return F.coalesce(F.col(c), F.lit(0))


def freight_shares(purchases: DataFrame, vendor_invoice: DataFrame) -> DataFrame:
    """Each invoice's freight shared over the lines of its order in proportion to their dollars.

    Returns ``VendorNumber``, ``Brand`` and ``FreightCost``.  Freight of an invoice whose order has no
    lines, or lines worth nothing in sum, stays whole with the invoice's vendor, with Brand null.
    """
    lines = purchases.groupBy("PONumber", "VendorNumber", "Brand").agg(F.sum(_no_money("Dollars")).alias("dollars"))
    orders = purchases.groupBy("PONumber").agg(F.sum(_no_money("Dollars")).alias("order_dollars"))
    charges = (
        vendor_invoice.groupBy("PONumber", "VendorNumber")
        .agg(F.sum(_no_money("Freight")).alias("freight"))
        .join(orders, "PONumber", "left")
        .withColumn("shared", _no_money("order_dollars") != 0)
    )
    per_dollar = charges.where("shared").groupBy("PONumber").agg(
        (F.sum("freight").cast("double") / F.first("order_dollars").cast("double")).alias("per_dollar")
    )
    shared = lines.join(per_dollar, "PONumber").select(
        "VendorNumber", "Brand", (F.col("dollars").cast("double") * F.col("per_dollar")).alias("freight")
    )
    whole = charges.where("not shared").select("VendorNumber", F.lit(None).cast("bigint").alias("Brand"), F.col("freight").cast("double").alias("freight"))
    return shared.unionByName(whole).groupBy("VendorNumber", "Brand").agg(F.sum("freight").alias("FreightCost"))


def landed_cost_summary(purchases: DataFrame, vendor_invoice: DataFrame, retail_sales: DataFrame) -> DataFrame:
    """Purchase cost with freight per vendor and brand, and the profit left after both.

    Freight that belongs to no line stands in rows with Brand null, so the freight of all rows sums to
    all freight invoiced.
    """
    bought = purchases.groupBy("VendorNumber", "Brand").agg(
        F.sum("Quantity").alias("quantity"), F.sum("Dollars").alias("dollars")
    )
    sold = retail_sales.groupBy("VendorNo", "Brand").agg(F.sum("SalesDollars").alias("sales"))
    freight = freight_shares(purchases, vendor_invoice).select(F.col("VendorNumber").alias("f_vendor"), F.col("Brand").alias("f_brand"), "FreightCost")
    cost = bought.join(freight, (bought.VendorNumber == freight.f_vendor) & bought.Brand.eqNullSafe(freight.f_brand), "full_outer").select(
        F.coalesce("VendorNumber", "f_vendor").alias("VendorNumber"),
        F.coalesce("Brand", "f_brand").alias("Brand"),
        F.coalesce("quantity", F.lit(0)).cast("bigint").alias("TotalPurchaseQuantity"),
        _no_money("dollars").cast("double").alias("TotalPurchaseDollars"),
        F.coalesce("FreightCost", F.lit(0.0)).alias("FreightCost"),
    )
    landed = F.col("TotalPurchaseDollars") + F.col("FreightCost")
    units = F.col("TotalPurchaseQuantity")
    return (
        cost.join(sold.withColumnRenamed("VendorNo", "VendorNumber"), ["VendorNumber", "Brand"], "left")
        .withColumn("TotalSalesDollars", _no_money("sales").cast("double"))
        .select(
            "VendorNumber",
            "Brand",
            "TotalPurchaseQuantity",
            "TotalPurchaseDollars",
            "FreightCost",
            F.when(units != 0, landed / units).alias("LandedUnitCost"),
            "TotalSalesDollars",
            (F.col("TotalSalesDollars") - landed).alias("ProfitAfterFreight"),
        )
    )


def supplier_switch_savings(purchase_prices: DataFrame, purchases: DataFrame) -> DataFrame:
    """What buying every unit at the cheapest offer would have saved, for brands with several vendors.

    Of vendors with the same cheapest price the one with the smallest number is named.  Free samples,
    on the price list or on lines, do not count.
    """
    offers = (
        purchase_prices.where("PurchasePrice > 0")
        .groupBy("Brand")
        .agg(F.countDistinct("VendorNumber").alias("n_vendors"), F.min(F.struct("PurchasePrice", "VendorNumber")).alias("best"))
        .where("n_vendors > 1")
        .select("Brand", "n_vendors", F.col("best.VendorNumber").alias("CheapestVendor"), F.col("best.PurchasePrice").alias("CheapestPrice"))
    )
    paid = (
        purchases.where("PurchasePrice > 0 and Quantity is not null")
        .groupBy("Brand", "PurchasePrice")
        .agg(F.sum("Quantity").alias("units"))
        .withColumn("count", F.col("units").cast("decimal(18,0)"))
    )
    more = F.greatest(F.col("PurchasePrice") - F.col("CheapestPrice"), F.lit(0).cast("decimal(15,2)"))
    return (
        offers.join(paid, "Brand", "left")
        .groupBy("Brand", "n_vendors", "CheapestVendor", "CheapestPrice")
        .agg(
            F.coalesce(F.sum("units"), F.lit(0)).alias("Quantity"),
            F.coalesce(F.sum(F.col("count") * F.col("PurchasePrice")).cast("double"), F.lit(0.0)).alias("Dollars"),
            F.coalesce(F.sum(F.col("count") * more).cast("double"), F.lit(0.0)).alias("Saving"),
        )
        .withColumn("CheapestPrice", F.col("CheapestPrice").cast("double"))
    )


def sales_discount_depth(retail_sales: DataFrame, purchase_prices: DataFrame) -> DataFrame:
    """Average price charged against the shelf price per vendor and brand; returns do not count.

    ``ChargedPct`` is 100 without a discount and null where the shelf price is 0.
    """
    shelf = (
        purchase_prices.groupBy(F.col("VendorNumber").alias("VendorNo"), "Brand").agg(F.max("Price").alias("ShelfPrice")).where("ShelfPrice is not null")
    )
    charged = (
        retail_sales.where("SalesQuantity > 0")
        .groupBy("VendorNo", "Brand", "SalesPrice")
        .agg(F.count("*").alias("lines"), F.sum("SalesDollars").alias("dollars"), F.sum("SalesQuantity").alias("units"))
    )
    average = F.sum("dollars").cast("double") / F.sum("units")
    return (
        charged.join(shelf, ["VendorNo", "Brand"])
        .groupBy("VendorNo", "Brand", "ShelfPrice")
        .agg(
            F.sum("lines").alias("n_lines"),
            average.alias("AvgPrice"),
            (100 * F.coalesce(F.sum(F.when(F.col("SalesPrice") < F.col("ShelfPrice"), F.col("lines"))), F.lit(0)) / F.sum("lines")).alias("BelowShelfPct"),
        )
        .select(
            "VendorNo",
            "Brand",
            F.col("ShelfPrice").cast("double").alias("ShelfPrice"),
            "n_lines",
            "AvgPrice",
            F.when(F.col("ShelfPrice") != 0, 100 * F.col("AvgPrice") / F.col("ShelfPrice").cast("double")).alias("ChargedPct"),
            "BelowShelfPct",
        )
    )


LANDED_COST_SUMMARY_SQL = """
WITH line AS (
    SELECT VendorNumber, Brand, PONumber, COALESCE(Dollars, 0) AS d,
           SUM(COALESCE(Dollars, 0)) OVER (PARTITION BY PONumber) AS total
    FROM purchases
), freight AS (
    SELECT l.VendorNumber, l.Brand, CAST(COALESCE(i.Freight, 0) AS DOUBLE) * CAST(l.d AS DOUBLE) / CAST(l.total AS DOUBLE) AS f
    FROM line l JOIN vendor_invoice i USING (PONumber) WHERE l.total <> 0
    UNION ALL
    SELECT VendorNumber, NULL, CAST(COALESCE(Freight, 0) AS DOUBLE) FROM vendor_invoice
    WHERE PONumber NOT IN (SELECT PONumber FROM line WHERE total <> 0)
), shares AS (SELECT VendorNumber, Brand, SUM(f) AS f FROM freight GROUP BY ALL),
bought AS (SELECT VendorNumber, Brand, SUM(Quantity) AS q, SUM(Dollars) AS d FROM purchases GROUP BY ALL),
sold AS (SELECT VendorNo, Brand, SUM(SalesDollars) AS d FROM retail_sales GROUP BY ALL),
cost AS (
    SELECT COALESCE(b.VendorNumber, s.VendorNumber) AS VendorNumber, COALESCE(b.Brand, s.Brand) AS Brand,
           CAST(COALESCE(b.q, 0) AS BIGINT) AS q, CAST(COALESCE(b.d, 0) AS DOUBLE) AS d, COALESCE(s.f, 0) AS f
    FROM bought b FULL OUTER JOIN shares s ON b.VendorNumber = s.VendorNumber AND b.Brand IS NOT DISTINCT FROM s.Brand
)
SELECT c.VendorNumber, c.Brand, q AS TotalPurchaseQuantity, c.d AS TotalPurchaseDollars, f AS FreightCost,
       CASE WHEN q <> 0 THEN (c.d + f) / q END AS LandedUnitCost, CAST(COALESCE(s.d, 0) AS DOUBLE) AS TotalSalesDollars,
       CAST(COALESCE(s.d, 0) AS DOUBLE) - c.d - f AS ProfitAfterFreight
FROM cost c LEFT JOIN sold s ON s.VendorNo = c.VendorNumber AND s.Brand = c.Brand
"""

SUPPLIER_SWITCH_SAVINGS_SQL = """
WITH offers AS (
    SELECT Brand, COUNT(DISTINCT VendorNumber) AS n_vendors, MIN(PurchasePrice) AS best
    FROM purchase_prices WHERE PurchasePrice > 0 GROUP BY Brand HAVING COUNT(DISTINCT VendorNumber) > 1
), named AS (
    SELECT o.*, (SELECT MIN(VendorNumber) FROM purchase_prices p WHERE p.Brand = o.Brand AND p.PurchasePrice = o.best) AS vendor
    FROM offers o
)
SELECT n.Brand, n.n_vendors, n.vendor AS CheapestVendor, CAST(n.best AS DOUBLE) AS CheapestPrice,
       CAST(COALESCE(SUM(p.Quantity), 0) AS BIGINT) AS Quantity,
       CAST(COALESCE(SUM(p.Quantity * p.PurchasePrice), 0) AS DOUBLE) AS Dollars,
       CAST(COALESCE(SUM(p.Quantity * (p.PurchasePrice - n.best)) FILTER (WHERE p.PurchasePrice > n.best), 0) AS DOUBLE) AS Saving
FROM named n LEFT JOIN purchases p ON p.Brand = n.Brand AND p.PurchasePrice > 0 AND p.Quantity IS NOT NULL
GROUP BY ALL
"""

SALES_DISCOUNT_DEPTH_SQL = """
SELECT s.VendorNo, s.Brand, CAST(p.Price AS DOUBLE) AS ShelfPrice, COUNT(*) AS n_lines,
       CAST(SUM(SalesDollars) AS DOUBLE) / SUM(SalesQuantity) AS AvgPrice,
       CASE WHEN p.Price <> 0 THEN 100 * CAST(SUM(SalesDollars) AS DOUBLE) / SUM(SalesQuantity) / CAST(p.Price AS DOUBLE) END AS ChargedPct,
       100.0 * COUNT(*) FILTER (WHERE SalesPrice < p.Price) / COUNT(*) AS BelowShelfPct
FROM retail_sales s JOIN purchase_prices p ON p.VendorNumber = s.VendorNo AND p.Brand = s.Brand
WHERE p.Price IS NOT NULL AND SalesQuantity > 0 GROUP BY s.VendorNo, s.Brand, p.Price
"""
