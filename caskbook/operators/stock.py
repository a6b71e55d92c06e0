"""Stock reports: what receipts and sales leave behind, where it runs out, and what to order.

Raw lines are first summed to one row per key and day (or per day and unit cost), so running totals
work on rows whose number is bounded by the calendar, also for a product that holds a large share of
all lines.  Nothing is ever expanded to one row per unit: units are matched as ranges of running totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskbook.functions.columns import sales_day

PLAN_DAYS = 90


def _sum_or_zero(c: Column | str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def fifo_stock_valuation(purchases: DataFrame, retail_sales: DataFrame) -> DataFrame:
    """Cost of the units sold and value of the units in stock, oldest receipts leaving first.

    Received units stand in line by receiving day (unknown days first), then by unit cost; as many
    as were sold leave from the front.  A receipt covers a range of the line, so the sold part of it
    is the overlap of that range with the units sold.  Units sold beyond those received have no cost.
    """
    product = Window.partitionBy("VendorNumber", "Brand")
    in_line = product.orderBy(F.asc_nulls_first("ReceivingDate"), "PurchasePrice")
    sold = retail_sales.groupBy(F.col("VendorNo").alias("VendorNumber"), "Brand").agg(
        F.greatest(_sum_or_zero("SalesQuantity"), F.lit(0)).alias("UnitsSold")
    )
    receipts = (
        purchases.where("Quantity > 0")
        .groupBy("VendorNumber", "Brand", "ReceivingDate", "PurchasePrice")
        .agg(F.sum("Quantity").alias("units"))
        .withColumn("until", F.sum("units").over(in_line.rowsBetween(Window.unboundedPreceding, 0)))
        .join(sold, ["VendorNumber", "Brand"], "left")
        .withColumn("UnitsSold", F.coalesce("UnitsSold", F.lit(0)))
    )
    from_here = F.col("UnitsSold") - (F.col("until") - F.col("units"))
    receipts = receipts.withColumn("gone", F.greatest(F.least(from_here, F.col("units")), F.lit(0))).withColumn(
        "left", F.col("units") - F.col("gone")
    )
    cost = lambda units: F.sum(F.col(units).cast("decimal(18,0)") * F.col("PurchasePrice")).cast("double")
    return receipts.groupBy("VendorNumber", "Brand").agg(
        F.sum("units").alias("UnitsReceived"),
        F.max("UnitsSold").alias("UnitsSold"),
        cost("gone").alias("CostOfSales"),
        F.sum("left").alias("UnitsInStock"),
        cost("left").alias("StockValue"),
        F.min_by("ReceivingDate", F.when(F.col("left") > 0, F.col("until"))).alias("OldestReceipt"),
        F.greatest(F.max("UnitsSold") - F.sum("units"), F.lit(0)).alias("UnitsShort"),
    )


def daily_stock_ledger(purchases: DataFrame, retail_sales: DataFrame) -> DataFrame:
    """Units received and sold per store, brand and day, with the running balance.

    Undated lines form a row of their own before all dated ones.  Opening stock is not known: the
    balance starts from 0 and may fall below it.
    """
    no_units = F.lit(0).cast("bigint")
    received = purchases.select("Store", "Brand", F.col("ReceivingDate").alias("ds"), F.coalesce("Quantity", no_units).alias("in"), no_units.alias("out"))
    sold = retail_sales.select("Store", "Brand", sales_day("SalesDate").alias("ds"), no_units.alias("in"), F.coalesce("SalesQuantity", no_units).alias("out"))
    days = received.unionByName(sold).groupBy("Store", "Brand", "ds").agg(F.sum("in").alias("Received"), F.sum("out").alias("Sold"))
    so_far = Window.partitionBy("Store", "Brand").orderBy(F.asc_nulls_first("ds")).rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("Balance", F.sum(F.col("Received") - F.col("Sold")).over(so_far))


def _recent(day: Column, last_day: Column, days: int) -> Column:
    """Whether ``day`` is one of the ``days`` days that end with ``last_day``."""
    return (day > F.date_sub(last_day, days)) & (day <= last_day)


def replenishment_plan(
    retail_sales: DataFrame, purchases: DataFrame, purchase_prices: DataFrame, days: int = PLAN_DAYS
) -> DataFrame:
    """Units to order per vendor and brand, to last for the delivery time and ``days`` days more.

    Demand is the daily average over the ``days`` days that end with the latest sales day of all lines.  Delivery
    time is the vendor's mean over its distinct orders and receipts; a vendor without known dates gets 0.
    """
    day = sales_day("SalesDate")
    last_day = retail_sales.agg(F.max(day)).scalar()
    sold = retail_sales.groupBy("VendorNo", "Brand").agg(
        _sum_or_zero("SalesQuantity").alias("sold"),
        F.greatest(_sum_or_zero(F.when(_recent(day, last_day, days), F.col("SalesQuantity"))), F.lit(0)).alias("recent"),
    )
    bought = purchases.groupBy(F.col("VendorNumber").alias("VendorNo"), "Brand").agg(_sum_or_zero("Quantity").alias("bought"))
    lead = (
        purchases.where("PODate is not null and ReceivingDate is not null")
        .select(F.col("VendorNumber").alias("VendorNo"), "PONumber", "PODate", "ReceivingDate")
        .distinct()
        .groupBy("VendorNo")
        .agg(F.avg(F.datediff("ReceivingDate", "PODate")).alias("LeadDays"))
    )
    prices = purchase_prices.groupBy(F.col("VendorNumber").alias("VendorNo"), "Brand").agg(
        F.max("PurchasePrice").cast("double").alias("cost")
    )
    stock = F.greatest(F.coalesce("bought", F.lit(0)) - F.col("sold"), F.lit(0))
    plan = (
        sold.join(bought, ["VendorNo", "Brand"], "left")
        .join(lead, "VendorNo", "left")
        .join(prices, ["VendorNo", "Brand"], "left")
        .select(
            "VendorNo",
            "Brand",
            stock.alias("StockUnits"),
            (F.col("recent") / days).alias("DailyUnits"),
            F.coalesce("LeadDays", F.lit(0.0)).alias("LeadDays"),
            "cost",
        )
    )
    order = F.greatest(F.col("DailyUnits") * (F.col("LeadDays") + days) - F.col("StockUnits"), F.lit(0.0))
    return plan.withColumn("OrderUnits", order).select(
        "VendorNo", "Brand", "StockUnits", "DailyUnits", "LeadDays", "OrderUnits", (F.col("OrderUnits") * F.col("cost")).alias("OrderDollars")
    )


def store_transfer_plan(purchases: DataFrame, retail_sales: DataFrame, days: int = PLAN_DAYS) -> DataFrame:
    """Units to move per brand from stores that hold more than they will sell to stores that lack some.

    A store's need is what it sold in the ``days`` days that end with the latest sales day.  Per brand
    the spare units stand in one line and the lacking ones in another, the largest amounts first, and
    the lines are laid side by side.  Both lines are cut at every border of either; each cut piece
    belongs to one giving and one taking store, which running maxima carry along, so no pair of stores
    is ever compared.
    """
    day = sales_day("SalesDate")
    last_day = retail_sales.agg(F.max(day)).scalar()
    no_units = F.lit(0).cast("bigint")
    bought = purchases.select("Store", "Brand", F.coalesce("Quantity", no_units).alias("stock"), no_units.alias("need"))
    sold = retail_sales.select(
        "Store",
        "Brand",
        (-F.coalesce("SalesQuantity", no_units)).alias("stock"),
        F.when(_recent(day, last_day, days), F.col("SalesQuantity")).otherwise(no_units).alias("need"),
    )
    stores = bought.unionByName(sold).groupBy("Brand", "Store").agg(
        (F.greatest(F.sum("stock"), no_units) - F.greatest(F.sum("need"), no_units)).alias("over")
    )
    line = Window.partitionBy("Brand", "gives").orderBy(F.desc("units"), "Store").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        stores.where("over <> 0")
        .select("Brand", "Store", (F.col("over") > 0).alias("gives"), F.abs("over").alias("units"))
        .withColumn("until", F.sum("units").over(line))
        .withColumn("start", F.col("until") - F.col("units"))
    )
    # A store's range begins at ``start``; at each border the latest giver and taker are those that serve the next piece.
    borders = placed.groupBy("Brand", F.col("start").alias("at")).agg(
        F.max(F.when(F.col("gives"), F.struct("start", "Store", "until"))).alias("giver"),
        F.max(F.when(~F.col("gives"), F.struct("start", "Store", "until"))).alias("taker"),
    )
    along = Window.partitionBy("Brand").orderBy("at")
    carried = borders.select(
        "Brand",
        "at",
        F.last("giver", ignorenulls=True).over(along).alias("giver"),
        F.last("taker", ignorenulls=True).over(along).alias("taker"),
        F.lead("at").over(along).alias("next"),
    )
    end = F.least("giver.until", "taker.until", "next")
    return (
        carried.where("giver is not null and taker is not null")
        .select("Brand", F.col("giver.Store").alias("FromStore"), F.col("taker.Store").alias("ToStore"), (end - F.col("at")).alias("Units"))
        .where("Units > 0")
    )


FIFO_STOCK_VALUATION_SQL = """
WITH sold AS (
    SELECT VendorNo, Brand, GREATEST(SUM(SalesQuantity), 0) AS n FROM retail_sales GROUP BY VendorNo, Brand
), received AS (
    SELECT p.VendorNumber, p.Brand, p.ReceivingDate, p.PurchasePrice, p.Quantity, COALESCE(s.n, 0) AS sold,
           SUM(p.Quantity) OVER (PARTITION BY p.VendorNumber, p.Brand
                                 ORDER BY p.ReceivingDate NULLS FIRST, p.PurchasePrice, p.rowid
                                 ROWS UNBOUNDED PRECEDING) AS until
    FROM (SELECT *, ROW_NUMBER() OVER () AS rowid FROM purchases WHERE Quantity > 0) p
    LEFT JOIN sold s ON s.VendorNo = p.VendorNumber AND s.Brand = p.Brand
), split AS (
    SELECT *, LEAST(GREATEST(until - sold, 0), Quantity) AS stays FROM received
)
SELECT VendorNumber, Brand, CAST(SUM(Quantity) AS BIGINT) AS UnitsReceived, CAST(MAX(sold) AS BIGINT) AS UnitsSold,
       CAST(SUM((Quantity - stays) * PurchasePrice) AS DOUBLE) AS CostOfSales, CAST(SUM(stays) AS BIGINT) AS UnitsInStock,
       CAST(SUM(stays * PurchasePrice) AS DOUBLE) AS StockValue,
       CASE WHEN COUNT(*) FILTER (WHERE stays > 0 AND ReceivingDate IS NULL) = 0
            THEN MIN(ReceivingDate) FILTER (WHERE stays > 0) END AS OldestReceipt,
       CAST(GREATEST(MAX(sold) - SUM(Quantity), 0) AS BIGINT) AS UnitsShort
FROM split GROUP BY VendorNumber, Brand
"""

_DAY_SQL = (
    "CASE WHEN regexp_matches(SalesDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(substr(SalesDate, 1, 10), '%Y-%m-%d') AS DATE) END"
)

DAILY_STOCK_LEDGER_SQL = f"""
WITH moves AS (
    SELECT Store, Brand, ReceivingDate AS ds, COALESCE(Quantity, 0) AS i, 0 AS o FROM purchases
    UNION ALL SELECT Store, Brand, {_DAY_SQL}, 0, SalesQuantity FROM retail_sales
), days AS (
    SELECT Store, Brand, ds, CAST(SUM(i) AS BIGINT) AS Received, CAST(SUM(o) AS BIGINT) AS Sold FROM moves GROUP BY ALL
)
SELECT *, CAST(SUM(Received - Sold) OVER (PARTITION BY Store, Brand ORDER BY ds NULLS FIRST) AS BIGINT) AS Balance FROM days
"""

REPLENISHMENT_PLAN_SQL = f"""
WITH s AS (SELECT *, {_DAY_SQL} AS ds FROM retail_sales), last AS (SELECT MAX(ds) AS d FROM s),
sold AS (
    SELECT VendorNo, Brand, SUM(SalesQuantity) AS n,
           GREATEST(COALESCE(SUM(SalesQuantity) FILTER (WHERE ds > d - {PLAN_DAYS}), 0), 0) AS recent
    FROM s, last GROUP BY VendorNo, Brand
), bought AS (SELECT VendorNumber, Brand, SUM(Quantity) AS n FROM purchases GROUP BY ALL),
lead_days AS (
    SELECT VendorNumber, AVG(ReceivingDate - PODate) AS days
    FROM (SELECT DISTINCT VendorNumber, PONumber, PODate, ReceivingDate FROM purchases) GROUP BY ALL
), plan AS (
    SELECT s.VendorNo, s.Brand, CAST(GREATEST(COALESCE(b.n, 0) - s.n, 0) AS BIGINT) AS StockUnits,
           recent / {PLAN_DAYS} AS DailyUnits, COALESCE(l.days, 0) AS LeadDays
    FROM sold s LEFT JOIN bought b ON b.VendorNumber = s.VendorNo AND b.Brand = s.Brand
    LEFT JOIN lead_days l ON l.VendorNumber = s.VendorNo
)
SELECT p.*, GREATEST(DailyUnits * (LeadDays + {PLAN_DAYS}) - StockUnits, 0) AS OrderUnits,
       GREATEST(DailyUnits * (LeadDays + {PLAN_DAYS}) - StockUnits, 0) * CAST(pp.PurchasePrice AS DOUBLE) AS OrderDollars
FROM plan p LEFT JOIN purchase_prices pp ON pp.VendorNumber = p.VendorNo AND pp.Brand = p.Brand
"""

STORE_TRANSFER_PLAN_SQL = f"""
WITH s AS (SELECT *, {_DAY_SQL} AS ds FROM retail_sales), last AS (SELECT MAX(ds) AS d FROM s),
moves AS (
    SELECT Store, Brand, COALESCE(Quantity, 0) AS stock, 0 AS need FROM purchases
    UNION ALL SELECT Store, Brand, -SalesQuantity, CASE WHEN ds > d - {PLAN_DAYS} THEN SalesQuantity ELSE 0 END FROM s, last
), stores AS (
    SELECT Store, Brand, GREATEST(SUM(stock), 0) - GREATEST(SUM(need), 0) AS more FROM moves GROUP BY ALL
), lines AS (
    SELECT Brand, Store, more > 0 AS gives, ABS(more) AS units,
           SUM(ABS(more)) OVER (PARTITION BY Brand, more > 0 ORDER BY ABS(more) DESC, Store ROWS UNBOUNDED PRECEDING) AS until
    FROM stores WHERE more <> 0
)
SELECT g.Brand, g.Store AS FromStore, t.Store AS ToStore,
       CAST(LEAST(g.until, t.until) - GREATEST(g.until - g.units, t.until - t.units) AS BIGINT) AS Units
FROM lines g JOIN lines t ON g.Brand = t.Brand AND g.gives AND NOT t.gives
 AND g.until - g.units < t.until AND t.until - t.units < g.until
"""
