"""Reports on products (vendor and brand): value and demand classes, price response, demand forecast.

Sales lines are summed per product and day or month first; later steps work on those sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskbook.functions.columns import sales_day
from caskbook.functions.lineage import materialize

PRODUCT = ("VendorNo", "Brand")

VALUE_CLASSES = (("A", 80), ("B", 95))
"""Products belong to a class while those ranked before them hold less than this percentage of sales."""

DEMAND_CLASSES = (("X", 0.5), ("Y", 1.0))
"""Largest variation of monthly units in each class; products beyond the last are 'Z'."""

HORIZON_DAYS = 90
HALF_LIFE_DAYS = 45
"""A sale of so many days ago counts half as much for the forecast as one of today.

Longer memories carry holiday peaks too far into the next months and make backtests worse."""

LEAST_DAYS = 90
"""A product is forecast as if it had been on sale for so many days at least."""


def _whole(c: str) -> Column:
    return F.col(c).cast("decimal(19,0)")


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def product_abc_xyz(retail_sales: DataFrame) -> DataFrame:
    """Class products by their share of sales (A, B, C) and by how steady their demand is (X, Y, Z).

    The running share follows the products from the largest sales down.  They are spread over ranges of
    that order; each range starts from the sum of those before it, so no task needs all products.
    """
    ds = sales_day("SalesDate")
    months = retail_sales.groupBy(*PRODUCT, F.trunc(ds, "month").alias("Month")).agg(
        F.sum("SalesDollars").alias("dollars"), F.sum("SalesQuantity").alias("units"), F.min(ds).alias("first"), F.max(ds).alias("last")
    )
    units = F.when(F.col("Month").isNotNull(), _whole("units"))
    products = months.groupBy(*PRODUCT).agg(
        F.sum("dollars").alias("dollars"),
        F.sum(units).cast("decimal(19,0)").alias("units"),
        F.sum(units * units).cast("decimal(38,0)").alias("squares"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    order = (F.desc("dollars"), *PRODUCT)
    ranked = materialize(
        products.withColumn("value", F.greatest("dollars", F.lit(0))).repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    )
    # One row per range, as many as there are shuffle partitions at most.
    ranges = ranked.groupBy("range").agg(F.sum("value").alias("inside"))
    until = F.sum("inside").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, 0))
    ranges = ranges.select("range", (until - F.col("inside")).alias("before"), F.sum("inside").over(Window.partitionBy()).alias("total"))
    within = F.sum("value").over(Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    placed = ranked.withColumn("within", within).join(F.broadcast(ranges), "range").withColumn("until", F.col("before") + F.col("within"))

    share = lambda money: F.when(F.col("total") > 0, 100 * money.cast("double") / F.col("total").cast("double"))
    before = share(F.col("until") - F.col("value"))
    n_months = _month_number(ranked.agg(F.max("last")).scalar()) - _month_number(F.col("first")) + 1
    spread = F.sqrt((n_months * F.col("squares") - F.col("units") * F.col("units")).cast("double"))
    classed = placed.select(
        *PRODUCT,
        F.col("dollars").cast("double").alias("SalesDollars"),
        share(F.col("until")).alias("CumSharePct"),
        before.alias("before"),
        F.when(F.col("units") > 0, spread / F.col("units").cast("double")).alias("Variation"),
    )
    (a, a_until), (b, b_until) = VALUE_CLASSES
    (x, x_until), (y, y_until) = DEMAND_CLASSES
    return classed.select(
        *PRODUCT,
        "SalesDollars",
        "CumSharePct",
        F.when(F.col("before") < a_until, a).when(F.col("before") < b_until, b).otherwise("C").alias("ValueClass"),
        "Variation",
        F.when(F.col("Variation") <= x_until, x).when(F.col("Variation") <= y_until, y).otherwise("Z").alias("DemandClass"),
    )


def price_response(retail_sales: DataFrame) -> DataFrame:
    """How the units sold of each product respond to the price charged, from its daily sums.

    ``PriceElasticity`` is the slope of ln(units) on ln(price); null where the price never changed.
    """
    days = (
        retail_sales.groupBy(*PRODUCT, sales_day("SalesDate").alias("ds"))
        .agg(F.sum("SalesQuantity").alias("units"), (100 * F.sum("SalesDollars")).cast("bigint").alias("cents"))
        .where("ds is not null and units > 0 and cents > 0")
        # Ten-thousandths of a dollar per unit, halves rounded up, in whole numbers.
        .withColumn("price", F.expr("(200 * cents + units) div (2 * units)"))
        .where("price > 0")
    )
    slope = F.regr_slope(F.log("units"), F.log(F.col("price") / 10_000))
    return days.groupBy(*PRODUCT).agg(
        F.count("*").alias("n_days"),
        (F.avg("price") / 10_000).alias("AvgPrice"),
        F.avg("units").alias("AvgUnits"),
        F.when(F.min("price") < F.max("price"), F.round(slope, 6)).alias("PriceElasticity"),
    )


def _forecast(day: Column, cut: Column, horizon: int) -> Column:
    """Units expected in the ``horizon`` days after ``cut``, from the lines up to that day.

    The daily rate is a weighted mean over all days since the first sale.  Weights are summed as
    decimals, so the result does not depend on the order of the lines.
    """
    fade = 0.5 ** (1 / HALF_LIFE_DAYS)
    known = day <= cut
    weighted = F.col("units") * F.pow(F.lit(fade), F.datediff(cut, day))
    units = F.sum(F.when(known, weighted.cast("decimal(28,9)"))).cast("double")
    days = F.greatest(F.datediff(cut, F.min(F.when(known, day))) + 1, F.lit(LEAST_DAYS))
    return F.greatest(units * horizon * (1 - fade) / (1 - F.pow(F.lit(fade), days)), F.lit(0.0))


def product_demand_forecast(retail_sales: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Units that every product will sell in the ``horizon`` days after the latest sales day of all.

    ``BacktestUnits`` is the same forecast made ``horizon`` days earlier, from the lines known then; it is
    null for products first sold later.  ``ActualUnits`` is what was sold in those days.
    """
    days = materialize(
        retail_sales.groupBy(*PRODUCT, sales_day("SalesDate").alias("ds"))
        .agg(F.coalesce(F.sum("SalesQuantity"), F.lit(0)).alias("units"))
        .where("ds is not null")
    )
    ds = F.col("ds")
    dated = days.withColumn("last", days.agg(F.max("ds")).scalar()).withColumn("cut", F.date_sub("last", horizon))
    last, cut = F.col("last"), F.col("cut")
    forecasts = dated.groupBy(*PRODUCT, "last", "cut").agg(
        F.sum(F.when(ds > cut, F.col("units")).otherwise(0)).alias("ActualUnits"),
        F.when(F.min("ds") <= cut, _forecast(ds, cut, horizon)).alias("BacktestUnits"),
        _forecast(ds, last, horizon).alias("ForecastUnits"),
    )
    return forecasts.drop("last", "cut")


_DAY_SQL = (
    "CASE WHEN regexp_matches(SalesDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(substr(SalesDate, 1, 10), '%Y-%m-%d') AS DATE) END"
)

PRODUCT_ABC_XYZ_SQL = f"""
WITH s AS (SELECT *, {_DAY_SQL} AS ds FROM retail_sales),
value AS (SELECT VendorNo, Brand, SUM(SalesDollars) AS d FROM s GROUP BY VendorNo, Brand),
ranked AS (
    SELECT *, SUM(GREATEST(d, 0)) OVER (ORDER BY d DESC, VendorNo, Brand ROWS UNBOUNDED PRECEDING) AS until, SUM(GREATEST(d, 0)) OVER () AS total
    FROM value
), shares AS (
    SELECT VendorNo, Brand, CAST(d AS DOUBLE) AS SalesDollars,
           CASE WHEN total > 0 THEN 100 * CAST(until AS DOUBLE) / CAST(total AS DOUBLE) END AS CumSharePct,
           CASE WHEN total > 0 THEN 100 * CAST(until - GREATEST(d, 0) AS DOUBLE) / CAST(total AS DOUBLE) END AS before
    FROM ranked
), first_days AS (SELECT VendorNo, Brand, MIN(ds) AS first FROM s WHERE ds IS NOT NULL GROUP BY VendorNo, Brand),
calendar AS (
    SELECT VendorNo, Brand, CAST(UNNEST(generate_series(date_trunc('month', first), (SELECT MAX(ds) FROM s), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM first_days
), sums AS (SELECT VendorNo, Brand, CAST(date_trunc('month', ds) AS DATE) AS month, SUM(SalesQuantity) AS q FROM s GROUP BY ALL),
steady AS (
    SELECT VendorNo, Brand, CASE WHEN AVG(COALESCE(q, 0)) > 0 THEN STDDEV_POP(COALESCE(q, 0)) / AVG(COALESCE(q, 0)) END AS Variation
    FROM calendar LEFT JOIN sums USING (VendorNo, Brand, month) GROUP BY VendorNo, Brand
)
SELECT VendorNo, Brand, SalesDollars, CumSharePct, CASE WHEN before < 80 THEN 'A' WHEN before < 95 THEN 'B' ELSE 'C' END AS ValueClass,
       Variation, CASE WHEN Variation <= 0.5 THEN 'X' WHEN Variation <= 1 THEN 'Y' ELSE 'Z' END AS DemandClass
FROM shares LEFT JOIN steady USING (VendorNo, Brand)
"""

PRICE_RESPONSE_SQL = f"""
WITH days AS (
    SELECT VendorNo, Brand, ds, SUM(SalesQuantity) AS units, SUM(SalesDollars) AS dollars
    FROM (SELECT *, {_DAY_SQL} AS ds FROM retail_sales) WHERE ds IS NOT NULL GROUP BY VendorNo, Brand, ds
), priced AS (SELECT *, ROUND(CAST(dollars AS DOUBLE) / units, 4) AS price FROM days WHERE units > 0 AND dollars > 0)
SELECT VendorNo, Brand, COUNT(*) AS n_days, SUM(CAST(ROUND(price * 10000) AS BIGINT)) / COUNT(*) / 10000 AS AvgPrice, CAST(AVG(units) AS DOUBLE) AS AvgUnits,
       CASE WHEN MIN(price) < MAX(price) THEN ROUND(REGR_SLOPE(LN(units), LN(price)), 6) END AS PriceElasticity
FROM priced WHERE price > 0 GROUP BY VendorNo, Brand
"""
