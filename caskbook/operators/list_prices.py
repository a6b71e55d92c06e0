"""Dated list prices: which prices kept to the list of their day, and how a new list changes the history.

A listing is a vendor's offer of a brand.  Each row of the price history holds its prices from ``ValidFrom``
to ``ValidTo``, which is null while they are in force.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskbook.functions.columns import sales_day

LISTING = ("VendorNumber", "Brand")
HISTORY_COLUMNS = ("VendorNumber", "Brand", "ValidFrom", "ValidTo", "Price", "PurchasePrice")
FIRST_LIST_DAY = date(2026, 1, 1)


def _compared(lines: DataFrame, side: str, listings: DataFrame, list_price: str) -> DataFrame:
    """Lines (vendor, brand, ``day``, ``paid``, ``units``) against the list price of their day.

    Equal prices of a day are summed first, so the join moves those sums and not the lines.
    """
    sums = lines.groupBy(*LISTING, "day", "paid").agg(F.count("*").alias("lines"), F.sum("units").alias("units"))
    offers = listings.select(*LISTING, "ValidFrom", "ValidTo", "next", F.col(list_price).alias("listed"))
    in_force = (
        (sums.VendorNumber == offers.VendorNumber)
        & (sums.Brand == offers.Brand)
        & (sums.day >= offers.ValidFrom)
        & (offers.next.isNull() | (sums.day < offers.next))
        & (offers.ValidTo.isNull() | (sums.day <= offers.ValidTo))
    )
    matched = sums.join(offers, in_force, "left").select(sums.VendorNumber, sums.Brand, "lines", "units", (F.col("paid") - F.col("listed")).alias("above"))
    total = lambda sign: F.coalesce(
        F.sum(F.when(sign * F.col("above") > 0, F.col("units") * sign * F.col("above"))).cast("double"), F.lit(0.0)
    )
    return matched.groupBy(*LISTING).agg(
        F.sum("lines").alias("n_lines"),
        F.sum(F.when(F.col("above").isNull(), F.col("lines")).otherwise(0)).alias("n_unlisted"),
        total(1).alias("OverDollars"),
        total(-1).alias("UnderDollars"),
    ).select(F.lit(side).alias("side"), "*")


def list_price_compliance(price_history: DataFrame, purchases: DataFrame, retail_sales: DataFrame) -> DataFrame:
    """Dollars paid and charged above and below the list prices in force, per side, vendor and brand."""
    rows = price_history.select(*HISTORY_COLUMNS).distinct()
    listings = rows.withColumn("next", F.lead("ValidFrom").over(Window.partitionBy(*LISTING).orderBy("ValidFrom")))
    bought = purchases.select(*LISTING, F.col("PODate").alias("day"), F.col("PurchasePrice").alias("paid"), F.col("Quantity").alias("units"))
    sold = retail_sales.select(
        F.col("VendorNo").alias("VendorNumber"),
        "Brand",
        sales_day("SalesDate").alias("day"),
        F.col("SalesPrice").alias("paid"),
        F.col("SalesQuantity").alias("units"),
    )
    return _compared(bought, "purchase", listings, "PurchasePrice").unionByName(_compared(sold, "sale", listings, "Price"))


def start_day(price_history: DataFrame) -> Column:
    """The day from which a new list holds: after all days in the history, and not before 2026."""
    return F.greatest(F.lit(FIRST_LIST_DAY), F.date_add(price_history.agg(F.max("ValidFrom")).scalar(), 1))


def updated_price_history(price_history: DataFrame, new_list: DataFrame, day: Column) -> DataFrame:
    """The history after a new list took effect on ``day``, which must be later than every ``ValidFrom``.

    Listings with new prices and listings that the list drops are closed on the day before; new prices
    get a row of their own; everything else stays.  The same list again changes nothing.
    """
    latest = F.max("ValidFrom").over(Window.partitionBy(*LISTING))
    rows = price_history.select(*HISTORY_COLUMNS, (F.col("ValidTo").isNull() & (F.col("ValidFrom") == latest)).alias("current"))
    offers = new_list.select(*LISTING, F.struct("Price", "PurchasePrice").alias("new")).dropDuplicates(LISTING)
    old = F.struct(*HISTORY_COLUMNS).alias("old")
    met = rows.where("current").select(*LISTING, old).join(offers, list(LISTING), "full_outer")
    same = F.col("old").isNotNull() & F.col("new").isNotNull() & F.struct("old.Price", "old.PurchasePrice").eqNullSafe(F.col("new"))
    closed = F.col("old").withField("ValidTo", F.date_sub(day, 1))
    opened = F.struct(
        *LISTING,
        day.alias("ValidFrom"),
        F.lit(None).cast("date").alias("ValidTo"),
        F.col("new.Price").alias("Price"),
        F.col("new.PurchasePrice").alias("PurchasePrice"),
    )
    after = F.when(same, F.array("old")).otherwise(
        F.array_compact(F.array(F.when(F.col("old").isNotNull(), closed), F.when(F.col("new").isNotNull(), opened)))
    )
    changed = met.select(F.explode(after).alias("row")).select("row.*")
    return rows.where("not current").select(*HISTORY_COLUMNS).unionByName(changed)


_DAY_SQL = (
    "CASE WHEN regexp_matches(SalesDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(substr(SalesDate, 1, 10), '%Y-%m-%d') AS DATE) END"
)

LIST_PRICE_COMPLIANCE_SQL = f"""
WITH lines AS (
    SELECT 'purchase' AS side, VendorNumber, Brand, PODate AS day, PurchasePrice AS paid, Quantity AS units FROM purchases
    UNION ALL SELECT 'sale', VendorNo, Brand, {_DAY_SQL}, SalesPrice, SalesQuantity FROM retail_sales
), numbered AS (SELECT *, row_number() OVER () AS line FROM lines),
in_force AS (
    SELECT n.line, arg_max(struct_pack(until := h.ValidTo, buy := h.PurchasePrice, sell := h.Price), h.ValidFrom) AS listing
    FROM numbered n JOIN price_history h ON n.VendorNumber = h.VendorNumber AND n.Brand = h.Brand AND h.ValidFrom <= n.day GROUP BY n.line
), priced AS (
    SELECT n.*, CASE WHEN f.listing.until IS NULL OR f.listing.until >= n.day
                     THEN CASE n.side WHEN 'sale' THEN f.listing.sell ELSE f.listing.buy END END AS listed
    FROM numbered n LEFT JOIN in_force f USING (line)
)
SELECT side, VendorNumber, Brand, COUNT(*) AS n_lines, COUNT(*) FILTER (WHERE listed IS NULL) AS n_unlisted,
       CAST(COALESCE(SUM(units * (paid - listed)) FILTER (WHERE paid > listed), 0) AS DOUBLE) AS OverDollars,
       CAST(COALESCE(SUM(units * (listed - paid)) FILTER (WHERE paid < listed), 0) AS DOUBLE) AS UnderDollars
FROM priced GROUP BY side, VendorNumber, Brand
"""

PRICE_LIST_HISTORY_SQL = """
WITH d AS (SELECT GREATEST(DATE '2026-01-01', MAX(ValidFrom) + 1) AS day FROM price_history),
offers AS (SELECT DISTINCT VendorNumber, Brand, Price, PurchasePrice FROM purchase_prices),
h AS (SELECT *, ValidTo IS NULL AND ValidFrom = MAX(ValidFrom) OVER (PARTITION BY VendorNumber, Brand) AS current FROM price_history),
tagged AS (
    SELECT h.*, EXISTS (SELECT 1 FROM offers o WHERE o.VendorNumber = h.VendorNumber AND o.Brand = h.Brand
                        AND o.Price IS NOT DISTINCT FROM h.Price AND o.PurchasePrice IS NOT DISTINCT FROM h.PurchasePrice) AS same
    FROM h
)
SELECT VendorNumber, Brand, ValidFrom, CASE WHEN current AND NOT same THEN CAST(day - 1 AS DATE) ELSE ValidTo END AS ValidTo, Price, PurchasePrice
FROM tagged, d
UNION ALL
SELECT VendorNumber, Brand, day, NULL, Price, PurchasePrice FROM offers o, d
WHERE NOT EXISTS (SELECT 1 FROM tagged t WHERE t.current AND t.same AND t.VendorNumber = o.VendorNumber AND t.Brand = o.Brand)
"""
