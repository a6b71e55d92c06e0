"""Business questions answered from the vendor summary.

Every function takes the summary (or its consistent rows) as a DataFrame and returns a lazy
plan.  Thresholds such as quantiles and totals are scalar subqueries: Spark computes them once
and uses them as constants, so nothing is collected to the driver.

Scale notes.  The summary is bounded by the price list, which does not grow with the sales
volume, so the per-name rankings below sort at most one row per vendor name or product; the
top-k reports use ``orderBy().limit(k)``, which Spark runs as a distributed top-k.

Names follow the source's meaning: "brand" questions group by product Description and "vendor"
questions by VendorName, dropping null keys; ties in every ranking go to the smaller key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskbook.functions.columns import money_label, money_sum, round_half_even_2, signed_ratio
from caskbook.functions.measures import unit_purchase_price, unsold_inventory_value
from caskbook.operators.stats import long_values_sql
from caskbook.operators.summary import NUMERIC_SUMMARY_COLUMNS, with_summary_sql

TERCILES = (1 / 3, 2 / 3)


def _ranked_top(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows in ``order`` with a 1-based rank column (ties already broken by key)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


# --- per-product and per-vendor totals ------------------------------------------------------


def brand_performance(filtered: DataFrame) -> DataFrame:
    """Total sales and unweighted mean margin per product description."""
    return (
        filtered.where(F.col("Description").isNotNull())
        .groupBy("Description")
        .agg(
            money_sum("TotalSalesDollars").alias("TotalSalesDollars"),
            F.avg("ProfitMargin").alias("ProfitMargin"),
        )
    )


def vendor_performance(filtered: DataFrame) -> DataFrame:
    """Purchases, gross profit and sales per vendor name."""
    return (
        filtered.where(F.col("VendorName").isNotNull())
        .groupBy("VendorName")
        .agg(
            money_sum("TotalPurchaseDollars").alias("TotalPurchaseDollars"),
            money_sum("GrossProfit").alias("GrossProfit"),
            money_sum("TotalSalesDollars").alias("TotalSalesDollars"),
        )
    )


# --- quantile thresholds and the promotion question -----------------------------------------


def _percentile(c: str, q) -> Column:
    return F.percentile(F.col(c).cast("double"), q)


def quantile_thresholds(filtered: DataFrame) -> DataFrame:
    """Exact interpolated quantiles behind the promotion and margin-segment questions."""
    bp = brand_performance(filtered).agg(
        _percentile("TotalSalesDollars", 0.15).alias("s15"),
        _percentile("ProfitMargin", 0.85).alias("m85"),
    )
    fs = filtered.agg(_percentile("TotalSalesDollars", [0.25, 0.75]).alias("q"))

    def rows(src: str, name: str, q: float, v: Column) -> Column:
        return F.struct(
            F.lit(src).alias("source"), F.lit(name).alias("column_name"), F.lit(q).alias("q"), v.alias("value")
        )

    brand_rows = bp.select(
        F.inline(
            F.array(
                rows("brand_performance", "TotalSalesDollars", 0.15, F.col("s15")),
                rows("brand_performance", "ProfitMargin", 0.85, F.col("m85")),
            )
        )
    )
    summary_rows = fs.select(
        F.inline(
            F.array(
                rows("filtered_summary", "TotalSalesDollars", 0.25, F.col("q")[0]),
                rows("filtered_summary", "TotalSalesDollars", 0.75, F.col("q")[1]),
            )
        )
    )
    return brand_rows.unionByName(summary_rows)


def _promotion_thresholds(bp: DataFrame) -> tuple[Column, Column]:
    sales = bp.agg(_percentile("TotalSalesDollars", 0.15)).scalar()
    margin = bp.agg(_percentile("ProfitMargin", 0.85)).scalar()
    return sales, margin


def promotion_candidates(filtered: DataFrame) -> DataFrame:
    """Products with sales at most the 15th percentile and margin at least the 85th."""
    bp = brand_performance(filtered)
    sales_t, margin_t = _promotion_thresholds(bp)
    return (
        bp.where((F.col("TotalSalesDollars") <= sales_t) & (F.col("ProfitMargin") >= margin_t))
        .select("Description", "TotalSalesDollars", "ProfitMargin")
        .orderBy("TotalSalesDollars", "Description")
    )


def brand_scatter(filtered: DataFrame, sales_cut: float = 10_000.0) -> DataFrame:
    """Products under ``sales_cut`` plus every promotion candidate, with both thresholds.

    Thresholds and candidates are decided over all products before the cut.
    """
    bp = brand_performance(filtered)
    sales_t, margin_t = _promotion_thresholds(bp)
    flagged = bp.select(
        "Description",
        "TotalSalesDollars",
        "ProfitMargin",
        ((F.col("TotalSalesDollars") <= sales_t) & (F.col("ProfitMargin") >= margin_t)).alias("is_target"),
        sales_t.alias("sales_threshold"),
        margin_t.alias("margin_threshold"),
    )
    return flagged.where((F.col("TotalSalesDollars") < sales_cut) | F.col("is_target"))


# --- order-size terciles, unit prices and unsold stock --------------------------------------


def _tercile_edges(filtered: DataFrame) -> Column:
    return filtered.agg(_percentile("TotalPurchaseQuantity", list(TERCILES))).scalar()


def _order_size(qty: Column, edges: Column) -> Column:
    return F.when(qty <= edges[0], "Small").when(qty <= edges[1], "Medium").otherwise("Large")


def analysis_export(filtered: DataFrame) -> DataFrame:
    """Consistent rows plus UnitPurchasePrice, OrderSize tercile and UnsoldInventoryValue.

    Terciles split on values with right-closed bins, so equal quantities share a label.
    Unsold value is negative when more was sold than bought.
    """
    edges = _tercile_edges(filtered)
    return filtered.select(
        "*",
        unit_purchase_price().alias("UnitPurchasePrice"),
        _order_size(F.col("TotalPurchaseQuantity"), edges).alias("OrderSize"),
        unsold_inventory_value().alias("UnsoldInventoryValue"),
    )


def order_size_buckets(filtered: DataFrame) -> DataFrame:
    """The three tercile buckets of purchase quantity with their edges and row counts."""
    edges = _tercile_edges(filtered)
    qty = F.col("TotalPurchaseQuantity")
    size = _order_size(qty, edges)
    agg = filtered.agg(
        F.min(qty).cast("double").alias("lo"),
        F.max(qty).cast("double").alias("hi"),
        F.count_if(size == "Small").alias("n_small"),
        F.count_if(size == "Medium").alias("n_medium"),
        F.count_if(size == "Large").alias("n_large"),
    )

    def row(label: str, lo: Column, hi: Column, n: str) -> Column:
        return F.struct(
            F.lit(label).alias("OrderSize"), lo.alias("lower_edge"), hi.alias("upper_edge"), F.col(n).alias("n_rows")
        )

    return agg.select(
        F.inline(
            F.array(
                row("Small", F.col("lo"), edges[0], "n_small"),
                row("Medium", edges[0], edges[1], "n_medium"),
                row("Large", edges[1], F.col("hi"), "n_large"),
            )
        )
    )


def bulk_unit_price(export: DataFrame) -> DataFrame:
    """Unweighted mean unit purchase price per order-size label."""
    return export.groupBy("OrderSize").agg(
        F.avg("UnitPurchasePrice").alias("UnitPurchasePrice"), F.count("*").alias("n_rows")
    )


def total_unsold_capital(export: DataFrame) -> DataFrame:
    """Grand total of unsold inventory value with its money label."""
    total = export.agg(money_sum("UnsoldInventoryValue").alias("UnsoldInventoryValue"))
    return total.select("UnsoldInventoryValue", money_label("UnsoldInventoryValue").alias("label"))


def locked_capital_by_vendor(export: DataFrame, k: int = 10) -> DataFrame:
    """The k vendor names with the most capital in unsold stock, with labels."""
    per_vendor = (
        export.where(F.col("VendorName").isNotNull())
        .groupBy("VendorName")
        .agg(money_sum("UnsoldInventoryValue").alias("UnsoldInventoryValue"))
    )
    top = _ranked_top(per_vendor, [F.desc("UnsoldInventoryValue"), F.asc("VendorName")], k)
    return top.select("rank", "VendorName", "UnsoldInventoryValue", money_label("UnsoldInventoryValue").alias("label"))


# --- supplier concentration -----------------------------------------------------------------


def purchase_contribution(filtered: DataFrame) -> DataFrame:
    """Each vendor name's percentage of all purchase dollars, rounded for reporting.

    The rank follows the unrounded share; every number is then rounded to two decimals,
    ties to even.
    """
    vp = vendor_performance(filtered)
    total = vp.agg(money_sum("TotalPurchaseDollars")).scalar()
    share = signed_ratio("TotalPurchaseDollars", total) * 100
    with_share = vp.withColumn("share", share)
    ranked = with_share.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("share"), F.asc("VendorName")))
    )
    return ranked.select(
        "VendorName",
        round_half_even_2("TotalPurchaseDollars").alias("TotalPurchaseDollars"),
        round_half_even_2("GrossProfit").alias("GrossProfit"),
        round_half_even_2("TotalSalesDollars").alias("TotalSalesDollars"),
        round_half_even_2("share").alias("PurchaseContributionPct"),
        "rank",
    )


def _top_contributors(filtered: DataFrame, k: int = 10) -> DataFrame:
    return purchase_contribution(filtered).where(F.col("rank") <= k)


def pareto_cumulative(filtered: DataFrame, k: int = 10) -> DataFrame:
    """The k largest vendor names with the running total of their rounded shares and labels."""
    top = _top_contributors(filtered, k)
    running = F.sum("PurchaseContributionPct").over(
        Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return top.select(
        "rank",
        "VendorName",
        "PurchaseContributionPct",
        running.alias("CumulativeContributionPct"),
        money_label("TotalPurchaseDollars").alias("PurchaseDollarsLabel"),
        money_label("GrossProfit").alias("GrossProfitLabel"),
        money_label("TotalSalesDollars").alias("SalesDollarsLabel"),
    )


def top_vendor_dependence(filtered: DataFrame, k: int = 10) -> DataFrame:
    """Share of all purchase dollars held by the k largest vendor names."""
    top = _top_contributors(filtered, k)
    return top.agg(F.coalesce(F.sum("PurchaseContributionPct"), F.lit(0.0)).alias("top_ten_share"))


def contribution_with_other(filtered: DataFrame, k: int = 10) -> DataFrame:
    """Shares of the k largest vendor names plus one 'Other Vendors' row for the rest."""
    top = _top_contributors(filtered, k).select("VendorName", "PurchaseContributionPct")
    other = top.agg(
        F.lit("Other Vendors").alias("VendorName"),
        F.greatest(F.lit(0.0), 100 - F.coalesce(F.sum("PurchaseContributionPct"), F.lit(0.0))).alias(
            "PurchaseContributionPct"
        ),
    )
    return top.unionByName(other)


# --- rankings -------------------------------------------------------------------------------


def _top_by_sales(filtered: DataFrame, key: str, k: int) -> DataFrame:
    totals = (
        filtered.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(money_sum("TotalSalesDollars").alias("TotalSalesDollars"))
    )
    top = _ranked_top(totals, [F.desc("TotalSalesDollars"), F.asc(key)], k)
    return top.select("rank", key, "TotalSalesDollars", money_label("TotalSalesDollars").alias("label"))


def top_vendors_by_sales(filtered: DataFrame, k: int = 10) -> DataFrame:
    """The k vendor names with the highest sales, with labels."""
    return _top_by_sales(filtered, "VendorName", k)


def top_brands_by_sales(filtered: DataFrame, k: int = 10) -> DataFrame:
    """The k product descriptions with the highest sales, with labels."""
    return _top_by_sales(filtered, "Description", k)


def top_category_counts(filtered: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent vendor names and product descriptions among the rows."""
    parts = []
    for name in ("VendorName", "Description"):
        counts = (
            filtered.where(F.col(name).isNotNull())
            .groupBy(F.col(name).alias("value"))
            .agg(F.count("*").alias("n_rows"))
        )
        top = _ranked_top(counts, [F.desc("n_rows"), F.asc("value")], k)
        parts.append(top.select(F.lit(name).alias("column_name"), "rank", "value", "n_rows"))
    return parts[0].unionByName(parts[1])


def low_turnover_vendors(filtered: DataFrame, k: int = 10) -> DataFrame:
    """Among rows selling less than they bought, the k vendor names with the lowest turnover."""
    slow = (
        filtered.where((F.col("StockTurnover") < 1) & F.col("VendorName").isNotNull())
        .groupBy("VendorName")
        .agg(F.avg("StockTurnover").alias("StockTurnover"))
    )
    top = _ranked_top(slow, [F.asc("StockTurnover"), F.asc("VendorName")], k)
    return top.select("rank", "VendorName", "StockTurnover")


# --- margin segments and the vendor scorecard -----------------------------------------------


def sales_margin_segments(filtered: DataFrame) -> DataFrame:
    """Rows tagged 'top' (sales at least the 75th percentile) and/or 'low' (at most the 25th)."""
    q = filtered.agg(_percentile("TotalSalesDollars", [0.25, 0.75])).scalar()
    tsd = F.col("TotalSalesDollars")
    tags = F.array_compact(F.array(F.when(tsd >= q[1], F.lit("top")), F.when(tsd <= q[0], F.lit("low"))))
    return (
        filtered.where(F.col("ProfitMargin").isNotNull())
        .select(
            F.explode(tags).alias("segment"),
            "VendorNumber",
            "VendorName",
            "Brand",
            "PurchasePrice",
            "TotalSalesDollars",
            "ProfitMargin",
        )
    )


def vendor_scorecard(summary: DataFrame) -> DataFrame:
    """One row per vendor code: totals, margin, purchase share, freight burden, unsold units."""
    total = summary.agg(money_sum("TotalPurchaseDollars")).scalar()
    per_vendor = summary.groupBy("VendorNumber").agg(
        F.count("*").alias("n_rows"),
        money_sum("TotalPurchaseDollars").alias("TotalPurchaseDollars"),
        money_sum("TotalSalesDollars").alias("TotalSalesDollars"),
        money_sum("GrossProfit").alias("GrossProfit"),
        F.max("FreightCost").alias("FreightCost"),
        F.sum(F.col("TotalPurchaseQuantity") - F.col("TotalSalesQuantity")).alias("UnsoldUnits"),
    )
    return per_vendor.select(
        "VendorNumber",
        "n_rows",
        "TotalPurchaseDollars",
        "TotalSalesDollars",
        "GrossProfit",
        (signed_ratio("GrossProfit", "TotalSalesDollars") * 100).alias("ProfitMargin"),
        (signed_ratio("TotalPurchaseDollars", total) * 100).alias("PurchaseSharePct"),
        "FreightCost",
        signed_ratio("FreightCost", "TotalPurchaseDollars").alias("FreightPerDollar"),
        "UnsoldUnits",
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).


def _money_sum_sql(c: str) -> str:
    return f"CAST(SUM(CAST({c} AS DECIMAL(20,2))) AS DOUBLE)"


def _round_sql(c: str) -> str:
    return f"(round_even(({c}) * 100, 0) / 100)"


def label_sql(c: str) -> str:
    v = _round_sql(f"CAST({c} AS DOUBLE)")
    return (
        f"CASE WHEN {v} IS NULL THEN NULL WHEN {v} >= 1000000 THEN printf('%.2fM', {v} / 1000000) "
        f"WHEN {v} >= 1000 THEN printf('%.2fK', {v} / 1000) ELSE printf('%.2f', {v}) END"
    )


def _ratio_sql(num: str, den: str) -> str:
    return (
        f"CASE WHEN CAST({den} AS DOUBLE) = 0 THEN CASE WHEN CAST({num} AS DOUBLE) > 0 THEN 'Infinity'::DOUBLE "
        f"WHEN CAST({num} AS DOUBLE) < 0 THEN '-Infinity'::DOUBLE END "
        f"ELSE CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END"
    )


_BRAND_PERFORMANCE_CTE = f"""
brand_performance AS (
    SELECT Description, {_money_sum_sql("TotalSalesDollars")} AS TotalSalesDollars,
           AVG(ProfitMargin) AS ProfitMargin
    FROM filtered_summary WHERE Description IS NOT NULL GROUP BY Description
)"""

_VENDOR_PERFORMANCE_CTE = f"""
vendor_performance AS (
    SELECT VendorName, {_money_sum_sql("TotalPurchaseDollars")} AS TotalPurchaseDollars,
           {_money_sum_sql("GrossProfit")} AS GrossProfit,
           {_money_sum_sql("TotalSalesDollars")} AS TotalSalesDollars
    FROM filtered_summary WHERE VendorName IS NOT NULL GROUP BY VendorName
)"""

_THRESHOLDS_CTE = """
promo_thresholds AS (
    SELECT quantile_cont(TotalSalesDollars, 0.15) AS s15, quantile_cont(ProfitMargin, 0.85) AS m85
    FROM brand_performance
)"""

_EXPORT_CTE = f"""
edges AS (
    SELECT quantile_cont(CAST(TotalPurchaseQuantity AS DOUBLE), 1/3) AS q1,
           quantile_cont(CAST(TotalPurchaseQuantity AS DOUBLE), 2/3) AS q2
    FROM filtered_summary
),
analysis_export AS (
    SELECT f.*, {_ratio_sql("TotalPurchaseDollars", "TotalPurchaseQuantity")} AS UnitPurchasePrice,
           CASE WHEN TotalPurchaseQuantity <= e.q1 THEN 'Small'
                WHEN TotalPurchaseQuantity <= e.q2 THEN 'Medium' ELSE 'Large' END AS OrderSize,
           CAST(CAST(TotalPurchaseQuantity - TotalSalesQuantity AS DECIMAL(20,0))
                * CAST(PurchasePrice AS DECIMAL(20,2)) AS DOUBLE) AS UnsoldInventoryValue
    FROM filtered_summary f, edges e
)"""

_CONTRIBUTION_CTE = f"""
{_VENDOR_PERFORMANCE_CTE.strip()},
contribution AS (
    SELECT VendorName, TotalPurchaseDollars, GrossProfit, TotalSalesDollars,
           TotalPurchaseDollars / (SELECT {_money_sum_sql("TotalPurchaseDollars")} FROM vendor_performance) * 100 AS share
    FROM vendor_performance
),
purchase_contribution AS (
    SELECT VendorName, {_round_sql("TotalPurchaseDollars")} AS TotalPurchaseDollars,
           {_round_sql("GrossProfit")} AS GrossProfit, {_round_sql("TotalSalesDollars")} AS TotalSalesDollars,
           {_round_sql("share")} AS PurchaseContributionPct,
           CAST(ROW_NUMBER() OVER (ORDER BY share DESC, VendorName ASC) AS INTEGER) AS rank
    FROM contribution
)"""


def _top_sales_sql(key: str) -> str:
    return with_summary_sql(f"""
, totals AS (
    SELECT {key}, {_money_sum_sql("TotalSalesDollars")} AS TotalSalesDollars
    FROM filtered_summary WHERE {key} IS NOT NULL GROUP BY {key}
), ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY TotalSalesDollars DESC, {key} ASC) AS INTEGER) AS rank FROM totals
)
SELECT rank, {key}, TotalSalesDollars, {label_sql("TotalSalesDollars")} AS label FROM ranked WHERE rank <= 10
""")


BRAND_PERFORMANCE_SQL = with_summary_sql(f", {_BRAND_PERFORMANCE_CTE.strip()} SELECT * FROM brand_performance")
VENDOR_PERFORMANCE_SQL = with_summary_sql(f", {_VENDOR_PERFORMANCE_CTE.strip()} SELECT * FROM vendor_performance")

QUANTILE_THRESHOLDS_SQL = with_summary_sql(f"""
, {_BRAND_PERFORMANCE_CTE.strip()}
SELECT 'brand_performance' AS source, 'TotalSalesDollars' AS column_name, 0.15 AS q,
       quantile_cont(TotalSalesDollars, 0.15) AS value FROM brand_performance
UNION ALL
SELECT 'brand_performance', 'ProfitMargin', 0.85, quantile_cont(ProfitMargin, 0.85) FROM brand_performance
UNION ALL
SELECT 'filtered_summary', 'TotalSalesDollars', 0.25, quantile_cont(TotalSalesDollars, 0.25) FROM filtered_summary
UNION ALL
SELECT 'filtered_summary', 'TotalSalesDollars', 0.75, quantile_cont(TotalSalesDollars, 0.75) FROM filtered_summary
""")

PROMOTION_CANDIDATES_SQL = with_summary_sql(f"""
, {_BRAND_PERFORMANCE_CTE.strip()}, {_THRESHOLDS_CTE.strip()}
SELECT Description, TotalSalesDollars, ProfitMargin
FROM brand_performance, promo_thresholds
WHERE TotalSalesDollars <= s15 AND ProfitMargin >= m85
ORDER BY TotalSalesDollars, Description
""")

BRAND_SCATTER_SQL = with_summary_sql(f"""
, {_BRAND_PERFORMANCE_CTE.strip()}, {_THRESHOLDS_CTE.strip()}
SELECT Description, TotalSalesDollars, ProfitMargin,
       (TotalSalesDollars <= s15 AND ProfitMargin >= m85) AS is_target,
       s15 AS sales_threshold, m85 AS margin_threshold
FROM brand_performance, promo_thresholds
WHERE TotalSalesDollars < 10000 OR (TotalSalesDollars <= s15 AND ProfitMargin >= m85)
""")

VENDOR_ANALYSIS_EXPORT_SQL = with_summary_sql(f", {_EXPORT_CTE.strip()} SELECT * FROM analysis_export")

ORDER_SIZE_BUCKETS_SQL = with_summary_sql(f"""
, {_EXPORT_CTE.strip()},
stats AS (
    SELECT CAST(MIN(TotalPurchaseQuantity) AS DOUBLE) AS lo, CAST(MAX(TotalPurchaseQuantity) AS DOUBLE) AS hi,
           COUNT(*) FILTER (WHERE OrderSize = 'Small') AS n_small,
           COUNT(*) FILTER (WHERE OrderSize = 'Medium') AS n_medium,
           COUNT(*) FILTER (WHERE OrderSize = 'Large') AS n_large
    FROM analysis_export
)
SELECT 'Small' AS OrderSize, lo AS lower_edge, q1 AS upper_edge, n_small AS n_rows FROM stats, edges
UNION ALL SELECT 'Medium', q1, q2, n_medium FROM stats, edges
UNION ALL SELECT 'Large', q2, hi, n_large FROM stats, edges
""")

BULK_UNIT_PRICE_SQL = with_summary_sql(f"""
, {_EXPORT_CTE.strip()}
SELECT OrderSize, AVG(UnitPurchasePrice) AS UnitPurchasePrice, COUNT(*) AS n_rows
FROM analysis_export GROUP BY OrderSize
""")

TOTAL_UNSOLD_CAPITAL_SQL = with_summary_sql(f"""
, {_EXPORT_CTE.strip()}, total AS (
    SELECT {_money_sum_sql("UnsoldInventoryValue")} AS UnsoldInventoryValue FROM analysis_export
)
SELECT UnsoldInventoryValue, {label_sql("UnsoldInventoryValue")} AS label FROM total
""")

LOCKED_CAPITAL_BY_VENDOR_SQL = with_summary_sql(f"""
, {_EXPORT_CTE.strip()}, per_vendor AS (
    SELECT VendorName, {_money_sum_sql("UnsoldInventoryValue")} AS UnsoldInventoryValue
    FROM analysis_export WHERE VendorName IS NOT NULL GROUP BY VendorName
), ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY UnsoldInventoryValue DESC, VendorName) AS INTEGER) AS rank
    FROM per_vendor
)
SELECT rank, VendorName, UnsoldInventoryValue, {label_sql("UnsoldInventoryValue")} AS label
FROM ranked WHERE rank <= 10
""")

PURCHASE_CONTRIBUTION_SQL = with_summary_sql(f", {_CONTRIBUTION_CTE.strip()} SELECT * FROM purchase_contribution")

PARETO_CUMULATIVE_SQL = with_summary_sql(f"""
, {_CONTRIBUTION_CTE.strip()}
SELECT rank, VendorName, PurchaseContributionPct,
       SUM(PurchaseContributionPct) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS CumulativeContributionPct,
       {label_sql("TotalPurchaseDollars")} AS PurchaseDollarsLabel,
       {label_sql("GrossProfit")} AS GrossProfitLabel,
       {label_sql("TotalSalesDollars")} AS SalesDollarsLabel
FROM purchase_contribution WHERE rank <= 10
""")

TOP_VENDOR_DEPENDENCE_SQL = with_summary_sql(f"""
, {_CONTRIBUTION_CTE.strip()}
SELECT COALESCE(SUM(PurchaseContributionPct), 0) AS top_ten_share FROM purchase_contribution WHERE rank <= 10
""")

CONTRIBUTION_WITH_OTHER_SQL = with_summary_sql(f"""
, {_CONTRIBUTION_CTE.strip()}
SELECT VendorName, PurchaseContributionPct FROM purchase_contribution WHERE rank <= 10
UNION ALL
SELECT 'Other Vendors', GREATEST(0, 100 - COALESCE(SUM(PurchaseContributionPct), 0))
FROM purchase_contribution WHERE rank <= 10
""")

TOP_VENDORS_BY_SALES_SQL = _top_sales_sql("VendorName")
TOP_BRANDS_BY_SALES_SQL = _top_sales_sql("Description")

TOP_CATEGORY_COUNTS_SQL = with_summary_sql("""
, counts AS (
    SELECT 'VendorName' AS column_name, VendorName AS value, COUNT(*) AS n_rows
    FROM filtered_summary WHERE VendorName IS NOT NULL GROUP BY VendorName
    UNION ALL
    SELECT 'Description', Description, COUNT(*) FROM filtered_summary
    WHERE Description IS NOT NULL GROUP BY Description
), ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value) AS INTEGER) AS rank
    FROM counts
)
SELECT column_name, rank, value, n_rows FROM ranked WHERE rank <= 10
""")

LOW_TURNOVER_VENDORS_SQL = with_summary_sql("""
, slow AS (
    SELECT VendorName, AVG(StockTurnover) AS StockTurnover FROM filtered_summary
    WHERE StockTurnover < 1 AND VendorName IS NOT NULL GROUP BY VendorName
), ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY StockTurnover, VendorName) AS INTEGER) AS rank FROM slow
)
SELECT rank, VendorName, StockTurnover FROM ranked WHERE rank <= 10
""")

SALES_MARGIN_SEGMENTS_SQL = with_summary_sql("""
, q AS (
    SELECT quantile_cont(TotalSalesDollars, 0.25) AS q25, quantile_cont(TotalSalesDollars, 0.75) AS q75
    FROM filtered_summary
)
SELECT 'top' AS segment, VendorNumber, VendorName, Brand, PurchasePrice, TotalSalesDollars, ProfitMargin
FROM filtered_summary, q WHERE TotalSalesDollars >= q75 AND ProfitMargin IS NOT NULL
UNION ALL
SELECT 'low', VendorNumber, VendorName, Brand, PurchasePrice, TotalSalesDollars, ProfitMargin
FROM filtered_summary, q WHERE TotalSalesDollars <= q25 AND ProfitMargin IS NOT NULL
""")

VENDOR_SCORECARD_SQL = with_summary_sql(f"""
, per_vendor AS (
    SELECT VendorNumber, COUNT(*) AS n_rows,
           {_money_sum_sql("TotalPurchaseDollars")} AS TotalPurchaseDollars,
           {_money_sum_sql("TotalSalesDollars")} AS TotalSalesDollars,
           {_money_sum_sql("GrossProfit")} AS GrossProfit,
           MAX(FreightCost) AS FreightCost,
           CAST(SUM(TotalPurchaseQuantity - TotalSalesQuantity) AS BIGINT) AS UnsoldUnits
    FROM vendor_sales_summary GROUP BY VendorNumber
), total AS (SELECT {_money_sum_sql("TotalPurchaseDollars")} AS t FROM vendor_sales_summary)
SELECT VendorNumber, n_rows, TotalPurchaseDollars, TotalSalesDollars, GrossProfit,
       ({_ratio_sql("GrossProfit", "TotalSalesDollars")}) * 100 AS ProfitMargin,
       ({_ratio_sql("TotalPurchaseDollars", "t")}) * 100 AS PurchaseSharePct,
       FreightCost, {_ratio_sql("FreightCost", "TotalPurchaseDollars")} AS FreightPerDollar, UnsoldUnits
FROM per_vendor, total
""")


def _box_sql() -> str:
    return with_summary_sql(f"""
, {_EXPORT_CTE.strip()},
vals AS (
    SELECT * FROM (
        SELECT column_name, 'all' AS group_name, value FROM ({long_values_sql("vendor_sales_summary", NUMERIC_SUMMARY_COLUMNS)})
        UNION ALL
        SELECT 'UnitPurchasePrice', OrderSize, CAST(UnitPurchasePrice AS DOUBLE) FROM analysis_export
    ) WHERE value IS NOT NULL AND isfinite(value)
),
q AS (
    SELECT column_name, group_name, COUNT(*) AS n, quantile_cont(value, 0.25) AS q1,
           quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM vals GROUP BY ALL
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo_f, q3 + 1.5 * (q3 - q1) AS hi_f FROM q)
SELECT f.column_name, f.group_name, f.n, f.q1, f.median, f.q3,
       MIN(v.value) FILTER (WHERE v.value >= f.lo_f) AS lower_whisker,
       MAX(v.value) FILTER (WHERE v.value <= f.hi_f) AS upper_whisker,
       COUNT(*) FILTER (WHERE v.value < f.lo_f OR v.value > f.hi_f) AS n_outliers
FROM f JOIN vals v ON v.column_name = f.column_name AND v.group_name = f.group_name
GROUP BY f.column_name, f.group_name, f.n, f.q1, f.median, f.q3
""")


BOX_STATS_SQL = _box_sql()
