"""Profiling and data-quality checks over the raw tables.

Each check is one or a few aggregations per table.  Per-column checks aggregate every column
of a table in a single pass and then unpivot the one-row result, so the cost is one scan per
table whatever its width.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, FractionalType, IntegralType

from caskbook.functions.columns import money_sum, strip_whitespace
from caskbook.operators.summary import (
    EDGE_WHITESPACE,
    VENDOR_SALES_SUMMARY_SQL,
    priced_purchases,
)
from caskbook.sources.tables import RAW_TABLES, RawTables

DEFAULT_VENDOR = 7311


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def is_numeric_type(dtype) -> bool:
    return isinstance(dtype, (IntegralType, FractionalType, DecimalType))


def table_row_counts(tables: RawTables) -> DataFrame:
    """Stored rows per raw table, repeats counted."""
    return _union(
        [df.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows")) for name, df in tables.as_dict().items()]
    )


def table_preview(purchase_prices: DataFrame, n: int = 5) -> DataFrame:
    """The first n price-list rows by (Brand, VendorNumber), as stored."""
    return purchase_prices.orderBy("Brand", "VendorNumber").limit(n)


def schema_profile(tables: RawTables) -> DataFrame:
    """Column name, position, type and numeric flag per column, with the table's shape."""
    frames = []
    for name, df in tables.as_dict().items():
        fields = df.schema.fields
        meta = F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(i + 1).alias("ordinal"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.lit(is_numeric_type(f.dataType)).alias("is_numeric"),
                )
                for i, f in enumerate(fields)
            ]
        )
        frames.append(
            df.agg(F.count("*").alias("n_rows")).select(
                F.lit(name).alias("table_name"),
                F.inline(meta),
                "n_rows",
                F.lit(len(fields)).alias("n_cols"),
            )
        )
    return _union(frames)


def null_counts(tables: RawTables) -> DataFrame:
    """Null values per column of every raw table; empty text is not null."""
    frames = []
    for name, df in tables.as_dict().items():
        agg = df.agg(
            F.count("*").alias("__rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)],
        )
        pairs = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("n_nulls"))
                for i, c in enumerate(df.columns)
            ]
        )
        frames.append(agg.select(F.lit(name).alias("table_name"), F.inline(pairs), F.col("__rows").alias("n_rows")))
    return _union(frames)


def distinct_vendor_names(purchases: DataFrame) -> DataFrame:
    """Each vendor-name spelling on purchase lines, exactly as stored, with its line count."""
    return purchases.groupBy("VendorName").agg(F.count("*").alias("n_lines"))


def distinct_counts(tables: RawTables) -> DataFrame:
    """Distinct purchase orders, vendors and brands across the raw tables (nulls not counted)."""
    inv = tables.vendor_invoice.agg(
        F.count_distinct("PONumber").alias("n_invoiced_pos"),
        F.count_distinct("VendorNumber").alias("n_invoice_vendors"),
    )
    line_pos = tables.purchases.agg(F.count_distinct("PONumber")).scalar()
    sales = tables.retail_sales.agg(F.count_distinct("VendorNo")).scalar()
    brands = tables.retail_sales.agg(F.count_distinct("Brand")).scalar()
    return inv.select(
        "n_invoiced_pos",
        line_pos.alias("n_line_pos"),
        "n_invoice_vendors",
        sales.alias("n_sales_vendors"),
        brands.alias("n_sold_brands"),
    )


def _key_text(cols: list[str]) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols])


def repeated_keys(df: DataFrame, key_name: str, cols: list[str]) -> DataFrame:
    """Key values held by two or more rows of ``df``."""
    return (
        df.groupBy(*cols)
        .agg(F.count("*").alias("n_rows"))
        .where(F.col("n_rows") > 1)
        .select(F.lit(key_name).alias("key_name"), _key_text(cols).alias("key_value"), "n_rows")
    )


def key_violations(tables: RawTables, summary: DataFrame) -> DataFrame:
    """Repeated values of the stated keys and of the keys the summary relies on."""
    return _union(
        [
            repeated_keys(tables.purchase_prices, "purchase_prices(VendorNumber,Brand)", ["VendorNumber", "Brand"]),
            repeated_keys(tables.purchase_prices, "purchase_prices(Brand)", ["Brand"]),
            repeated_keys(tables.vendor_invoice, "vendor_invoice(VendorNumber,PONumber)", ["VendorNumber", "PONumber"]),
            repeated_keys(summary, "vendor_sales_summary(VendorNumber,Brand)", ["VendorNumber", "Brand"]),
        ]
    )


def vendor_drilldown(tables: RawTables, vendor: int = DEFAULT_VENDOR) -> DataFrame:
    """One vendor traced through the four raw tables: rows, units and dollars per table."""

    def part(name: str, df: DataFrame, key: str, qty: str | None, dollars: str | None) -> DataFrame:
        mine = df.where(F.col(key) == vendor)
        return mine.agg(
            F.lit(name).alias("source_table"),
            F.count("*").alias("n_rows"),
            (F.sum(qty) if qty else F.lit(None)).cast("bigint").alias("total_quantity"),
            (money_sum(dollars) if dollars else F.lit(None)).cast("double").alias("total_dollars"),
        )

    return _union(
        [
            part("purchase_prices", tables.purchase_prices, "VendorNumber", None, None),
            part("purchases", tables.purchases, "VendorNumber", "Quantity", "Dollars"),
            part("vendor_invoice", tables.vendor_invoice, "VendorNumber", "Quantity", "Dollars"),
            part("retail_sales", tables.retail_sales, "VendorNo", "SalesQuantity", "SalesDollars"),
        ]
    )


def vendor_purchases_by_price(purchases: DataFrame, vendor: int = DEFAULT_VENDOR) -> DataFrame:
    """For one vendor, units and dollars bought per brand and unit price (all prices)."""
    return (
        purchases.where(F.col("VendorNumber") == vendor)
        .groupBy("Brand", F.col("PurchasePrice").cast("double").alias("PurchasePrice"))
        .agg(
            F.coalesce(F.sum("Quantity"), F.lit(0)).cast("bigint").alias("Quantity"),
            F.coalesce(money_sum("Dollars"), F.lit(0.0)).alias("Dollars"),
        )
    )


def vendor_sales_by_brand(retail_sales: DataFrame, vendor: int = DEFAULT_VENDOR) -> DataFrame:
    """For one vendor code, sales dollars, summed unit prices and units per brand."""
    return (
        retail_sales.where(F.col("VendorNo") == vendor)
        .groupBy("Brand")
        .agg(
            money_sum("SalesDollars").alias("SalesDollars"),
            money_sum("SalesPrice").alias("SalesPrice"),
            F.sum("SalesQuantity").alias("SalesQuantity"),
        )
    )


def purchase_totals_by_brand(purchases: DataFrame, purchase_prices: DataFrame) -> DataFrame:
    """Units and dollars per vendor, name and brand over priced lines joined to the price list.

    PurchasePrice, Volume and ActualPrice come from one paired line of the group: the smallest
    (PurchasePrice, Volume, ActualPrice) triple, so the choice is repeatable.
    """
    prices = purchase_prices.select("Brand", F.col("Price").alias("ActualPrice"), "Volume")
    paired = priced_purchases(purchases).join(prices, "Brand", "inner")
    pick = F.min(F.struct("PurchasePrice", "Volume", "ActualPrice"))
    return (
        paired.groupBy("VendorNumber", "VendorName", "Brand")
        .agg(
            pick.alias("pick"),
            F.sum("Quantity").alias("TotalPurchaseQuantity"),
            money_sum("Dollars").alias("TotalPurchaseDollars"),
        )
        .select(
            "VendorNumber",
            "VendorName",
            "Brand",
            F.col("pick.PurchasePrice").cast("double").alias("PurchasePrice"),
            F.col("pick.Volume").alias("Volume"),
            F.col("pick.ActualPrice").cast("double").alias("ActualPrice"),
            "TotalPurchaseQuantity",
            "TotalPurchaseDollars",
        )
    )


def vendor_name_variants(tables: RawTables) -> DataFrame:
    """Vendor codes carrying two or more trimmed names across all tables, with name counts.

    Each table is aggregated to (code, trimmed name) counts before the union, so only the
    small per-name counts are shuffled.
    """
    sources = [
        (tables.purchase_prices, "VendorNumber"),
        (tables.purchases, "VendorNumber"),
        (tables.vendor_invoice, "VendorNumber"),
        (tables.retail_sales, "VendorNo"),
    ]
    counted = _union(
        [
            df.select(F.col(code).alias("VendorNumber"), strip_whitespace("VendorName").alias("VendorName"))
            .where(F.col("VendorName").isNotNull())
            .groupBy("VendorNumber", "VendorName")
            .agg(F.count("*").alias("n_rows"))
            for df, code in sources
        ]
    )
    per_name = counted.groupBy("VendorNumber", "VendorName").agg(F.sum("n_rows").alias("n_rows"))
    spellings = per_name.groupBy("VendorNumber").agg(F.count("*").alias("n_names")).where("n_names >= 2")
    return per_name.join(spellings, "VendorNumber", "left_semi")


def invoice_line_reconciliation(purchases: DataFrame, vendor_invoice: DataFrame) -> DataFrame:
    """Orders whose invoice disagrees with their received lines, or that lack either side."""
    lines = purchases.groupBy("PONumber").agg(
        F.sum("Quantity").alias("line_quantity"),
        F.sum("Dollars").alias("line_dollars_dec"),
        F.lit(True).alias("has_lines"),
    )
    invoices = vendor_invoice.select(
        "PONumber",
        F.col("Quantity").alias("invoice_quantity"),
        F.col("Dollars").cast("decimal(25,2)").alias("invoice_dollars_dec"),
        F.lit(True).alias("has_invoice"),
    )
    both = lines.join(invoices, "PONumber", "full_outer")
    status = (
        F.when(F.col("has_invoice").isNull(), "no_invoice")
        .when(F.col("has_lines").isNull(), "no_lines")
        .when(
            ~F.col("line_quantity").eqNullSafe(F.col("invoice_quantity"))
            | ~F.col("line_dollars_dec").eqNullSafe(F.col("invoice_dollars_dec")),
            "mismatch",
        )
    )
    return (
        both.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select(
            "PONumber",
            "status",
            "line_quantity",
            "invoice_quantity",
            F.col("line_dollars_dec").cast("double").alias("line_dollars"),
            F.col("invoice_dollars_dec").cast("double").alias("invoice_dollars"),
        )
    )


def unmatched_sales(retail_sales: DataFrame, purchases: DataFrame, purchase_prices: DataFrame) -> DataFrame:
    """Vendor-and-brand pairs sold with no priced, price-listed purchase line behind them.

    Sales are summed per pair first; the anti-join then runs on pairs, not lines.
    """
    listed = purchase_prices.select("Brand").distinct()
    bought = (
        priced_purchases(purchases)
        .join(listed, "Brand", "left_semi")
        .select(F.col("VendorNumber").alias("VendorNo"), "Brand")
        .distinct()
    )
    sold = retail_sales.groupBy("VendorNo", "Brand").agg(
        F.count("*").alias("n_lines"),
        F.sum("SalesQuantity").alias("SalesQuantity"),
        money_sum("SalesDollars").alias("SalesDollars"),
    )
    return sold.join(bought, ["VendorNo", "Brand"], "left_anti")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_TRIM = EDGE_WHITESPACE.replace("'", "''")

TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS n_rows FROM {t}" for t in RAW_TABLES
)

TABLE_PREVIEW_SQL = "SELECT * FROM purchase_prices ORDER BY Brand, VendorNumber LIMIT 5"

DISTINCT_VENDOR_NAMES_SQL = "SELECT VendorName, COUNT(*) AS n_lines FROM purchases GROUP BY VendorName"

DISTINCT_COUNTS_SQL = """
SELECT (SELECT COUNT(DISTINCT PONumber) FROM vendor_invoice) AS n_invoiced_pos,
       (SELECT COUNT(DISTINCT PONumber) FROM purchases) AS n_line_pos,
       (SELECT COUNT(DISTINCT VendorNumber) FROM vendor_invoice) AS n_invoice_vendors,
       (SELECT COUNT(DISTINCT VendorNo) FROM retail_sales) AS n_sales_vendors,
       (SELECT COUNT(DISTINCT Brand) FROM retail_sales) AS n_sold_brands
"""


def _repeated_sql(name: str, table: str, cols: list[str]) -> str:
    text = " || '|' || ".join(f"COALESCE(CAST({c} AS VARCHAR), 'null')" for c in cols)
    keys = ", ".join(cols)
    return (
        f"SELECT '{name}' AS key_name, {text} AS key_value, COUNT(*) AS n_rows "
        f"FROM {table} GROUP BY {keys} HAVING COUNT(*) > 1"
    )


KEY_VIOLATIONS_SQL = f"""
WITH vendor_sales_summary AS ({VENDOR_SALES_SUMMARY_SQL})
{_repeated_sql("purchase_prices(VendorNumber,Brand)", "purchase_prices", ["VendorNumber", "Brand"])}
UNION ALL {_repeated_sql("purchase_prices(Brand)", "purchase_prices", ["Brand"])}
UNION ALL {_repeated_sql("vendor_invoice(VendorNumber,PONumber)", "vendor_invoice", ["VendorNumber", "PONumber"])}
UNION ALL {_repeated_sql("vendor_sales_summary(VendorNumber,Brand)", "vendor_sales_summary", ["VendorNumber", "Brand"])}
"""

VENDOR_DRILLDOWN_SQL = f"""
SELECT 'purchase_prices' AS source_table, COUNT(*) AS n_rows, CAST(NULL AS BIGINT) AS total_quantity,
       CAST(NULL AS DOUBLE) AS total_dollars FROM purchase_prices WHERE VendorNumber = {DEFAULT_VENDOR}
UNION ALL SELECT 'purchases', COUNT(*), CAST(SUM(Quantity) AS BIGINT), CAST(SUM(Dollars) AS DOUBLE)
FROM purchases WHERE VendorNumber = {DEFAULT_VENDOR}
UNION ALL SELECT 'vendor_invoice', COUNT(*), CAST(SUM(Quantity) AS BIGINT), CAST(SUM(Dollars) AS DOUBLE)
FROM vendor_invoice WHERE VendorNumber = {DEFAULT_VENDOR}
UNION ALL SELECT 'retail_sales', COUNT(*), CAST(SUM(SalesQuantity) AS BIGINT), CAST(SUM(SalesDollars) AS DOUBLE)
FROM retail_sales WHERE VendorNo = {DEFAULT_VENDOR}
"""

VENDOR_PURCHASES_BY_PRICE_SQL = f"""
SELECT Brand, CAST(PurchasePrice AS DOUBLE) AS PurchasePrice,
       CAST(COALESCE(SUM(Quantity), 0) AS BIGINT) AS Quantity,
       COALESCE(CAST(SUM(Dollars) AS DOUBLE), 0) AS Dollars
FROM purchases WHERE VendorNumber = {DEFAULT_VENDOR} GROUP BY Brand, PurchasePrice
"""

VENDOR_SALES_BY_BRAND_SQL = f"""
SELECT Brand, CAST(SUM(SalesDollars) AS DOUBLE) AS SalesDollars, CAST(SUM(SalesPrice) AS DOUBLE) AS SalesPrice,
       CAST(SUM(SalesQuantity) AS BIGINT) AS SalesQuantity
FROM retail_sales WHERE VendorNo = {DEFAULT_VENDOR} GROUP BY Brand
"""

PURCHASE_TOTALS_BY_BRAND_SQL = """
SELECT p.VendorNumber, p.VendorName, p.Brand,
       CAST(MIN({'a': p.PurchasePrice, 'b': pp.Volume, 'c': pp.Price}).a AS DOUBLE) AS PurchasePrice,
       MIN({'a': p.PurchasePrice, 'b': pp.Volume, 'c': pp.Price}).b AS Volume,
       CAST(MIN({'a': p.PurchasePrice, 'b': pp.Volume, 'c': pp.Price}).c AS DOUBLE) AS ActualPrice,
       CAST(SUM(p.Quantity) AS BIGINT) AS TotalPurchaseQuantity,
       CAST(SUM(p.Dollars) AS DOUBLE) AS TotalPurchaseDollars
FROM purchases p JOIN purchase_prices pp ON p.Brand = pp.Brand
WHERE p.PurchasePrice > 0
GROUP BY p.VendorNumber, p.VendorName, p.Brand
"""

VENDOR_NAME_VARIANTS_SQL = f"""
WITH names AS (
    SELECT VendorNumber, regexp_replace(VendorName, '{_TRIM}', '', 'g') AS VendorName FROM purchase_prices
    UNION ALL SELECT VendorNumber, regexp_replace(VendorName, '{_TRIM}', '', 'g') FROM purchases
    UNION ALL SELECT VendorNumber, regexp_replace(VendorName, '{_TRIM}', '', 'g') FROM vendor_invoice
    UNION ALL SELECT VendorNo, regexp_replace(VendorName, '{_TRIM}', '', 'g') FROM retail_sales
), per_name AS (
    SELECT VendorNumber, VendorName, COUNT(*) AS n_rows FROM names WHERE VendorName IS NOT NULL
    GROUP BY VendorNumber, VendorName
)
SELECT * FROM per_name WHERE VendorNumber IN (
    SELECT VendorNumber FROM per_name GROUP BY VendorNumber HAVING COUNT(*) >= 2)
"""

INVOICE_LINE_RECONCILIATION_SQL = """
WITH lines AS (
    SELECT PONumber, SUM(Quantity) AS q, SUM(Dollars) AS d FROM purchases GROUP BY PONumber
), both_sides AS (
    SELECT COALESCE(l.PONumber, i.PONumber) AS PONumber, l.PONumber IS NOT NULL AS has_lines,
           i.PONumber IS NOT NULL AS has_invoice, l.q, l.d, i.Quantity AS iq, i.Dollars AS idol
    FROM lines l FULL OUTER JOIN vendor_invoice i ON l.PONumber = i.PONumber
), tagged AS (
    SELECT *, CASE WHEN NOT has_invoice THEN 'no_invoice' WHEN NOT has_lines THEN 'no_lines'
                   WHEN q IS DISTINCT FROM iq OR d IS DISTINCT FROM idol THEN 'mismatch' END AS status
    FROM both_sides
)
SELECT PONumber, status, CAST(q AS BIGINT) AS line_quantity, iq AS invoice_quantity,
       CAST(d AS DOUBLE) AS line_dollars, CAST(idol AS DOUBLE) AS invoice_dollars
FROM tagged WHERE status IS NOT NULL
"""

UNMATCHED_SALES_SQL = """
WITH bought AS (
    SELECT DISTINCT VendorNumber, Brand FROM purchases
    WHERE PurchasePrice > 0 AND Brand IN (SELECT Brand FROM purchase_prices)
)
SELECT s.VendorNo, s.Brand, COUNT(*) AS n_lines, CAST(SUM(SalesQuantity) AS BIGINT) AS SalesQuantity,
       CAST(SUM(SalesDollars) AS DOUBLE) AS SalesDollars
FROM retail_sales s
WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.VendorNumber = s.VendorNo AND b.Brand = s.Brand)
GROUP BY s.VendorNo, s.Brand
"""

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
    WITH flags AS (SELECT CASE WHEN COLUMNS(*) IS NULL THEN 1 ELSE 0 END FROM {t}),
    long AS (UNPIVOT flags ON COLUMNS(*) INTO NAME column_name VALUE is_null)
    SELECT '{t}' AS table_name, column_name, CAST(SUM(is_null) AS BIGINT) AS n_nulls, COUNT(*) AS n_rows
    FROM long GROUP BY column_name)"""
    for t in RAW_TABLES
)

_TABLE_LIST = ", ".join(f"'{t}'" for t in RAW_TABLES)

SCHEMA_PROFILE_SQL = f"""
WITH cols AS (
    SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS ordinal,
           CASE WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type = 'BIGINT' THEN 'bigint'
                WHEN data_type = 'INTEGER' THEN 'int' WHEN data_type = 'DOUBLE' THEN 'double'
                WHEN data_type = 'DATE' THEN 'date' WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
                ELSE lower(data_type) END AS data_type,
           (data_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT')
            OR data_type LIKE 'DECIMAL%') AS is_numeric
    FROM information_schema.columns WHERE table_name IN ({_TABLE_LIST})
), shape AS (SELECT table_name, CAST(COUNT(*) AS INTEGER) AS n_cols FROM cols GROUP BY table_name),
counts AS ({" UNION ALL ".join(f"SELECT '{t}' AS table_name, COUNT(*) AS n_rows FROM {t}" for t in RAW_TABLES)})
SELECT c.table_name, c.column_name, c.ordinal, c.data_type, c.is_numeric, k.n_rows, s.n_cols
FROM cols c JOIN shape s ON c.table_name = s.table_name JOIN counts k ON k.table_name = c.table_name
"""
