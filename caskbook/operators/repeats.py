"""How far lines that were sent twice inflate each vendor's totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_row_key(df: DataFrame) -> Column:
    """A 128-bit fingerprint of all columns of a row; equal rows have equal ones, nulls included.

    Hashing skips nulls, so the places of the nulls are hashed too.  Two different rows of a
    table of a trillion share a fingerprint with a chance of about one in 10^14.
    """
    columns = [F.col(f"`{name}`") for name in df.columns]
    nulls = F.concat(*(F.when(c.isNull(), "0").otherwise("1") for c in columns))
    return F.struct(F.xxhash64(nulls, *columns).alias("one"), F.xxhash64(F.lit("other"), *reversed(columns), nulls).alias("other"))


def _extra_lines(lines: DataFrame, table: str, vendor: str, quantity: str, dollars: str) -> DataFrame:
    """Totals per vendor of the lines of one table beyond the first of each set of equal ones."""
    kinds = (
        lines.select(F.col(vendor).alias("VendorNumber"), F.col(quantity).alias("q"), F.col(dollars).alias("d"), whole_row_key(lines).alias("row"))
        .groupBy("VendorNumber", "row")
        .agg(F.count("*").alias("n"), F.max("q").alias("q"), F.max("d").alias("d"))
    )
    extra = F.col("n") - 1
    return (
        kinds.groupBy("VendorNumber")
        .agg(
            F.sum("n").alias("n_lines"),
            F.sum(extra).alias("n_extra"),
            F.coalesce(F.sum(extra * F.col("q")), F.lit(0)).alias("extra_quantity"),
            F.coalesce(F.sum(extra.cast("decimal(18,0)") * F.col("d")).cast("double"), F.lit(0.0)).alias("extra_dollars"),
        )
        .where("n_extra > 0")
        .select(F.lit(table).alias("source_table"), "*", (100 * F.col("n_extra") / F.col("n_lines")).alias("extra_pct"))
    )


def repeated_line_impact(purchases: DataFrame, retail_sales: DataFrame) -> DataFrame:
    """Extra lines, units and dollars per table and vendor from lines that agree in every column.

    Text must match exactly, padding included.  Only fingerprints are shuffled, never whole lines.
    """
    parts = [
        _extra_lines(purchases, "purchases", "VendorNumber", "Quantity", "Dollars"),
        _extra_lines(retail_sales, "retail_sales", "VendorNo", "SalesQuantity", "SalesDollars"),
    ]
    return reduce(DataFrame.unionByName, parts)


_PART_SQL = """
SELECT '{table}' AS source_table, {vendor} AS VendorNumber, CAST(SUM(n) AS BIGINT) AS n_lines,
       CAST(SUM(n - 1) AS BIGINT) AS n_extra, CAST(COALESCE(SUM((n - 1) * {quantity}), 0) AS BIGINT) AS extra_quantity,
       CAST(COALESCE(SUM((n - 1) * {dollars}), 0) AS DOUBLE) AS extra_dollars, 100.0 * SUM(n - 1) / SUM(n) AS extra_pct
FROM (SELECT *, COUNT(*) AS n FROM {table} GROUP BY ALL) GROUP BY {vendor} HAVING SUM(n - 1) > 0
"""

REPEATED_LINE_IMPACT_SQL = (
    _PART_SQL.format(table="purchases", vendor="VendorNumber", quantity="Quantity", dollars="Dollars")
    + "UNION ALL"
    + _PART_SQL.format(table="retail_sales", vendor="VendorNo", quantity="SalesQuantity", dollars="SalesDollars")
)
