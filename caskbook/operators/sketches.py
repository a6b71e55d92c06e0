"""One-pass approximate summaries of the full sales table.

* Quartiles of line-level sales dollars per vendor from Spark's ``percentile_approx``
  (a Greenwald-Khanna sketch merged across tasks); with accuracy A the rank error is at most
  n / A, and the value returned is always one of the vendor's own values.
* Distinct brands, stores and inventory items per vendor from ``approx_count_distinct``
  (HyperLogLog++ at 1% relative standard deviation).  Where an estimate is small, that column is counted
  exactly from the vendor's distinct values, which tasks reduce before anything is shuffled.
* Brands holding a large share of all units.  Partial aggregation keeps one running sum per
  brand and task, a mergeable summary whose size is bounded by the brand catalogue; the
  reported units are therefore exact and the share threshold sits midway between the
  must-report and must-not-report bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskbook.functions.lineage import materialize

QUANTILES = (0.25, 0.5, 0.75)
QUANTILE_ACCURACY = 1000
DISTINCT_RSD = 0.01
EXACT_BELOW = 100
# Estimates under this are recounted exactly; at 1% deviation a true count under 100 is
# estimated under 150 with overwhelming probability.
RECOUNT_BELOW = 150
HEAVY_SHARE = 0.005
DISTINCT_COLUMNS = {"n_brands": "Brand", "n_stores": "Store", "n_items": "InventoryId"}


def approx_vendor_sales_quantiles(retail_sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of SalesDollars per vendor code, one row per vendor and q."""
    per_vendor = retail_sales.groupBy("VendorNo").agg(
        F.percentile_approx(F.col("SalesDollars").cast("double"), list(QUANTILES), accuracy).alias("v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("v").alias("value"))
    return per_vendor.select("VendorNo", F.inline(pairs))


def approx_distinct_counts(retail_sales: DataFrame) -> DataFrame:
    """Estimated distinct brands, stores and items per vendor; exact below 100."""
    est = materialize(
        retail_sales.groupBy("VendorNo").agg(
            *[F.approx_count_distinct(c, DISTINCT_RSD).alias(name) for name, c in DISTINCT_COLUMNS.items()]
        )
    )
    counts = est
    for name, column in DISTINCT_COLUMNS.items():
        few = est.where(F.col(name) < RECOUNT_BELOW).select("VendorNo")
        exact = (
            retail_sales.select("VendorNo", column)
            .join(few, "VendorNo", "left_semi")
            .distinct()
            .groupBy("VendorNo")
            .agg(F.count(column).alias("exact"))
        )
        counts = counts.join(exact, "VendorNo", "left").withColumn(name, F.coalesce("exact", name).cast("bigint")).drop("exact")
    return counts


def approx_top_brands(retail_sales: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Brands whose unit sum reaches ``share`` of all units sold (returns subtract)."""
    per_brand = retail_sales.groupBy("Brand").agg(F.sum("SalesQuantity").alias("units"))
    total = per_brand.agg(F.sum("units")).scalar()
    return per_brand.where(F.col("units") >= F.lit(share) * total).select(
        "Brand", "units", (F.col("units") / total).alias("share")
    )


APPROX_TOP_BRANDS_SQL = f"""
WITH per_brand AS (SELECT Brand, CAST(SUM(SalesQuantity) AS BIGINT) AS units FROM retail_sales GROUP BY Brand),
total AS (SELECT SUM(units) AS t FROM per_brand)
SELECT Brand, units, units / t AS share FROM per_brand, total WHERE units >= {HEAVY_SHARE} * t
"""
