"""Distributions, correlations and tests over the vendor summary, as tables.

Charts of the analysis become the tables they draw: describe statistics, 30-bin histograms,
Gaussian density curves, box-plot statistics and a correlation matrix.  Numeric columns are
unpivoted into (column_name, value) rows so one grouped aggregation serves every column.

Exact quantiles (``percentile``) hold a group's values in memory.  That suits the summary,
which is bounded by the price list; use ``percentile_approx`` for unbounded inputs.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskbook.functions.columns import finite, nan_to_null, signed_ratio
from caskbook.functions.shipping import ship_by_value
from caskbook.functions.lineage import materialize
from caskbook.functions.student_t import t_quantile, t_two_sided_p
from caskbook.operators.summary import NUMERIC_SUMMARY_COLUMNS, with_summary_sql

BINS = 30
KDE_POINTS = 200


def long_values(df: DataFrame, columns: list[str], *keys: str) -> DataFrame:
    """Unpivot ``columns`` of ``df`` into (keys..., column_name, value double) rows."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
    )
    return df.select(*keys, F.inline(pairs))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def describe_numeric(summary: DataFrame, columns: list[str] = NUMERIC_SUMMARY_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per numeric column.

    Infinities take part under IEEE arithmetic; a NaN outcome is reported as null.
    """
    v = F.col("value")
    q = F.percentile(v, [0.25, 0.5, 0.75])
    stats = long_values(summary, columns).groupBy("column_name").agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        q.alias("q"),
        F.max(v).alias("max"),
    )
    return stats.select(
        "column_name",
        "count",
        nan_to_null(F.col("mean")).alias("mean"),
        nan_to_null(F.col("std")).alias("std"),
        "min",
        nan_to_null(F.col("q")[0]).alias("q25"),
        nan_to_null(F.col("q")[1]).alias("q50"),
        nan_to_null(F.col("q")[2]).alias("q75"),
        "max",
    )


def distribution_sources(summary: DataFrame, filtered: DataFrame, segments: DataFrame) -> DataFrame:
    """(source, column_name, value) finite values drawn by the histograms and density curves."""
    frames = [
        long_values(summary, NUMERIC_SUMMARY_COLUMNS).select(F.lit("summary").alias("source"), "*"),
        long_values(filtered, NUMERIC_SUMMARY_COLUMNS).select(F.lit("filtered").alias("source"), "*"),
        segments.select(
            F.col("segment").alias("source"),
            F.lit("ProfitMargin").alias("column_name"),
            F.col("ProfitMargin").cast("double").alias("value"),
        ),
    ]
    return _union(frames).where(finite("value"))


def histograms(values: DataFrame, bins: int = BINS) -> DataFrame:
    """Equal-width histograms per (source, column_name), empty bins included.

    Bin b covers [lo + b*w, lo + (b+1)*w) with w = (hi - lo) / bins; the last bin also holds
    hi, and a constant column is widened to [lo - 0.5, hi + 0.5].
    """
    keys = ["source", "column_name"]
    bounds = values.groupBy(*keys).agg(F.min("value").alias("lo0"), F.max("value").alias("hi0"))
    same = F.col("lo0") == F.col("hi0")
    bounds = bounds.select(
        *keys,
        F.when(same, F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(same, F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    lo, w, v = F.col("lo"), F.col("w"), F.col("value")
    raw = F.least(F.greatest(F.floor((v - lo) / w).cast("int"), F.lit(0)), F.lit(bins - 1))
    fixed = (
        F.when(v < lo + raw * w, raw - 1)
        .when((raw < bins - 1) & (v >= lo + (raw + 1) * w), raw + 1)
        .otherwise(raw)
    )
    counts = (
        values.join(F.broadcast(bounds), keys)
        .groupBy(*keys, fixed.alias("bin"))
        .agg(F.count("*").alias("n"))
    )
    grid = bounds.select(*keys, "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, keys + ["bin"], "left").select(
        *keys,
        "bin",
        (lo + F.col("bin") * w).alias("lower"),
        (lo + (F.col("bin") + 1) * w).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def kde_curves(values: DataFrame, points: int = KDE_POINTS, bins: int = BINS) -> DataFrame:
    """Gaussian density over each histogram, scaled to counts.

    Bandwidth h = s * n^(-1/5) (Scott's rule, s the sample deviation); density is evaluated at
    ``points`` evenly spaced points from the least to the greatest value.  Equal values are
    counted once with a weight, and per-point sums are partially aggregated before the shuffle.
    """
    keys = ["source", "column_name"]
    stats = (
        values.groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.stddev_samp("value").alias("s"),
            F.min("value").alias("lo"),
            F.max("value").alias("hi"),
        )
        .where((F.col("n") >= 2) & (F.col("s") > 0))
        .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    )
    weighted = values.groupBy(*keys, "value").agg(F.count("*").alias("k"))
    x = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / (points - 1)
    kernel = F.col("k") * F.exp(-F.pow(F.col("x") - F.col("value"), 2) / (2 * F.col("h") * F.col("h")))
    sums = (
        weighted.join(F.broadcast(stats), keys)
        .select(*keys, "value", "k", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"), "lo", "hi")
        .withColumn("x", x)
        .groupBy(*keys, "point")
        .agg(F.sum(kernel).alias("ksum"))
    )
    out = sums.join(F.broadcast(stats), keys)
    density = F.col("ksum") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))
    return out.select(
        *keys,
        "point",
        x.alias("x"),
        density.alias("density"),
        (density * F.col("n") * (F.col("hi") - F.col("lo")) / bins).alias("scaled"),
    )


def box_stats(values: DataFrame) -> DataFrame:
    """Quartiles, whiskers at the furthest values within 1.5 IQR, and outlier counts.

    ``values`` has (column_name, group_name, value) rows of finite values.
    """
    keys = ["column_name", "group_name"]
    q = values.groupBy(*keys).agg(F.count("*").alias("n"), F.percentile("value", [0.25, 0.5, 0.75]).alias("q"))
    q = q.select(*keys, "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    iqr = F.col("q3") - F.col("q1")
    fences = q.withColumn("lo_f", F.col("q1") - 1.5 * iqr).withColumn("hi_f", F.col("q3") + 1.5 * iqr)
    v = F.col("value")
    agg = (
        values.join(F.broadcast(fences.select(*keys, "lo_f", "hi_f")), keys)
        .groupBy(*keys)
        .agg(
            F.min(F.when(v >= F.col("lo_f"), v)).alias("lower_whisker"),
            F.max(F.when(v <= F.col("hi_f"), v)).alias("upper_whisker"),
            F.count_if((v < F.col("lo_f")) | (v > F.col("hi_f"))).alias("n_outliers"),
        )
    )
    return q.join(agg, keys).select(*keys, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers")


def box_values(summary: DataFrame, export: DataFrame) -> DataFrame:
    """Finite values per box: each numeric summary column ('all') and unit price per order size."""
    per_column = long_values(summary, NUMERIC_SUMMARY_COLUMNS).select("column_name", F.lit("all").alias("group_name"), "value")
    unit = export.select(
        F.lit("UnitPurchasePrice").alias("column_name"),
        F.col("OrderSize").alias("group_name"),
        F.col("UnitPurchasePrice").cast("double").alias("value"),
    )
    return per_column.unionByName(unit).where(finite("value"))


MOMENT_SCHEMA = "col_a string, col_b string, n bigint, mean_a double, mean_b double, m2a double, m2b double, cab double, low_a double, high_a double, low_b double, high_b double"


def _pair_moments(columns: list[str]):
    """Moments and extremes of every column pair over rows finite in both, for each Arrow batch."""
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]

    def moments(batches):
        for frame in batches:
            x = frame.to_numpy(dtype=float, na_value=np.nan)
            ok = np.isfinite(x)
            rows = []
            for i, j in pairs:
                mask = ok[:, i] & ok[:, j]
                n = int(mask.sum())
                if n == 0:
                    continue
                a, b = x[mask, i], x[mask, j]
                ma, mb = a.mean(), b.mean()
                da, db = a - ma, b - mb
                moments_of_pair = (n, ma, mb, float(da @ da), float(db @ db), float(da @ db))
                rows.append((columns[i], columns[j], *moments_of_pair, a.min(), a.max(), b.min(), b.max()))
            if rows:
                yield pd.DataFrame(rows, columns=[field.split()[0] for field in MOMENT_SCHEMA.split(", ")])

    return moments


def correlation_matrix(filtered: DataFrame, columns: list[str] = NUMERIC_SUMMARY_COLUMNS) -> DataFrame:
    """Pearson correlation for every ordered pair of columns, over rows finite in both.

    Each Arrow batch gives the pairs' counts, means and centred sums of squares and products
    in one vectorised pass; batches are then merged with Chan's parallel formulas in Spark
    aggregations, so the result is numerically stable and does not depend on partitioning.
    Null with fewer than two such rows or a constant column; clipped to [-1, 1].
    """
    values = filtered.select(*[F.col(c).cast("double").alias(c) for c in columns])
    parts = materialize(values.mapInPandas(_pair_moments(list(columns)), MOMENT_SCHEMA))
    keys = ["col_a", "col_b"]
    n = F.col("n").cast("double")
    means = parts.groupBy(*keys).agg(
        F.sum("n").alias("n_all"),
        (F.sum(n * F.col("mean_a")) / F.sum(n)).alias("mean_a_all"),
        (F.sum(n * F.col("mean_b")) / F.sum(n)).alias("mean_b_all"),
    )
    da, db = F.col("mean_a") - F.col("mean_a_all"), F.col("mean_b") - F.col("mean_b_all")
    merged = parts.join(means, keys).groupBy(*keys, "n_all").agg(
        F.sum(F.col("m2a") + n * da * da).alias("m2a_all"),
        F.sum(F.col("m2b") + n * db * db).alias("m2b_all"),
        F.sum(F.col("cab") + n * da * db).alias("cab_all"),
        # Rounding can leave a constant column a tiny sum of squares; its extremes are exact.
        ((F.max("high_a") > F.min("low_a")) & (F.max("high_b") > F.min("low_b"))).alias("vary"),
    )
    ok = (F.col("n_all") >= 2) & F.col("vary") & (F.col("m2a_all") > 0) & (F.col("m2b_all") > 0)
    r = F.col("cab_all") / F.sqrt(F.col("m2a_all") * F.col("m2b_all"))
    corr = merged.select(*keys, F.when(ok, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).alias("corr"))
    mirrored = corr.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "corr"
    )
    grid = F.array(*[F.lit(c) for c in columns])
    every_pair = parts.agg(F.count("*").alias("rows")).select(F.explode(grid).alias("col_a")).select(
        "col_a", F.explode(grid).alias("col_b")
    )
    return every_pair.join(corr.unionByName(mirrored), keys, "left").select(*keys, "corr")


def margin_confidence_interval(segments: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Mean margin per segment with a t-based confidence interval (sample deviation, n-1)."""
    m = F.col("ProfitMargin").cast("double")
    stats = segments.groupBy("segment").agg(
        F.count(m).alias("n"), F.avg(m).alias("mean"), F.stddev_samp(m).alias("std")
    )
    ok = F.col("n") >= 2
    half = t_quantile(F.lit((1 + confidence) / 2), F.col("n") - 1) * F.col("std") / F.sqrt(F.col("n"))
    return stats.select(
        "segment",
        "n",
        "mean",
        F.when(ok, F.col("std")).alias("std"),
        F.when(ok, F.col("mean") - half).alias("lower"),
        F.when(ok, F.col("mean") + half).alias("upper"),
    )


def margin_welch_t_test(segments: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Welch's unequal-variance t test of 'top' against 'low' margins, two-sided."""
    m = F.col("ProfitMargin").cast("double")
    top, low = F.col("segment") == "top", F.col("segment") == "low"
    s = segments.agg(
        F.count(F.when(top, m)).alias("n_top"),
        F.count(F.when(low, m)).alias("n_low"),
        F.avg(F.when(top, m)).alias("mean_top"),
        F.avg(F.when(low, m)).alias("mean_low"),
        F.var_samp(F.when(top, m)).alias("v_top"),
        F.var_samp(F.when(low, m)).alias("v_low"),
    )
    a = signed_ratio("v_top", "n_top")
    b = signed_ratio("v_low", "n_low")
    ok = (F.col("n_top") >= 2) & (F.col("n_low") >= 2)
    t = signed_ratio(F.col("mean_top") - F.col("mean_low"), F.sqrt(a + b))
    dof = signed_ratio(
        F.pow(a + b, 2), F.pow(a, 2) / (F.col("n_top") - 1) + F.pow(b, 2) / (F.col("n_low") - 1)
    )
    tested = s.select("n_top", "n_low", "mean_top", "mean_low", F.when(ok, t).alias("t"), F.when(ok, dof).alias("df"))
    p = F.when(F.col("t").isNotNull() & F.col("df").isNotNull(), t_two_sided_p(F.col("t"), F.col("df")))
    with_p = tested.withColumn("p_value", nan_to_null(p))
    return with_p.withColumn("reject", F.col("p_value") < alpha)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).


def long_values_sql(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM {table}" for c in columns
    )


def _nan_null(e: str) -> str:
    return f"CASE WHEN isnan({e}) THEN NULL ELSE {e} END"


DESCRIBE_NUMERIC_SQL_BODY = f"""
, long AS ({long_values_sql("vendor_sales_summary", NUMERIC_SUMMARY_COLUMNS)})
SELECT column_name, COUNT(value) AS count, {_nan_null("AVG(value)")} AS mean,
       CASE WHEN COUNT(value) < 2 OR MIN(value) = '-Infinity'::DOUBLE OR MAX(value) = 'Infinity'::DOUBLE
            THEN NULL ELSE STDDEV_SAMP(value) END AS std,
       MIN(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
       quantile_cont(value, 0.75) AS q75, MAX(value) AS max
FROM long GROUP BY column_name
"""

DESCRIBE_NUMERIC_SQL = with_summary_sql(DESCRIBE_NUMERIC_SQL_BODY)


ship_by_value(__name__)


def _isfinite_sql(e: str) -> str:
    return f"({e} IS NOT NULL AND isfinite({e}))"


_SEGMENTS_CTE = """
seg_q AS (
    SELECT quantile_cont(TotalSalesDollars, 0.25) AS q25, quantile_cont(TotalSalesDollars, 0.75) AS q75
    FROM filtered_summary
),
segments AS (
    SELECT 'top' AS segment, ProfitMargin FROM filtered_summary, seg_q WHERE TotalSalesDollars >= q75
    UNION ALL
    SELECT 'low', ProfitMargin FROM filtered_summary, seg_q WHERE TotalSalesDollars <= q25
)"""

_DISTRIBUTION_CTE = f"""
{_SEGMENTS_CTE.strip()},
dist AS (
    SELECT * FROM (
        SELECT 'summary' AS source, * FROM ({long_values_sql("vendor_sales_summary", NUMERIC_SUMMARY_COLUMNS)})
        UNION ALL
        SELECT 'filtered', * FROM ({long_values_sql("filtered_summary", NUMERIC_SUMMARY_COLUMNS)})
        UNION ALL
        SELECT segment, 'ProfitMargin', CAST(ProfitMargin AS DOUBLE) FROM segments
    ) WHERE {_isfinite_sql("value")}
)"""

NUMERIC_HISTOGRAMS_SQL = with_summary_sql(f"""
, {_DISTRIBUTION_CTE.strip()},
b0 AS (SELECT source, column_name, MIN(value) AS lo0, MAX(value) AS hi0 FROM dist GROUP BY ALL),
bounds AS (
    SELECT source, column_name,
           CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
           CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi
    FROM b0
),
w AS (SELECT *, (hi - lo) / {BINS} AS w FROM bounds),
raw AS (
    SELECT d.source, d.column_name, d.value, w.lo, w.w,
           LEAST(GREATEST(CAST(floor((d.value - w.lo) / w.w) AS INTEGER), 0), {BINS - 1}) AS r
    FROM dist d JOIN w ON d.source = w.source AND d.column_name = w.column_name
),
binned AS (
    SELECT source, column_name,
           CASE WHEN value < lo + r * w THEN r - 1
                WHEN r < {BINS - 1} AND value >= lo + (r + 1) * w THEN r + 1 ELSE r END AS bin
    FROM raw
),
counts AS (SELECT source, column_name, bin, COUNT(*) AS n FROM binned GROUP BY ALL)
SELECT w.source, w.column_name, CAST(g.b AS INTEGER) AS bin, w.lo + g.b * w.w AS lower,
       w.lo + (g.b + 1) * w.w AS upper, COALESCE(c.n, 0) AS n
FROM w, range({BINS}) g(b)
LEFT JOIN counts c ON c.source = w.source AND c.column_name = w.column_name AND c.bin = g.b
""")

KDE_CURVES_SQL = with_summary_sql(f"""
, {_DISTRIBUTION_CTE.strip()},
stats AS (
    SELECT source, column_name, COUNT(*) AS n, STDDEV_SAMP(value) AS s, MIN(value) AS lo, MAX(value) AS hi
    FROM dist GROUP BY ALL HAVING COUNT(*) >= 2 AND STDDEV_SAMP(value) > 0
),
grid AS (
    SELECT s.*, s.s * pow(CAST(s.n AS DOUBLE), -0.2) AS h, CAST(g.j AS INTEGER) AS point,
           s.lo + g.j * (s.hi - s.lo) / {KDE_POINTS - 1} AS x
    FROM stats s, range({KDE_POINTS}) g(j)
),
sums AS (
    SELECT g.source, g.column_name, g.point, g.x, g.n, g.h, g.lo, g.hi,
           SUM(exp(-pow(g.x - d.value, 2) / (2 * g.h * g.h))) AS ksum
    FROM grid g JOIN dist d ON d.source = g.source AND d.column_name = g.column_name
    GROUP BY ALL
)
SELECT source, column_name, point, x, ksum / (n * h * sqrt(2 * pi())) AS density,
       ksum / (n * h * sqrt(2 * pi())) * n * (hi - lo) / {BINS} AS scaled
FROM sums
""")


def _corr_pairs_sql() -> str:
    parts = []
    cols = NUMERIC_SUMMARY_COLUMNS
    for i, a in enumerate(cols):
        for b in cols[i:]:
            cond = f"{_isfinite_sql(f'CAST({a} AS DOUBLE)')} AND {_isfinite_sql(f'CAST({b} AS DOUBLE)')}"
            c = f"corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) FILTER (WHERE {cond})"
            e = f"CASE WHEN isnan({c}) THEN NULL ELSE LEAST(GREATEST({c}, -1), 1) END"
            parts.append(f"SELECT '{a}' AS col_a, '{b}' AS col_b, {e} AS corr FROM filtered_summary")
            if a != b:
                parts.append(f"SELECT '{b}', '{a}', {e} FROM filtered_summary")
    return " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = with_summary_sql(_corr_pairs_sql())

