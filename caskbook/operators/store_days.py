"""Days on which a store sent far fewer or far more sales lines than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskbook.functions.columns import sales_day
from caskbook.functions.lineage import materialize

WEEKS = 8
"""A day is compared with the same weekday of so many weeks before; an even number."""


def store_day_alerts(retail_sales: DataFrame) -> DataFrame:
    """Store days whose number of lines differs from the usual one by more than chance explains.

    Usual is the median of the same weekday in the weeks before.  Days without lines count as 0 and are judged
    too, up to the latest sales day of any store.
    """
    counts = materialize(
        retail_sales.groupBy("Store", sales_day("SalesDate").alias("ds")).agg(F.count("*").alias("lines")).where("ds is not null")
    )
    last_day = counts.agg(F.max("ds")).scalar()
    stores = counts.groupBy("Store").agg(F.min("ds").alias("first"))
    calendar = stores.select("Store", "first", F.explode(F.sequence("first", last_day)).alias("ds"))
    days = calendar.join(counts, ["Store", "ds"], "left").withColumn("n_lines", F.coalesce("lines", F.lit(0)))
    weeks_before = Window.partitionBy("Store", F.weekday("ds")).orderBy("ds").rowsBetween(-WEEKS, -1)
    judged = days.withColumn("usual", F.sort_array(F.collect_list("n_lines").over(weeks_before))).where(F.datediff("ds", "first") >= 7 * WEEKS)
    median = (F.col("usual")[WEEKS // 2 - 1] + F.col("usual")[WEEKS // 2]) / 2
    usual = F.col("UsualLines")
    return (
        judged.select("Store", "ds", "n_lines", median.alias("UsualLines"))
        .where(F.abs(F.col("n_lines") - usual) > 3 * F.sqrt(usual + 1))
        .withColumn("status", F.when(F.col("n_lines") == 0, "missing").when(F.col("n_lines") < usual, "low").otherwise("high"))
    )


STORE_DAY_ALERTS_SQL = """
WITH counts AS (
    SELECT Store, ds, COUNT(*) AS n FROM (
        SELECT Store, CASE WHEN regexp_matches(SalesDate, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           THEN CAST(try_strptime(substr(SalesDate, 1, 10), '%Y-%m-%d') AS DATE) END AS ds FROM retail_sales
    ) WHERE ds IS NOT NULL GROUP BY Store, ds
), calendar AS (
    SELECT Store, first, CAST(UNNEST(generate_series(first, (SELECT MAX(ds) FROM counts), INTERVAL 1 DAY)) AS DATE) AS ds
    FROM (SELECT Store, MIN(ds) AS first FROM counts GROUP BY Store)
), days AS (SELECT Store, first, ds, COALESCE(n, 0) AS n_lines FROM calendar LEFT JOIN counts USING (Store, ds)),
judged AS (
    SELECT d.Store, d.ds, d.n_lines, MEDIAN(b.n_lines) AS UsualLines
    FROM days d JOIN days b ON b.Store = d.Store AND d.ds - b.ds BETWEEN 7 AND 56 AND (d.ds - b.ds) % 7 = 0
    WHERE d.ds - d.first >= 56 GROUP BY d.Store, d.ds, d.n_lines
)
SELECT *, CASE WHEN n_lines = 0 THEN 'missing' WHEN n_lines < UsualLines THEN 'low' ELSE 'high' END AS status
FROM judged WHERE ABS(n_lines - UsualLines) > 3 * SQRT(UsualLines + 1)
"""
