from __future__ import annotations

from pyspark.sql import functions as F

from caskbook.operators import predict as M
from caskbook.plans import predict_jobs as J
from caskbook.plans.summary_jobs import summary_frame


def test_split_is_repeatable_and_near_a_fifth(spark, sf01):
    a = M.split(summary_frame(spark, sf01)).where("is_test").select(*M.ROW_KEY).collect()
    b = M.split(summary_frame(spark, sf01)).where("is_test").select(*M.ROW_KEY).collect()
    n = summary_frame(spark, sf01).count()
    assert sorted(a) == sorted(b) and 0.12 * n <= len(a) <= 0.28 * n


def test_models_beat_the_training_mean(spark, sf01, scratch_dir):
    metrics = {r.model: r for r in J.predict_vendor_sales(spark, sf01, store_dir=f"{scratch_dir}/mstore").collect()}
    n = summary_frame(spark, sf01).count()
    assert set(metrics) == set(M.MODELS)
    for r in metrics.values():
        assert r.n_train + r.n_test == n and 0 <= r.mae <= r.rmse and 0 < r.r2 <= 1
    stored = spark.table("vendor_sales_predictions")
    assert stored.groupBy("model").count().count() == 3


def test_forest_predictions_stay_within_training_labels(spark, sf01):
    rows = M.split(summary_frame(spark, sf01))
    lo, hi = rows.where(~F.col("is_test")).agg(F.min(M.LABEL), F.max(M.LABEL)).first()
    preds = J.predict_sales_forest(spark, sf01)
    p_lo, p_hi = preds.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= p_lo and p_hi <= hi
    again = J.predict_sales_forest(spark, sf01)
    assert sorted(preds.collect()) == sorted(again.collect())


def test_metrics_small_case(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "y double, p double")
    r = M.regression_metrics(df, "y", "p").collect()[0]
    assert r.n == 3 and abs(r.mae - 2 / 3) < 1e-12 and abs(r.rmse - (2 / 3) ** 0.5) < 1e-12 and abs(r.r2) < 1e-12
    flat = spark.createDataFrame([(1.0, 2.0), (1.0, 0.0)], "y double, p double")
    assert M.regression_metrics(flat, "y", "p").collect()[0].r2 is None
