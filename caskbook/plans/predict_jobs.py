"""Training and scoring the sales regressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskbook.operators import predict as M
from caskbook.functions.lineage import materialize
from caskbook.plans.summary_jobs import summary_frame
from caskbook.sources.store import default_store_dir, new_version_path, replace_table


TRAINING_PARTITIONS = 4
"""The summary grows with the price list and not with sales, so more tasks would only add overhead to each tree level."""


def _split(spark: SparkSession, folder: str) -> DataFrame:
    """Training and test rows, always in the same partitions and order.

    The tree models draw rows by their place in a partition, so reruns would differ otherwise.
    """
    rows = M.split(summary_frame(spark, folder))
    return materialize(rows.repartition(TRAINING_PARTITIONS, *M.ROW_KEY).sortWithinPartitions(*rows.columns))


def _predict(spark: SparkSession, folder: str, model: str) -> DataFrame:
    rows = _split(spark, folder)
    fitted = M.fit(rows.where(~F.col("is_test")), model)
    return M.test_predictions(fitted, rows.where("is_test"))


def predict_sales_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions of an ordinary least-squares fit."""
    return _predict(spark, folder, "linear")


def predict_sales_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions of a seeded random forest."""
    return _predict(spark, folder, "random_forest")


def predict_sales_boosted(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions of seeded gradient-boosted trees."""
    return _predict(spark, folder, "boosted_trees")


def predict_vendor_sales(spark: SparkSession, folder: str, store_dir: str | None = None) -> DataFrame:
    """Train all three models, persist them, store held-out predictions, report metrics.

    Models are saved under ``<store>/models/<model>/<version>``; predictions per row and model
    go to stored table ``vendor_sales_predictions``.  Returns one metrics row per model.
    """
    store = store_dir or default_store_dir(spark)
    rows = _split(spark, folder)
    train, test = rows.where(~F.col("is_test")), rows.where("is_test")
    counts = rows.agg(F.count_if(~F.col("is_test")).alias("n_train"), F.count_if("is_test").alias("n_test"))
    preds = []
    for model in M.MODELS:
        fitted = M.fit(train, model)
        fitted.write().save(new_version_path(f"{store}/models", model))
        preds.append(M.test_predictions(fitted, test).withColumn("model", F.lit(model)))
    stored = replace_table(reduce(DataFrame.unionByName, preds), "vendor_sales_predictions", store)
    metrics = [
        M.regression_metrics(stored.where(F.col("model") == m)).select(F.lit(m).alias("model"), "mae", "rmse", "r2")
        for m in M.MODELS
    ]
    return reduce(DataFrame.unionByName, metrics).join(counts).select(
        "model", "n_train", "n_test", "mae", "rmse", "r2"
    )
