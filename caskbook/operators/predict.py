"""Regressions of a summary row's sales dollars from its purchase measures, on Spark MLlib.

Label: TotalSalesDollars.  Features: PurchasePrice, ActualPrice, Volume, TotalPurchaseQuantity,
TotalPurchaseDollars and FreightCost; nothing derived from sales is a feature.  The held-out
set is about a fifth of the rows, chosen by a hash of (VendorNumber, Brand, PurchasePrice), so
the split is the same on every run and on any cluster layout.

Models: ordinary least squares with an intercept, a random forest and gradient-boosted trees,
both trees with fixed seeds.  MLlib trains all three as distributed jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABEL = "TotalSalesDollars"
FEATURES = ["PurchasePrice", "ActualPrice", "Volume", "TotalPurchaseQuantity", "TotalPurchaseDollars", "FreightCost"]
ROW_KEY = ["VendorNumber", "Brand", "PurchasePrice"]
TEST_SHARE = 0.2
SEED = 42
MODELS = ("linear", "random_forest", "boosted_trees")


def test_fraction(*cols: str) -> Column:
    """A repeatable pseudo-random number in [0, 1) from a 64-bit hash of the key columns."""
    return F.xxhash64(*cols).cast("double") / float(2**64) + 0.5


def split(summary: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """The summary rows with a boolean ``is_test`` column."""
    rows = summary.select(*ROW_KEY, *[c for c in FEATURES if c not in ROW_KEY], LABEL)
    return rows.withColumn("is_test", test_fraction(*ROW_KEY) < test_share)


def estimator(model: str):
    if model == "linear":
        return LinearRegression(featuresCol="features", labelCol=LABEL, regParam=0.0, elasticNetParam=0.0, solver="normal")
    if model == "random_forest":
        return RandomForestRegressor(featuresCol="features", labelCol=LABEL, numTrees=40, maxDepth=8, seed=SEED)
    if model == "boosted_trees":
        return GBTRegressor(featuresCol="features", labelCol=LABEL, maxIter=25, maxDepth=5, stepSize=0.15, seed=SEED)
    raise ValueError(f"model must be one of {MODELS}")


def fit(train: DataFrame, model: str) -> PipelineModel:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    return Pipeline(stages=[assembler, estimator(model)]).fit(train)


def test_predictions(fitted: PipelineModel, test: DataFrame) -> DataFrame:
    """One row per held-out row: its key, the label and the prediction."""
    return fitted.transform(test).select(*ROW_KEY, LABEL, F.col("prediction").cast("double").alias("prediction"))


def regression_metrics(predictions: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """n, MAE, RMSE and R2 (1 - residual over total sum of squares; null when labels are equal)."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    mean_y = predictions.agg(F.avg(y)).scalar()
    agg = predictions.agg(
        F.count("*").alias("n"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.sqrt(F.avg(F.pow(y - p, 2))).alias("rmse"),
        F.sum(F.pow(y - p, 2)).alias("ss_res"),
        F.sum(F.pow(y - mean_y, 2)).alias("ss_tot"),
    )
    return agg.select("n", "mae", "rmse", F.when(F.col("ss_tot") > 0, 1 - F.col("ss_res") / F.col("ss_tot")).alias("r2"))


REGRESSION_METRICS_SQL_BODY = """
SELECT COUNT(*) AS n, AVG(ABS(y - p)) AS mae, SQRT(AVG((y - p) * (y - p))) AS rmse,
       CASE WHEN SUM((y - (SELECT AVG(y) FROM preds)) ^ 2) > 0
            THEN 1 - SUM((y - p) ^ 2) / SUM((y - (SELECT AVG(y) FROM preds)) ^ 2) END AS r2
FROM preds
"""
