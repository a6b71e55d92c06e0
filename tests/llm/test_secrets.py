from __future__ import annotations

import random
import string

from pyspark.sql import functions as F

from caskbook.llm.secrets import confirmed_secrets, secret_candidates, train_secret_model

DOCUMENT = "doc_id long, text string, path string"


def test_nothing_is_confirmed_where_nothing_is_known_as_a_secret(spark):
    # Made-up text without a real secret.
    for rows in ([], [(1, None, None)], [(1, "build 1234567890abcdef1234 is done", "log")]):
        candidates = secret_candidates(spark.createDataFrame(rows, DOCUMENT))
        model = train_secret_model(candidates.withColumn("label", F.lit(0.0)))
        assert model is None and confirmed_secrets(candidates, model).isEmpty()


def test_forest_tells_unseen_keys_from_false_findings(spark):
    # Made-up keys and identifiers in the same sentence; the labels come from how the rows were made.
    rng = random.Random(3)
    key = lambda: "".join(rng.choices(string.ascii_letters + string.digits, k=rng.randint(24, 40)))
    name = lambda: "".join(rng.choice(["table", "report", "vendor", "index", "value", "order"]) for _ in range(4)) + str(rng.randint(1, 99))
    rows = [(i, f"we use {key() if i % 2 else name()} here", "notes") for i in range(400)]
    candidates = secret_candidates(spark.createDataFrame(rows, DOCUMENT)).withColumn("label", (F.col("doc_id") % 2).cast("double"))
    model = train_secret_model(candidates.where("doc_id < 200"))
    unseen = candidates.where("doc_id >= 200")
    found = {r.doc_id for r in confirmed_secrets(unseen, model).collect()}
    right = sum((i in found) == (i % 2 == 1) for i in range(200, 400))
    assert right >= 190
