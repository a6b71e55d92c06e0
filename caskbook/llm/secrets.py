"""Secrets in texts: candidates by shape, and a random forest that drops false findings.

A candidate is a run of at least 16 letters and digits, also one with the signs that keys use, or a
value of any length that is quoted after or assigned to a word such as password.  The forest looks at
its length, at how its characters change between letters and digits, at how much of it common words
cover, at where it was found and at the words beside it, and learns from labelled findings.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskbook.llm.personal_data import located

PLAIN = r"(?<![A-Za-z0-9])[A-Za-z0-9]{16,}+"

# Dots count only between other characters, and equals signs only as padding at the end.
SIGNED = r"(?<![A-Za-z0-9_/+-])(?=[_/+-]*+[A-Za-z0-9])(?=[A-Za-z0-9_/+.=-]{16})(?=(?:\.?[A-Za-z0-9_/+-]){16}|[A-Za-z0-9_/+-]{14}[A-Za-z0-9_/+=-]=)[A-Za-z0-9_/+-]++(?:\.[A-Za-z0-9_/+-]++)*+={0,2}+"

_NAMED = (
    r"(?i)(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credential|(?:api|access|private)[_-]?key)[A-Za-z0-9_-]*+[\"'\]]*+[\x20\t]*+"
    r"(?:(?::=|=>|==|[:=])[\x20\t]*+|(?=[\"']))"
)
ASSIGNED = _NAMED + r"(?:\"[^\"\\\r\n]*+(?:\\.[^\"\\\r\n]*+)*+|'[^'\\\r\n]*+(?:\\.[^'\\\r\n]*+)*+|[^\s\"',;]++)"

LEAST_PROBABILITY = 0.5
FEATURES = ["size", "digits", "capitals", "changes", "signs", "covered", "path", "before", "behind"]

# Words that names and plain text often hold, but random keys hardly ever.
COMMON_WORDS = ("and", "data", "example", "file", "for", "image", "index", "name", "page", "test", "text", "the", "user", "version", "with")


def _value_only(span: Column) -> Column:
    """The place of the value in a match of ``ASSIGNED``."""
    value = F.regexp_replace(span["value"], "^" + _NAMED + "[\"']?", "")
    return F.struct((span["end"] - F.length(value)).alias("start"), span["end"].alias("end"), value.alias("value"))


def secret_candidates(documents: DataFrame) -> DataFrame:
    """All candidates in ``text``: ``doc_id``, ``start``, ``end``, ``candidate`` and the forest's features.

    ``path`` tells where a text comes from.  Null and empty texts have none.  Candidates can overlap:
    a run of letters and digits within a longer candidate is one too.
    """
    patterns = {"plain": PLAIN, "signed": SIGNED, "assigned": ASSIGNED}
    matches = {name: F.regexp_extract_all("text", F.lit(pattern), F.lit(0)) for name, pattern in patterns.items()}
    # Most texts hold no part of such a word, and this is much faster to see than that the pattern fails.
    named = reduce(or_, (F.lower("text").contains(part) for part in ("pass", "pwd", "secret", "token", "credential", "key")))
    matches["assigned"] = F.when(named, matches["assigned"]).otherwise(F.expr("cast(array() as array<string>)"))
    found = documents.where("text <> ''").select("doc_id", "path", "text", *(found.alias(name) for name, found in matches.items()))
    placed = found.select("doc_id", "path", "text", *(located(F.col("text"), p, F.col(name)).alias(name) for name, p in patterns.items()))
    values = F.filter(F.transform("assigned", _value_only), lambda s: s["value"] != "")
    places = placed.select("doc_id", "path", "text", F.array_distinct(F.concat("plain", "signed", values)).alias("places"))
    each = places.select("doc_id", "path", "text", F.explode("places").alias("p")).select(
        "doc_id",
        "path",
        F.col("p.start").alias("start"),
        F.col("p.end").alias("end"),
        F.col("p.value").alias("candidate"),
        F.substring("text", F.greatest(F.col("p.start") - 23, F.lit(1)), F.least(F.col("p.start"), F.lit(24))).alias("left"),
        F.substring("text", F.col("p.end") + 1, F.lit(24)).alias("right"),
    )
    size = F.length("candidate")
    share = lambda pattern: F.regexp_count("candidate", F.lit(pattern)) / size
    words = "|".join(COMMON_WORDS)
    return each.select(
        "doc_id",
        "start",
        "end",
        "candidate",
        F.coalesce("path", F.lit("")).alias("path"),
        size.cast("double").alias("size"),
        share("[0-9]").alias("digits"),
        share("[A-Z]").alias("capitals"),
        share("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]").alias("changes"),
        share("[^A-Za-z0-9]").alias("signs"),
        (1 - F.length(F.regexp_replace(F.lower("candidate"), words, "")) / size).alias("covered"),
        F.lower(F.regexp_extract("left", r"([A-Za-z]*)[^A-Za-z]*$", 1)).alias("before"),
        F.lower(F.regexp_extract("right", r"^[^A-Za-z]*([A-Za-z]*)", 1)).alias("behind"),
    )


def train_secret_model(findings: DataFrame) -> PipelineModel | None:
    """Learn from candidates with ``label`` 1 for a secret and 0 for a false finding.

    Without any secret among them there is nothing to learn, and no model.
    """
    if findings.where("label = 1").isEmpty():
        return None
    hashed = FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=512)
    forest = RandomForestClassifier(numTrees=20, maxDepth=6, seed=7, featureSubsetStrategy="0.3", labelCol="label")
    return Pipeline(stages=[hashed, forest]).fit(findings)


def confirmed_secrets(candidates: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Candidates that are secrets with a probability of at least 0.5; none without a model."""
    if model is None:
        scored = candidates.where("false").withColumn("score", F.lit(0.0))
    else:
        scored = model.transform(candidates).withColumn("score", vector_to_array("probability")[1])
    return scored.where(F.col("score") >= LEAST_PROBABILITY).select("doc_id", "start", "end", "candidate", F.col("score").alias("probability"))
