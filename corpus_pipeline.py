"""From raw documents to token ids for training, in five stages.

Texts in no language go; of near duplicates one stays; documents that contain benchmark items go;
personal data are masked; what is left is encoded.  Each stage is written as Parquet and read again
by the next, so a lost executor repeats a part of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from caskbook.llm.benchmarks import without_benchmark_items
from caskbook.llm.cluster import small_batches, stored
from caskbook.llm.languages import in_known_languages
from caskbook.llm.near_duplicates import without_near_duplicates
from caskbook.llm.personal_data import sanitised
from caskbook.llm.pieces_bpe import read_model, tokenised
from caskbook.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language."""
    small_batches(spark)
    return in_known_languages(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    small_batches(spark)
    return without_near_duplicates(docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the table ``benchmark``."""
    small_batches(spark)
    return without_benchmark_items(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked in their texts."""
    return sanitised(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, with a digest of the text that they decode to."""
    small_batches(spark)
    return tokenised(docs, read_model(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("identify_language", identify_language),
    ("remove_near_duplicates", remove_near_duplicates),
    ("remove_benchmark_items", remove_benchmark_items),
    ("mask_personal_data", mask_personal_data),
    ("encode_texts", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
