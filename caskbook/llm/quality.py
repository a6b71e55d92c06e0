"""Quality rules for texts: fixed limits first, then a classifier with a fixed threshold.

The classifier is a logistic regression on hashed words, word pairs and runs of four bytes, each
group as shares of its total.  It learns from a bounded number of labelled rows; a third of
them only sets the scale that turns its score into a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskbook.llm.cluster import ship_code
from caskbook.llm.words import SLICE_BYTES, hash_words, pieces, shingle_runs, text_bytes
from caskbook.sources.tables import read_table

TRAINING_ROWS = 3000
"""The classifier learns from at most so many labelled rows, those with the smallest id hashes."""

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAST_PROBABILITY = 0.3
"""A text is kept if it is good with at least this probability."""

_SIZE = 1 << 14
_PENALTY = 1e-4
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _shares(numbers: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Mean weight of each text's numbers; 0 for a text without any."""
    sums = np.concatenate([[0.0], np.cumsum(weights[numbers])])
    return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)


def _byte_runs(raw: np.ndarray) -> np.ndarray:
    """A number for each run of four bytes."""
    wide = raw.astype(np.uint32)
    joined = wide[:-3] | (wide[1:-2] << np.uint32(8)) | (wide[2:-1] << np.uint32(16)) | (wide[3:] << np.uint32(24))
    return (joined * np.uint32(0x9E3779B1)) >> np.uint32(32 - 14)


def _grams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Numbers of features and their texts' offsets: words, word pairs, then byte runs by slices."""
    words = hash_words(texts)
    yield 0, (words.hashes >> np.uint64(50)).astype(np.int64), words.offsets
    pairs, offsets = shingle_runs(words, 2)
    yield 1, (pairs >> np.uint64(50)).astype(np.int64), offsets
    raw, ends = text_bytes(texts)
    for at in range(0, len(raw) - 3, SLICE_BYTES):
        runs = _byte_runs(raw[at : at + SLICE_BYTES + 3])
        yield 2, runs, np.clip(ends - at, 0, len(runs))


@dataclass(frozen=True)
class QualityModel:
    """Weights of the three groups of features, and the line from score to log odds."""

    weights: np.ndarray
    slope: float
    shift: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        _, ends = text_bytes(texts)
        size = np.maximum(np.diff(ends), 1)
        score = np.zeros(len(texts))
        for group, numbers, offsets in _grams(texts):
            share = _shares(numbers, offsets, self.weights[group])
            score += share * np.diff(offsets) / size if group == 2 else share
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.shift, -30, 30)))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            text = batch.column("text").slice(at, 1)
            total = np.zeros((3, _SIZE), dtype=np.float32)
            for group, numbers, _ in _grams(text):
                total[group] += np.bincount(numbers, minlength=_SIZE)
            total[:2] /= np.maximum(total[:2].sum(axis=1, keepdims=True), 1)
            total[2] /= max(text_bytes(text)[1][-1], 1)
            found = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [batch.column("good").slice(at, 1), pa.array([found.astype(np.int32)], pa.list_(pa.int32())), pa.array([total.ravel()[found]], pa.list_(pa.float32()))],
                names=["good", "places", "shares"],
            )


def _fitted(likeness: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Weights of the rows in a penalised logistic regression, by Newton's method."""
    score = np.zeros(len(good))
    rows = np.zeros(len(good))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        spread = np.maximum(p * (1 - p), 1e-3)
        rows = np.linalg.solve(likeness + np.diag(_PENALTY / spread), score + (good - p) / spread)
        before, score = score, likeness @ rows
        if np.abs(score - before).max() < 1e-4:
            break
    return rows


def _calibrated(score: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the log odds of ``good``, with targets drawn in a little for few rows."""
    n_good, n_bad = good.sum(), len(good) - good.sum()
    target = np.where(good > 0, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    columns, line = np.stack([score, np.ones_like(score)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(columns @ line, -30, 30)))
        curve = columns.T @ (columns * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2)
        line += np.clip(np.linalg.solve(curve, columns.T @ (target - p)), -5, 5)
    return float(line[0]), float(line[1])


def train_quality_model(labelled: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn from ``text`` and ``good`` (1 or 0) of at most ``rows`` rows.

    Rows with a null teach nothing.  If all rows have one label, or there are none, every text is
    good with the same probability, which is 1 without any row.
    """
    ship_code(labelled.sparkSession)
    known = labelled.where("text is not null and good is not null").select("text", F.col("good").cast("int").alias("good")).limit(rows)
    table = known.mapInArrow(_features, "good int, places array<int>, shares array<float>").toArrow()
    good = table["good"].to_numpy().astype(float)
    if len(set(good)) < 2:
        return QualityModel(np.zeros((3, _SIZE)), 0.0, 30.0 if not len(good) or good[0] else -30.0)
    places = [np.asarray(x.values) for x in table["places"]]
    shares = [np.asarray(x.values) for x in table["shares"]]
    fit = np.arange(len(good)) % 3 < 2
    likeness = np.ones((len(good), len(good)))
    for start in range(0, 3 * _SIZE, 4096):
        dense = np.zeros((len(good), 4096), dtype=np.float32)
        for row, (place, share) in enumerate(zip(places, shares)):
            a, b = np.searchsorted(place, [start, start + 4096])
            dense[row, place[a:b] - start] = share[a:b]
        likeness += dense @ dense.T
    rows_weight = _fitted(likeness[np.ix_(fit, fit)], good[fit])
    weights = np.zeros(3 * _SIZE)
    for row, weight in zip(np.flatnonzero(fit), rows_weight):
        weights[places[row]] += weight * shares[row]
    slope, shift = _calibrated((likeness[np.ix_(~fit, fit)] - 1) @ rows_weight, good[~fit])
    return QualityModel(weights.reshape(3, _SIZE), slope, shift)


def text_measures(texts: pa.Array) -> dict[str, list[int] | np.ndarray]:
    """The counts that the fixed limits use, and how repetitive and noisy the texts are."""
    words = hash_words(texts, lower=False)
    raw, ends = text_bytes(texts)
    n_words = np.diff(words.offsets)
    chars, symbols, lines, repeated = [], [], [], []
    triples, offsets = shingle_runs(words, 3)
    for i, text in enumerate(texts):
        own = raw[ends[i] : ends[i + 1]]
        chars.append(int(np.count_nonzero(((own & 0xC0) != 0x80) & ~_SPACE[own])))
        symbols.append(int(np.count_nonzero(_SYMBOL[own])))
        seen = [line for line in (text.as_py() or "").split("\n") if line.strip(" \t\n\v\f\r")]
        lines.append(len(seen) - len(set(seen)))
        runs = triples[offsets[i] : offsets[i + 1]]
        in_order = np.argsort(runs, kind="stable")
        same = runs[in_order][1:] == runs[in_order][:-1]
        if n_words[i] < 4 or not same.any():
            repeated.append(0)
            continue
        covered = np.zeros(n_words[i], dtype=bool)
        twice = np.unique(np.concatenate([in_order[1:][same], in_order[:-1][same]]))
        for step in range(3):
            covered[twice + step] = True
        repeated.append(int(covered.sum()))
    return {"n_words": n_words, "word_chars": chars, "n_symbols": symbols, "n_dup_lines": lines, "n_repeat_words": repeated}


def _measured(model: QualityModel) -> Callable[[Column], Column]:
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            parts: dict[str, list] = {name: [] for name in (*_COUNTED, "probability")}
            for piece in pieces(iter([pa.RecordBatch.from_arrays([column], names=["text"])])):
                texts = piece.column("text")
                for name, values in {**text_measures(texts), "probability": model.probabilities(texts)}.items():
                    parts[name].extend(values)
            kinds = [*(pa.int64() for _ in _COUNTED), pa.float64()]
            yield pa.StructArray.from_arrays([pa.array(v, k) for v, k in zip(parts.values(), kinds)], names=list(parts))

    return F.arrow_udf(measure, ", ".join(f"{name} long" for name in _COUNTED) + ", probability double")


def quality_verdicts(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Per document its measures, whether a fixed limit fails it, and whether it is kept.

    A text fails with fewer than 50 words, or if more than half of its words stand in runs of three
    words that it repeats.  Others are kept if the model finds them good with a probability of at
    least 0.3.  A null or blank text has no words and fails.
    """
    ship_code(documents.sparkSession)
    found = documents.select("doc_id", _measured(model)(F.col("text")).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return found.select(
        "doc_id", *_COUNTED, failed.alias("base_failed"), (~failed & (F.col("probability") >= LEAST_PROBABILITY)).alias("kept"), "probability"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every row of ``documents``, learned from the quality labels in ``labels``."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("good"))
    sample = F.broadcast(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))
    model = train_quality_model(documents.join(sample, "doc_id").orderBy(F.xxhash64("doc_id", "text")))
    return quality_verdicts(documents, model)
