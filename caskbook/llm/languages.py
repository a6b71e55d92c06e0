"""Language identification with hyperdimensional letter profiles.

Each letter has a random vector of +1 and -1.  A run of three letters is the product of their
vectors, each permuted by its place in the run; a text is the sum over its runs, and a language
the sum over its texts.  A text belongs to the language with the greatest cosine.  Sums over
texts are linear in the counts of runs, so texts are counted first and multiplied once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskbook.llm.cluster import kept, packed, ship_code, unpacked
from caskbook.llm.words import pieces
from caskbook.sources.tables import read_table

DIMENSIONS = 1024
UNKNOWN = "und"

_LETTERS = 64
_RUNS = _LETTERS**3
_PART = 1 << 20
_CELLS = 1 << 20


def _letter_tables() -> tuple[np.ndarray, ...]:
    """The number of every code point's letter, and the letters' vectors in the first, second and third place.

    Numbers are 0 (no letter), 1-26 (a-z) or one of 37 for other letters.  The vectors are random.
    """

    def make() -> tuple[np.ndarray, ...]:
        table = np.zeros(0x110000, dtype=np.uint8)
        for code in range(0x110000):
            if chr(code).isalpha():
                table[code] = code - 96 if 97 <= code <= 122 else 27 + code % 37
        letters = np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.int8), (_LETTERS, DIMENSIONS))
        return table, np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1), letters

    return kept("letters", make)


def run_vectors(runs: np.ndarray) -> np.ndarray:
    """One vector for each run number ``(a * 64 + b) * 64 + c``."""
    _, first, second, third = _letter_tables()
    return (first[runs >> 12] * second[runs >> 6 & 63] * third[runs & 63]).astype(np.float32)


def letter_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All runs of three letters, in lower case, and the number of each run's text.

    Whatever stands between two words counts as one empty letter, as do both ends of a text.
    """
    lowered = [part.lower() for text in texts for part in (text[i : i + _PART] for i in range(0, max(len(text), 1), _PART))]
    owners = np.repeat(np.arange(len(texts)), [max(1, -(-len(t) // _PART)) for t in texts])
    joined = "  ".join(lowered)
    symbols = _letter_tables()[0][np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    owner = np.repeat(owners, [len(t) + 2 for t in lowered])[: len(symbols)] if lowered else np.zeros(0, np.int64)
    keep = np.ones(len(symbols), dtype=bool)
    keep[1:] = (symbols[1:] > 0) | (symbols[:-1] > 0)
    symbols, owner = np.concatenate([[0], symbols[keep], [0]]).astype(np.int64), owner[keep]
    runs = (symbols[:-2] << 12) | (symbols[1:-1] << 6) | symbols[2:]
    letters = symbols[1:-1] > 0
    return runs[letters], owner[letters]


def _texts(column: pa.Array) -> list[str]:
    return ["" if t is None else t for t in column.to_pylist()]


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in pieces(batches, size=1 << 19):
        langs = batch.column("lang").to_pylist()
        runs, owner = letter_runs(_texts(batch.column("text")))
        names = sorted(set(langs))
        number = np.array([names.index(x) for x in langs])[owner]
        for i, name in enumerate(names):
            counts = np.bincount(runs[number == i], minlength=_RUNS)
            totals[name] = totals[name] + counts if name in totals else counts
    for name, counts in totals.items():
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(found), pa.string()), pa.array(found, pa.int32()), pa.array(counts[found], pa.int64())],
            names=["lang", "run", "n"],
        )


def language_profiles(texts: DataFrame) -> dict[str, np.ndarray]:
    """Learn one vector per language from ``text`` and ``lang``; rows lacking either teach nothing.

    Spark adds up the runs over all rows.  What reaches this process are at most 64**3 counts for
    each language, however many texts there are.
    """
    ship_code(texts.sparkSession)
    labelled = texts.where("text is not null and lang is not null").select("text", "lang")
    counts = labelled.mapInArrow(_count_runs, "lang string, run int, n long").groupBy("lang", "run").agg(F.sum("n").alias("n")).toArrow()
    langs = np.array(counts["lang"].to_pylist(), dtype=object)
    runs, n = counts["run"].to_numpy(), counts["n"].to_numpy()
    profiles = {}
    for lang in sorted(set(langs)):
        own = np.flatnonzero(langs == lang)
        vector = np.zeros(DIMENSIONS)
        for part in np.array_split(own, len(own) // 8192 + 1):
            vector += n[part] @ run_vectors(runs[part])
        profiles[lang] = vector / np.linalg.norm(vector)
    return profiles


def _text_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The vector of each text, not yet of length 1, and whether the text has a letter."""
    rows_in_all = len(column)
    runs, owner = letter_runs(_texts(column))
    present = np.flatnonzero(np.bincount(runs, minlength=1))
    place = np.zeros(_RUNS, dtype=np.int64)
    place[present] = np.arange(len(present))
    known_runs = run_vectors(present)
    vectors = np.zeros((rows_in_all, DIMENSIONS), dtype=np.float32)
    step = max(1, _CELLS // max(1, len(present)))
    for start in range(0, rows_in_all, step):
        own = slice(*np.searchsorted(owner, [start, start + step]))
        rows = min(step, rows_in_all - start)
        counts = np.bincount((owner[own] - start) * len(present) + place[runs[own]], minlength=rows * len(present))
        vectors[start : start + rows] = counts.reshape(rows, len(present)).astype(np.float32) @ known_runs
    return vectors, np.bincount(owner, minlength=rows_in_all) > 0


def identified(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """A struct of ``lang``, the nearest language, and ``score``, its cosine (0 to 1).

    A null text, or one without any letter, is ``und`` with score 0; so is every text if there
    are no profiles.  Of equally near languages the first by name is taken.
    """
    names = sorted(profiles)
    known = np.array([profiles[name] for name in names], dtype=np.float32).reshape(len(names), DIMENSIONS)

    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            langs, scores = [], []
            for piece in pieces(iter([pa.RecordBatch.from_arrays([column], names=["text"])]), size=1 << 20):
                # Runs take many times the room of their text, vectors little.
                parts = [_text_vectors(part.column("text")) for part in pieces(iter([piece]), size=1 << 19)]
                vectors, lettered = (np.concatenate(x) for x in zip(*parts))
                length = np.linalg.norm(vectors, axis=1)
                lettered = lettered & (length > 0) & bool(names)
                cosine = vectors @ known.T / np.where(length > 0, length, 1)[:, None] if names else np.zeros((piece.num_rows, 1))
                best = cosine.argmax(axis=1)
                langs += [names[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
                scores.append(np.where(lettered, np.clip(cosine.max(axis=1), 0, 1), 0.0))
            score = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(score, pa.float64())], names=["lang", "score"])

    # Spark repeats a deterministic function below a filter on its result, with Python processes of its own.
    return F.arrow_udf(identify, "lang string, score double").asNondeterministic()(text)


def predict_languages(documents: DataFrame, held_out: Column) -> DataFrame:
    """Learn from the rows that are not ``held_out`` and identify the language of every row."""
    profiles = language_profiles(documents.where(~held_out))
    return documents.select("doc_id", held_out.alias("held_out"), identified(F.col("text"), profiles).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def in_known_languages(documents: DataFrame) -> DataFrame:
    """The documents whose text is in some language, with all their columns.

    Profiles are learned from ``lang``, and a missing ``lang`` is filled in.  If no row has one, there
    is nothing to learn from: every text with a letter stays, and ``lang`` stays missing.
    """
    profiles = language_profiles(documents)
    if not profiles:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    found = packed(documents).withColumn("found", identified(F.col("text"), profiles)).where(F.col("found.lang") != UNKNOWN)
    lang = F.coalesce("others.lang", "found.lang")
    return unpacked(found.withColumn("others", F.col("others").withField("lang", lang)), documents.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every row of ``documents``; a third of the rows, by id, teaches nothing."""
    third = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    return predict_languages(read_table(spark, folder, "documents"), third)
