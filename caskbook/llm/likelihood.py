"""Likelihood of texts under a subword model that sums over all segmentations.

A word can be cut into vocabulary pieces in many ways.  All of them form a lattice, and a forward
recursion over it in log space adds up their probabilities.  The vocabulary's own ranks give the
pieces their first probabilities; one pass over the lattices of the training words, each weighted
by its count, gives the final ones.  No piece reaches over a space, so a text's probability is the
product over its words, and each distinct word of the corpus is worked out once.

Texts then look up their words: frequent ones in a table of bounded size that every task holds,
all others by a join.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskbook.llm.cluster import kept, ship_code, stored
from caskbook.llm.pieces_bpe import SPACE, read_model
from caskbook.llm.words import hash_words, pieces, text_bytes
from caskbook.sources.tables import read_table

FREQUENT_WORDS = 400_000
"""So many words at most are held by every task; the rest is joined."""

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Lattice:
    """All segmentations of words into the pieces of a vocabulary."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        usable = [i for i in range(size) if not (library.is_control(i) or library.is_unused(i) or library.is_byte(i) or library.is_unknown(i))]
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self.length = np.ones(size + 1, dtype=np.int64)
        self.single = np.zeros(0x110000, dtype=bool)
        for i in usable:
            piece = library.id_to_piece(i)
            self.automaton.add_word(piece, i)
            self.length[i] = len(piece)
            if len(piece) == 1:
                self.single[ord(piece)] = True
        self.automaton.make_automaton()
        # Zipf's law turns ranks into probabilities; the last number stands for one byte of any other character.
        order = sorted(usable, key=lambda i: -library.get_score(i))
        weight = np.zeros(size + 1)
        weight[order] = 1 / (np.arange(len(order)) + 10)
        weight[size] = 1e-3
        self.usable = weight > 0
        self.start = np.log(np.maximum(weight, 1e-300) / weight.sum())

    def probabilities(self, words: list[str], log_p: np.ndarray, times: np.ndarray | None = None) -> np.ndarray:
        """Natural log probability of each word; with ``times``, the expected uses of each piece."""
        joined = "\n".join([SPACE + w for w in words]) + "\n"
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        found = np.array(list(self.automaton.iter(joined)), dtype=np.int64).reshape(-1, 2)
        other = len(self.length) - 1
        strange = np.flatnonzero(~self.single[codes] & (codes != 10))
        n_bytes = 1 + (codes[strange] > 0x7F) + (codes[strange] > 0x7FF).astype(np.int64) + (codes[strange] > 0xFFFF)
        ends = np.concatenate([found[:, 0], strange]) + 1
        piece = np.concatenate([found[:, 1], np.full(len(strange), other)])
        uses = np.concatenate([np.ones(len(found), dtype=np.int64), n_bytes])
        begins = ends - self.length[piece]
        breaks = np.flatnonzero(codes == 10)
        firsts = np.concatenate([[0], breaks[:-1] + 1])
        word = np.searchsorted(breaks, begins, side="right")

        def swept(source: np.ndarray, target: np.ndarray, step: np.ndarray, seeds: np.ndarray) -> np.ndarray:
            total = np.full(len(codes) + 1, -np.inf)
            total[seeds] = 0.0
            order = np.lexsort((target, step))
            source, target, weight = source[order], target[order], (log_p[piece] * uses)[order]
            levels = np.flatnonzero(np.diff(step[order], prepend=-1))
            groups = np.flatnonzero(np.diff(target, prepend=-1) | np.diff(step[order], prepend=-1))
            bounds = np.append(levels, len(target))
            inner = np.searchsorted(groups, bounds)
            for i in range(len(levels)):
                a, b = bounds[i], bounds[i + 1]
                own = groups[inner[i] : inner[i + 1]]
                total[target[own]] = np.logaddexp.reduceat(total[source[a:b]] + weight[a:b], own - a)
            return total

        forward = swept(begins, ends, ends - firsts[word], firsts)
        whole = forward[breaks]
        if times is None:
            return whole
        backward = swept(ends, begins, breaks[word] - begins, breaks)
        share = np.exp(forward[begins] + log_p[piece] * uses + backward[ends] - whole[word])
        return np.bincount(piece, weights=share * uses * times[word], minlength=other + 1)


def _lattice(model: bytes) -> Lattice:
    return kept(("lattice", sha256(model).digest()), lambda: Lattice(model))


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, size=8 << 20):
        texts = batch.column("text")
        words = hash_words(texts)
        raw, _ = text_bytes(texts)
        lowered = _LOWER[raw].tobytes()
        hashes, first, place = np.unique(words.hashes, return_index=True, return_inverse=True)
        learned = np.repeat(~np.asarray(batch.column("held_out").to_numpy(zero_copy_only=False), dtype=bool), np.diff(words.offsets))
        count = np.bincount(place, weights=learned, minlength=len(hashes)).astype(np.int64)
        found = [lowered[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(found, pa.string()), pa.array(count)], names=["hash", "word", "n"])


def _expected_uses(model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, total = _lattice(model), 0
        for batch in batches:
            if batch.num_rows:
                total = total + own.probabilities(batch.column("word").to_pylist(), own.start, batch.column("n").to_numpy())
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["piece", "uses"])

    return expect


def _word_scores(model: bytes, log_p: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = _lattice(model).probabilities(batch.column("word").to_pylist(), log_p) / np.log(10)
                yield pa.RecordBatch.from_arrays([batch.column("hash"), batch.column("n"), pa.array(found)], names=["hash", "n", "log_p"])

    return score


_SUMS = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, counted double, log_p double, rare array<long>"


def _frequent_sums(frequent: pa.Table) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per text the sums over its frequent words, and the hashes of all others."""
    hashes = frequent["hash"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    hashes, n, log_p = hashes[order], frequent["n"].to_numpy()[order], frequent["log_p"].to_numpy()[order]

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = hash_words(batch.column("text"))
            at = np.minimum(np.searchsorted(hashes, words.hashes), max(len(hashes) - 1, 0))
            held = hashes[at] == words.hashes if len(hashes) else np.zeros(len(words.hashes), dtype=bool)
            at = at[held]
            owner = np.repeat(np.arange(batch.num_rows), np.diff(words.offsets))
            total = lambda values: np.bincount(owner[held], weights=values, minlength=batch.num_rows)
            known, counted, likely = (total(v) for v in ((n[at] > 0), np.log10(n[at] + 1.0), log_p[at])) if len(at) else [np.zeros(batch.num_rows)] * 3
            rare = words.hashes[~held].view(np.int64)
            bounds = np.searchsorted(owner[~held], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(name) for name in ("row", "doc_id", "held_out")),
                    pa.array(np.diff(words.offsets) + 1, pa.int64()),
                    pa.array(known.astype(np.int64)),
                    pa.array(counted),
                    pa.array(likely),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(rare)),
                ],
                names=["row", "doc_id", "held_out", "n_tokens", "n_known", "counted", "log_p", "rare"],
            )

    return sum_up


def text_likelihoods(documents: DataFrame, held_out: Column, model: bytes) -> DataFrame:
    """Log10 probability of every text, learned from the rows that are not ``held_out``.

    Words are lower-cased (A-Z) and each text ends with one end token.  Returned per row: ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens met in training), ``train_tokens``, ``base_score``
    (word counts with one added) and ``score`` (the subword model).  A null or empty text is its end
    token alone.
    """
    ship_code(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), held_out.alias("held_out"))
    distinct = texts.select("text", "held_out").mapInArrow(_distinct_words, "hash long, word string, n long")
    vocabulary = stored(distinct.groupBy("hash", "word").agg(F.sum("n").alias("n")))
    n_texts = texts.where(~F.col("held_out")).count()
    n_words, n_distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    tokens, kinds = n_words + n_texts, n_distinct + (n_texts > 0)

    lattice = _lattice(model)
    learned = vocabulary.where("n > 0").select("word", "n").mapInArrow(_expected_uses(model), "piece int, uses double")
    uses = np.zeros(len(lattice.start))
    for piece, total in learned.groupBy("piece").agg(F.sum("uses")).collect():
        uses[piece] = total
    smoothed = np.where(lattice.usable, uses + 0.5, 0.0)
    everything = smoothed.sum() + n_texts + 1
    log_p = np.log(np.maximum(smoothed, 1e-300) / everything)
    log_p[-1] -= np.log(256)
    end = float(np.log10((n_texts + 1) / everything))

    words = stored(vocabulary.select("hash", "word", "n").mapInArrow(_word_scores(model, log_p), "hash long, n long, log_p double"))
    step = F.floor(F.log2(F.col("n") + 1) * 8)
    enough, held = None, 0
    for row in sorted(words.groupBy(step.alias("step")).count().collect(), reverse=True):
        held += row["count"]
        if held > FREQUENT_WORDS:
            break
        enough = row["step"]
    frequent = words.where(step >= enough if enough is not None else F.lit(False)).toArrow()

    # Row numbers are written with the sums, so later steps all see the same ones.
    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    numbers = stored(numbered.mapInArrow(_frequent_sums(frequent), _SUMS))
    rare = numbers.select("row", F.explode("rare").alias("hash")).join(words, "hash")
    more = rare.groupBy("row").agg(
        F.count_if(F.col("n") > 0).alias("more_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_counted"), F.sum("log_p").alias("more_log_p")
    )
    joined = numbers.drop("rare").join(more, "row", "left").na.fill(0, ["more_known", "more_counted", "more_log_p"])
    return joined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.col("more_known") + int(n_texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("counted") + F.col("more_counted") + float(np.log10(n_texts + 1)) - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))).alias("base_score"),
        (F.col("log_p") + F.col("more_log_p") + end).alias("score"),
    )


def document_likelihoods(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Score the whole table ``documents``; a seventh of the rows, by id, teaches nothing."""
    seventh = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return text_likelihoods(read_table(spark, folder, "documents"), seventh, read_model(tokenizer_dir or os.environ["TOKENIZER_DIR"]))
