"""Phrases whose words occur together more often than apart, counted exactly with Toivonen's sampling.

A phrase can only be frequent if all its shorter parts are.  A sample of the texts proposes frequent
words and word pairs.  One pass over all texts then counts every word and each phrase whose parts are all
proposed: the proposed phrases themselves and their negative border, the phrases just beyond them.
Where the pass finds a frequent word or pair that was not proposed, phrases with it are still uncounted;
further passes count just those, until nothing new turns up.  So the sample decides how long it takes,
never what is found.

Proposals are kept in tables of bits of a fixed size, addressed by hash.  A collision only lets a phrase
be counted that need not be.  Words are compared by 64 bits of hashes, phrases word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b
from zlib import compress, decompress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caskbook.llm.cluster import ship_code, small_side, stored
from caskbook.llm.words import Words, hash_words, mix, pieces, text_bytes
from caskbook.sources.tables import read_table

MIN_COUNT = 10
TOP_PHRASES = 2000
SCORE_SCALE = 1_000_000
INSIDE_PERCENT = 50
"""A phrase goes if a longer one around it has at least this share of its occurrences."""

SAMPLE_SHARE = 8
"""One text in so many is in the sample."""
SAMPLE_COUNT = 2
"""What occurs so often in the sample is proposed."""

FILTER_BITS = 1 << 26
_BITMAP_BITS = 8 * 4096
_BATCH_BYTES = 6 << 20

_PHRASE = ["lang", "a", "b", "c"]
_COUNTED = "lang long, a long, b long, c long, n long"

# Pieces end at . , ; : ! ? and at the control characters LF to CR; those become line feeds, which no word holds.
_ENDS = np.zeros(256, dtype=bool)
_ENDS[[*b".,;:!?", 10, 11, 12, 13]] = True
_LETTERS = np.where(_ENDS, 10, np.arange(256)).astype(np.uint8)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass(frozen=True)
class Proposed:
    """Words and pairs that may be frequent, as tables of ``FILTER_BITS`` bits; None lets everything pass."""

    words: np.ndarray | None
    pairs: np.ndarray | None

    def __reduce__(self):
        # Tables are mostly empty for small corpora, so they travel compressed.
        return _unpacked, tuple(None if table is None else compress(table.tobytes(), 1) for table in (self.words, self.pairs))

    @staticmethod
    def _has(table: np.ndarray | None, keys: np.ndarray) -> np.ndarray:
        if table is None:
            return np.ones(len(keys), dtype=bool)
        place = keys & np.uint64(FILTER_BITS - 1)
        return (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def has_words(self, words: np.ndarray) -> np.ndarray:
        return self._has(self.words, words)

    def has_pairs(self, pairs: np.ndarray) -> np.ndarray:
        return self._has(self.pairs, pairs)


def _unpacked(*tables: bytes | None) -> Proposed:
    return Proposed(*(None if table is None else np.frombuffer(decompress(table), dtype=np.uint8) for table in tables))


def _with_next(phrases: np.ndarray, words: np.ndarray, place: int) -> np.ndarray:
    """Hashes of phrases with one more word, which is the word number ``place`` from 0."""
    return phrases ^ (words << np.uint64(place) | words >> np.uint64(64 - place))


def _pair_key() -> Column:
    """The hash that ``_with_next`` gives the pair in columns ``a`` and ``b``."""
    return F.col("a").bitwiseXOR(F.shiftleft("b", 1).bitwiseOR(F.shiftrightunsigned("b", 63)))


def _tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct key first stands, and how often it occurs."""
    _, first, counts = np.unique(keys, return_index=True, return_counts=True)
    return first, counts


def _text_slices(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words at the given byte ranges, with A-Z lower-cased."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    data = _LOWER[raw[places]]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


@dataclass(frozen=True)
class _Texts:
    """The words of some texts, as hashes that also tell languages apart."""

    raw: np.ndarray
    words: Words
    langs: pa.DictionaryArray
    lang_keys: np.ndarray
    text_of: np.ndarray
    own: np.ndarray

    @staticmethod
    def read(batch: pa.RecordBatch) -> _Texts:
        raw, ends = text_bytes(batch.column("text"))
        letters = pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(np.ascontiguousarray(ends)), pa.py_buffer(_LETTERS[raw]))
        words = hash_words(letters)
        langs = batch.column("lang").dictionary_encode()
        keys = [int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in langs.dictionary.to_pylist()]
        lang_keys = np.array(keys, dtype=np.uint64)[langs.indices.to_numpy()]
        text_of = np.repeat(np.arange(batch.num_rows), np.diff(words.offsets))
        return _Texts(raw, words, langs, lang_keys, text_of, mix(words.hashes + lang_keys[text_of]))


def _counts(texts: _Texts, allowed: Proposed, known: Proposed | None) -> Iterator[pa.RecordBatch]:
    """Counts over some texts: words if nothing is known yet, and phrases that are allowed and not yet known.

    A row without words counts all words of a language.
    """
    own, words = texts.own, texts.words
    signed = lambda v: pa.array(v.view(np.int64))

    def rows(size: int, keys: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
        """Phrases of ``size`` words that begin at the words ``at``; equal ones have equal ``keys``."""
        first, n = _tally(keys)
        at = at[first]
        found = [signed(own[at + k]) if k < size else pa.nulls(len(at), pa.int64()) for k in range(3)]
        return pa.RecordBatch.from_arrays([signed(texts.lang_keys[texts.text_of[at]]), *found, pa.array(n, pa.int64())], names=[*_PHRASE, "n"])

    if known is None:
        everywhere = np.arange(len(own))
        yield rows(1, own, everywhere)
        yield rows(0, texts.lang_keys[texts.text_of], everywhere)

    breaks = np.zeros(len(texts.raw) + 1, dtype=np.int32)
    np.cumsum(_ENDS[texts.raw], out=breaks[1:])
    together = (breaks[words.starts[1:]] == breaks[words.ends[:-1]]) & (texts.text_of[1:] == texts.text_of[:-1])
    pairs = _with_next(own[:-1], own[1:], 1)

    def countable(proposed: Proposed) -> tuple[np.ndarray, np.ndarray]:
        """At which words a pair and a triple begins whose parts are all proposed."""
        has = proposed.has_words(own)
        two = together & has[:-1] & has[1:]
        proposed_pairs = two & proposed.has_pairs(pairs)
        return two, proposed_pairs[:-1] & proposed_pairs[1:]

    two, three = countable(allowed)
    if known is not None:
        old_two, old_three = countable(known)
        two, three = two & ~old_two, three & ~old_three
    at = np.flatnonzero(two)
    yield rows(2, pairs[at], at)
    if allowed.pairs is not None:
        at = np.flatnonzero(three)
        yield rows(3, _with_next(pairs[at], own[at + 2], 2), at)


def _count_phrases(texts: DataFrame, least: int, allowed: Proposed, known: Proposed | None = None) -> DataFrame:
    """Exact counts of words (in the first pass) and of phrases that this pass is the first to allow, from ``least`` on."""
    shared = texts.sparkSession.sparkContext.broadcast((allowed, known))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, size=_BATCH_BYTES):
            yield from _counts(_Texts.read(batch), *shared.value)

    # Batches are summed up already and have little in common, so summing them per task again would only take memory.
    counted = texts.select("lang", "text").mapInArrow(count, _COUNTED).repartition(*_PHRASE)
    counts = stored(counted.groupBy(*_PHRASE).agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    shared.destroy()
    return counts


def _bits(keys: DataFrame) -> np.ndarray:
    """A table of bits with those of the column ``key`` set; at most ``FILTER_BITS / 8`` bytes reach the driver."""
    place = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1))
    maps = (
        keys.select((place / _BITMAP_BITS).cast("int").alias("part"), (place % _BITMAP_BITS).alias("bit"))
        .groupBy("part")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    table = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for row in maps.collect():
        table[row.part * _BITMAP_BITS // 8 :][: _BITMAP_BITS // 8] = np.frombuffer(row.bits, dtype=np.uint8)
    return table


def _proposed(counted: DataFrame) -> Proposed:
    """The words and pairs among some counts."""
    words = counted.where("a is not null and b is null").select(F.col("a").alias("key"))
    return Proposed(_bits(words), _bits(counted.where("b is not null and c is null").select(_pair_key().alias("key"))))


def frequent_phrases(texts: DataFrame, sample_share: int = SAMPLE_SHARE) -> DataFrame:
    """Exact counts ``n`` of all words and phrases of two and three words that occur often enough.

    Takes ``lang`` and ``text``, both without nulls.  ``a``, ``b`` and ``c`` are the hashes of a phrase's words, null
    beyond its end, and ``lang`` is that of its language.  A row without words counts all words of a language.
    """
    ship_code(texts.sparkSession)
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(sample_share)) == 0)
    allowed = _proposed(_count_phrases(sample, SAMPLE_COUNT, Proposed(None, None)))
    known = None
    passes = []
    while True:
        passes.append(_count_phrases(texts, MIN_COUNT, allowed, known))
        found = _proposed(passes[-1])
        further = Proposed(allowed.words | found.words, allowed.pairs | found.pairs)
        if np.array_equal(further.words, allowed.words) and np.array_equal(further.pairs, allowed.pairs):
            return reduce(DataFrame.unionByName, passes)
        known, allowed = allowed, further


def _spelled(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Language and text of the words whose hashes stand in column ``key``."""
    shared = texts.sparkSession.sparkContext.broadcast(Proposed(_bits(words), None))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, size=_BATCH_BYTES):
            found = _Texts.read(batch)
            at = np.flatnonzero(shared.value.has_words(found.own))
            at = at[_tally(found.own[at])[0]]
            lang = found.langs.dictionary.take(found.langs.indices.take(pa.array(found.text_of[at])))
            word = _text_slices(found.raw, found.words.starts[at], found.words.ends[at])
            yield pa.RecordBatch.from_arrays([pa.array(found.own[at].view(np.int64)), lang, word], names=["key", "lang", "word"])

    spelled = texts.select("lang", "text").mapInArrow(spell, "key long, lang string, word string")
    spelled = stored(spelled.distinct().join(words, "key", "left_semi"))
    shared.destroy()
    return spelled


def _score(a: Column, left: Column, right: Column) -> Column:
    """``floor(10^6 a^2 / (left right))``, exact for counts of up to 15 digits."""
    exact = lambda c: c.cast("decimal(15,0)")
    part = F.lit(SCORE_SCALE).cast("decimal(7,0)") * exact(a) * exact(a)
    whole = exact(left) * exact(right)
    return F.call_function("floor", (part - part % whole) / whole).cast("long")


def collocations(documents: DataFrame, sample_share: int = SAMPLE_SHARE) -> DataFrame:
    """The strongest phrases of two or three words of each language.

    Takes ``text`` (null counts as empty) and ``lang`` (null counts as ``und``).  Phrases lie between the marks
    ``. , ; : ! ?`` and line ends.  ``a`` counts a phrase, ``l`` and ``r`` the two parts at its weakest cut, ``n`` all words
    of the language; ``score`` is ``floor(10^6 a^2 / (l r))``, at most a million.  Phrases that occur fewer
    than 10 times are left out, and so are those that mostly occur inside one longer phrase.  Each
    language has at most 2000 rows, ranked by ``score``, ``a`` and ``phrase``.  Texts without a phrase give no rows.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = frequent_phrases(texts, sample_share)
    totals = counted.where("a is null").select("lang", F.col("n").alias("words"))
    words = small_side(stored(counted.where("a is not null and b is null").select("a", "n")))
    pairs = stored(counted.where("b is not null and c is null").drop("c"))
    triples = stored(counted.where("c is not null"))

    single = lambda key, count: words.select(F.col("a").alias(key), F.col("n").alias(count))
    double = lambda first, second, count: pairs.select(F.col("a").alias(first), F.col("b").alias(second), F.col("n").alias(count))
    around = triples.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("c").alias("b")))), "n")
    longest = around.groupBy("a", "b").agg(F.max("n").alias("longer"))
    twos = (
        pairs.join(longest, ["a", "b"], "left")
        .where(F.col("longer").isNull() | (100 * F.col("longer") < INSIDE_PERCENT * F.col("n")))
        .join(single("a", "l"), "a")
        .join(single("b", "r"), "b")
        .select("lang", "a", "b", F.lit(None).cast("long").alias("c"), "n", "l", "r", _score(F.col("n"), F.col("l"), F.col("r")).alias("score"))
    )
    cuts = (
        triples.join(single("a", "l1"), "a")
        .join(double("b", "c", "r1"), ["b", "c"])
        .join(double("a", "b", "l2"), ["a", "b"])
        .join(single("c", "r2"), "c")
    )
    cut = lambda k: F.struct(_score(F.col("n"), F.col(f"l{k}"), F.col(f"r{k}")).alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))
    threes = cuts.select(*_PHRASE, "n", F.least(cut(1), cut(2)).alias("cut")).select(*_PHRASE, "n", "cut.l", "cut.r", "cut.score")

    strength = [F.desc("score"), F.desc("n")]
    in_lang = Window.partitionBy("lang")
    # Phrases that tie with the last place stay until their words can decide.
    placed = twos.unionByName(threes).withColumn("place", F.rank().over(in_lang.orderBy(*strength)))
    best = stored(placed.where(F.col("place") <= TOP_PHRASES).join(totals, "lang").drop("lang", "place"))
    needed = best.select(F.explode(F.array("a", "b", "c")).alias("key")).where("key is not null").distinct()
    spelled = small_side(_spelled(texts, needed))
    text = lambda key, name: spelled.select(F.col("key").alias(key), F.col("word").alias(name))
    return (
        best.join(spelled.select(F.col("key").alias("a"), "lang", F.col("word").alias("first")), "a")
        .join(text("b", "second"), "b")
        .join(text("c", "third"), "c", "left")
        .withColumn("phrase", F.concat_ws(" ", "first", "second", "third"))
        .withColumn("rank", F.row_number().over(in_lang.orderBy(*strength, "phrase")).cast("long"))
        .where(F.col("rank") <= TOP_PHRASES)
        .select("lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("words").alias("n"), "score")
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of the whole table ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
