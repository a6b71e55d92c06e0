"""How far the word use of each source departs from its language and from other sources.

Crawls repeat texts, so identical texts of a language are first folded into one with the number of its
copies in each source.  Each distinct text is then cut into terms once, and its counts are added with those
numbers as weights.  Sources are compared on blocks of terms: a block holds only the terms that a source
has, and all others share one smoothed share, so absent terms are never written out.

All arithmetic is on whole numbers and exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caskbook.llm.cluster import ship_code, small_side, stored
from caskbook.sources.tables import read_table

MIN_DOCUMENTS = 30
"""A language keeps the terms that at least so many of its documents hold."""

TOP_TERMS = 50
SMOOTHING = 5
SHARE_SCALE = 1_000_000_000

BLOCK_TERMS = 4096
HELD_ENTRIES = 300_000
"""A task passes its counts on when it holds so many."""

_GROUP = ["lang", "source"]
_COUNTS = "lang string, source string, term string, n long, docs long"

# Terms are runs of ASCII letters and of all characters beyond ASCII; only A-Z are lower-cased.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(_TERM_BYTES).split()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
    documents: dict[tuple[str, str], Counter] = defaultdict(Counter)
    for batch in batches:
        columns = zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()), batch.column("copies").to_pylist())
        for lang, text, copies in columns:
            found = terms(text.as_py())
            for copy in copies:
                group = lang, copy["source"]
                if copy["n"] == 1:
                    counts[group].update(found)
                    documents[group].update(set(found))
                else:
                    for term, n in Counter(found).items():
                        counts[group][term] += n * copy["n"]
                        documents[group][term] += copy["n"]
            if sum(map(len, documents.values())) >= HELD_ENTRIES:
                yield from _rows(counts, documents)
    yield from _rows(counts, documents)


def _rows(counts: dict, documents: dict) -> Iterator[pa.RecordBatch]:
    """All counts as rows; the tables are left empty."""
    while counts:
        (lang, source), own = counts.popitem()
        held = documents.pop((lang, source))
        if own:
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(own)),
                    pa.array([source] * len(own)),
                    pa.array(own.keys(), pa.binary()).cast(pa.string()),
                    pa.array(own.values(), pa.int64()),
                    pa.array([held[term] for term in own], pa.int64()),
                ],
                names=["lang", "source", "term", "n", "docs"],
            )


def _without_repeats(documents: DataFrame) -> DataFrame:
    """One row for each distinct text of a language: ``lang``, ``text`` and ``copies`` per source.

    Texts are compared by 128 bits of hashes, so only one of all equal texts of a task is shuffled.
    """
    key = ["lang", "one", "other"]
    keyed = documents.withColumns({"one": F.xxhash64("text"), "other": F.xxhash64(F.lit("other"), "text")})
    copies = keyed.groupBy(*key, "source").agg(F.count("*").alias("n")).groupBy(*key).agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    return keyed.groupBy(*key).agg(F.first("text").alias("text")).join(copies, key).select("lang", "text", "copies")


def _share(count: Column, total: Column, kept: Column) -> Column:
    """The smoothed share of a term in billionths, rounded down, plus one."""
    exact = lambda c: c.cast("decimal(20,0)")
    part = F.lit(SHARE_SCALE).cast("decimal(10,0)") * exact(count + SMOOTHING)
    whole = exact(total) + F.lit(SMOOTHING).cast("decimal(2,0)") * exact(kept)
    return F.call_function("floor", (part - part % whole) / whole).cast("long") + 1


def _distances(block: pa.Table) -> pa.Table:
    """The distance of each pair of sources over the terms of one block.

    Rows without a term give a source's share of any term that it doesn't have.
    """
    names, source = np.unique(block.column("source").to_numpy(zero_copy_only=False).astype(object), return_inverse=True)
    term = block.column("term").combine_chunks().dictionary_encode()
    term = term.combine_chunks() if isinstance(term, pa.ChunkedArray) else term
    place = term.indices.fill_null(-1).to_numpy(zero_copy_only=False)
    share = block.column("share").to_numpy()
    absent = np.zeros(len(names), dtype=np.int64)
    absent[source[place < 0]] = share[place < 0]
    shares = np.repeat(absent[:, None], len(term.dictionary), axis=1)
    shares[source[place >= 0], place[place >= 0]] = share[place >= 0]
    apart = [np.abs(shares - own).sum(axis=1) for own in shares]
    lang = block.column("lang")[0].as_py()
    return pa.table(
        {
            "lang": pa.array([lang] * len(names) ** 2, pa.string()),
            "source": pa.array(np.repeat(names, len(names)), pa.string()),
            "item": pa.array(np.tile(names, len(names)), pa.string()),
            "value": pa.array(np.concatenate(apart), pa.int64()),
        }
    )


def source_divergence(documents: DataFrame) -> DataFrame:
    """Compare every source with the other sources and with the whole of each language.

    Takes ``text``, ``lang`` and ``source``; null counts as ''.  A language keeps the terms of at least
    30 of its documents.  A term's share in a group is ``1 + floor(10^9 * (count + 5) / (N + 5 V))`` with N
    the group's occurrences of all V kept terms.  Returns rows ``lang``, ``source``, ``part``, ``item``, ``value``
    and ``rank`` (from 1 in each group and part; ties in the order of ``item``):

    * part ``pair``: for every other source of the language, the sum of differences between the two
      sources' shares over all kept terms, 0 where the language keeps none;
    * part ``term``: the 50 terms whose share exceeds that in the whole language the most.

    An empty table gives no rows; a source without terms still has its ``pair`` rows.
    """
    ship_code(documents.sparkSession)
    texts = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = _without_repeats(texts).mapInArrow(_count_terms, _COUNTS)
    per_source = counts.groupBy(*_GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    held = F.collect_list(F.struct("source", "n"))
    kept = stored(
        per_source.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), held.alias("held")).where(F.col("docs") >= MIN_DOCUMENTS)
    )

    in_groups = kept.select("lang", "term", "lang_n", F.inline("held"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_n").alias("lang_total"))
    sizes = in_groups.groupBy(*_GROUP).agg(F.sum("n").alias("total"))
    groups = stored(
        texts.select(*_GROUP).distinct().join(langs, "lang", "left").join(sizes, _GROUP, "left").fillna(0, ["kept", "lang_total", "total"])
    )
    shares = in_groups.join(small_side(groups), _GROUP).select(
        *_GROUP,
        "term",
        "kept",
        _share(F.col("n"), F.col("total"), F.col("kept")).alias("share"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("kept")).alias("lang_share"),
    )
    typical = shares.where("share > lang_share").select(
        *_GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value")
    )

    blocks = F.ceil(F.col("kept") / BLOCK_TERMS).cast("int")
    absent = groups.where("kept > 0").select(
        *_GROUP,
        F.lit(None).cast("string").alias("term"),
        _share(F.lit(0), F.col("total"), F.col("kept")).alias("share"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"),
    )
    present = shares.select(*_GROUP, "term", "share", F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"))
    distances = (
        present.unionByName(absent)
        .groupBy("lang", "block")
        .applyInArrow(_distances, "lang string, source string, item string, value long")
        .groupBy(*_GROUP, "item")
        .agg(F.sum("value").alias("value"))
    )
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = (
        groups.select(*_GROUP)
        .join(others, "lang")
        .where("source <> item")
        .join(distances, [*_GROUP, "item"], "left")
        .select(*_GROUP, F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )

    order = Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    return ranked(pairs).unionByName(ranked(typical).where(F.col("rank") <= TOP_TERMS))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sources of the whole table ``documents``."""
    return source_divergence(read_table(spark, folder, "documents"))


SOURCE_DIVERGENCE_SQL = f"""
WITH docs AS (
    SELECT ROW_NUMBER() OVER () AS doc, COALESCE(lang, '') AS lang, COALESCE(source, '') AS source,
           translate(COALESCE(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), found AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, COUNT(*) AS n FROM found GROUP BY lang, term HAVING COUNT(DISTINCT doc) >= {MIN_DOCUMENTS}
), groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, COUNT(*) AS n FROM found WHERE (lang, term) IN (SELECT (lang, term) FROM kept) GROUP BY ALL
), cells AS (
    SELECT g.lang, g.source, k.term, k.n AS lang_n, COALESCE(c.n, 0) AS n,
           SUM(COALESCE(c.n, 0)) OVER (PARTITION BY g.lang, g.source) AS total,
           SUM(k.n) OVER (PARTITION BY g.lang, g.source) AS lang_total, COUNT(*) OVER (PARTITION BY g.lang, g.source) AS v
    FROM groups g JOIN kept k ON k.lang = g.lang
    LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term
), shares AS (
    SELECT lang, source, term, n, 1 + ({SHARE_SCALE}::HUGEINT * (n + {SMOOTHING})) // (total + {SMOOTHING} * v) AS p,
           1 + ({SHARE_SCALE}::HUGEINT * (lang_n + {SMOOTHING})) // (lang_total + {SMOOTHING} * v) AS q
    FROM cells
), results AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item,
           COALESCE((SELECT SUM(ABS(x.p - y.p)) FROM shares x JOIN shares y ON x.lang = y.lang AND x.term = y.term
                     WHERE x.lang = a.lang AND x.source = a.source AND y.source = b.source), 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(ROW_NUMBER() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM results QUALIFY part = 'pair' OR rank <= {TOP_TERMS}
"""
