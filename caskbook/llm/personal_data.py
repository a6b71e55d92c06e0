"""Personal data in texts: patterns, and terms that give their bearers away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.  A term near them
can reveal that such data stands there, or whose they are, even after the data are gone.  How much
it reveals is measured on the corpus: the share ``p`` of a term's occurrences that stand next to a
kind of data, or to one value, gives the pointwise mutual information ``log2(p / base)``, and ``log2(1 / base)`` is all there is to
know, ``base`` being the share of all words that stand there.  A term whose part of that
information passes a threshold is generalised wherever it occurs, or removed if it passes a higher one.

Everything here is a DataFrame or SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskbook.llm.cluster import packed, small_side, stored, unpacked
from caskbook.sources.tables import read_table

GENERALISED_FROM = 0.6
REMOVED_FROM = 0.9
LEAST_DOCUMENTS = 20
"""A term is judged only if it stands next to a kind of data, or to one value, in so many documents."""

NEAR = 32
"""Terms wholly within so many characters before or behind a value stand next to it."""

# Possessive repeats and the checks of what stands before a match keep long runs linear.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
WORD = r"(?<=[\x20\x09-\x0D])[^\x20\x09-\x0D]+(?=[\x20\x09-\x0D])"

SPACE = r"[\x20\x09-\x0D]+"

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_SPAN = "struct<start: int, end: int, value: string>"
KINDS = ("email", "ip", "card", "phone")


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def located(text: Column, pattern: str | Column, found: Column) -> Column:
    """Start, end and value of each match, from the lengths of the matches and of what lies between."""
    none = F.expr(f"cast(array() as array<{_SPAN}>)")
    gaps = F.split(text, pattern, -1)

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["gap"])
        end = start + F.length(match["value"])
        span = F.struct(start.alias("start"), end.alias("end"), match["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    matches = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    state = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(matches, state, add, lambda s: s["spans"])).otherwise(none)


def with_values(documents: DataFrame) -> DataFrame:
    """Add ``values``: every valid e-mail, IP address, card and phone number with its place.

    An array of ``start``, ``rank`` (place of the kind in ``KINDS``), ``end``, ``kind`` and ``value``,
    sorted; places count characters from 0 and ``end`` is exclusive.  A null or empty text has none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = {"email": text.contains("@"), "phone": text.contains("+")}
    patterns = dict(zip(KINDS, (EMAIL, IP, CARD, PHONE)))
    nothing = F.expr("cast(array() as array<string>)")
    found = documents.withColumns(
        {
            f"_{kind}": F.when(plain.get(kind, F.lit(True)), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(nothing)
            for kind, pattern in patterns.items()
        }
    )
    spans = found.withColumns({f"_{kind}": located(text, pattern, F.col(f"_{kind}")) for kind, pattern in patterns.items()})
    named = [
        F.transform(
            F.filter(f"_{kind}", lambda s: _valid(kind, s["value"])),
            lambda s: F.struct(
                s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value")
            ),
        )
        for rank, kind in enumerate(KINDS)
    ]
    return spans.withColumn("values", F.array_sort(F.concat(*named))).drop(*(f"_{kind}" for kind in KINDS))


def _terms_near(documents: DataFrame) -> DataFrame:
    """Each word near a value: ``doc_id``, ``text_key``, ``start``, ``end``, ``term``, ``kind``, ``value``."""
    value = documents.where(F.size("values") > 0).select("doc_id", F.xxhash64("text").alias("text_key"), "text", F.explode("values").alias("v"))
    # A space stands for each end of the text, so that its first and last words count.
    from_ = F.greatest(F.col("v.start") - NEAR, F.lit(-1))
    before = F.when(from_ < 0, F.concat(F.lit(" "), F.expr("substring(text, 1, v.start)"))).otherwise(
        F.substring("text", from_ + 1, F.col("v.start") - from_)
    )
    behind = F.concat(F.substring("text", F.col("v.end") + 1, F.lit(NEAR)), F.when(F.length("text") <= F.col("v.end") + NEAR, " ").otherwise(""))
    columns = ["doc_id", "text_key", F.col("v.kind").alias("kind"), F.col("v.value").alias("value")]
    sides = value.select(*columns, from_.alias("at"), before.alias("side")).unionByName(
        value.select(*columns, F.col("v.end").alias("at"), behind.alias("side"))
    )
    found = sides.withColumn("found", F.regexp_extract_all("side", F.lit(WORD), F.lit(0)))
    words = found.withColumn("words", located(F.col("side"), WORD, F.col("found"))).drop("side", "found")
    return words.withColumn("w", F.explode("words")).select(
        "doc_id",
        "text_key",
        (F.col("at") + F.col("w.start")).alias("start"),
        (F.col("at") + F.col("w.end")).alias("end"),
        F.lower(F.col("w.value")).alias("term"),
        "kind",
        "value",
    )


def revealing_terms(documents: DataFrame, near: DataFrame) -> DataFrame:
    """Terms that disclose a kind of data or a single value: ``term`` and ``disclosure`` (0 to 1).

    ``near`` are the words near values.  Their occurrences are compared with those in all texts, once
    for each kind and once for each value; the greatest disclosure counts.  A term must stand next to
    the kind or the value in ``LEAST_DOCUMENTS`` documents.
    """
    # A null value stands for all values of the kind.
    scopes = near.withColumn("value", F.explode(F.array("value", F.lit(None).cast("string"))))
    document = F.struct("doc_id", "text_key")
    places = scopes.groupBy("term", "kind", "value").agg(F.count_distinct(document).alias("documents"), F.count("*").alias("here"))
    frequent = stored(places.where(F.col("documents") >= LEAST_DOCUMENTS))
    if frequent.isEmpty():
        return frequent.select("term", F.lit(0.0).alias("disclosure"))
    words = documents.select(F.explode(F.split(F.lower("text"), SPACE)).alias("term")).where("term <> ''")
    asked = small_side(stored(frequent.select("term").distinct()))
    everywhere = words.join(asked, "term", "left_semi").groupBy("term").agg(F.count("*").alias("everywhere"))
    n_words = documents.agg(F.sum(F.size(F.split("text", SPACE))).alias("n_words"))
    share = scopes.groupBy(F.col("kind").alias("_kind"), F.col("value").alias("_value")).agg(F.count("*").alias("n_near")).crossJoin(F.broadcast(n_words))
    known = F.log2(F.least(F.lit(1.0), F.col("here") / F.col("everywhere")) / (F.col("n_near") / F.col("n_words")))
    whole = -F.log2(F.col("n_near") / F.col("n_words"))
    return (
        frequent.join(everywhere, "term")
        .join(share, (F.col("kind") == F.col("_kind")) & F.col("value").eqNullSafe(F.col("_value")))
        .groupBy("term")
        .agg(F.max(F.when(whole > 0, known / whole).otherwise(0.0)).alias("disclosure"))
        .where(F.col("disclosure") >= GENERALISED_FROM)
    )


def with_personal_data(documents: DataFrame) -> DataFrame:
    """Add ``values`` (see ``with_values``) and ``terms``, all occurrences of revealing terms.

    ``terms`` is an array of ``start``, ``end`` and ``kind``: ``term`` for one to generalise and
    ``revealing`` for one to remove.  Other columns stay; columns of these names are replaced.
    """
    documents = with_values(documents.drop("values", "terms"))
    near = stored(_terms_near(documents))
    revealing = stored(revealing_terms(documents.select("text"), near))
    nothing = F.expr("cast(array() as array<struct<start: int, end: int, kind: string>>)")
    if revealing.isEmpty():
        return documents.withColumn("terms", nothing)
    kind = F.when(F.col("disclosure") >= REMOVED_FROM, "revealing").otherwise("term")
    words = documents.select(
        F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_key"), F.explode(F.array_distinct(F.split("text", SPACE))).alias("word")
    )
    held = (
        words.join(small_side(revealing), F.lower("word") == F.col("term"))
        .groupBy("_id", "_key")
        .agg(F.collect_set(F.struct("word", kind.alias("kind"))).alias("_held"))
    )
    held = small_side(stored(held))
    joined = documents.join(held, documents.doc_id.eqNullSafe(held._id) & (F.xxhash64(documents.text) == held._key), "left")
    # The document's own revealing words as one pattern, with their punctuation taken literally.
    literal = F.transform("_held", lambda h: F.regexp_replace(h["word"], r"[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]", r"\\$0"))
    pattern = F.concat(F.lit(r"(?<![^\x20\x09-\x0D])(?:"), F.array_join(literal, "|"), F.lit(r")(?![^\x20\x09-\x0D])"))
    matched = joined.withColumn("_pattern", pattern).withColumn("_found", F.regexp_extract_all("text", F.col("_pattern"), F.lit(0)))
    spans = matched.withColumn("_spans", located(F.col("text"), F.col("_pattern"), F.col("_found"))).withColumn("_kinds", F.map_from_entries("_held"))
    terms = F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.element_at("_kinds", s["value"]).alias("kind")))
    return spans.withColumn("terms", F.coalesce(terms, nothing)).drop("_id", "_key", "_held", "_pattern", "_found", "_spans", "_kinds")


def sanitised(documents: DataFrame) -> DataFrame:
    """All documents with their columns; in ``text`` personal data give way to their kind.

    ``[email]``, ``[ip]``, ``[card]`` or ``[phone]`` takes the place of a value and ``[term]`` that of
    a revealing term; one that reveals nearly everything is removed.  Overlapping spans become one
    mark.  A null text stays null.
    """
    columns = documents.columns
    found = with_personal_data(packed(documents))
    values = F.transform("values", lambda v: F.struct(v["start"].alias("start"), v["end"].alias("end"), v["kind"].alias("kind")))
    spans = found.withColumn("_spans", F.array_sort(F.concat(values, "terms")))

    def cut(state: Column, span: Column) -> Column:
        mark = F.when(span["kind"] == "revealing", "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        more = F.concat(state["parts"], F.array(F.substring("text", state["at"] + 1, span["start"] - state["at"]), mark))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), F.when(span["start"] >= state["at"], more).otherwise(state["parts"]).alias("parts")
        )

    state = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))
    rest = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring("text", s["at"] + 1, F.length("text")))
    text = F.when(F.size("_spans") > 0, F.aggregate("_spans", state, cut, rest)).otherwise(F.col("text"))
    return unpacked(spans.withColumn("text", text), columns)


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per document the number of values of each kind and all spans as ``kind:start:end``.

    ``base_sha256`` digests the values' spans, ``spans`` lists these and the revealing terms.
    """
    found = with_personal_data(documents.select("doc_id", "text"))
    as_text = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    terms = F.transform(
        "terms",
        lambda t: F.struct(t["start"].alias("start"), F.lit(len(KINDS)).alias("rank"), t["end"].alias("end"), t["kind"].alias("kind"), F.lit("").alias("value")),
    )
    return found.select(
        "doc_id",
        *(F.size(F.filter("values", lambda v: v["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(F.array_join(F.transform("values", as_text), ","), 256).alias("base_sha256"),
        F.array_join(F.transform(F.array_sort(F.concat("values", terms)), as_text), ",").alias("spans"),
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the whole table ``documents``."""
    return personal_data_report(read_table(spark, folder, "documents"))
