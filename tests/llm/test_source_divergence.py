from __future__ import annotations

import duckdb
import pytest

from caskbook.llm import source_divergence as SD

COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def by_sql(documents_sql: str) -> set:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS {documents_sql}")
    return set(con.execute(SD.SOURCE_DIVERGENCE_SQL).fetchall())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_tables_match_sql(spark, folder, sf001, odd):
    folder = {"sf0.001": sf001, "odd": odd}[folder]
    got = [tuple(r) for r in SD.document_source_divergence(spark, folder).select(*COLUMNS).collect()]
    assert len(got) == len(set(got)) and set(got) == by_sql(f"SELECT * FROM '{folder}/documents.parquet'")


def test_copies_in_several_sources_count_each_time(spark, tmp_path):
    # Made-up texts: a copy in three sources, ties, upper case, other scripts, a source without a term.
    rows = [("en", s, "Red wine, red WINE; Ärger über wine") for s in "aab" for _ in range(12)]
    rows += [("en", "b", "white-wine 7 ÄRGER"), ("en", "c", "123 ..."), ("en", None, None), (None, "a", "x " * 5000), ("fr", "a", "")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    got = {tuple(r) for r in SD.source_divergence(docs).select(*COLUMNS).collect()}
    path = str(tmp_path / "documents.parquet")
    docs.toPandas().to_parquet(path)
    assert got == by_sql(f"SELECT * FROM '{path}'")
    assert ("en", "c", "pair", "", 0, 3) in got


def test_no_documents_give_no_rows(spark):
    assert SD.source_divergence(spark.createDataFrame([], "lang string, source string, text string, n long")).isEmpty()
