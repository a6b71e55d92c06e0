from __future__ import annotations

import os
from decimal import Decimal

from caskbook.sources.csv_folder import ingest_csv_folder


def test_ingest_infers_types_maps_na_tokens_and_replaces(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up export with padding, NA-like tokens, a quoted comma and a decimal column.
    (landing / "prices.csv").write_text(
        'Brand,Description,Price,Volume,Note\n'
        '1,"Gin, dry  ",12.50,750,NA\n'
        '2,Rum\t,8.00,N/A,null\n'
        '2,Rum\t,8.00,N/A,None\n'
        '3,,7.25,1000,kept\n'
    )
    (landing / "notes.txt").write_text("ignored\n")
    (landing / "orders.csv.bak").write_text("a\n1\n")
    store = str(tmp_path / "store")
    shapes = {r.table_name: (r.n_rows, r.n_cols) for r in ingest_csv_folder(spark, str(landing), store).collect()}
    assert shapes == {"prices": (4, 5)}
    t = spark.table("prices")
    assert [f.dataType.simpleString() for f in t.schema] == ["bigint", "string", "decimal(4,2)", "bigint", "string"]
    rows = sorted(t.collect())
    assert rows[0].Description == "Gin, dry  " and rows[0].Note is None and rows[0].Price == Decimal("12.50")
    assert rows[1].Description == "Rum\t" and rows[1].Volume is None and rows[1].Note is None
    assert rows[3].Description is None and rows[3].Note == "kept"
    (landing / "prices.csv").write_text("Brand,Description\n9,Vodka\n")
    again = {r.table_name: r.n_rows for r in ingest_csv_folder(spark, str(landing), store).collect()}
    assert again == {"prices": 1} and spark.table("prices").count() == 1
    assert len(os.listdir(tmp_path / "store" / "prices")) == 2


def test_line_breaks_inside_quotes_stay_in_their_record(spark, tmp_path):
    # Made-up file: three records, one with a quoted line break.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "notes.csv").write_text('id,note\n1,"a\nb"\n2,c\n3,d\n')
    (row,) = ingest_csv_folder(spark, str(tmp_path / "in"), str(tmp_path / "store")).collect()
    assert (row.n_rows, row.n_cols) == (3, 2)
    assert spark.table("notes").schema["id"].dataType.simpleString() == "bigint"
