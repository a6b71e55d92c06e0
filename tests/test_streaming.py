from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from caskbook.streaming import daily_sales, sales_totals
from caskbook.streaming.updates import stream_of_table


def _lines():
    # Made-up sales lines: on-time, seven days late (kept), eight days late (diverted),
    # undated, a US-style date and a repeated line.
    def t(d, h):
        return dt.datetime(2024, 3, d, h, tzinfo=dt.timezone.utc)

    rows = [
        ("1_A_10", 1, 10, "2024-03-01", 2, Decimal("20.00"), Decimal("10.00"), Decimal("0.10"), t(2, 5)),
        ("1_A_10", 1, 10, "2024-03-01", 2, Decimal("20.00"), Decimal("10.00"), Decimal("0.10"), t(2, 5)),
        ("1_A_11", 1, 11, "2024-03-01 10:00:00", 1, Decimal("5.00"), Decimal("5.00"), None, t(8, 23)),
        ("1_A_12", 1, 12, "2024-03-01", 3, Decimal("9.00"), Decimal("3.00"), Decimal("0.30"), t(9, 0)),
        ("2_B_20", 2, 20, None, 1, Decimal("7.00"), Decimal("7.00"), Decimal("0.20"), t(3, 1)),
        ("2_B_20", 2, 20, "3/2/2024", 1, Decimal("7.00"), Decimal("7.00"), Decimal("0.20"), t(4, 1)),
        ("2_B_21", 2, 21, "2024-03-05", -1, Decimal("-4.00"), Decimal("4.00"), Decimal("0.00"), t(6, 2)),
    ]
    cols = ["InventoryId", "VendorNo", "Brand", "SalesDate", "SalesQuantity", "SalesDollars", "SalesPrice", "ExciseTax", "LoadedAt"]
    return pd.DataFrame(rows, columns=cols)


def _write(folder: str, frame: pd.DataFrame, name: str, stamp: int) -> None:
    schema = pa.schema(
        [("InventoryId", pa.string()), ("VendorNo", pa.int64()), ("Brand", pa.int64()), ("SalesDate", pa.string()),
         ("SalesQuantity", pa.int64()), ("SalesDollars", pa.decimal128(15, 2)), ("SalesPrice", pa.decimal128(15, 2)),
         ("ExciseTax", pa.decimal128(15, 2)), ("LoadedAt", pa.timestamp("us", tz="UTC"))]
    )
    path = os.path.join(folder, name)
    pq.write_table(pa.Table.from_pandas(frame, schema=schema, preserve_index=False), path)
    os.utime(path, (stamp, stamp))


def test_daily_totals_resume_without_loss_or_double_counting(spark, tmp_path):
    feed_dir, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(feed_dir)
    lines = _lines()
    _write(feed_dir, lines.iloc[:3], "a.parquet", 1_700_000_000)
    for q in daily_sales.start(stream_of_table(spark, feed_dir, 1), out, ckpt):
        q.awaitTermination()
    _write(feed_dir, lines.iloc[3:], "b.parquet", 1_700_000_100)
    for q in daily_sales.start(stream_of_table(spark, feed_dir, 1), out, ckpt):
        q.awaitTermination()
    got = {(r.VendorNo, str(r.ds)): (r.SalesDollars, r.SalesQuantity, r.n_lines)
           for r in daily_sales.current_totals(spark, out).collect()}
    assert got == {(1, "2024-03-01"): (45.0, 5, 3), (2, "2024-03-05"): (-4.0, -1, 1)}
    side = spark.read.parquet(f"{out}/diverted").toPandas()
    assert sorted(side.reason) == ["late", "no_day", "no_day"]


def test_sales_totals_stream_equals_batch_sums(spark, tmp_path):
    feed_dir, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(feed_dir)
    lines = _lines()
    _write(feed_dir, lines.iloc[:4], "a.parquet", 1_700_000_000)
    sales_totals.start(stream_of_table(spark, feed_dir, 1), out, ckpt).awaitTermination()
    _write(feed_dir, lines.iloc[4:], "b.parquet", 1_700_000_100)
    sales_totals.start(stream_of_table(spark, feed_dir, 1), out, ckpt).awaitTermination()
    got = {(r.VendorNo, r.Brand): (r.TotalSalesQuantity, r.TotalSalesDollars, r.TotalExciseTax)
           for r in sales_totals.current_totals(spark, out).collect()}
    assert got[(1, 10)] == (4, 40.0, 0.2)
    assert got[(1, 11)] == (1, 5.0, None)
    assert got[(2, 20)] == (2, 14.0, 0.4)
    assert len(got) == 5


def test_compaction_keeps_current_rows(spark, tmp_path):
    from caskbook.streaming.updates import compact, current_rows

    feed_dir, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(feed_dir)
    lines = _lines()
    _write(feed_dir, lines.iloc[:4], "a.parquet", 1_700_000_000)
    sales_totals.start(stream_of_table(spark, feed_dir, 1), out, ckpt).awaitTermination()
    root = f"{out}/totals"
    before = sorted(current_rows(spark, root, sales_totals.KEYS, sales_totals.VALUES).collect())
    assert compact(spark, root, sales_totals.KEYS, sales_totals.VALUES) is not None
    assert sorted(current_rows(spark, root, sales_totals.KEYS, sales_totals.VALUES).collect()) == before
    _write(feed_dir, lines.iloc[4:], "b.parquet", 1_700_000_100)
    sales_totals.start(stream_of_table(spark, feed_dir, 1), out, ckpt).awaitTermination()
    after = {(r.VendorNo, r.Brand): r.TotalSalesQuantity for r in sales_totals.current_totals(spark, out).collect()}
    assert after[(1, 10)] == 4 and after[(2, 20)] == 2 and len(after) == 5


def test_a_day_far_ahead_does_not_cost_later_lines(spark, tmp_path):
    # Made-up feed: five daily files of two lines, one of them dated 2042.
    feed_dir, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(feed_dir)
    line = _lines().iloc[:1]
    for day in range(5):
        both = pd.concat([line, line], ignore_index=True)
        both["SalesDate"] = [f"2024-03-0{day + 1}", "2042-01-01" if day == 1 else f"2024-03-0{day + 1}"]
        both["LoadedAt"] = pd.Timestamp(f"2024-03-0{day + 1} 12:00", tz="UTC")
        _write(feed_dir, both, f"{day}.parquet", 1_700_000_000 + day)
    for q in daily_sales.start(stream_of_table(spark, feed_dir, 1), out, ckpt):
        q.awaitTermination()
    assert sum(r.n_lines for r in daily_sales.current_totals(spark, out).collect()) == 10
