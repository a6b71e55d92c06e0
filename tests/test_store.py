from __future__ import annotations

import os

import pytest

from caskbook.sources.store import replace_table, replace_view


def test_replace_keeps_old_versions_and_swaps_the_name(spark, tmp_path):
    store = str(tmp_path / "store")
    replace_table(spark.range(3), "store_check_numbers", store)
    second = replace_table(spark.range(5), "store_check_numbers", store)
    assert second.count() == 5 and spark.table("store_check_numbers").count() == 5
    assert len(os.listdir(os.path.join(store, "store_check_numbers"))) == 2


def test_managed_tables_are_never_replaced(spark, tmp_path):
    spark.range(2).write.mode("overwrite").saveAsTable("store_check_managed")
    try:
        with pytest.raises(ValueError):
            replace_table(spark.range(1), "store_check_managed", str(tmp_path / "store"))
        with pytest.raises(ValueError):
            replace_view(spark, "store_check_managed", "SELECT 1 AS one")
        assert spark.table("store_check_managed").count() == 2
    finally:
        spark.sql("DROP TABLE IF EXISTS store_check_managed")


def test_view_replaces_an_external_table(spark, tmp_path):
    replace_table(spark.range(3), "store_check_swap", str(tmp_path / "store"))
    view = replace_view(spark, "store_check_swap", "SELECT 7 AS seven")
    assert [r.seven for r in view.collect()] == [7]
