from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from caskbook.functions.columns import money_label, round_half_even_2
from caskbook.operators import analysis as A
from caskbook.plans import analysis_jobs as J
from comparing import assert_same_rows

CASES = [
    ("brand_performance", A.BRAND_PERFORMANCE_SQL),
    ("vendor_performance", A.VENDOR_PERFORMANCE_SQL),
    ("quantile_thresholds", A.QUANTILE_THRESHOLDS_SQL),
    ("promotion_candidates", A.PROMOTION_CANDIDATES_SQL),
    ("brand_scatter", A.BRAND_SCATTER_SQL),
    ("order_size_buckets", A.ORDER_SIZE_BUCKETS_SQL),
    ("bulk_unit_price", A.BULK_UNIT_PRICE_SQL),
    ("total_unsold_capital", A.TOTAL_UNSOLD_CAPITAL_SQL),
    ("locked_capital_by_vendor", A.LOCKED_CAPITAL_BY_VENDOR_SQL),
    ("purchase_contribution", A.PURCHASE_CONTRIBUTION_SQL),
    ("pareto_cumulative", A.PARETO_CUMULATIVE_SQL),
    ("top_vendor_dependence", A.TOP_VENDOR_DEPENDENCE_SQL),
    ("contribution_with_other", A.CONTRIBUTION_WITH_OTHER_SQL),
    ("top_vendors_by_sales", A.TOP_VENDORS_BY_SALES_SQL),
    ("top_brands_by_sales", A.TOP_BRANDS_BY_SALES_SQL),
    ("top_category_counts", A.TOP_CATEGORY_COUNTS_SQL),
    ("low_turnover_vendors", A.LOW_TURNOVER_VENDORS_SQL),
    ("sales_margin_segments", A.SALES_MARGIN_SEGMENTS_SQL),
    ("vendor_scorecard", A.VENDOR_SCORECARD_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf01, odd, name, sql):
    for folder in (sf01, odd):
        assert_same_rows(getattr(J, name)(spark, folder), sql, folder)


def test_export_matches_sql_and_writes_csv(spark, odd, scratch_dir):
    out = f"{scratch_dir}/exports"
    rows = J.vendor_analysis_export(spark, odd, export_dir=out)
    assert_same_rows(rows, A.VENDOR_ANALYSIS_EXPORT_SQL, odd)
    back = spark.read.option("header", True).csv(f"{out}/vendor_analysis_export/*")
    assert back.count() == rows.count() and back.columns == rows.columns


def test_money_label_and_rounding(spark):
    df = spark.createDataFrame(
        [(1500000.0,), (999999.0,), (1000.0,), (950.5,), (-2000000.0,), (None,)], "x double"
    )
    got = [r[0] for r in df.select(money_label("x")).collect()]
    assert got == ["1.50M", "1000.00K", "1.00K", "950.50", "-2000000.00", None]
    r = spark.createDataFrame([(0.125,), (2.675,), (1.005,)], "x double").select(round_half_even_2("x"))
    assert [v[0] for v in r.collect()] == [0.12, 2.68, 1.0]


def test_terciles_keep_ties_together(spark):
    df = spark.createDataFrame([(q, 1.0, 1.0, 1) for q in [1, 2, 2, 2, 3, 4, 9]],
                               "TotalPurchaseQuantity bigint, TotalPurchaseDollars double, PurchasePrice double, TotalSalesQuantity bigint")
    # Interpolated terciles of 1, 2, 2, 2, 3, 4, 9 are 2 and 3; the three 2s stay together.
    sizes = [r.OrderSize for r in A.analysis_export(df).collect()]
    assert sizes.count("Small") == 4 and sizes.count("Medium") == 1 and sizes.count("Large") == 2
    buckets = {r.OrderSize: (r.lower_edge, r.upper_edge, r.n_rows) for r in A.order_size_buckets(df).collect()}
    assert buckets == {"Small": (1.0, 2.0, 4), "Medium": (2.0, 3.0, 1), "Large": (3.0, 9.0, 2)}
    same = spark.createDataFrame([(5, 1.0, 1.0, 1)] * 4, df.schema)
    assert {r.OrderSize: r.n_rows for r in A.order_size_buckets(same).collect()} == {
        "Small": 4, "Medium": 0, "Large": 0}


def test_contribution_other_row_and_ranks(spark, sf01):
    rows = J.contribution_with_other(spark, sf01).collect()
    assert rows[-1].VendorName == "Other Vendors" or any(r.VendorName == "Other Vendors" for r in rows)
    total = sum(r.PurchaseContributionPct for r in rows)
    assert abs(total - 100) < 0.1
    ranks = [r.rank for r in J.purchase_contribution(spark, sf01).orderBy("rank").collect()]
    assert ranks == list(range(1, len(ranks) + 1))


def test_segments_can_hold_a_row_twice(spark):
    df = spark.createDataFrame([(1, "a", 1, 1.0, 5.0, 10.0)],
                               "VendorNumber bigint, VendorName string, Brand bigint, PurchasePrice double, "
                               "TotalSalesDollars double, ProfitMargin double")
    assert sorted(r.segment for r in A.sales_margin_segments(df).collect()) == ["low", "top"]


def test_unpartitioned_windows_only_after_bounding(spark, sf01):
    plan = J.top_vendors_by_sales(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan
    assert F is not None
