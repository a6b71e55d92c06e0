"""Physical plans: predicates and columns reach the scans, no row-at-a-time Python, top-k stays distributed."""

from __future__ import annotations

import re

import pytest

from caskbook.plans import analysis_jobs, forecast_input_jobs, profiling_jobs, sketch_jobs, stats_jobs, summary_jobs


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


READ_ONLY = [
    summary_jobs.filtered_summary,
    analysis_jobs.brand_performance,
    analysis_jobs.purchase_contribution,
    analysis_jobs.top_vendors_by_sales,
    analysis_jobs.order_size_buckets,
    analysis_jobs.vendor_scorecard,
    profiling_jobs.null_counts,
    profiling_jobs.key_violations,
    profiling_jobs.invoice_line_reconciliation,
    profiling_jobs.unmatched_sales,
    profiling_jobs.vendor_name_variants,
    forecast_input_jobs.daily_vendor_sales,
    forecast_input_jobs.forecast_calendar,
    stats_jobs.describe_numeric,
    stats_jobs.numeric_histograms,
    stats_jobs.box_stats,
    sketch_jobs.approx_distinct_counts,
    sketch_jobs.approx_vendor_sales_quantiles,
]


@pytest.mark.parametrize("job", READ_ONLY, ids=[j.__name__ for j in READ_ONLY])
def test_no_row_at_a_time_python(spark, sf001, capsys, job):
    text = plan_text(job(spark, sf001), capsys)
    assert "BatchEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def _scan_blocks(text: str) -> dict[str, str]:
    blocks = {}
    for block in re.split(r"\n\(\d+\) ", text):
        m = re.search(r"Location: InMemoryFileIndex \[file:[^\]]*/(\w+)\.parquet\]", block)
        if block.startswith("Scan parquet") and m:
            blocks.setdefault(m.group(1), "")
            blocks[m.group(1)] += block
    return blocks


def test_summary_prunes_columns_and_pushes_the_price_filter(spark, sf001, capsys):
    text = plan_text(summary_jobs.filtered_summary(spark, sf001), capsys)
    scans = _scan_blocks(text)
    assert "GreaterThan(PurchasePrice,0.00)" in scans["purchases"]
    assert "InventoryId" not in scans["purchases"] and "PONumber" not in scans["purchases"]
    assert "LoadedAt" not in scans["retail_sales"] and "SalesDate" not in scans["retail_sales"]
    assert "ReadSchema: struct<VendorNumber:bigint,Freight:decimal(15,2)>" in scans["vendor_invoice"]
    assert text.count("partial_sum") >= 3


def test_vendor_filter_reaches_the_scan(spark, sf001, capsys):
    text = plan_text(profiling_jobs.vendor_sales_by_brand(spark, sf001), capsys)
    assert "EqualTo(VendorNo,7311)" in _scan_blocks(text)["retail_sales"]


def test_top_k_is_a_distributed_top_k(spark, sf001, capsys):
    text = plan_text(analysis_jobs.top_brands_by_sales(spark, sf001), capsys)
    assert "TakeOrderedAndProject" in text
