from __future__ import annotations

import duckdb
import pandas as pd
import pytest

from caskbook.operators import forecast_inputs as FI
from caskbook.operators import procurement as PR
from caskbook.operators import profiling as P
from caskbook.operators import quality as Q
from caskbook.plans import forecast_input_jobs as FJ
from caskbook.plans import profiling_jobs as J
from comparing import RAW, assert_same_rows

CASES = [
    (J.table_row_counts, P.TABLE_ROW_COUNTS_SQL),
    (J.table_preview, P.TABLE_PREVIEW_SQL),
    (J.schema_profile, P.SCHEMA_PROFILE_SQL),
    (J.null_counts, P.NULL_COUNTS_SQL),
    (J.distinct_vendor_names, P.DISTINCT_VENDOR_NAMES_SQL),
    (J.distinct_counts, P.DISTINCT_COUNTS_SQL),
    (J.key_violations, P.KEY_VIOLATIONS_SQL),
    (J.vendor_drilldown, P.VENDOR_DRILLDOWN_SQL),
    (J.vendor_purchases_by_price, P.VENDOR_PURCHASES_BY_PRICE_SQL),
    (J.vendor_sales_by_brand, P.VENDOR_SALES_BY_BRAND_SQL),
    (J.purchase_totals_by_brand, P.PURCHASE_TOTALS_BY_BRAND_SQL),
    (J.vendor_name_variants, P.VENDOR_NAME_VARIANTS_SQL),
    (J.invoice_line_reconciliation, P.INVOICE_LINE_RECONCILIATION_SQL),
    (J.unmatched_sales, P.UNMATCHED_SALES_SQL),
    (FJ.daily_vendor_sales, FI.DAILY_VENDOR_SALES_SQL),
    (FJ.top_forecast_vendors, FI.TOP_FORECAST_VENDORS_SQL),
    (FJ.forecast_coverage, FI.FORECAST_COVERAGE_SQL),
    (FJ.forecast_calendar, FI.FORECAST_CALENDAR_SQL),
    (FJ.seasonal_features, FI.SEASONAL_FEATURES_SQL),
    (FJ.holiday_calendar, FI.HOLIDAY_CALENDAR_SQL),
    (J.purchase_cost_changes, PR.PURCHASE_COST_CHANGES_SQL),
    (J.vendor_payment_terms, PR.VENDOR_PAYMENT_TERMS_SQL),
    (J.receiving_lead_time, PR.RECEIVING_LEAD_TIME_SQL),
    (J.store_sales_summary, PR.STORE_SALES_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf01, odd, job, sql):
    for folder in (sf01, odd):
        assert_same_rows(job(spark, folder), sql, folder)


def test_validation_matches_sql_and_stores_both_tables(spark, odd, scratch_dir):
    q = J.sales_feed_validation(spark, odd, store_dir=f"{scratch_dir}/store")
    assert_same_rows(q, Q.SALES_FEED_VALIDATION_SQL, odd)
    con = duckdb.connect()
    clean = con.execute(
        f"""SELECT COUNT(*) FROM '{odd}/retail_sales.parquet' s
            WHERE regexp_matches(SalesDate, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              AND try_strptime(substr(SalesDate, 1, 10), '%Y-%m-%d') IS NOT NULL
              AND Brand IN (SELECT Brand FROM '{odd}/purchase_prices.parquet') AND SalesQuantity > 0"""
    ).fetchone()[0]
    assert spark.table("sales_clean").count() == clean
    assert spark.table("sales_clean").where("SalesQuantity <= 0").count() == 0


def test_schema_profile_and_nulls_against_pandas(spark, odd):
    prof = {(r.table_name, r.column_name): r for r in J.schema_profile(spark, odd).collect()}
    nulls = {(r.table_name, r.column_name): r for r in J.null_counts(spark, odd).collect()}
    for t in RAW:
        pdf = pd.read_parquet(f"{odd}/{t}.parquet")
        for i, c in enumerate(pdf.columns):
            p = prof[(t, c)]
            assert p.ordinal == i + 1 and p.n_rows == len(pdf) and p.n_cols == len(pdf.columns)
            assert p.is_numeric == pd.api.types.is_numeric_dtype(pdf[c]) or p.data_type.startswith("decimal")
            assert nulls[(t, c)].n_nulls == int(pdf[c].isna().sum())
    assert prof[("retail_sales", "SalesDollars")].data_type == "decimal(15,2)"
    assert prof[("retail_sales", "LoadedAt")].data_type == "timestamp"
    assert prof[("retail_sales", "SalesDate")].is_numeric is False


def test_holidays_known_dates(spark):
    bounds = spark.createDataFrame([("2024-03-01", "2027-01-05")], "a string, b string").selectExpr(
        "to_date(a) AS first_day", "to_date(b) AS last_day")
    got = {(str(r.ds), r.holiday) for r in FI.holiday_calendar(bounds).collect()}
    for d, h in [
        ("2024-01-15", "Martin Luther King Jr. Day"), ("2024-05-27", "Memorial Day"),
        ("2024-11-28", "Thanksgiving"), ("2025-02-17", "Washington's Birthday"),
        ("2025-10-13", "Columbus Day"), ("2024-09-02", "Labor Day"),
        ("2026-07-03", "Independence Day (observed)"), ("2027-12-24", "Christmas Day (observed)"),
        ("2025-06-19", "Juneteenth National Independence Day"), ("2022-12-26", "Christmas Day (observed)"),
    ]:
        if d.startswith("2022"):
            assert (d, h) not in got
        else:
            assert (d, h) in got
    assert ("2026-12-25", "Christmas Day") in got and len({h for _, h in got if "(observed)" not in h}) == 11


def test_sales_day_parsing(spark):
    from caskbook.functions.columns import sales_day

    # Made-up date texts in the layouts the feed carries.
    df = spark.createDataFrame([("2024-01-02 10:00:00",), ("1/2/2024",), (None,), ("2024-02-30",)], "s string")
    assert [r[0] and str(r[0]) for r in df.select(sales_day("s")).collect()] == ["2024-01-02", None, None, None]
