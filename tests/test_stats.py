from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from caskbook.functions import student_t as T
from caskbook.operators import analysis as A
from caskbook.operators import stats as ST
from caskbook.plans import stats_jobs as J
from caskbook.plans.summary_jobs import filtered_frame, summary_frame
from comparing import assert_same_rows


def test_describe_matches_sql(spark, sf01, odd):
    for folder in (sf01, odd):
        assert_same_rows(J.describe_numeric(spark, folder), ST.DESCRIBE_NUMERIC_SQL, folder)


def test_describe_with_negative_infinity(spark):
    df = spark.createDataFrame([(v,) for v in [float("-inf"), 1.0, 2.0, 3.0, 4.0]], "x double")
    r = ST.describe_numeric(df, ["x"]).collect()[0]
    assert r["count"] == 5 and r["mean"] == float("-inf") and r["std"] is None
    assert (r.q25, r.q50, r.q75) == (1.0, 2.0, 3.0)


def _finite(series: pd.Series) -> np.ndarray:
    v = series.astype(float).to_numpy()
    return v[np.isfinite(v)]


def test_small_histogram(spark):
    df = spark.createDataFrame([("s", "x", float(v)) for v in [0, 1, 2, 3]], "source string, column_name string, value double")
    rows = ST.histograms(df, bins=3).orderBy("bin").collect()
    assert [r.n for r in rows] == [1, 1, 2]


def test_kde_against_numpy(spark, sf01):
    filtered = filtered_frame(spark, sf01)
    kde = J.kde_curves(spark, sf01).where("source = 'filtered' AND column_name = 'ProfitMargin'").toPandas()
    v = _finite(filtered.toPandas()["ProfitMargin"])
    n, s = len(v), v.std(ddof=1)
    h = s * n ** (-0.2)
    xs = np.linspace(v.min(), v.max(), 200)
    dens = np.exp(-((xs[:, None] - v[None, :]) ** 2) / (2 * h * h)).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    got = kde.sort_values("point")
    np.testing.assert_allclose(got.x.to_numpy(), xs, rtol=1e-9)
    np.testing.assert_allclose(got.density.to_numpy(), dens, rtol=1e-7)
    np.testing.assert_allclose(got.scaled.to_numpy(), dens * n * (v.max() - v.min()) / 30, rtol=1e-7)


def test_box_stats_against_pandas(spark, sf01):
    box = J.box_stats(spark, sf01).toPandas()
    pdf = summary_frame(spark, sf01).toPandas()
    for c in ["TotalSalesDollars", "StockTurnover", "Volume"]:
        v = pd.Series(_finite(pdf[c]))
        q1, med, q3 = v.quantile([0.25, 0.5, 0.75])
        lo_f, hi_f = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = box[(box.column_name == c) & (box.group_name == "all")].iloc[0]
        assert r.n == len(v) and math.isclose(r.q1, q1) and math.isclose(r["median"], med) and math.isclose(r.q3, q3)
        assert r.lower_whisker == v[v >= lo_f].min() and r.upper_whisker == v[v <= hi_f].max()
        assert r.n_outliers == int(((v < lo_f) | (v > hi_f)).sum())
    assert set(box[box.column_name == "UnitPurchasePrice"].group_name) <= {"Small", "Medium", "Large"}


def test_t_distribution_constants():
    np.testing.assert_allclose(T.quantile(0.975, [1, 10, 30]), [12.7062, 2.2281, 2.0423], atol=1e-4)
    assert abs(float(T.two_sided_p(-1.7320508, 4.4117647)) - 0.1516) < 1e-4


def _segments(spark, top, low):
    rows = [("top", float(v)) for v in top] + [("low", float(v)) for v in low]
    return spark.createDataFrame(rows, "segment string, ProfitMargin double")


def test_confidence_interval_small_case(spark):
    rows = {r.segment: r for r in ST.margin_confidence_interval(_segments(spark, [1, 2, 3, 4], [5])).collect()}
    top = rows["top"]
    assert top.n == 4 and top.mean == 2.5
    assert abs(top.lower - 0.4457) < 1e-4 and abs(top.upper - 4.5543) < 1e-4
    assert rows["low"].std is None and rows["low"].lower is None


def test_welch_small_case(spark):
    r = ST.margin_welch_t_test(_segments(spark, [1, 2, 3, 4], [2, 4, 6, 8])).collect()[0]
    assert abs(r.t + 1.7321) < 1e-4 and abs(r.df - 4.4118) < 1e-4 and abs(r.p_value - 0.1516) < 1e-4
    assert r.reject is False
    short = ST.margin_welch_t_test(_segments(spark, [1], [2, 4])).collect()[0]
    assert short.t is None and short.p_value is None and short.reject is None


def test_reports_run_on_real_segments(spark, sf01):
    ci = J.margin_confidence_interval(spark, sf01).collect()
    assert {r.segment for r in ci} == {"top", "low"}
    assert all(r.lower <= r.mean <= r.upper for r in ci)
    seg = A.sales_margin_segments(filtered_frame(spark, sf01)).toPandas()
    r = J.margin_welch_t_test(spark, sf01).collect()[0]
    assert r.n_top == (seg.segment == "top").sum() and r.n_low == (seg.segment == "low").sum()
    assert 0 <= r.p_value <= 1


@pytest.mark.parametrize("name", ["numeric_histograms", "kde_curves", "correlation_matrix", "box_stats"])
def test_distribution_reports_match_sql(spark, sf01, odd, name):
    from comparing import assert_same_rows as same

    sql = {"numeric_histograms": ST.NUMERIC_HISTOGRAMS_SQL, "kde_curves": ST.KDE_CURVES_SQL,
           "correlation_matrix": ST.CORRELATION_MATRIX_SQL, "box_stats": A.BOX_STATS_SQL}[name]
    for folder in (sf01, odd):
        same(getattr(J, name)(spark, folder), sql, folder)


def test_constant_columns_have_no_correlation(spark):
    rows = spark.createDataFrame([(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)], "a double, b double")
    found = {(r.col_a, r.col_b): r["corr"] for r in ST.correlation_matrix(rows, ["a", "b"]).collect()}
    assert found[("a", "a")] is None and found[("a", "b")] is None
    assert abs(found[("b", "b")] - 1) < 1e-12
