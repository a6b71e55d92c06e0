from __future__ import annotations

import numpy as np
import pandas as pd

from caskbook.operators import sketches as SK
from caskbook.plans import sketch_jobs as J
from comparing import assert_same_rows


def _sales(folder):
    return pd.read_parquet(f"{folder}/retail_sales.parquet")


def test_quantiles_within_rank_error(spark, sf01):
    pdf = _sales(sf01)
    got = J.approx_vendor_sales_quantiles(spark, sf01).toPandas()
    assert set(got.VendorNo) == set(pdf.VendorNo.unique())
    for vendor, g in got.groupby("VendorNo"):
        v = np.sort(pdf.loc[pdf.VendorNo == vendor, "SalesDollars"].astype(float).to_numpy())
        n = len(v)
        g = g.sort_values("q")
        assert list(g.q) == [0.25, 0.5, 0.75] and g.value.is_monotonic_increasing
        for q, value in zip(g.q, g.value):
            assert value in set(v)
            lo = np.searchsorted(v, value, "left") + 1
            hi = np.searchsorted(v, value, "right")
            assert lo - max(1, 0.01 * n) <= q * n <= hi + max(1, 0.01 * n)


def test_distinct_counts_within_five_percent(spark, sf01):
    pdf = _sales(sf01)
    got = J.approx_distinct_counts(spark, sf01).toPandas().set_index("VendorNo")
    exact = pdf.groupby("VendorNo").agg(n_brands=("Brand", "nunique"), n_stores=("Store", "nunique"),
                                        n_items=("InventoryId", "nunique"))
    assert set(got.index) == set(exact.index)
    for col in ["n_brands", "n_stores", "n_items"]:
        e, g = exact[col], got.loc[exact.index, col]
        assert ((g - e).abs() <= 0.05 * e).all()
        assert (g[e < 100] == e[e < 100]).all()


def test_top_brands_exact_and_within_bounds(spark, sf01, odd):
    for folder in (sf01, odd):
        assert_same_rows(J.approx_top_brands(spark, folder), SK.APPROX_TOP_BRANDS_SQL, folder)
    pdf = _sales(sf01)
    s = pdf.groupby("Brand").SalesQuantity.sum()
    t = s.sum()
    got = set(J.approx_top_brands(spark, sf01).toPandas().Brand)
    assert set(s[s >= 0.006 * t].index) <= got and not (got & set(s[s < 0.004 * t].index))
