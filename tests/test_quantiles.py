"""Distributed quantiles, bins and ranks against brute force."""

import numpy as np
import pandas as pd
import pytest

from tillsight.operators.quantiles import (
    DuplicateEdgesError,
    bin_by_edges,
    bin_edges,
    column_quantiles,
    global_row_number,
    order_statistics,
    rank_bin,
)


def _frame(spark, values, name="v"):
    return spark.createDataFrame(pd.DataFrame({name: values}))


@pytest.mark.parametrize("seed", [0, 1, 2])
def test_quantiles_match_numpy_with_ties(spark, seed):
    rng = np.random.default_rng(seed)
    values = np.round(rng.lognormal(2, 1.5, 5000), 1)
    values[:1500] = 3.0  # a hot value holding many rows
    df = _frame(spark, values.tolist())
    probs = ["0.01", "0.2", "0.25", "0.5", "0.99"]
    got, _ = column_quantiles(df, {"v": probs})
    want = np.quantile(values, [float(p) for p in probs])
    assert np.allclose(got["v"], want, rtol=1e-12)


def test_bucketed_selection_path(spark):
    rng = np.random.default_rng(5)
    values = rng.integers(-50, 50, 20000).astype(float)
    df = _frame(spark, values.tolist())
    positions = [0, 1, 199, 10000, 19998, 19999]
    got = order_statistics(df, "v", positions, refine_limit=500, buckets=16)
    srt = np.sort(values)
    assert [got[p] for p in positions] == [srt[p] for p in positions]


def test_column_quantiles_ignore_nulls(spark):
    df = spark.createDataFrame([(1.0,), (None,), (2.0,), (4.0,), (None,)], "v double")
    got, counts = column_quantiles(df, {"v": ["0.5"]})
    assert counts["v"] == 3 and got["v"] == [2.0]


def test_outlier_example_from_one_to_hundred(spark):
    from tillsight.operators.outliers import outlier_limits

    lim = outlier_limits(_frame(spark, list(range(1, 101))), ["v"])["v"]
    assert lim.p01 == pytest.approx(1.99) and lim.p99 == pytest.approx(99.01)
    assert lim.low == pytest.approx(-143.54) and lim.high == pytest.approx(244.54)


@pytest.mark.parametrize("values,q,expected", [
    (list(range(1, 8)), 5, [1, 1, 2, 3, 4, 5, 5]),
    (list(range(1, 6)), 4, [1, 1, 2, 3, 4]),
])
def test_right_closed_bins(spark, values, q, expected):
    df = _frame(spark, [float(v) for v in values])
    edges, _ = bin_edges(df, {"v": q})
    got = [r[0] for r in df.select(bin_by_edges("v", edges["v"][1:-1])).collect()]
    assert got == expected


def test_duplicate_edges_fail(spark):
    with pytest.raises(DuplicateEdgesError):
        bin_edges(_frame(spark, [1.0, 1.0, 1.0, 1.0, 2.0]), {"v": 5})


def test_bins_agree_with_pandas_qcut(spark):
    rng = np.random.default_rng(9)
    values = np.round(rng.gamma(2.0, 50.0, 3000), 2)
    df = _frame(spark, values.tolist())
    edges, _ = bin_edges(df, {"v": 5})
    got = df.select("v", bin_by_edges("v", edges["v"][1:-1]).alias("b")).toPandas()
    want = pd.qcut(got["v"], 5, labels=False) + 1
    assert (got["b"].to_numpy() == want.to_numpy()).all()


@pytest.mark.parametrize("rows_per_bucket", [10**9, 97])
def test_global_row_number_equals_sort(spark, rows_per_bucket):
    rng = np.random.default_rng(3)
    freq = rng.integers(1, 4, 2000)
    freq[:800] = 1  # one frequency shared by many customers
    ids = rng.permutation(5000)[:2000]
    df = spark.createDataFrame(pd.DataFrame({"frequency": freq, "customer_id": ids}))
    ranked, n = global_row_number(df, ["frequency", "customer_id"], "rk", rows_per_bucket=rows_per_bucket)
    got = ranked.toPandas().sort_values("rk")
    want = pd.DataFrame({"frequency": freq, "customer_id": ids}).sort_values(["frequency", "customer_id"])
    assert n == 2000
    assert got["rk"].tolist() == list(range(1, 2001))
    assert got["customer_id"].tolist() == want["customer_id"].tolist()


def test_rank_bins_for_equal_frequencies(spark):
    df = spark.createDataFrame([(i, 3) for i in range(1, 6)], "customer_id long, frequency long")
    ranked, n = global_row_number(df, ["frequency", "customer_id"], "rk")
    got = ranked.select("customer_id", rank_bin("rk", n, 5).alias("s")).orderBy("customer_id").collect()
    assert [r["s"] for r in got] == [1, 2, 3, 4, 5]


def test_selection_with_one_hot_value(spark):
    values = np.array([5.0] * 2999 + [1.0] + list(range(6, 46)))
    got = order_statistics(_frame(spark, values.tolist()), "v", [0, 1, 2999, 3000, 3039], refine_limit=10, buckets=4)
    assert got == {p: np.sort(values)[p] for p in got} and len(got) == 5


def test_columns_are_split_together_whatever_their_size(spark):
    rng = np.random.default_rng(4)
    table = pd.DataFrame({"a": rng.normal(0, 1, 4000), "b": rng.integers(0, 9, 4000).astype(float),
                          "c": np.where(rng.random(4000) < 0.4, 7.5, rng.lognormal(0, 2, 4000))})
    got, counts = column_quantiles(spark.createDataFrame(table), {c: ["0", "0.01", "0.5", "0.99", "1"] for c in "abc"},
                                   refine_limit=100, buckets=8)
    for c in "abc":
        assert got[c] == pytest.approx(np.quantile(table[c], [0, 0.01, 0.5, 0.99, 1]).tolist(), rel=1e-12)
        assert counts[c] == 4000
