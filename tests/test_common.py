"""Shared building blocks: the size-checked broadcast and the pair correlation."""

import numpy as np
import pandas as pd

from squall.operators.common import broadcast_if_small
from squall.operators.profile import correlation_matrix


def _has_broadcast_hint(df):
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_broadcast_only_under_the_bound(spark):
    lookup = spark.createDataFrame([(i, f"v{i}") for i in range(5)], "k int, v string")
    facts = spark.createDataFrame([(i % 7,) for i in range(40)], "k int")
    small = broadcast_if_small(lookup, max_rows=5)
    large = broadcast_if_small(lookup, max_rows=4)
    assert _has_broadcast_hint(small)
    assert not _has_broadcast_hint(large)
    a = facts.join(small, "k", "left").orderBy("k", "v").collect()
    b = facts.join(large, "k", "left").orderBy("k", "v").collect()
    assert a == b
    assert sum(r["v"] is None for r in a) == sum(1 for i in range(40) if i % 7 >= 5)


def test_correlation_matches_pairwise_complete_pearson(spark):
    rng = np.random.default_rng(3)
    n = 60
    x = rng.normal(size=n)
    y = 2 * x + rng.normal(size=n)
    z = np.full(n, 4.0)  # constant column: r is null
    x[[1, 5, 9]] = np.nan
    y[[2, 5]] = np.nan
    pdf = pd.DataFrame({"x": x, "y": y, "z": z})
    df = spark.createDataFrame(pdf).selectExpr(*[f"nanvl({c}, null) as {c}" for c in "xyz"])
    out = {(r["col_a"], r["col_b"]): (r["n_pairs"], r["r"]) for r in correlation_matrix(df, ["x", "y", "z"]).collect()}
    assert len(out) == 9
    both = pdf[["x", "y"]].dropna()
    expect = np.corrcoef(both["x"], both["y"])[0, 1]
    for key in [("x", "y"), ("y", "x")]:
        assert out[key][0] == len(both)
        assert abs(out[key][1] - expect) < 1e-12
    assert out[("x", "x")] == (n - 3, 1.0)
    assert out[("z", "z")][1] is None and out[("x", "z")][1] is None
