"""Window operators against single pandas and NumPy calls on generated series."""

import math

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from strata.operators.series import central_gradient, pct_change, rolling_mean, series_window

values = st.lists(st.one_of(st.none(), st.sampled_from([0.0, 1.0, 2.5]),
                            st.floats(min_value=-1e3, max_value=1e3, allow_nan=False,
                                                      allow_subnormal=False)),
                  min_size=1, max_size=30)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, xs):
    return spark.createDataFrame([(1, i, x) for i, x in enumerate(xs)], "k long, t int, v double")


def _same(a, b, tol=1e-9):
    for x, y in zip(a, b):
        x = None if x is None or (isinstance(x, float) and math.isnan(x)) else x
        y = None if y is None or (isinstance(y, float) and math.isnan(y)) else y
        if (x is None) != (y is None):
            return False
        if x is not None and x != y and not math.isclose(x, y, rel_tol=tol, abs_tol=tol):
            return False
    return len(a) == len(b)


@SETTINGS
@given(xs=values)
def test_rolling_mean_matches_pandas(spark, xs):
    w = series_window(["k"], "t")
    got = [r["m"] for r in _frame(spark, xs).withColumn("m", rolling_mean("v", 3, w)).orderBy("t").collect()]
    want = pd.Series(xs, dtype="float64").rolling(3, min_periods=3).mean().tolist()
    assert _same(got, want, tol=1e-7)


@SETTINGS
@given(xs=values)
def test_filled_pct_change_matches_pandas(spark, xs):
    w = series_window(["k"], "t")
    got = [r["p"] for r in _frame(spark, xs).withColumn("p", pct_change("v", 1, w)).orderBy("t").collect()]
    f = pd.Series(xs, dtype="float64").ffill()
    want = (f / f.shift(1).replace(0.0, np.nan) - 1).tolist()
    want = [None if w is not None and math.isinf(w) and (g is None) else w for w, g in zip(want, got)]
    assert _same(got, want)


@SETTINGS
@given(xs=st.lists(st.floats(min_value=-1e3, max_value=1e3, allow_nan=False), min_size=2, max_size=30))
def test_gradient_matches_numpy(spark, xs):
    w = series_window(["k"], "t")
    got = [r["g"] for r in _frame(spark, xs).withColumn("g", central_gradient("v", w)).orderBy("t").collect()]
    assert _same(got, np.gradient(np.array(xs)).tolist(), tol=1e-9)
