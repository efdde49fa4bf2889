"""Market-screening rules on small hand-built panels."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from strata.operators.series import central_gradient, pct_change, rolling_mean, series_window
from strata.plans import screener as S
from strata.sources.panels import melt_panel, month_columns


def _series(spark, values, name="v"):
    rows = [(1, i, float(v) if v is not None else None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"k long, t int, {name} double")


def _collect(df, col):
    return [r[col] for r in df.orderBy("t").collect()]


def test_rolling_mean_needs_a_full_frame(spark):
    w = series_window(["k"], "t")
    df = _series(spark, [1, 2, 3, None, 5, 6, 7]).withColumn("m", rolling_mean("v", 3, w))
    assert _collect(df, "m") == [None, None, 2.0, None, None, None, 6.0]


def test_flat_series_never_stacks_or_crosses(spark):
    df = _series(spark, [0.1] * 9, "value").withColumn("region_id", F.col("k")).withColumn("date", F.col("t"))
    out = S.momentum_features(df).orderBy("t").collect()
    assert out[-1]["ma_3m"] == 0.1 and out[-1]["ma_6m"] == 0.1 and out[-1]["ma_9m"] == 0.1
    assert not any(r["bullish_ma_stack"] or r["bullish_3_6_cross"] for r in out)


def test_rising_series_crosses_on_row_six_only(spark):
    df = _series(spark, list(range(1, 10)), "value").withColumn("region_id", F.col("k")).withColumn("date", F.col("t"))
    crosses = [r["bullish_3_6_cross"] for r in S.momentum_features(df).orderBy("t").collect()]
    assert crosses == [False] * 5 + [True] + [False] * 3


def test_pct_change_fills_gaps_and_nulls_zero_divisors(spark):
    w = series_window(["k"], "t")
    filled = _series(spark, [100, None, 110]).withColumn("p", pct_change("v", 1, w, fill=True))
    raw = _series(spark, [100, None, 110]).withColumn("p", pct_change("v", 1, w, fill=False))
    zero = _series(spark, [0, 5]).withColumn("p", pct_change("v", 1, w))
    got = _collect(filled, "p")
    assert got[0] is None and got[1] == 0.0 and math.isclose(got[2], 0.1)
    assert _collect(raw, "p") == [None, None, None]
    assert _collect(zero, "p") == [None, None]


def test_gradient_matches_unit_spacing(spark):
    w = series_window(["k"], "t")
    df = _series(spark, [1, 4, 9, 16]).withColumn("g", central_gradient("v", w))
    assert _collect(df, "g") == [3.0, 4.0, 6.0, 7.0]
    one = _series(spark, [5]).withColumn("g", central_gradient("v", w))
    assert _collect(one, "g") == [None]


def test_shipped_trace_gradient_values(spark):
    speeds = [26.193451, 30.800443, 22.143171]
    w = series_window(["k"], "t")
    g = _collect(_series(spark, speeds).withColumn("g", central_gradient("v", w)), "g")
    assert math.isclose(g[0], 4.606992, abs_tol=1e-6)
    assert math.isclose(g[1], -2.025140, abs_tol=1e-6)


def test_cells_are_cleaned_and_kept(spark):
    wide = spark.createDataFrame([(1, "A", "12.5", "", "x", "NaN", "1d")],
                                 "region_id long, region_name string, m_2020_01_31 string, m_2020_02_29 string, "
                                 "m_2020_03_31 string, m_2020_04_30 string, m_2020_05_31 string")
    got = [r["value"] for r in melt_panel(wide).orderBy("date").collect()]
    assert got == [12.5, None, None, None, None]


def test_panel_without_months_is_an_error(spark):
    wide = spark.createDataFrame([(1, "A")], "region_id long, region_name string")
    with pytest.raises(ValueError):
        melt_panel(wide)


def test_month_names_must_be_valid_dates():
    assert [c for c, _ in month_columns(["m_2020_02_29", "m_2021_02_29", "m_2020_13_31", "x"])] == ["m_2020_02_29"]


def _month_end(i: int) -> dt.date:
    y, m = 2020 + i // 12, i % 12 + 1
    nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
    return nxt - dt.timedelta(days=1)


def test_worked_screener_example(spark):
    months = [f"m_{d:%Y_%m_%d}" for d in (_month_end(i) for i in range(13))]
    home = {"A": [100] * 10 + [101, 103, 106], "B": [100] * 13, "C": [100] * 10 + [110, 115, 118]}
    rent = {"A": [0.50] * 12 + [0.55], "B": [0.40] * 13, "C": [0.30] * 12 + [0.31]}
    ids = {"A": 1, "B": 2, "C": 3}
    cols = "region_id long, size_rank long, region_name string, region_type string, state_name string, " + \
        ", ".join(f"{m} double" for m in months)
    h = spark.createDataFrame([(ids[k], ids[k], k, "msa", "ST", *map(float, v)) for k, v in home.items()], cols)
    r = spark.createDataFrame([(ids[k], ids[k], k, "msa", "ST", *map(float, v)) for k, v in rent.items()], cols)
    report = S.market_screener(h, r).collect()
    assert [x["region_name"] for x in report] == ["A", "C", "B"]
    expected = {"A": (0.833333, 0.916667, 0.916667, True, True, True),
                "C": (0.75, 0.625, 0.616667, True, True, False),
                "B": (0.266667, 0.383333, 0.366667, False, False, False)}
    for row in report:
        m, i, p, stack, rec, pick = expected[row["region_name"]]
        assert math.isclose(row["momentum_score"], m, abs_tol=1e-6)
        assert math.isclose(row["investment_score"], i, abs_tol=1e-6)
        assert math.isclose(row["pickup_score"], p, abs_tol=1e-6)
        assert (row["bullish_ma_stack"], row["recovery_signal"], row["early_pickup_signal"]) == (stack, rec, pick)
        assert row["bullish_3_6_cross"] is False


def test_regions_without_state_are_not_ranked(spark):
    months = [f"m_{d:%Y_%m_%d}" for d in (_month_end(i) for i in range(13))]
    cols = "region_id long, size_rank long, region_name string, region_type string, state_name string, " + \
        ", ".join(f"{m} double" for m in months)
    rows = [(1, 1, "A", "msa", "ST", *[100.0 + i for i in range(13)]),
            (2, 2, "B", "msa", None, *[100.0 + 2 * i for i in range(13)])]
    h = spark.createDataFrame(rows, cols)
    report = S.market_screener(h, h).collect()
    assert [x["region_id"] for x in report] == [1]
    assert report[0]["momentum_score"] is not None


def test_coerce_types_is_strict_for_times_and_lenient_for_numbers(spark):
    from strata.functions.numbers import coerce_types
    df = spark.createDataFrame([("2024-01-31", "2024-01-01 12:00:00", "12.5"), (None, None, ""),
                                ("2024-02-29", "2024-01-01 12:00:01", "x"), ("2024-03-31", None, "NaN"),
                                ("2024-04-30", None, "1d")], "d string, t string, v string")
    got = coerce_types(df, dates=["d"], timestamps=["t"], numbers=["v"]).collect()
    assert [r["v"] for r in got] == [12.5, None, None, None, None]
    assert got[0]["d"] == dt.date(2024, 1, 31) and got[0]["t"] == dt.datetime(2024, 1, 1, 12, 0, 0)
    bad = spark.createDataFrame([("2024-02-30",)], "d string")
    with pytest.raises(Exception):
        coerce_types(bad, dates=["d"]).collect()


def _snapshot_rows(home, rent, months, fill, last_n):
    """Feature rows of the last ``last_n`` months, melting ``months`` (None: all) months."""
    from strata.plans import screener as S
    joined, as_of = S.prepare_panels(home, rent, months=months, fill=fill)
    dates = sorted({r.date for r in joined.select("date").distinct().collect()})[-last_n:]
    feats = S.screener_features(joined, fill=fill).where(F.col("date").isin(dates))
    cols = [c for c in feats.columns]
    return sorted((tuple(r[c] for c in cols) for r in feats.collect()), key=lambda t: (t[0], str(t))), cols


def _same(a, b):
    import math
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not (math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-15) or (math.isnan(x) and math.isnan(y))):
                    return False
            elif x != y:
                return False
    return True


@pytest.mark.parametrize("fill", [True, False])
def test_trimmed_history_gives_the_same_latest_features(spark, odd, fill):
    import os
    home = spark.read.parquet(os.path.join(odd, "home_values.parquet"))
    rent = spark.read.parquet(os.path.join(odd, "rent_values.parquet"))
    for months in (1, 24):
        full, _ = _snapshot_rows(home, rent, None, fill, months)
        trimmed, _ = _snapshot_rows(home, rent, months, fill, months)
        assert len(full) > 0 and _same(full, trimmed)


@pytest.mark.parametrize("fill", [True, False])
def test_trimmed_history_carries_an_old_value_into_the_fill(spark, fill):
    import datetime as dt
    months = [dt.date(2020 + (i // 12), i % 12 + 1, 28) for i in range(20)]
    names = [f"m_{d.year}_{d.month:02d}_{d.day:02d}" for d in months]
    # Region 1 reports only in month 1 and the last month, region 2 never before the cut.
    home_rows = [(1, 1, "A", "msa", "CA", *([100.0] + [None] * 18 + [130.0])),
                 (2, 2, "B", "msa", "NV", *([None] * 10 + [90.0] * 9 + [99.0])),
                 (3, 3, "C", "msa", "TX", *([50.0 + i for i in range(20)]))]
    rent_rows = [(1, 1, "A", "msa", "CA", *([1000.0] + [None] * 19)),
                 (3, 3, "C", "msa", "TX", *([400.0 + 2 * i for i in range(20)]))]
    ids = "region_id long, size_rank long, region_name string, region_type string, state_name string"
    schema = ids + "".join(f", {n} double" for n in names)
    home = spark.createDataFrame(home_rows, schema)
    rent = spark.createDataFrame(rent_rows, schema)
    full, cols = _snapshot_rows(home, rent, None, fill, 1)
    trimmed, _ = _snapshot_rows(home, rent, 1, fill, 1)
    assert _same(full, trimmed)
    yoy = {r[0]: r[cols.index("yoy_pct")] for r in trimmed}
    assert (yoy[1] is not None and abs(yoy[1] - 0.3) < 1e-12) if fill else yoy[1] is None
