"""Housing-market screener: which regions show price momentum with sound rent
fundamentals right now.

Plan shape: the two wide panels are joined on their region rows (broadcast when the
rent side is small, a shuffle join otherwise), melted in the same stage, then every
feature is computed over one ``Window.partitionBy(region_id).orderBy(date)`` - one
exchange and one sort for all of them. The snapshot is a filter on the last month
column, and the five percentile ranks are computed together over the snapshot with a
bucketed prefix sum instead of a single-task window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from ..operators.ordering import bucket_count, prefix_sum, quantile_bounds, range_bucket
from ..operators.ranking import pct_rank
from ..operators.series import (
    pct_change, rolling_mean, rose_above, series_diff, series_window, strict_flag,
)
from ..sources.panels import MONTH_PATTERN, joined_panel, last_month, melt_panel, month_columns

KEY = "region_id"
DATE = "date"

# Weights and thresholds of the screening model.
MOMENTUM_WEIGHTS = {"velocity_rank": 0.30, "acceleration_rank": 0.30, "yoy_rank": 0.20,
                    "bullish_ma_stack": 0.10, "recovery_signal": 0.10}
OVERHEAT_YOY = 0.12
OVERHEAT_PENALTY = 0.15
INVESTMENT_WEIGHTS = {"momentum_score": 0.50, "rent_growth_rank": 0.25, "gross_yield_rank": 0.25}
PICKUP_WEIGHTS = {"velocity_rank": 0.25, "acceleration_rank": 0.25, "rent_growth_rank": 0.20,
                  "gross_yield_rank": 0.20, "early_pickup_signal": 0.10}
PICKUP_YOY_LOW, PICKUP_YOY_HIGH = -0.03, 0.08
PICKUP_MIN_YIELD = 0.055

# Rows a feature at month t reads back from t: the yearly change compares the forward
# filled value twelve rows back (the rolling means reach eight, the three-row mean of
# acceleration four). Jobs that keep only the latest months melt this many extra rows,
# with the first of them carrying the last earlier value for the fill.
FEATURE_LOOKBACK = 12

RANKED_METRICS = {
    "mom_pct_3m_avg": "velocity_rank",
    "acceleration_3m_avg": "acceleration_rank",
    "yoy_pct": "yoy_rank",
    "rent_yoy_pct": "rent_growth_rank",
    "gross_rent_yield": "gross_yield_rank",
}

REPORT_COLUMNS = [
    "region_id", "region_name", "state_name", "date", "home_value", "rent_value",
    "ma_3m", "ma_6m", "ma_9m", "mom_pct_3m_avg", "acceleration_3m_avg", "yoy_pct",
    "rent_yoy_pct", "gross_rent_yield", "momentum_score", "investment_score", "pickup_score",
    "bullish_ma_stack", "recovery_signal", "early_pickup_signal", "bullish_3_6_cross",
]


def _w(keys: Sequence[str] = (KEY,)):
    return series_window(keys, DATE)


def moving_averages(df: DataFrame, value: str = "value", keys: Sequence[str] = (KEY,)) -> DataFrame:
    """ma_3m, ma_6m, ma_9m: trailing means over 3, 6 and 9 rows."""
    w = _w(keys)
    return df.withColumns({f"ma_{n}m": rolling_mean(value, n, w) for n in (3, 6, 9)})


def ma_crossover_flags(df: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """ma_3_above_6, ma_6_above_9, bullish_3_6_cross and bullish_3_6_9_stack."""
    w = _w(keys)
    df = df.withColumns({
        "ma_3_above_6": strict_flag(F.col("ma_3m") > F.col("ma_6m")),
        "ma_6_above_9": strict_flag(F.col("ma_6m") > F.col("ma_9m")),
    })
    return df.withColumns({
        "bullish_3_6_cross": rose_above("ma_3_above_6", w),
        "bullish_3_6_9_stack": F.col("ma_3_above_6") & F.col("ma_6_above_9"),
    })


def momentum_features(df: DataFrame, value: str = "value", keys: Sequence[str] = (KEY,),
                      fill: bool = True) -> DataFrame:
    """Moving averages, monthly and yearly change, acceleration and trend flags."""
    w = _w(keys)
    df = moving_averages(df, value, keys).withColumns({
        "mom_pct": pct_change(value, 1, w, fill),
        "yoy_pct": pct_change(value, 12, w, fill),
    })
    df = df.withColumn("acceleration", series_diff("mom_pct", w))
    df = df.withColumns({
        "mom_pct_3m_avg": rolling_mean("mom_pct", 3, w),
        "acceleration_3m_avg": rolling_mean("acceleration", 3, w),
    })
    df = df.withColumns({
        "bullish_ma_stack": strict_flag((F.col("ma_3m") > F.col("ma_6m")) & (F.col("ma_6m") > F.col("ma_9m"))),
        "recovery_signal": strict_flag((F.col("mom_pct_3m_avg") > 0) & (F.col("acceleration_3m_avg") > 0)
                                       & (F.col("ma_3m") > F.col("ma_6m"))),
    })
    return ma_crossover_flags(df, keys)


def gross_rent_yield(rent_value: str = "rent_value", home_value: str = "home_value"):
    """Annual rent over price on the unfilled values; NULL for a zero price."""
    return F.try_divide(F.col(rent_value) * F.lit(12.0), F.col(home_value))


def rent_features(df: DataFrame, keys: Sequence[str] = (KEY,), fill: bool = True) -> DataFrame:
    """rent_mom_pct, rent_yoy_pct and gross_rent_yield over the joined panel."""
    w = _w(keys)
    return df.withColumns({
        "rent_mom_pct": pct_change("rent_value", 1, w, fill),
        "rent_yoy_pct": pct_change("rent_value", 12, w, fill),
        "gross_rent_yield": gross_rent_yield(),
    })


def early_pickup_signal(df: DataFrame) -> DataFrame:
    """Recovery plus moderate yearly growth, rising rent and a high yield (strict bounds)."""
    return df.withColumn("early_pickup_signal", strict_flag(
        F.col("recovery_signal")
        & (F.col("yoy_pct") > F.lit(PICKUP_YOY_LOW)) & (F.col("yoy_pct") < F.lit(PICKUP_YOY_HIGH))
        & (F.col("rent_yoy_pct") > 0) & (F.col("gross_rent_yield") > F.lit(PICKUP_MIN_YIELD))))


def screener_features(joined: DataFrame, keys: Sequence[str] = (KEY,), fill: bool = True) -> DataFrame:
    """Every per-month feature of the joined panel, sharing one window."""
    df = momentum_features(joined, "home_value", keys, fill)
    return early_pickup_signal(rent_features(df, keys, fill))


def latest_snapshot(features: DataFrame, as_of: dt.date) -> DataFrame:
    """Each ranked region's row at ``as_of`` (its last month), values missing or not."""
    return features.where((F.col(DATE) == F.lit(as_of)) & F.col("state_name").isNotNull())


def _flag(c: str):
    return F.col(c).cast("long").cast("double")


def momentum_score(df: DataFrame) -> DataFrame:
    wts = MOMENTUM_WEIGHTS
    penalty = F.when(F.col("yoy_pct") > F.lit(OVERHEAT_YOY), F.lit(OVERHEAT_PENALTY)).otherwise(F.lit(0.0))
    score = (F.lit(wts["velocity_rank"]) * F.col("velocity_rank")
             + F.lit(wts["acceleration_rank"]) * F.col("acceleration_rank")
             + F.lit(wts["yoy_rank"]) * F.col("yoy_rank")
             + F.lit(wts["bullish_ma_stack"]) * _flag("bullish_ma_stack")
             + F.lit(wts["recovery_signal"]) * _flag("recovery_signal")
             - penalty)
    return df.withColumn("momentum_score", score)


def investment_score(df: DataFrame) -> DataFrame:
    wts = INVESTMENT_WEIGHTS
    return df.withColumn("investment_score",
                         F.lit(wts["momentum_score"]) * F.col("momentum_score")
                         + F.lit(wts["rent_growth_rank"]) * F.col("rent_growth_rank")
                         + F.lit(wts["gross_yield_rank"]) * F.col("gross_yield_rank"))


def pickup_score(df: DataFrame) -> DataFrame:
    wts = PICKUP_WEIGHTS
    return df.withColumn("pickup_score",
                         F.lit(wts["velocity_rank"]) * F.col("velocity_rank")
                         + F.lit(wts["acceleration_rank"]) * F.col("acceleration_rank")
                         + F.lit(wts["rent_growth_rank"]) * F.col("rent_growth_rank")
                         + F.lit(wts["gross_yield_rank"]) * F.col("gross_yield_rank")
                         + F.lit(wts["early_pickup_signal"]) * _flag("early_pickup_signal"))


def ranked_snapshot(snapshot: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """The snapshot with its five percentile ranks (ranked within ``group_cols``).

    The snapshot (one row per region and group) is written once below the checkpoint
    folder: the rank needs several passes over it, and none of them should recompute
    the feature windows over the full history.
    """
    keys = list(group_cols) + [KEY]
    snapshot = materialize(snapshot, "market_snapshot")
    ranks = pct_rank(snapshot, RANKED_METRICS, [KEY], group_cols=group_cols)
    return snapshot.join(ranks, keys, "left")


def score_snapshot(snapshot: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Ranks plus the momentum, investment and pickup scores."""
    return pickup_score(investment_score(momentum_score(ranked_snapshot(snapshot, group_cols))))


def report_order():
    return [F.col("pickup_score").desc_nulls_last(), F.col(KEY).asc()]


def prepare_panels(home: DataFrame, rent: DataFrame, pattern: str = MONTH_PATTERN,
                   months: int | None = None, fill: bool = True):
    """The joined long panel of ranked regions (NULL state dropped) and its last month.

    With ``months`` only the rows that features of the last ``months`` months read are
    melted (``months + FEATURE_LOOKBACK`` per region), so a snapshot sorts a few rows
    per region instead of its whole history.
    """
    home = home.where(F.col("state_name").isNotNull())
    keep = None if months is None else months + FEATURE_LOOKBACK
    return (joined_panel(home, rent, pattern=pattern, keep_last=keep, carry=fill),
            last_month(home, pattern))


def market_screener(home: DataFrame, rent: DataFrame, fill: bool = True,
                    pattern: str = MONTH_PATTERN) -> DataFrame:
    """The full report: one row per ranked region, best pickup score first."""
    joined, as_of = prepare_panels(home, rent, pattern, months=1, fill=fill)
    features = screener_features(joined, fill=fill)
    scored = score_snapshot(latest_snapshot(features, as_of))
    return scored.select(*REPORT_COLUMNS).orderBy(*report_order())


def rank_top_n(report: DataFrame, n: int = 25) -> DataFrame:
    """The first ``n`` report rows by pickup score, with a 1-based rank.

    The limit is the feature here (a display list): Spark plans it as a distributed
    top-k (``TakeOrderedAndProject``), and only ``n`` rows reach the final numbering.
    """
    top = report.orderBy(*report_order()).limit(n)
    w = Window.orderBy(*report_order())
    return top.select(F.row_number().over(w).alias("rank"), "region_id", "region_name", "state_name",
                      "pickup_score", "investment_score", "momentum_score")


def ordered_position(df: DataFrame, group_cols: Sequence[str], score: str = "pickup_score",
                     n_buckets: int | None = None) -> DataFrame:
    """1-based place by ``score`` descending (NULL last) then region id, per group.

    Uses the bucketed prefix sum, so a large group is spread over many tasks; the
    bucket count follows the input's size unless given.
    """
    if n_buckets is None:
        n_buckets = bucket_count(df)
    bounds = quantile_bounds(df.where(F.col(score).isNotNull()), [score], n_buckets)[score]
    top = len(bounds) + 1
    bucket = F.when(F.col(score).isNull(), F.lit(top)).otherwise(F.lit(len(bounds)) - range_bucket(F.col(score), bounds))
    placed = prefix_sum(df, [F.col(score).desc_nulls_last(), F.col(KEY).asc()], F.lit(1), "_before",
                        bucket, partition_cols=group_cols)
    return placed.withColumn("position", (F.col("_before") + 1).cast("int")).drop("_before")


def market_history_backtest(home: DataFrame, rent: DataFrame, months: int = 24,
                            fill: bool = True, pattern: str = MONTH_PATTERN) -> DataFrame:
    """Scores and places re-computed as of each of the last ``months`` month-ends.

    Features only look back, so they are computed once over the full history and the
    snapshot of each as-of month is a filter; ranking is per as-of month.
    """
    joined, _ = prepare_panels(home, rent, pattern, months=months, fill=fill)
    as_ofs = [d for _, d in month_columns(home.columns, pattern)][-months:]
    features = screener_features(joined, fill=fill)
    snap = (features.where(F.col(DATE).isin(as_ofs) & F.col("state_name").isNotNull())
            .withColumn("as_of", F.col(DATE)))
    scored = materialize(score_snapshot(snap, group_cols=["as_of"]), "market_backtest_scores")
    placed = ordered_position(scored, ["as_of"])
    return placed.select("as_of", "region_id", "pickup_score", "investment_score", "momentum_score",
                         "early_pickup_signal", "position")


SIGNALS = ("bullish_ma_stack", "recovery_signal", "bullish_3_6_cross", "early_pickup_signal")


def signal_outcomes(home: DataFrame, rent: DataFrame, months: int = 12, pattern: str = MONTH_PATTERN) -> DataFrame:
    """Home-value growth over the next ``months`` rows, for markets with and without each signal.

    One row per date, signal and value of the signal. A market counts in a month if its value
    then and ``months`` rows later is known and not zero, so all signals cover the same markets.
    """
    joined, _ = prepare_panels(home, rent, pattern)
    value = F.nullif(F.col("home_value"), F.lit(0.0))
    growth = F.lead(value, months).over(_w()) / value - 1
    flags = F.array(*(F.struct(F.lit(name).alias("signal"), F.col(name).alias("flagged")) for name in SIGNALS))
    rows = (screener_features(joined).withColumn("forward_pct", growth).where("forward_pct is not null")
            .select(DATE, "forward_pct", F.inline(flags)))
    return rows.groupBy(DATE, "signal", "flagged").agg(
        F.count("*").alias("markets"), F.avg("forward_pct").alias("mean_forward_pct"),
        F.avg((F.col("forward_pct") > 0).cast("double")).alias("share_rising"))


def state_market_summary(report: DataFrame) -> DataFrame:
    """Per state: ranked markets, early-pickup and recovering counts, mean scores, best region."""
    scored = F.col("pickup_score").isNotNull()
    return report.groupBy("state_name").agg(
        F.count(F.lit(1)).alias("markets"),
        F.count_if(F.col("early_pickup_signal")).alias("pickup_markets"),
        F.count_if(F.col("recovery_signal")).alias("recovering_markets"),
        F.avg("pickup_score").alias("avg_pickup_score"),
        F.avg("gross_rent_yield").alias("avg_gross_rent_yield"),
        F.max_by(F.when(scored, F.col(KEY)), F.when(scored, F.struct(F.col("pickup_score"), -F.col(KEY))))
        .alias("best_region_id"),
    )


def panel_coverage(panel: DataFrame, source: str, pattern: str = MONTH_PATTERN) -> DataFrame:
    """Per wide row: month count, first and last usable month, gaps, zeros, bad cells.

    Computed on the wide row itself with array expressions, so it needs no shuffle.
    """
    months = month_columns(panel.columns, pattern)
    if not months:
        raise ValueError("panel has no month column (expected names like m_2020_01_31)")
    types = dict((f.name, f.dataType) for f in panel.schema.fields)
    values = ",".join((f"try_cast(`{c}` AS DOUBLE)" if isinstance(types[c], T.StringType)
                       else f"CAST(`{c}` AS DOUBLE)") for c, _ in months)
    dates = "array(" + ",".join(f"DATE'{d.isoformat()}'" for _, d in months) + ")"
    ok = "(c.v IS NOT NULL AND NOT isnan(c.v) AND abs(c.v) != double('inf'))"
    staged = panel.select("region_id", "state_name", F.expr(
        f"transform(arrays_zip({dates}, array({values})), z -> named_struct('d', z['0'], 'v', z['1'])) AS _cells"))
    staged = staged.withColumn("_usable", F.expr(f"filter(_cells, c -> {ok})"))
    staged = staged.withColumns({
        "first_month": F.expr("array_min(transform(_usable, c -> c.d))"),
        "last_month": F.expr("array_max(transform(_usable, c -> c.d))"),
    })
    n = len(months)
    return staged.select(
        F.lit(source).alias("source"),
        "region_id",
        F.lit(n).cast("int").alias("months"),
        "first_month", "last_month",
        (F.lit(n) - F.size("_usable")).cast("int").alias("missing"),
        F.expr(f"CAST(size(filter(_cells, c -> c.d > first_month AND c.d < last_month AND NOT {ok})) AS INT)")
        .alias("inner_gaps"),
        F.expr("CAST(size(filter(_cells, c -> c.v = 0.0)) AS INT)").alias("zeros"),
        F.expr("CAST(size(filter(_cells, c -> isnan(c.v) OR abs(c.v) = double('inf'))) AS INT)")
        .alias("non_finite"),
        F.col("state_name").isNotNull().alias("has_state"),
    )


def wide_to_long(home: DataFrame, pattern: str = MONTH_PATTERN) -> DataFrame:
    """The home panel alone in long form."""
    return melt_panel(home, pattern=pattern)
