"""Reference SQL (DuckDB dialect) stating what each market job returns.

The tables are views named like the stored tables. Division by zero gives NULL
(``nullif``), NaN and infinite cells are NULL, frames count rows, and flags treat a
NULL comparison as false - the same rules the Spark jobs follow.
"""

MONTH_COLUMNS = "COLUMNS('^m_[0-9]{4}_[0-9]{2}_[0-9]{2}$')"

LONG_PANELS_CTE = f"""
home_long AS (
  SELECT region_id, size_rank, region_name, region_type, state_name,
         CAST(strptime(substr(month, 3), '%Y_%m_%d') AS DATE) AS date,
         CASE WHEN isnan(value) OR isinf(value) THEN NULL ELSE value END AS value
  FROM home_values UNPIVOT INCLUDE NULLS (value FOR month IN ({MONTH_COLUMNS}))
),
rent_long AS (
  SELECT region_id, size_rank, region_name, region_type, state_name,
         CAST(strptime(substr(month, 3), '%Y_%m_%d') AS DATE) AS date,
         CASE WHEN isnan(value) OR isinf(value) THEN NULL ELSE value END AS value
  FROM rent_values UNPIVOT INCLUDE NULLS (value FOR month IN ({MONTH_COLUMNS}))
),
joined AS (
  SELECT h.region_id, h.size_rank, h.region_name, h.region_type, h.state_name, h.date,
         h.value AS home_value, r.value AS rent_value
  FROM home_long h LEFT JOIN rent_long r
    ON h.region_id = r.region_id AND h.region_name IS NOT DISTINCT FROM r.region_name
   AND h.state_name IS NOT DISTINCT FROM r.state_name AND h.date = r.date
)"""


def _ma(x: str, n: int) -> str:
    w = f"(PARTITION BY region_id ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return (f"CASE WHEN count({x}) OVER {w} = {n} THEN CASE WHEN min({x}) OVER {w} = max({x}) OVER {w} "
            f"THEN min({x}) OVER {w} ELSE avg({x}) OVER {w} END END")


W = "(PARTITION BY region_id ORDER BY date)"
FILL = "(PARTITION BY region_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"

FEATURES_CTE = LONG_PANELS_CTE + f""",
f1 AS (
  SELECT *, {_ma('home_value', 3)} AS ma_3m, {_ma('home_value', 6)} AS ma_6m, {_ma('home_value', 9)} AS ma_9m,
         last_value(home_value IGNORE NULLS) OVER {FILL} AS f,
         last_value(rent_value IGNORE NULLS) OVER {FILL} AS r
  FROM joined
),
f2 AS (
  SELECT *, f / nullif(lag(f) OVER {W}, 0) - 1 AS mom_pct, f / nullif(lag(f, 12) OVER {W}, 0) - 1 AS yoy_pct,
         r / nullif(lag(r) OVER {W}, 0) - 1 AS rent_mom_pct, r / nullif(lag(r, 12) OVER {W}, 0) - 1 AS rent_yoy_pct,
         rent_value * 12e0 / nullif(home_value, 0) AS gross_rent_yield
  FROM f1
),
f3 AS (SELECT *, mom_pct - lag(mom_pct) OVER {W} AS acceleration FROM f2),
f4 AS (SELECT *, {_ma('mom_pct', 3)} AS mom_pct_3m_avg, {_ma('acceleration', 3)} AS acceleration_3m_avg FROM f3),
f5 AS (
  SELECT *, coalesce(ma_3m > ma_6m AND ma_6m > ma_9m, false) AS bullish_ma_stack,
         coalesce(mom_pct_3m_avg > 0 AND acceleration_3m_avg > 0 AND ma_3m > ma_6m, false) AS recovery_signal,
         coalesce(ma_3m > ma_6m, false) AS ma_3_above_6, coalesce(ma_6m > ma_9m, false) AS ma_6_above_9
  FROM f4
),
features AS (
  SELECT *, ma_3_above_6 AND NOT coalesce(lag(ma_3_above_6) OVER {W}, true) AS bullish_3_6_cross,
         ma_3_above_6 AND ma_6_above_9 AS bullish_3_6_9_stack,
         coalesce(recovery_signal AND yoy_pct > -0.03e0 AND yoy_pct < 0.08e0 AND rent_yoy_pct > 0
                  AND gross_rent_yield > 0.055e0, false) AS early_pickup_signal
  FROM f5
)"""


def _rank(x: str, part: str = "") -> str:
    p = f"PARTITION BY {part}" if part else ""
    pc = f"{part}, " if part else ""
    return (f"CASE WHEN {x} IS NULL THEN NULL ELSE ((rank() OVER ({p} ORDER BY {x} ASC NULLS LAST) - 1) "
            f"+ (count(*) OVER (PARTITION BY {pc}{x}) + 1) / 2e0) / count({x}) OVER ({p}) END")


def _scores_cte(source: str, part: str = "") -> str:
    return f"""
ranked AS (
  SELECT *, {_rank('mom_pct_3m_avg', part)} AS velocity_rank, {_rank('acceleration_3m_avg', part)} AS acceleration_rank,
         {_rank('yoy_pct', part)} AS yoy_rank, {_rank('rent_yoy_pct', part)} AS rent_growth_rank,
         {_rank('gross_rent_yield', part)} AS gross_yield_rank
  FROM {source}
),
m_scored AS (
  SELECT *, 0.30e0 * velocity_rank + 0.30e0 * acceleration_rank + 0.20e0 * yoy_rank
            + 0.10e0 * CAST(bullish_ma_stack AS DOUBLE) + 0.10e0 * CAST(recovery_signal AS DOUBLE)
            - CASE WHEN yoy_pct > 0.12e0 THEN 0.15e0 ELSE 0e0 END AS momentum_score
  FROM ranked
),
scored AS (
  SELECT *, 0.50e0 * momentum_score + 0.25e0 * rent_growth_rank + 0.25e0 * gross_yield_rank AS investment_score,
         0.25e0 * velocity_rank + 0.25e0 * acceleration_rank + 0.20e0 * rent_growth_rank
            + 0.20e0 * gross_yield_rank + 0.10e0 * CAST(early_pickup_signal AS DOUBLE) AS pickup_score
  FROM m_scored
)"""


SNAPSHOT_CTE = FEATURES_CTE + """,
snapshot AS (
  SELECT * FROM features
  WHERE date = (SELECT max(date) FROM home_long) AND state_name IS NOT NULL
)"""

REPORT_CTE = SNAPSHOT_CTE + "," + _scores_cte("snapshot")

REPORT_COLUMNS = ("region_id, region_name, state_name, date, home_value, rent_value, ma_3m, ma_6m, ma_9m, "
                  "mom_pct_3m_avg, acceleration_3m_avg, yoy_pct, rent_yoy_pct, gross_rent_yield, momentum_score, "
                  "investment_score, pickup_score, bullish_ma_stack, recovery_signal, early_pickup_signal, "
                  "bullish_3_6_cross")

HOME_PANEL_LONG_SQL = f"WITH {LONG_PANELS_CTE} SELECT * FROM home_long"

BOTH_PANELS_LONG_SQL = (f"WITH {LONG_PANELS_CTE} SELECT 'home' AS source, * FROM home_long "
                        "UNION ALL SELECT 'rent' AS source, * FROM rent_long")

JOINED_PANEL_SQL = f"WITH {LONG_PANELS_CTE} SELECT * FROM joined"

MOVING_AVERAGES_SQL = f"WITH {FEATURES_CTE} SELECT region_id, date, ma_3m, ma_6m, ma_9m FROM features"

MONTHLY_CHANGE_SQL = f"WITH {FEATURES_CTE} SELECT region_id, date, mom_pct FROM features"

YEARLY_CHANGE_SQL = f"WITH {FEATURES_CTE} SELECT region_id, date, yoy_pct, rent_yoy_pct FROM features"

ACCELERATION_SQL = f"WITH {FEATURES_CTE} SELECT region_id, date, acceleration FROM features"

CROSSOVER_FLAGS_SQL = (f"WITH {FEATURES_CTE} SELECT region_id, date, ma_3_above_6, ma_6_above_9, "
                       "bullish_3_6_cross, bullish_3_6_9_stack FROM features")

STACK_SIGNAL_SQL = f"WITH {FEATURES_CTE} SELECT region_id, date, bullish_ma_stack FROM features"

RECOVERY_SIGNAL_SQL = f"WITH {FEATURES_CTE} SELECT region_id, date, recovery_signal FROM features"

PICKUP_SIGNAL_SQL = f"WITH {FEATURES_CTE} SELECT region_id, date, early_pickup_signal FROM features"

RENT_YIELD_SQL = f"WITH {FEATURES_CTE} SELECT region_id, date, gross_rent_yield FROM features"

MOMENTUM_FEATURES_SQL = (f"WITH {FEATURES_CTE} SELECT region_id, date, home_value AS value, ma_3m, ma_6m, ma_9m, "
                         "mom_pct, acceleration, mom_pct_3m_avg, acceleration_3m_avg, yoy_pct, bullish_ma_stack, "
                         "recovery_signal, bullish_3_6_cross FROM features")

RENT_FEATURES_SQL = (f"WITH {FEATURES_CTE} SELECT region_id, date, home_value, rent_value, rent_mom_pct, "
                     "rent_yoy_pct, gross_rent_yield FROM features")

LATEST_SNAPSHOT_SQL = (f"WITH {SNAPSHOT_CTE} SELECT region_id, region_name, state_name, date, home_value, "
                       "rent_value FROM snapshot")

SNAPSHOT_RANKS_SQL = (f"WITH {REPORT_CTE} SELECT region_id, velocity_rank, acceleration_rank, yoy_rank, "
                      "rent_growth_rank, gross_yield_rank FROM scored")

MOMENTUM_SCORE_SQL = f"WITH {REPORT_CTE} SELECT region_id, momentum_score FROM scored"

INVESTMENT_SCORE_SQL = f"WITH {REPORT_CTE} SELECT region_id, investment_score FROM scored"

PICKUP_SCORE_SQL = f"WITH {REPORT_CTE} SELECT region_id, pickup_score FROM scored"

MARKET_REPORT_SQL = (f"WITH {REPORT_CTE} SELECT {REPORT_COLUMNS} FROM scored "
                     "ORDER BY pickup_score DESC NULLS LAST, region_id")

TOP_MARKETS_SQL = (f"WITH {REPORT_CTE} SELECT CAST(row_number() OVER (ORDER BY pickup_score DESC NULLS LAST, "
                   "region_id) AS INTEGER) AS rank, region_id, region_name, state_name, pickup_score, "
                   "investment_score, momentum_score FROM scored ORDER BY pickup_score DESC NULLS LAST, region_id "
                   "LIMIT 25")

REPORT_CSV_SQL = (f"WITH {REPORT_CTE} SELECT region_id, region_name, state_name, date, pickup_score, "
                  "investment_score, momentum_score, early_pickup_signal FROM scored")

HISTORY_BACKTEST_SQL = FEATURES_CTE + """,
as_ofs AS (SELECT DISTINCT date FROM home_long ORDER BY date DESC LIMIT 24),
snapshot AS (
  SELECT *, date AS as_of FROM features
  WHERE date IN (SELECT date FROM as_ofs) AND state_name IS NOT NULL
),""" + _scores_cte("snapshot", "as_of") + """
SELECT as_of, region_id, pickup_score, investment_score, momentum_score, early_pickup_signal,
       CAST(row_number() OVER (PARTITION BY as_of ORDER BY pickup_score DESC NULLS LAST, region_id) AS INTEGER)
         AS position
FROM scored"""
HISTORY_BACKTEST_SQL = "WITH " + HISTORY_BACKTEST_SQL

STATE_SUMMARY_SQL = f"""WITH {REPORT_CTE}
SELECT state_name, count(*) AS markets, count(*) FILTER (WHERE early_pickup_signal) AS pickup_markets,
       count(*) FILTER (WHERE recovery_signal) AS recovering_markets, avg(pickup_score) AS avg_pickup_score,
       avg(gross_rent_yield) AS avg_gross_rent_yield,
       first(region_id ORDER BY pickup_score DESC, region_id) FILTER (WHERE pickup_score IS NOT NULL)
         AS best_region_id
FROM scored GROUP BY state_name"""


def _coverage(table: str, source: str) -> str:
    return f"""
SELECT '{source}' AS source, region_id, CAST(count(*) AS INTEGER) AS months, min(date) FILTER (WHERE ok) AS first_month,
       max(date) FILTER (WHERE ok) AS last_month, CAST(count(*) FILTER (WHERE NOT ok) AS INTEGER) AS missing,
       CAST(count(*) FILTER (WHERE NOT ok AND date > lo AND date < hi) AS INTEGER) AS inner_gaps,
       CAST(count(*) FILTER (WHERE value = 0) AS INTEGER) AS zeros,
       CAST(count(*) FILTER (WHERE isnan(value) OR isinf(value)) AS INTEGER) AS non_finite,
       bool_and(has_state) AS has_state
FROM (
  SELECT *, min(date) FILTER (WHERE ok) OVER (PARTITION BY region_id) AS lo,
         max(date) FILTER (WHERE ok) OVER (PARTITION BY region_id) AS hi
  FROM (
    SELECT region_id, state_name IS NOT NULL AS has_state,
           CAST(strptime(substr(month, 3), '%Y_%m_%d') AS DATE) AS date, value,
           coalesce(NOT isnan(value) AND NOT isinf(value), false) AS ok
    FROM {table} UNPIVOT INCLUDE NULLS (value FOR month IN ({MONTH_COLUMNS}))
  )
) GROUP BY region_id"""


PANEL_COVERAGE_SQL = _coverage("home_values", "home") + " UNION ALL " + _coverage("rent_values", "rent")

SIGNAL_OUTCOMES_SQL = f"""WITH {FEATURES_CTE},
outcomes AS (
  SELECT *, lead(nullif(home_value, 0), 12) OVER {W} / nullif(home_value, 0) - 1 AS forward_pct
  FROM features WHERE state_name IS NOT NULL
),
flags AS (
  SELECT date, forward_pct, signal, flagged
  FROM (SELECT date, forward_pct, bullish_ma_stack, recovery_signal, bullish_3_6_cross, early_pickup_signal FROM outcomes)
  UNPIVOT (flagged FOR signal IN (bullish_ma_stack, recovery_signal, bullish_3_6_cross, early_pickup_signal))
)
SELECT date, signal, flagged, count(*) AS markets, avg(forward_pct) AS mean_forward_pct,
       avg(CAST(forward_pct > 0 AS DOUBLE)) AS share_rising
FROM flags WHERE forward_pct IS NOT NULL GROUP BY ALL"""
