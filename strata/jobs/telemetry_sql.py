"""Reference SQL (DuckDB dialect) stating what each telemetry job returns."""

TRACE_CTE = """
kept AS (SELECT * FROM gps_samples WHERE ts >= TIMESTAMP '2000-01-01 00:00:00'),
dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY trip_id, ts ORDER BY received_at, vehicle_id NULLS FIRST,
                                 latitude NULLS FIRST, longitude NULLS FIRST, speed_kmh NULLS FIRST) AS rn
    FROM kept) WHERE rn = 1
),
trace AS (
  SELECT vehicle_id, trip_id, ts, latitude, longitude, speed_kmh,
         CASE WHEN count(*) OVER t = 1 THEN NULL
              WHEN row_number() OVER w = 1 THEN lead(speed_kmh) OVER w - speed_kmh
              WHEN row_number() OVER w = count(*) OVER t THEN speed_kmh - lag(speed_kmh) OVER w
              ELSE (lead(speed_kmh) OVER w - lag(speed_kmh) OVER w) / 2e0 END AS acceleration_ms2,
         received_at
  FROM dedup
  WINDOW w AS (PARTITION BY trip_id ORDER BY ts), t AS (PARTITION BY trip_id)
)"""

CLEAN_TRACE_SQL = f"WITH {TRACE_CTE} SELECT * FROM trace"

GRADIENT_SQL = f"WITH {TRACE_CTE} SELECT trip_id, ts, speed_kmh, acceleration_ms2 FROM trace"


def _profile_row(pos: int, name: str, spark_type: str, floating: bool) -> str:
    missing = f"{name} IS NULL" + (f" OR isnan({name})" if floating else "")
    return (f"SELECT CAST({pos} AS INTEGER) AS position, '{name}' AS column_name, '{spark_type}' AS data_type, "
            f"count(*) AS rows, count(*) - count(*) FILTER (WHERE {missing}) AS non_null, "
            f"count(*) FILTER (WHERE {missing}) AS nulls FROM gps_samples")


# Column names and Spark type names of the raw sample table, in table order.
PROFILE_COLUMNS = [("vehicle_id", "bigint", False), ("trip_id", "bigint", False), ("ts", "timestamp_ntz", False),
                   ("latitude", "double", True), ("longitude", "double", True), ("speed_kmh", "double", True),
                   ("received_at", "timestamp_ntz", False)]

TABLE_PROFILE_SQL = " UNION ALL ".join(_profile_row(i + 1, n, t, f) for i, (n, t, f) in enumerate(PROFILE_COLUMNS))

CENTROID_SQL = (f"WITH {TRACE_CTE} SELECT vehicle_id, count(*) AS samples, avg(latitude) AS mean_latitude, "
                "avg(longitude) AS mean_longitude FROM trace GROUP BY vehicle_id")

HEAT_GRID_SQL = f"""WITH {TRACE_CTE}
SELECT CAST(floor(latitude / 0.01e0) AS BIGINT) AS cell_lat, CAST(floor(longitude / 0.01e0) AS BIGINT) AS cell_lon,
       count(*) AS points, sum(speed_kmh) AS total_speed, sum(speed_kmh) / count(*) AS mean_speed
FROM trace WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND speed_kmh IS NOT NULL
GROUP BY 1, 2"""

TRAJECTORY_SQL = f"""WITH {TRACE_CTE}
SELECT vehicle_id, CAST(ts AS DATE) AS day, CAST(count(*) AS INTEGER) AS n_points,
       list(struct_pack(ts := ts, latitude := latitude, longitude := longitude, speed_kmh := speed_kmh,
                        acceleration_ms2 := acceleration_ms2) ORDER BY ts, trip_id) AS points
FROM trace GROUP BY vehicle_id, CAST(ts AS DATE)"""

HEAD_TAIL_SQL = f"""WITH {TRACE_CTE},
ranked AS (SELECT trip_id, ts, speed_kmh, row_number() OVER (PARTITION BY trip_id ORDER BY ts) AS rn,
                  count(*) OVER (PARTITION BY trip_id) AS n FROM trace)
SELECT 'head' AS part, trip_id, CAST(rn AS INTEGER) AS pos, ts, speed_kmh FROM ranked WHERE rn <= 5
UNION ALL
SELECT 'tail' AS part, trip_id, CAST(n - rn + 1 AS INTEGER) AS pos, ts, speed_kmh FROM ranked WHERE n - rn < 50"""

STANDARD_SCALE_SQL = f"""WITH {TRACE_CTE},
kept_rows AS (SELECT * FROM trace WHERE speed_kmh IS NOT NULL AND acceleration_ms2 IS NOT NULL),
stats AS (SELECT avg(speed_kmh) AS ms, stddev_pop(speed_kmh) AS ss, avg(acceleration_ms2) AS ma,
                 stddev_pop(acceleration_ms2) AS sa FROM kept_rows)
SELECT trip_id, ts, CASE WHEN ss = 0 THEN 0e0 ELSE (speed_kmh - ms) / ss END AS speed_z,
       CASE WHEN sa = 0 THEN 0e0 ELSE (acceleration_ms2 - ma) / sa END AS acceleration_z
FROM kept_rows, stats"""

GOAL_PROGRESS_SQL = """WITH runs AS (SELECT DISTINCT * FROM route_runs),
scored AS (
  SELECT run_id, step, x, y, -sqrt((x - 1e0) * (x - 1e0) + (y - 1e0) * (y - 1e0)) AS reward,
         coalesce(sqrt((x - 1e0) * (x - 1e0) + (y - 1e0) * (y - 1e0)) < 0.1e0, false) OR step = 20 AS done
  FROM runs
),
firsts AS (SELECT *, min(CASE WHEN done THEN step END) OVER (PARTITION BY run_id) AS first_done FROM scored)
SELECT run_id, step, x, y, reward, done FROM firsts WHERE first_done IS NULL OR step <= first_done"""

ODOMETER_CTE = TRACE_CTE + """,
steps AS (
  SELECT *, coalesce(speed_kmh * ((epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY trip_id ORDER BY ts)) / 1e6)
                     / 3600e0, 0e0) AS step_km
  FROM trace
),
odo AS (
  SELECT *, sum(step_km) OVER (PARTITION BY trip_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS odometer_km,
         epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY trip_id ORDER BY ts) > 1000000 AS gap
  FROM steps
)"""

ODOMETER_SQL = f"WITH {ODOMETER_CTE} SELECT trip_id, ts, step_km, odometer_km FROM odo"

TRIP_SUMMARY_SQL = f"""WITH {ODOMETER_CTE}
SELECT trip_id, min(vehicle_id) AS vehicle_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS samples,
       count(*) FILTER (WHERE gap) AS gaps, avg(speed_kmh) AS mean_speed, max(speed_kmh) AS max_speed,
       arg_max(odometer_km, ts) AS distance_km, count(*) FILTER (WHERE latitude IS NULL) AS null_positions
FROM odo GROUP BY trip_id"""

DAILY_ACTIVITY_SQL = f"""WITH {TRACE_CTE}
SELECT vehicle_id, CAST(ts AS DATE) AS day, count(DISTINCT trip_id) AS trips, count(*) AS samples,
       count(*) FILTER (WHERE speed_kmh > 0) AS moving_samples, avg(speed_kmh) AS mean_speed
FROM trace GROUP BY 1, 2"""

LATE_ARRIVALS_SQL = """WITH arrivals AS (
  SELECT DISTINCT * FROM gps_samples WHERE ts >= TIMESTAMP '2000-01-01 00:00:00'
)
SELECT vehicle_id, date_trunc('hour', ts) AS hour, count(*) AS arrivals,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1e6 > 60) AS late,
       max((epoch_us(received_at) - epoch_us(ts)) / 1e6) AS max_delay_s
FROM arrivals GROUP BY 1, 2"""

# csv_sink: the raw samples, unchanged, after a CSV round trip.
RAW_SAMPLES_SQL = "SELECT * FROM gps_samples"
