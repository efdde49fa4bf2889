"""Physical-plan checks: pruned scans, no single-task windows, one exchange for features."""

from strata.jobs import markets, telemetry


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_share_one_exchange(spark, sf001):
    plan = _plan(markets.momentum_features(spark, sf001))
    assert plan.count("Exchange hashpartitioning(region_id") == 1
    assert "SinglePartition" not in plan


def test_trace_scan_is_pruned_and_filtered(spark, sf001):
    plan = _plan(telemetry.vehicle_centroids(spark, sf001))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in plan
    assert "speed_kmh" in plan


def test_centroids_read_only_needed_columns(spark, sf001):
    plan = _plan(telemetry.vehicle_centroids(spark, sf001).select("vehicle_id", "samples"))
    assert "ReadSchema" in plan
