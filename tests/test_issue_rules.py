"""Issue lookups, quotas, moves and links on small hand-built tables."""

import pytest
from pyspark.sql import functions as F

from strata.functions.draws import uniform_draw
from strata.plans import issues as I
from strata.sources.issues import flatten_pages

WORKFLOW = [("To Do", 0, "11", "Start", "In Progress"), ("In Progress", 0, "31", "Resolve", "Done"),
            ("In Progress", 1, "61", "Stop", "To Do"), ("Done", 0, "121", "Reopen", "To Do")]
WF_SCHEMA = "from_status string, ord int, id string, name string, to_status string"


def test_hash_draw_value(spark):
    got = spark.range(1).select(uniform_draw(F.lit(42), F.lit("s"), F.lit(7)).alias("u")).first()["u"]
    assert got == 0.7177523519588597


def _quota_counts(spark, n, p1, p2):
    keys = spark.createDataFrame([(f"K-{i}",) for i in range(n)], "issue_key string")
    out = I.quota_assign(keys, F.lit(p1), F.lit(p2), F.lit(7))
    return {r["target_status"]: r["count"] for r in out.groupBy("target_status").count().collect()}


def test_quotas_round_half_to_even(spark):
    counts = _quota_counts(spark, 30, 0.20, 0.15)
    assert counts["In Progress"] == 6 and counts["Done"] == 4 and counts[None] == 20


def test_quotas_cut_done_short(spark):
    counts = _quota_counts(spark, 3, 0.5, 0.5)
    assert counts == {"In Progress": 2, "Done": 1}
    plan = I.status_summary(spark.createDataFrame([("K", "In Progress", "direct")],
                                                  "issue_key string, target_status string, outcome string"),
                            F.lit(3), F.lit(0.5), F.lit(0.5))
    assert {r["target_status"]: r["planned"] for r in plan.collect()} == {"In Progress": 2, "Done": 2}


def test_quotas_spread_over_buckets_are_exact(spark):
    counts = _quota_counts(spark, 5000, 0.20, 0.15)
    assert counts["In Progress"] == 1000 and counts["Done"] == 750


def test_key_match_beats_name_match(spark):
    projects = spark.createDataFrame([("ABC", "Other", 0), ("XYZ", "abc", 1), ("ABD", "Abd tools", 2)],
                                     "key string, name string, ord int")
    reqs = spark.createDataFrame([(1, " abc\t"), (2, "ab"), (3, None), (4, "zzz"), (5, "tools")],
                                 "request_id long, project_input string")
    got = {r["request_id"]: r for r in I.project_resolve(reqs, projects).collect()}
    assert got[1]["project_key"] == "ABC" and got[1]["outcome"] == "resolved"
    assert got[2]["outcome"] == "ambiguous" and got[2]["candidates"] == ["ABC", "XYZ", "ABD"]
    assert got[3]["outcome"] == "not_found" and got[4]["outcome"] == "not_found"
    assert got[5]["project_key"] == "ABD"


def _apply(spark, workflow, status, target):
    resolved = I.transition_resolve(spark.createDataFrame(workflow, WF_SCHEMA))
    issues = spark.createDataFrame([("K-1", status, target)], "issue_key string, status string, target_status string")
    return I.status_apply(issues, resolved).collect()[0]


def test_done_goes_through_in_progress(spark):
    row = _apply(spark, WORKFLOW, "To Do", "Done")
    assert (row["outcome"], row["new_status"]) == ("two_hop", "Done")


def test_failed_second_hop_stays_in_progress(spark):
    wf = [w for w in WORKFLOW if w[0] != "In Progress"] + [("In Progress", 0, "61", "Stop", "To Do")]
    row = _apply(spark, wf, "To Do", "Done")
    assert (row["outcome"], row["new_status"]) == ("failed", "In Progress")


def test_skip_direct_and_untouched(spark):
    assert _apply(spark, WORKFLOW, "done", "Done")["outcome"] == "skipped"
    assert _apply(spark, WORKFLOW, "To Do", "In Progress")["outcome"] == "direct"
    assert _apply(spark, WORKFLOW, "To Do", None)["outcome"] == "untouched"


def test_transition_by_name_when_no_destination_matches(spark):
    wf = [("In Review", 0, "91", "In Progress", "To Do"), ("In Review", 1, "81", "done", "Done")]
    got = {(r["current_status"], r["target_status"]): r for r in
           I.transition_resolve(spark.createDataFrame(wf, WF_SCHEMA)).collect()}
    assert got[("In Review", "Done")]["match"] == "to_status"
    assert got[("In Review", "To Do")]["transition_id"] == "91"


def _issues(spark, n, request_id=1):
    rows = [(request_id, "P", i, f"P-{request_id}-{i}") for i in range(1, n + 1)]
    return spark.createDataFrame(rows, "request_id long, project_key string, seq long, issue_key string")


def test_link_counts_by_size(spark):
    for n, blocks, most_relates in [(3, 0, 0), (5, 0, 2), (6, 5, 3), (12, 10, 6)]:
        issues = _issues(spark, n)
        b = I.link_fan_out(issues).count() + I.link_fan_in(issues).count()
        seeds = spark.createDataFrame([(1, 99)], "request_id long, seed long")
        rel = I.link_random_pairs(issues, seeds).collect()
        assert b == blocks
        assert len(rel) <= most_relates
        pairs = {frozenset((r["outward_key"], r["inward_key"])) for r in rel}
        assert len(pairs) == len(rel) and all(len(p) == 2 for p in pairs)


def test_generated_issues_are_well_formed(spark):
    reqs = spark.createDataFrame([(1, "P", 40, "random", 5), (2, "Q", 0, None, 6), (3, None, 5, "Bug", 7),
                                  (4, "R", 3, None, 8)],
                                 "request_id long, project_key string, issue_count int, issue_type string, seed long")
    rows = I.issue_generate(reqs).collect()
    assert len(rows) == 43
    for r in rows:
        assert r["summary"].startswith(f"[{r['project_key']}] ")
        assert 1 <= len(r["criteria"]) <= 3 and len(set(r["criteria"])) == len(r["criteria"])
        assert 2 <= len(r["labels"]) <= 4 and r["labels"] == sorted(set(r["labels"]))
        assert r["priority"] in I.PRIORITIES
        assert r["issue_type"] in (I.RANDOM_TYPES if r["request_id"] == 1 else ["Task"])
    assert {r["issue_key"] for r in rows if r["request_id"] == 4} == {"R-4-1", "R-4-2", "R-4-3"}


def test_payload_leaves_out_empty_priority_and_labels(spark):
    issues = spark.createDataFrame([("P-1", "P", "s", "p", ["c"], "Task", None, []),
                                    ("P-2", "P", "s", "p", [], "Bug", "High", ["x"])],
                                   "issue_key string, project_key string, summary string, paragraph string, "
                                   "criteria array<string>, issue_type string, priority string, labels array<string>")
    got = {r["issue_key"]: r["j"] for r in I.issue_payload(issues).select(
        "issue_key", F.to_json("fields").alias("j")).collect()}
    assert '"priority"' not in got["P-1"] and '"labels"' not in got["P-1"]
    assert '"Acceptance criteria:"' in got["P-1"] and '"Acceptance criteria:"' not in got["P-2"]
    assert '"priority":{"name":"High"}' in got["P-2"]


def test_flatten_quarantines_and_drops_empty_keys(spark):
    # Page bodies made up for the test, including a truncated one.
    good = '{"issues":[{"key":"A-1","fields":{"status":{"name":"done"}}},{"key":""},{"id":"3"},' \
           '{"key":"A-2","fields":{"status":null}}],"isLast":false}'
    pages = spark.createDataFrame([(1, "A", 0, "2024-01-01 00:00:00", good), (1, "A", 0, "2024-01-01 00:00:00", good),
                                   (1, "A", 1, "2024-01-01 00:00:00", '{"issues":[{"key":"A-3"')],
                                  "export_id long, project_key string, page_no int, fetched_at string, body string")
    rows = flatten_pages(pages.withColumn("fetched_at", F.to_timestamp("fetched_at"))).orderBy("pos").collect()
    assert [(r["pos"], r["issue_key"], r["status"]) for r in rows] == [(0, "A-1", "done"), (3, "A-2", "")]


def test_large_request_is_generated_in_chunks(spark):
    reqs = spark.createDataFrame([(9, "BIG", 2500, None, 1)],
                                 "request_id long, project_key string, issue_count int, issue_type string, seed long")
    rows = I.issue_generate(reqs, chunk=300)
    agg = rows.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("seq").alias("d"), F.min("seq").alias("lo"),
                   F.max("seq").alias("hi")).first()
    assert (agg["n"], agg["d"], agg["lo"], agg["hi"]) == (2500, 2500, 1, 2500)
    same = {r["issue_key"]: r["summary"] for r in I.issue_generate(reqs, chunk=10_000).collect()}
    assert {r["issue_key"]: r["summary"] for r in rows.collect()} == same


def test_rerunning_a_seed_request_does_not_duplicate_it(spark, sf001, tmp_path):
    import os
    from strata.jobs.issues import run_issue_seed, seeded_table
    from strata.tables import read_table
    batches = read_table(spark, sf001, "issue_batches")
    projects = read_table(spark, sf001, "projects")
    workflow = read_table(spark, sf001, "workflow_transitions")
    out = str(tmp_path / "seed")
    first = {r["request_id"]: r["created"] for r in run_issue_seed(spark, batches, projects, workflow, out).collect()}
    one = batches.where(F.col("request_id") == min(k for k, v in first.items() if v > 0))
    run_issue_seed(spark, one, projects, workflow, out).collect()
    issues = seeded_table(spark, out, "issues")
    assert issues.count() == sum(first.values())
    assert issues.select("issue_key").distinct().count() == issues.count()
    # A run that stopped before it was complete leaves some issues behind, which don't count.
    issues.limit(3).write.parquet(os.path.join(out, "issues", "run=2", "try=stopped"))
    assert seeded_table(spark, out, "issues").count() == sum(first.values())
    run_issue_seed(spark, one.withColumn("issue_count", F.lit(-1)), projects, workflow, out).collect()
    assert seeded_table(spark, out, "issues").count() == sum(first.values())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_link_graph_matches_brute_force_counts(spark, sf001, odd, which):
    from collections import Counter
    from strata.jobs import issues as jobs
    folder = sf001 if which == "sf001" else odd
    got = jobs.issue_link_graph(spark, folder).collect()
    issues = jobs._generated(spark, folder)
    seeds = spark.read.parquet(f"{folder}/issue_batches.parquet").select("request_id", "seed")
    links = (I.link_fan_out(issues).collect() + I.link_fan_in(issues).collect()
             + I.link_random_pairs(issues, seeds).collect())
    tally = Counter()
    for ln in links:
        kind = ln.link_type.lower()
        tally[(ln.request_id, ln.outward_key, f"{kind}_out")] += 1
        tally[(ln.request_id, ln.inward_key, f"{kind}_in")] += 1
    keys = sorted((r.request_id, r.issue_key) for r in issues.collect())
    assert sorted((r.request_id, r.issue_key) for r in got) == keys
    for r in got:
        want = [tally[(r.request_id, r.issue_key, c)] for c in ("blocks_out", "blocks_in", "relates_out", "relates_in")]
        assert [r.blocks_out, r.blocks_in, r.relates_out, r.relates_in] == want
        assert r.degree == sum(want)
    assert sum(r.degree for r in got) == 2 * len(links)


def test_link_graph_keeps_unlinked_issues(spark):
    issues = spark.createDataFrame([(1, "A-1"), (1, "A-2"), (1, "A-3"), (2, "B-1")],
                                   "request_id long, issue_key string")
    links = spark.createDataFrame([(1, "Blocks", "A-1", "A-2"), (1, "Relates", "A-2", "A-1"),
                                   (1, "Blocks", "A-1", "A-3")],
                                  "request_id long, link_type string, outward_key string, inward_key string")
    got = {r.issue_key: (r.blocks_out, r.blocks_in, r.relates_out, r.relates_in, r.degree)
           for r in I.link_graph(issues, links).collect()}
    assert got == {"A-1": (2, 0, 0, 1, 3), "A-2": (0, 1, 1, 0, 2), "A-3": (0, 1, 0, 0, 1), "B-1": (0, 0, 0, 0, 0)}


def test_project_lookup_equals_a_search_of_every_project(spark):
    # Keys and names made up for the test.
    projects = [(f"P{i}", f"Team {'ab' * (i % 4)}{i % 7} Übung" if i % 5 else None, i) for i in range(200)]
    inputs = ["p1", "P19", " team ", "bab3", "x", "übung", "ab", "", None, "team 0 übung", "p1", "zzz9", "P", "m ab"]
    found = I.project_resolve(spark.createDataFrame(list(enumerate(inputs)), "request_id long, project_input string"),
                              spark.createDataFrame(projects, "key string, name string, ord int")).collect()
    assert len(found) == len(inputs)
    for r in found:
        q = (inputs[r["request_id"]] or "").strip().lower()
        near = [(k, n) for k, n, _ in projects if q and (q in k.lower() or q in (n or "").lower())]
        exact = [k for k, _ in near if k.lower() == q] or [k for k, n in near if (n or "").lower() == q]
        key = exact[0] if exact else near[0][0] if len(near) == 1 else None
        assert r["project_key"] == key
        assert r["candidates"] == ([k for k, _ in near] if near and key is None else None)


def test_quotas_follow_the_order_of_the_hash_in_every_group(spark):
    from strata.functions.draws import hash_order
    rows = [(g, f"K{g}-{i}", 0.1 * g, 0.5) for g, n in enumerate([1, 2, 700, 3000, 9]) for i in range(n)]
    issues = spark.createDataFrame(rows, "g long, issue_key string, a double, b double")
    out = I.quota_assign(issues, F.col("a"), F.col("b"), F.lit(3), group_cols=["g"]).withColumn(
        "h", hash_order(F.lit(3), F.lit("quota"), F.col("issue_key"))).collect()
    assert len(out) == len(rows)
    for g in range(5):
        part = sorted((r["h"], r["issue_key"], r["target_status"]) for r in out if r["g"] == g)
        n, first = len(part), round(len(part) * 0.1 * g)
        second = min(n - first, round(n * 0.5))
        assert [t for _, _, t in part] == ["In Progress"] * first + ["Done"] * second + [None] * (n - first - second)
