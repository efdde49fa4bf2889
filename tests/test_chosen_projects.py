"""Moves within chosen projects: exact shares over all of them, and nothing elsewhere."""

from collections import Counter

import pytest

from strata.jobs import issues


def test_shares_are_exact_over_all_chosen_projects(spark, sf001):
    rows = {r["project_key"]: r for r in issues.move_chosen_projects(spark, sf001).collect()}
    inputs = Counter(r["project_key"] for r in issues.resolve_projects(spark, sf001).collect() if r["project_key"])
    assert {key: r["inputs"] for key, r in rows.items()} == inputs
    last = {}
    for r in issues.flatten_issue_pages(spark, sf001).orderBy("export_id", "page_no", "pos").collect():
        last[r["issue_key"]] = r["project_key"]
    held = Counter(key for key in last.values() if key in inputs)
    assert {key: r["issues"] for key, r in rows.items()} == {key: held[key] for key in inputs}
    n = sum(held.values())
    assert n and sum(r["to_in_progress"] for r in rows.values()) == round(n * 0.2)
    assert sum(r["to_done"] for r in rows.values()) == round(n * 0.15)
    assert all(r["succeeded"] <= r["to_in_progress"] + r["to_done"] <= r["issues"] for r in rows.values())
    again = issues.move_chosen_projects(spark, sf001).collect()
    assert sorted(again) == sorted(rows.values())


def test_impossible_shares_are_rejected(spark, sf001):
    for shares in ((0.9, 0.2), (-0.1, 0.2), (0.1, 1.5)):
        with pytest.raises(ValueError):
            issues.move_chosen_projects(spark, sf001, *shares)
