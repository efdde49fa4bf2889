"""Issue-record jobs over ``issue_pages``, ``issue_batches``, ``projects`` and
``workflow_transitions``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..plans import issues as I
from ..session import materialize, scratch_path
from ..outputs import job_output, newest_rows, next_run, write_table
from ..sinks import write_json_lines
from ..sources.issues import flatten_pages, issue_union, quarantined_pages
from ..tables import read_table

DEFAULT_SEED = 42


def _flat(spark: SparkSession, folder: str) -> DataFrame:
    return flatten_pages(read_table(spark, folder, "issue_pages"))


def quarantine_pages(spark: SparkSession, folder: str) -> str:
    """Write the pages whose body is not valid JSON to their own table; returns its path."""
    path = scratch_path(spark, "quarantined_issue_pages")
    quarantined_pages(read_table(spark, folder, "issue_pages")).write.mode("overwrite").parquet(path)
    return path


def flatten_issue_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened issues of every export; unparseable pages go to a quarantine table."""
    quarantine_pages(spark, folder)
    return _flat(spark, folder)


def union_issues(spark: SparkSession, folder: str) -> DataFrame:
    """All exports' flattened issues as one list, repeated keys kept.

    The pages of every export are flattened in one pass, which is the union of the
    per-export lists without one plan branch per export.
    """
    return issue_union([_flat(spark, folder)])


def summarize_projects(spark: SparkSession, folder: str) -> DataFrame:
    return I.project_summary(_flat(spark, folder))


def count_project_statuses(spark: SparkSession, folder: str) -> DataFrame:
    return I.project_status_counts(_flat(spark, folder))


def resolve_projects(spark: SparkSession, folder: str) -> DataFrame:
    return I.project_resolve(read_table(spark, folder, "issue_batches"), read_table(spark, folder, "projects"))


def resolve_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return I.transition_resolve(read_table(spark, folder, "workflow_transitions"))


def _current_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct issue key once, with the status of its last listing."""
    return I.latest_status(_flat(spark, folder), keys=("issue_key",))


def _quotas(spark: SparkSession, folder: str, p1: float, p2: float, seed: int) -> DataFrame:
    I.check_shares(p1, p2)
    return I.quota_assign(_current_issues(spark, folder), F.lit(p1), F.lit(p2), F.lit(seed))


def assign_quotas(spark: SparkSession, folder: str, p1: float = I.DEFAULT_IN_PROGRESS_PCT,
                  p2: float = I.DEFAULT_DONE_PCT, seed: int = DEFAULT_SEED) -> DataFrame:
    return _quotas(spark, folder, p1, p2, seed).select("issue_key", "target_status")


def _applied(spark: SparkSession, folder: str, p1: float, p2: float, seed: int) -> DataFrame:
    resolved = I.transition_resolve(read_table(spark, folder, "workflow_transitions"))
    return I.status_apply(_quotas(spark, folder, p1, p2, seed), resolved)


def apply_statuses(spark: SparkSession, folder: str, p1: float = I.DEFAULT_IN_PROGRESS_PCT,
                   p2: float = I.DEFAULT_DONE_PCT, seed: int = DEFAULT_SEED) -> DataFrame:
    applied = _applied(spark, folder, p1, p2, seed)
    return applied.select("issue_key", F.col("status").alias("old_status"), "target_status", "new_status", "outcome")


def randomize_statuses(spark: SparkSession, folder: str, p1: float = I.DEFAULT_IN_PROGRESS_PCT,
                       p2: float = I.DEFAULT_DONE_PCT, seed: int = DEFAULT_SEED) -> DataFrame:
    """The standalone status job: writes every moved issue's new status, reports per target.

    Unparseable export pages are written to a quarantine table and add no issues.
    """
    quarantine_pages(spark, folder)
    applied = materialize(_applied(spark, folder, p1, p2, seed), "status_moves")
    moved = applied.where(F.col("target_status").isNotNull())
    moved.select("issue_key", F.col("status").alias("old_status"), "target_status", "new_status", "outcome") \
        .write.mode("overwrite").parquet(scratch_path(spark, "status_moves_out"))
    n = applied.count()
    return I.status_summary(applied, F.lit(n), F.lit(p1), F.lit(p2))


def summarize_status_run(spark: SparkSession, folder: str) -> DataFrame:
    return randomize_statuses(spark, folder).select("target_status", "planned", "succeeded")


def move_chosen_projects(spark: SparkSession, folder: str, p1: float = I.DEFAULT_IN_PROGRESS_PCT,
                         p2: float = I.DEFAULT_DONE_PCT, seed: int = DEFAULT_SEED) -> DataFrame:
    """Move the requested shares of the issues of the projects that the batch requests name.

    Issues of other projects are never touched. Inputs that name no single project, unparseable
    pages and the new status of every moved issue are each written to a table of their own.
    """
    I.check_shares(p1, p2)
    quarantine_pages(spark, folder)
    resolved = materialize(resolve_projects(spark, folder), "resolved_inputs")
    resolved.where("outcome != 'resolved'").write.parquet(scratch_path(spark, "skipped_inputs"))
    chosen = I.chosen_projects(resolved)
    issues = I.last_listing(_flat(spark, folder)).join(broadcast_if_small(chosen.select("project_key")), "project_key")
    quotas = I.quota_assign(issues, F.lit(p1), F.lit(p2), F.lit(seed))
    routes = I.transition_resolve(read_table(spark, folder, "workflow_transitions"))
    applied = materialize(I.status_apply(quotas, routes), "project_moves")
    (applied.where("target_status is not null").select("issue_key", "target_status", "new_status", "outcome")
     .write.parquet(scratch_path(spark, "moved_issues")))
    return I.project_moves(chosen, applied)


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    batches = read_table(spark, folder, "issue_batches")
    resolved = I.project_resolve(batches, read_table(spark, folder, "projects"))
    return batches.join(resolved.select("request_id", "project_key", "outcome"), "request_id")


def generate_issues(spark: SparkSession, folder: str) -> DataFrame:
    return I.issue_generate(_requests(spark, folder))


def export_payloads(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write create-issue payloads as JSON Lines at ``out``, replacing earlier ones, and return the lines read back."""
    payloads = I.issue_payload(I.issue_generate(_requests(spark, folder)))
    lines = spark.read.text(write_json_lines(payloads, out or job_output(spark, folder, "issue_payloads")))
    return lines.select(F.get_json_object("value", "$.issue_key").alias("issue_key"),
                        F.concat(F.lit('{"fields":'), F.get_json_object("value", "$.fields"), F.lit("}"))
                        .alias("payload"))


def _generated(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(I.issue_generate(_requests(spark, folder)), "generated_issues")


def fan_out_links(spark: SparkSession, folder: str) -> DataFrame:
    return I.link_fan_out(_generated(spark, folder))


def fan_in_links(spark: SparkSession, folder: str) -> DataFrame:
    return I.link_fan_in(_generated(spark, folder))


def random_pair_links(spark: SparkSession, folder: str) -> DataFrame:
    seeds = read_table(spark, folder, "issue_batches").select("request_id", "seed")
    return I.link_random_pairs(_generated(spark, folder), seeds)


def issue_link_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Link degrees of every generated issue: Blocks and Relates, out and in."""
    issues = _generated(spark, folder)
    seeds = read_table(spark, folder, "issue_batches").select("request_id", "seed")
    links = (I.link_fan_out(issues).unionByName(I.link_fan_in(issues))
             .unionByName(I.link_random_pairs(issues, seeds)))
    return I.link_graph(issues, links)


def seed_issues(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The whole seeding job, one report row per batch request; its tables are kept at ``out``."""
    return run_issue_seed(spark, read_table(spark, folder, "issue_batches"), read_table(spark, folder, "projects"),
                          read_table(spark, folder, "workflow_transitions"),
                          out or job_output(spark, folder, "issue_seed"))


def run_issue_seed(spark: SparkSession, batches: DataFrame, projects: DataFrame, workflow_table: DataFrame,
                   out: str) -> DataFrame:
    """Validate, resolve, create, link and move for every request; report per request.

    Created issues, links and moves are kept in tables below ``out``, which
    :func:`seeded_table` reads. Re-running a request replaces its rows instead of creating
    its issues twice; a rerun that is rejected leaves them as they are.
    """
    p1 = F.col("in_progress_pct")
    p2 = F.coalesce(F.col("done_pct"), F.lit(I.DEFAULT_DONE_PCT))
    valid = (p1.between(0.0, 1.0) & p2.between(0.0, 1.0) & (p1 + p2 <= 1.0) & (F.col("issue_count") >= 0))
    batches = batches.withColumns({"_p1": p1, "_p2": p2, "_valid": F.coalesce(valid, F.lit(False))})
    resolved = I.project_resolve(batches.where("_valid"), projects)
    requests = materialize(batches.join(resolved.select("request_id", "project_key", "outcome"), "request_id", "left"),
                           "seed_requests")
    issues = materialize(I.issue_generate(requests.where(F.col("outcome") == "resolved")), "seed_issues")
    links = (I.link_fan_out(issues).unionByName(I.link_fan_in(issues))
             .unionByName(I.link_random_pairs(issues, requests.select("request_id", "seed"))))
    links = materialize(links, "seed_links")
    staged = issues.join(requests.select("request_id", "seed", "_p1", "_p2"), "request_id") \
        .withColumn("status", F.lit(I.TODO))
    quotas = I.quota_assign(staged, F.col("_p1"), F.col("_p2"), F.col("seed"), group_cols=["request_id"])
    workflow = I.transition_resolve(workflow_table)
    moves = materialize(I.status_apply(quotas, workflow), "seed_moves")

    run = next_run(spark, os.path.join(out, "requests"))
    changes = moves.select("request_id", "issue_key", F.col("status").alias("old_status"), "target_status",
                           "new_status", "outcome")
    done_requests = requests.where(F.col("outcome") == "resolved").select("request_id", "project_key")
    for name, table in (("issues", issues), ("links", links), ("moves", changes), ("requests", done_requests)):
        write_table(table, os.path.join(out, name), run)  # requests last: only then does the run count

    created = issues.groupBy("request_id").agg(F.count(F.lit(1)).alias("created"))
    link_counts = links.groupBy("request_id").agg(
        F.count_if(F.col("link_type") == "Blocks").alias("blocks_links"),
        F.count_if(F.col("link_type") == "Relates").alias("relates_links"))
    moved = moves.groupBy("request_id").agg(
        F.count_if((F.col("target_status") == I.IN_PROGRESS) & F.col("outcome").isin(I.SUCCESS_OUTCOMES))
        .alias("moved_in_progress"),
        F.count_if((F.col("target_status") == I.DONE) & F.col("outcome").isin(I.SUCCESS_OUTCOMES)).alias("moved_done"))
    report = requests.join(created, "request_id", "left").join(link_counts, "request_id", "left") \
        .join(moved, "request_id", "left")
    n = F.coalesce(F.col("created"), F.lit(0))
    n1, n2 = I.planned_counts(n, F.col("_p1"), F.col("_p2"))
    outcome = (F.when(~F.col("_valid"), "invalid").when(F.col("outcome") == "resolved", "done")
               .otherwise(F.col("outcome")))
    done = outcome == "done"
    zero = F.lit(0)
    return report.select(
        "request_id", F.when(done, F.col("project_key")).alias("project_key"), outcome.alias("outcome"),
        n.cast("int").alias("created"),
        F.coalesce("blocks_links", zero).cast("int").alias("blocks_links"),
        F.coalesce("relates_links", zero).cast("int").alias("relates_links"),
        F.when(done, n1).otherwise(0).cast("int").alias("planned_in_progress"),
        F.when(done, n2).otherwise(0).cast("int").alias("planned_done"),
        F.coalesce("moved_in_progress", zero).cast("int").alias("moved_in_progress"),
        F.coalesce("moved_done", zero).cast("int").alias("moved_done"))


def seeded_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """``issues``, ``links`` or ``moves`` of all seeding runs at ``out``, each request as last run."""
    return newest_rows(spark, os.path.join(out, name), "request_id", ledger=os.path.join(out, "requests"))


def issue_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """The rich-text description document of every generated issue, as JSON."""
    generated = I.issue_generate(_requests(spark, folder))
    return generated.select("issue_key", F.to_json(I.rich_text(F.col("paragraph"), F.col("criteria")))
                            .alias("description"))
