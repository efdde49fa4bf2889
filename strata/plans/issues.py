"""Issue-record jobs: resolve projects, generate test issues, link them, move a share
of them through the workflow, and summarise exported issue lists.

Remote calls of an issue tracker become table operations here: lookups are joins
against the ``projects`` and ``workflow_transitions`` dimension tables, errors are
outcome values instead of exceptions (one bad request never stops a batch), and
random choices are seeded draws derived from each row, so results do not depend on
partitioning or retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.draws import draw_index, hash_order, uniform_draw
from ..functions.text import strip_outer_whitespace
from ..operators.joins import broadcast_if_small
from ..operators.topk import first_k_per_group

TODO, IN_PROGRESS, DONE = "To Do", "In Progress", "Done"
# Status names of the workflow, in their canonical spelling.
WORKFLOW_STATUSES = ["To Do", "In Progress", "In Review", "Done", "Blocked"]
DEFAULT_IN_PROGRESS_PCT = 0.20
DEFAULT_DONE_PCT = 0.15
SUCCESS_OUTCOMES = ["skipped", "direct", "two_hop"]
EXPORT_ORDER = ["export_id", "page_no", "pos"]


# ---------------------------------------------------------------- summaries

def project_summary(issues: DataFrame, first_n: int = 5) -> DataFrame:
    """Per project: listed issues, distinct keys and the first keys in export order."""
    counts = issues.groupBy("project_key").agg(F.count(F.lit(1)).alias("issues"),
                                               F.count_distinct("issue_key").alias("distinct_issues"))
    first = first_k_per_group(issues.select("project_key", *EXPORT_ORDER, "issue_key"), ["project_key"],
                              EXPORT_ORDER, first_n)
    keys = first.groupBy("project_key").agg(
        F.array_sort(F.collect_list(F.struct("_rank", "issue_key"))).alias("_k"))
    keys = keys.select("project_key", F.array_join(F.transform("_k", lambda x: x["issue_key"]), ", ")
                       .alias("first_keys"))
    return counts.join(keys, "project_key", "left")


def canonical_status(status: Column, statuses: Sequence[str] = WORKFLOW_STATUSES) -> Column:
    """Status compared ignoring case and outer white space, in workflow spelling."""
    norm = F.lower(strip_outer_whitespace(status))
    out = strip_outer_whitespace(status)
    for s in statuses:
        out = F.when(norm == F.lit(s.lower()), F.lit(s)).otherwise(out)
    return out


def latest_status(issues: DataFrame, keys: Sequence[str] = ("project_key", "issue_key")) -> DataFrame:
    """Each issue once, with the status of its last listing in export order."""
    return issues.groupBy(*keys).agg(F.max_by("status", F.struct(*EXPORT_ORDER)).alias("status"))


def last_listing(issues: DataFrame) -> DataFrame:
    """Each issue key once, with the project and status of its last listing in export order."""
    last = F.max_by(F.struct("project_key", "status"), F.struct(*EXPORT_ORDER))
    return issues.groupBy("issue_key").agg(last.alias("last")).select("issue_key", "last.*")


def project_status_counts(issues: DataFrame, statuses: Sequence[str] = WORKFLOW_STATUSES) -> DataFrame:
    latest = latest_status(issues)
    return (latest.withColumn("status", canonical_status(F.col("status"), statuses))
            .groupBy("project_key", "status").agg(F.count(F.lit(1)).alias("issues")))


# ---------------------------------------------------------------- lookups

# Characters of the substrings that projects are looked up by.
GRAM = 3


def _small_or_merged(df: DataFrame) -> DataFrame:
    """``df`` to be broadcast if small, or else merged: the other side is larger than Catalyst thinks."""
    marked = broadcast_if_small(df)
    return marked if marked is not df else df.hint("merge")


def _grams(text: Column, size: Column) -> Column:
    """The distinct substrings of ``size`` characters (none of a shorter text)."""
    starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1)).otherwise(F.array())
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, size)))


def project_resolve(requests: DataFrame, projects: DataFrame, input_col: str = "project_input") -> DataFrame:
    """Resolve typed project inputs to one key: exact key, exact name, or the only candidate.

    A candidate is a project whose lower-cased key or name contains the input. Projects are
    indexed by their substrings of up to three characters. Each distinct input is looked up
    once, by whichever of its own three-character substrings the fewest projects have, and
    then tested in full.
    """
    texts = projects.select("key", "name", "ord", F.lower("key").alias("_k"), F.lower("name").alias("_n"))
    index = texts.select("*", F.explode(F.array_distinct(F.flatten(F.array(
        *[F.coalesce(_grams(F.col(text), F.lit(n)), F.array()) for text in ("_k", "_n") for n in (1, 2, GRAM)]))))
        .alias("_gram"))
    q = requests.select("request_id", F.lower(strip_outer_whitespace(F.col(input_col))).alias("_q"))
    inputs = q.where("_q != ''").select("_q").distinct()
    asked = inputs.select("_q", F.explode(_grams(F.col("_q"), F.least(F.length("_q"), F.lit(GRAM)))).alias("_gram"))
    common = index.join(_small_or_merged(asked.select("_gram").distinct()), "_gram").groupBy("_gram").count()
    rarest = asked.join(common, "_gram", "left").groupBy("_q").agg(
        F.min_by("_gram", F.struct(F.coalesce("count", F.lit(0)), "_gram")).alias("_gram"))
    cands = index.join(_small_or_merged(rarest), "_gram").where(
        F.coalesce(F.contains("_k", "_q"), F.lit(False)) | F.coalesce(F.contains("_n", "_q"), F.lit(False)))
    per = cands.groupBy("_q").agg(
        F.min_by("key", F.when(F.col("_k") == F.col("_q"), F.col("ord"))).alias("_by_key"),
        F.min_by("key", F.when(F.col("_n") == F.col("_q"), F.col("ord"))).alias("_by_name"),
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_list(F.struct("ord", "key"))).alias("_c"))
    out = q.join(per, "_q", "left")
    key = F.coalesce("_by_key", "_by_name", F.when(F.col("_n") == 1, F.col("_c")[0]["key"]))
    outcome = (F.when(key.isNotNull(), F.lit("resolved"))
               .when(F.col("_n") > 1, F.lit("ambiguous")).otherwise(F.lit("not_found")))
    candidates = F.when(outcome == "ambiguous", F.transform("_c", lambda c: c["key"]))
    return out.select("request_id", key.alias("project_key"), outcome.alias("outcome"),
                      candidates.alias("candidates"))


def transition_resolve(workflow: DataFrame, max_statuses: int = 1000) -> DataFrame:
    """For every (current, target) pair of workflow statuses, the transition reaching it.

    The first transition of the current status (by ``ord``) whose destination equals
    the target ignoring case wins; else the first whose name does; else none. The
    status list of a workflow is a small dimension, bounded by ``max_statuses``.
    """
    statuses = [r[0] for r in workflow.select(F.explode(F.array("from_status", "to_status"))).distinct()
                .limit(max_statuses + 1).collect()]
    if len(statuses) > max_statuses:
        raise ValueError(f"workflow has more than {max_statuses} statuses")
    pairs = (workflow.sparkSession.createDataFrame([(s,) for s in sorted(statuses)], "current_status string")
             .select("current_status", F.explode(F.array(*[F.lit(s) for s in sorted(statuses)])).alias("target_status"))
             .where(F.col("current_status") != F.col("target_status")))
    t = workflow.select(F.col("from_status"), "ord", "id", "name", F.col("to_status").alias("_to"))
    cond = (F.col("from_status") == F.col("current_status")) & (
        (F.lower("_to") == F.lower("target_status")) | (F.lower("name") == F.lower("target_status")))
    matched = pairs.join(broadcast_if_small(t), cond, "left").withColumn(
        "_tier", F.when(F.lower("_to") == F.lower("target_status"), 0).when(F.col("id").isNotNull(), 1))
    best = matched.groupBy("current_status", "target_status").agg(
        F.min_by(F.struct("id", "_to", "_tier"), F.struct("_tier", "ord")).alias("_b"))
    return best.select("current_status", "target_status", F.col("_b.id").alias("transition_id"),
                       F.col("_b._to").alias("to_status"),
                       F.when(F.col("_b._tier") == 0, "to_status").when(F.col("_b._tier") == 1, "name")
                       .otherwise("none").alias("match"))


# ---------------------------------------------------------------- quotas and moves

def planned_counts(n: Column, p1: Column, p2: Column) -> tuple[Column, Column]:
    """round_half_even(n * p1) and round_half_even(n * p2)."""
    return (F.bround(n * p1, 0).cast("long"), F.bround(n * p2, 0).cast("long"))


def check_shares(p1: float, p2: float) -> None:
    if not (0.0 <= p1 <= 1.0 and 0.0 <= p2 <= 1.0 and p1 + p2 <= 1.0):
        raise ValueError(f"shares must lie in [0, 1] and sum to at most 1, got {p1} and {p2}")


# Bits of the shuffle hash, and those that tell a slice of the histogram.
HASH_BITS, SLICE_BITS = 52, 16


def quota_assign(issues: DataFrame, p1: Column, p2: Column, seed: Column,
                 group_cols: Sequence[str] = (), key: str = "issue_key") -> DataFrame:
    """Shuffle each group's issues by a seeded hash of the key and hand out exact quotas.

    The first round_half_even(n * p1) issues get In Progress, the next (up to
    round_half_even(n * p2), fewer when both exceed n) get Done, the rest NULL. Issues are
    never ranked as a whole: a histogram of the hashes tells which two slices the quotas end in,
    and only these are sorted to find the last issue of each quota. ``p1``, ``p2`` and ``seed``
    may be columns of ``issues`` (constant within a group) or literals. Keys are unique.
    """
    groups = list(group_cols) or ["_all"]
    staged = issues.withColumn("_h", hash_order(seed, F.lit("quota"), F.col(key)))
    if not group_cols:
        staged = staged.withColumn("_all", F.lit(0))
    place = F.struct("_h", F.col(key).alias("_key"))
    sliced = staged.select(*groups, place.alias("_place"), F.shiftright("_h", HASH_BITS - SLICE_BITS).alias("_slice"),
                           p1.alias("_p1"), p2.alias("_p2"))
    group = Window.partitionBy(*groups)
    slices = sliced.groupBy(*groups, "_slice").agg(
        F.count(F.lit(1)).alias("_size"), F.first("_p1").alias("_p1"), F.first("_p2").alias("_p2")).withColumns({
            "_upto": F.sum("_size").over(group.orderBy("_slice")), "_all_issues": F.sum("_size").over(group)})
    n1, n2 = planned_counts(F.col("_all_issues"), F.col("_p1"), F.col("_p2"))
    slices = slices.select(*groups, "_slice", (F.col("_upto") - F.col("_size")).alias("_before"), "_upto",
                           n1.alias("_last1"), F.least("_all_issues", n1 + n2).alias("_last2"))
    ends = slices.where(" or ".join(f"_before < {last} and {last} <= _upto" for last in ("_last1", "_last2")))
    ranked = (sliced.drop("_p1", "_p2").join(broadcast_if_small(ends), [*groups, "_slice"]).withColumn(
        "_rank", F.col("_before") + F.row_number().over(Window.partitionBy(*groups, "_slice").orderBy("_place"))))
    cuts = ranked.groupBy(*groups).agg(*[
        F.max(F.when(F.col("_rank") == F.col(f"_last{i}"), F.col("_place"))).alias(f"_cut{i}") for i in (1, 2)])
    target = F.when(place <= F.col("_cut1"), F.lit(IN_PROGRESS)).when(place <= F.col("_cut2"), F.lit(DONE))
    return (staged.join(broadcast_if_small(cuts), groups, "left").withColumn("target_status", target)
            .drop("_h", "_cut1", "_cut2", "_all"))


def chosen_projects(resolved: DataFrame) -> DataFrame:
    """``(project_key, inputs)``: each project that typed inputs resolved to, and how many did."""
    return (resolved.where("outcome = 'resolved'").groupBy("project_key")
            .agg(F.count("*").alias("inputs")))


def project_moves(chosen: DataFrame, applied: DataFrame) -> DataFrame:
    """Per chosen project: issues, issues given each target, and successful moves."""
    given = F.col("target_status")
    moves = applied.groupBy("project_key").agg(
        F.count("*").alias("issues"), F.count_if(given == IN_PROGRESS).alias("to_in_progress"),
        F.count_if(given == DONE).alias("to_done"), F.count_if(F.col("outcome").isin(SUCCESS_OUTCOMES)).alias("succeeded"))
    return chosen.join(moves, "project_key", "left").na.fill(0)


def _route(resolved: DataFrame, alias: str) -> DataFrame:
    """One destination per case-folded (current, target) pair."""
    return (resolved.groupBy(F.lower("current_status").alias(f"{alias}_from"),
                             F.lower("target_status").alias(f"{alias}_target"))
            .agg(F.min("to_status").alias(f"{alias}_to")))


def status_apply(issues: DataFrame, resolved: DataFrame, status_col: str = "status") -> DataFrame:
    """Move each issue toward its target and record the outcome.

    Outcomes: untouched (no target), skipped (already there), direct (a transition
    reaches the target), two_hop (Done via In Progress), failed (status unchanged, or
    In Progress when only the first hop exists). The resolved-transition table has
    one row per status pair, so both lookups are broadcast joins.
    """
    routes = resolved.where(F.col("to_status").isNotNull())
    direct = _route(routes, "d")
    hop1 = _route(routes, "h1")
    hop2 = _route(routes, "h2")
    cur = F.lower(F.col(status_col))
    tgt = F.lower(F.col("target_status"))
    df = issues.join(broadcast_if_small(direct), (cur == F.col("d_from")) & (tgt == F.col("d_target")), "left")
    df = df.join(broadcast_if_small(hop1), (cur == F.col("h1_from")) & (F.lit(IN_PROGRESS.lower()) == F.col("h1_target"))
                 & (tgt == F.lit(DONE.lower())), "left")
    df = df.join(broadcast_if_small(hop2), (F.lower(F.col("h1_to")) == F.col("h2_from"))
                 & (F.col("h2_target") == F.lit(DONE.lower())), "left")
    no_target = F.col("target_status").isNull()
    same = cur == tgt
    outcome = (F.when(no_target, "untouched").when(same, "skipped").when(F.col("d_to").isNotNull(), "direct")
               .when((tgt == DONE.lower()) & F.col("h1_to").isNotNull() & F.col("h2_to").isNotNull(), "two_hop")
               .otherwise("failed"))
    new_status = (F.when(no_target | same, F.col(status_col)).when(F.col("d_to").isNotNull(), F.col("d_to"))
                  .when((tgt == DONE.lower()) & F.col("h1_to").isNotNull() & F.col("h2_to").isNotNull(), F.col("h2_to"))
                  .when((tgt == DONE.lower()) & F.col("h1_to").isNotNull(), F.col("h1_to"))
                  .otherwise(F.col(status_col)))
    keep = [c for c in issues.columns]
    return df.select(*keep, outcome.alias("outcome"), new_status.alias("new_status"))


def status_summary(applied: DataFrame, n: Column, p1: Column, p2: Column) -> DataFrame:
    """Per target status: planned (full round-half-even share), assigned and succeeded."""
    n1, n2 = planned_counts(n, p1, p2)
    done = applied.where(F.col("target_status").isNotNull()).groupBy("target_status").agg(
        F.count(F.lit(1)).alias("assigned"),
        F.count_if(F.col("outcome").isin(SUCCESS_OUTCOMES)).alias("succeeded"))
    plan = applied.sparkSession.range(1).select(F.explode(F.array(
        F.struct(F.lit(IN_PROGRESS).alias("target_status"), n1.alias("planned")),
        F.struct(F.lit(DONE).alias("target_status"), n2.alias("planned")))).alias("p")).select("p.*")
    return plan.join(done, "target_status", "left").select(
        "target_status", "planned", F.coalesce("assigned", F.lit(0)).alias("assigned"),
        F.coalesce("succeeded", F.lit(0)).alias("succeeded"))


# ---------------------------------------------------------------- generation

# Default wording of generated test issues: the upkeep of a botanical garden.
VERBS = ["Water", "Prune", "Repot", "Label", "Weigh", "Photograph", "Graft", "Mulch", "Count", "Relocate", "Sketch"]
COMPONENTS = ["the orchid house", "bed 14", "the tallest fern", "the seed cabinet", "the lily pond", "the south hedge",
              "the cactus bench", "the herb spiral", "the moss wall", "the old magnolia", "the compost bays",
              "the tea terrace", "the bamboo grove"]
QUALIFIERS = ["at dawn", "once the frost is over", "with rain water", "by hand", "from the ladder", "during the open day"]
TEMPLATES = ["A visitor asked why {c} looks so pale this spring.",
             "Two volunteers have an hour on Saturday for {c}.",
             "The gardener's diary mentions {c} three times this week.",
             "Snails were seen near {c} after the storm.",
             "Nobody has measured {c} since last autumn."]
CRITERIA = ["No leaf is left on the path", "The plant card shows the Latin name", "Soil is moist two fingers deep",
            "Tools are back on their hooks", "The bees were not disturbed"]
FIXED_LABELS = ["generated", "test-data"]
EXTRA_LABELS = ["shade", "greenhouse", "perennial", "seedlings", "irrigation", "volunteers", "rare-species"]
PRIORITIES = ["Highest", "High", "Medium", "Low", "Lowest"]
RANDOM_TYPES = ["Task", "Story", "Bug"]
DEFAULT_TYPE = "Task"


def _pick(pool: Sequence[str], seed: Column, stream: str, key: Column) -> Column:
    return F.element_at(F.array(*[F.lit(p) for p in pool]), (draw_index(seed, F.lit(stream), key, len(pool)) + 1)
                        .cast("int"))


def _distinct_sample(pool: Sequence[str], k: Column, seed: Column, stream: str, key: Column) -> Column:
    arr = F.array(*[F.lit(p) for p in pool])
    keyed = F.transform(arr, lambda x, i: F.struct(
        F.xxhash64(seed, F.lit(stream), key, i).alias("h"), x.alias("v")))
    return F.transform(F.slice(F.array_sort(keyed), F.lit(1), k), lambda s: s["v"])


def issue_generate(requests: DataFrame, seed_col: str = "seed", count_col: str = "issue_count",
                   type_col: str = "issue_type", chunk: int = 10_000) -> DataFrame:
    """Test issues for every resolved request: seq 1..count with drawn wording.

    Expects ``request_id``, ``project_key``, the seed, count and type columns. Each
    request expands to its own rows (no join), and every draw is seeded by the
    request seed and the issue's sequence number. Requests are first cut into chunks of
    ``chunk`` issues and spread over tasks, so one very large request is generated in
    parallel.
    """
    base = requests.where(F.col("project_key").isNotNull() & (F.col(count_col) >= 1))
    n = F.col(count_col).cast("long")
    chunks = base.select("request_id", "project_key", F.col(seed_col).alias("_seed"), F.col(type_col).alias("_type"),
                         n.alias("_n"), F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk))).alias("_chunk"))
    chunks = chunks.repartition(max(1, requests.sparkSession.sparkContext.defaultParallelism), "request_id", "_chunk")
    rows = chunks.select("request_id", "project_key", "_seed", "_type", F.explode(F.sequence(
        F.col("_chunk") * chunk + 1, F.least(F.col("_n"), (F.col("_chunk") + 1) * chunk))).alias("seq"))
    seed = F.col("_seed")
    seq = F.col("seq")
    summary = F.concat(F.lit("["), F.col("project_key"), F.lit("] "), _pick(VERBS, seed, "verb", seq), F.lit(" "),
                       _pick(COMPONENTS, seed, "component", seq),
                       F.when(uniform_draw(seed, F.lit("qualifier_on"), seq) < 0.4,
                              F.concat(F.lit(" "), _pick(QUALIFIERS, seed, "qualifier", seq))).otherwise(F.lit("")))
    template = _pick(TEMPLATES, seed, "template", seq)
    paragraph = F.replace(template, F.lit("{c}"), _pick(COMPONENTS, seed, "template_component", seq))
    n_criteria = (draw_index(seed, F.lit("criteria_n"), seq, 3) + 1).cast("int")
    n_extra = draw_index(seed, F.lit("labels_n"), seq, 3).cast("int")
    labels = F.array_sort(F.concat(F.array(*[F.lit(x) for x in FIXED_LABELS]),
                                   _distinct_sample(EXTRA_LABELS, n_extra, seed, "labels", seq)))
    issue_type = (F.when(F.col("_type").isNull(), F.lit(DEFAULT_TYPE))
                  .when(F.lower("_type") == "random", _pick(RANDOM_TYPES, seed, "type", seq))
                  .otherwise(F.col("_type")))
    return rows.select(
        "request_id", "project_key", "seq",
        F.concat_ws("-", "project_key", F.col("request_id").cast("string"), F.col("seq").cast("string")).alias("issue_key"),
        summary.alias("summary"), paragraph.alias("paragraph"),
        _distinct_sample(CRITERIA, n_criteria, seed, "criteria", seq).alias("criteria"),
        issue_type.alias("issue_type"), _pick(PRIORITIES, seed, "priority", seq).alias("priority"),
        labels.alias("labels"))


def rich_text(paragraph: Column, criteria: Column) -> Column:
    """A version-1 rich-text document: the paragraph, then (if any criteria) a bold
    heading and a bullet list of the criteria."""
    text_node = lambda t, marks: F.struct(F.lit("text").alias("type"), t.alias("text"), marks.alias("marks"),
                                          F.lit(None).cast("array<struct<type:string,content:array<struct<type:string,text:string>>>>").alias("content"))
    no_marks = F.lit(None).cast("array<struct<type:string>>")
    para = F.struct(F.lit("paragraph").alias("type"), F.array(text_node(paragraph, no_marks)).alias("content"))
    heading = F.struct(F.lit("paragraph").alias("type"), F.array(text_node(
        F.lit("Acceptance criteria:"), F.array(F.struct(F.lit("strong").alias("type"))))).alias("content"))
    items = F.transform(criteria, lambda c: F.struct(
        F.lit("listItem").alias("type"), F.lit(None).cast("string").alias("text"), no_marks.alias("marks"),
        F.array(F.struct(F.lit("paragraph").alias("type"), F.array(F.struct(
            F.lit("text").alias("type"), c.alias("text"))).alias("content"))).alias("content")))
    bullets = F.struct(F.lit("bulletList").alias("type"), items.alias("content"))
    with_criteria = F.array(para, heading, bullets)
    content = F.when(F.size(F.coalesce(criteria, F.array().cast("array<string>"))) > 0, with_criteria) \
        .otherwise(F.slice(with_criteria, 1, 1))
    return F.struct(F.lit("doc").alias("type"), F.lit(1).alias("version"), content.alias("content"))


def issue_payload(issues: DataFrame) -> DataFrame:
    """``(issue_key, fields)`` where fields is the create-issue payload struct.

    Empty priority and labels become NULL, so JSON output leaves them out.
    """
    priority = F.when(F.coalesce(F.col("priority"), F.lit("")) != "", F.struct(F.col("priority").alias("name")))
    labels = F.when(F.size(F.coalesce("labels", F.array().cast("array<string>"))) > 0, F.col("labels"))
    fields = F.struct(F.struct(F.col("project_key").alias("key")).alias("project"), F.col("summary"),
                      rich_text(F.col("paragraph"), F.col("criteria")).alias("description"),
                      F.struct(F.col("issue_type").alias("name")).alias("issuetype"),
                      priority.alias("priority"), labels.alias("labels"))
    return issues.select("issue_key", fields.alias("fields"))


# ---------------------------------------------------------------- links

def _sized(issues: DataFrame) -> DataFrame:
    return issues.groupBy("request_id").agg(F.count(F.lit(1)).alias("_n"), F.max("seq").alias("_last"))


def link_fan_out(issues: DataFrame, min_size: int = 6) -> DataFrame:
    """Issue 1 blocks issues 2..6 in every request with at least ``min_size`` issues.

    ``seq`` is the issue's 1-based position in its request (as generated).
    """
    sizes = _sized(issues).where(F.col("_n") >= min_size)
    head = issues.where(F.col("seq") == 1).select("request_id", F.col("issue_key").alias("outward_key"))
    tail = issues.where(F.col("seq").between(2, 6)).select("request_id", F.col("issue_key").alias("inward_key"))
    return (tail.join(sizes, "request_id").join(head, "request_id")
            .select("request_id", F.lit("Blocks").alias("link_type"), "outward_key", "inward_key"))


def link_fan_in(issues: DataFrame, min_size: int = 12) -> DataFrame:
    """Issues 7..11 each block the last issue in requests with at least ``min_size`` issues."""
    sizes = _sized(issues).where(F.col("_n") >= min_size)
    last = issues.join(sizes, "request_id").where(F.col("seq") == F.col("_last")).select(
        "request_id", F.col("issue_key").alias("inward_key"))
    blockers = issues.where(F.col("seq").between(7, 11)).select("request_id", F.col("issue_key").alias("outward_key"))
    return (blockers.join(sizes.select("request_id"), "request_id").join(last, "request_id")
            .select("request_id", F.lit("Blocks").alias("link_type"), "outward_key", "inward_key"))


def link_random_pairs(issues: DataFrame, seeds: DataFrame, max_links: int = 20, tries_per_link: int = 5,
                      min_size: int = 4) -> DataFrame:
    """Up to k = min(max_links, n // 2) distinct 'Relates' pairs per request.

    Each request makes at most ``tries_per_link * k`` seeded attempts of two issue
    positions; self-pairs are skipped, a pair keeps the direction of its first
    attempt, and the first k distinct pairs by attempt are kept. ``seeds`` holds
    ``(request_id, seed)``.
    """
    sizes = _sized(issues).where(F.col("_n") >= min_size).join(seeds, "request_id")
    sizes = sizes.withColumn("_k", F.least(F.lit(max_links), F.floor(F.col("_n") / 2)).cast("int"))
    attempts = sizes.select("request_id", "seed", "_n", "_k", F.explode(F.sequence(
        F.lit(1), F.col("_k") * tries_per_link)).alias("attempt"))
    a = (draw_index(F.col("seed"), F.lit("link_a"), F.col("attempt"), F.col("_n")) + 1)
    b = (draw_index(F.col("seed"), F.lit("link_b"), F.col("attempt"), F.col("_n")) + 1)
    drawn = attempts.select("request_id", "_k", "attempt", a.alias("a"), b.alias("b")).where(F.col("a") != F.col("b"))
    firsts = drawn.groupBy("request_id", "_k", F.least("a", "b").alias("_lo"), F.greatest("a", "b").alias("_hi")).agg(
        F.min_by(F.struct("a", "b"), "attempt").alias("_ab"), F.min("attempt").alias("attempt"))
    kept = first_k_per_group(firsts, ["request_id"], ["attempt"], max_links)
    kept = kept.where(F.col("_rank") <= F.col("_k"))
    keys = issues.select("request_id", "seq", "issue_key")
    out = kept.alias("k").join(keys.alias("o"), (F.col("k.request_id") == F.col("o.request_id"))
                               & (F.col("k._ab.a") == F.col("o.seq"))) \
        .join(keys.alias("i"), (F.col("k.request_id") == F.col("i.request_id")) & (F.col("k._ab.b") == F.col("i.seq")))
    return out.select(F.col("k.request_id").alias("request_id"), F.lit("Relates").alias("link_type"),
                      F.col("o.issue_key").alias("outward_key"), F.col("i.issue_key").alias("inward_key"))


def link_graph(issues: DataFrame, links: DataFrame) -> DataFrame:
    """Per request and issue: Blocks and Relates links out and in, and the total degree.

    Every issue of ``issues`` (``request_id``, ``issue_key``) gets a row, with zeros
    when it has no link. ``links`` holds ``(request_id, link_type, outward_key,
    inward_key)``. Each link contributes one row per end; the per-issue counts are
    combined map-side before the shuffle on ``(request_id, issue_key)``, the same
    partitioning the join to the issue list then reuses.
    """
    keys = ["request_id", "issue_key"]
    ends = (links.select("request_id", "link_type", F.col("outward_key").alias("issue_key"),
                         F.lit(True).alias("_out"))
            .unionByName(links.select("request_id", "link_type", F.col("inward_key").alias("issue_key"),
                                      F.lit(False).alias("_out"))))

    def tally(kind: str, out: bool):
        return F.count_if((F.col("link_type") == F.lit(kind)) & (F.col("_out") == F.lit(out))).cast("int")

    counts = ends.groupBy(*keys).agg(
        tally("Blocks", True).alias("blocks_out"), tally("Blocks", False).alias("blocks_in"),
        tally("Relates", True).alias("relates_out"), tally("Relates", False).alias("relates_in"))
    names = ["blocks_out", "blocks_in", "relates_out", "relates_in"]
    joined = issues.select(*keys).join(counts, keys, "left")
    filled = joined.select(*keys, *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in names])
    return filled.withColumn("degree", (F.col("blocks_out") + F.col("blocks_in") + F.col("relates_out")
                                        + F.col("relates_in")).cast("int"))
