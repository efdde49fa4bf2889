"""Judging page captures by block and allow lists as they stood when the page was fetched.

List changes are dated: an entry is added, and perhaps removed later. Each addition becomes an
interval that ends at the entry's next change. A capture is joined to the intervals of its
host, parent domains and path prefixes that hold at its fetch time, so a later change of a list
never alters the verdict on an old capture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..session import materialize
from .repeats import BROADCAST_BYTES

_AUTHORITY = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)"
_PATH = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*/([^?#]*)"


def url_keys(url: Column) -> Column:
    """Every list key that covers a URL: ``host``, its parent domains, and ``host/path`` prefixes.

    Hosts are lower-cased and lose a final dot; user names, ports, queries and fragments do not
    count. A path prefix ends at a slash or at the path's end. A null or relative URL has none.
    """
    host = F.rtrim(F.lower(F.regexp_extract(url, _AUTHORITY, 1)), F.lit("."))
    labels = F.split(host, r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    steps = F.array_remove(F.split(F.regexp_extract(url, _PATH, 1), "/"), "")
    prefixes = F.transform(steps, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, F.lit(1), i + 1), "/")))
    return F.when(F.coalesce(host, F.lit("")) != "", F.concat(domains, prefixes)).otherwise(F.array().cast("array<string>"))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """(list_name, key, blocks, valid_from, valid_to) from dated list changes.

    ``changes`` has ``list_name``, ``key``, ``blocks`` (false: an allow list), ``action``
    (``add`` or ``remove``) and ``changed_at``. An entry holds from its addition, included, to
    its next change, excluded; without one it still holds and ``valid_to`` is null. Of several
    changes at one time the removal comes last. Changes that lack a key, time or action are
    ignored, as are repeated rows.
    """
    rows = (changes.where("key is not null and changed_at is not null and action in ('add', 'remove')")
            .withColumns({"key": F.rtrim(F.lower("key"), F.lit("./")), "blocks": F.coalesce("blocks", F.lit(True))})
            .select("list_name", "key", "blocks", "action", "changed_at").distinct())
    entry = Window.partitionBy("list_name", "key", "blocks").orderBy("changed_at", "action")
    return (rows.withColumn("valid_to", F.lead("changed_at").over(entry))
            .where("action = 'add' and (valid_to is null or valid_to > changed_at)")
            .select("list_name", "key", "blocks", F.col("changed_at").alias("valid_from"), "valid_to"))


def judge_captures(captures: DataFrame, changes: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   time_col: str = "fetched_at") -> DataFrame:
    """``id``, ``fetched_at``, ``blocked``, ``decided_by`` and ``lists`` for every capture.

    Of the entries that cover the URL and hold at fetch time, the longest decides; a block entry
    wins a tie. ``lists`` names all lists with such an entry. A capture that none covers, or that
    lacks a URL or a fetch time, is not blocked. Path prefixes keep their case in URLs but list
    keys are lower case, so both are compared in lower case.

    One row comes out per row in. Captures are told apart by id, URL and time, so repeated rows
    get equal verdicts. Other columns are ignored.
    """
    seen = captures.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{url_col}`").alias("url"),
                           F.col(f"`{time_col}`").alias("fetched_at"))
    # One verdict per distinct URL and time: a host that fills a third of the table is folded first.
    distinct = seen.select("url", "fetched_at").where("url is not null and fetched_at is not null").distinct()
    intervals = materialize(validity_intervals(changes), "intervals")
    active = (distinct.select("url", "fetched_at", F.explode(F.array_distinct(F.transform(
        url_keys(F.col("url")), F.lower))).alias("key"))
        .join(broadcast_if_small(intervals, BROADCAST_BYTES), "key")
        .where("valid_from <= fetched_at and (valid_to is null or fetched_at < valid_to)"))
    verdicts = (active.groupBy("url", "fetched_at")
                .agg(F.max(F.struct(F.length("key").alias("size"), "blocks", "key")).alias("top"),
                     F.array_sort(F.collect_set("list_name")).alias("lists"))
                .select("url", "fetched_at", F.col("top.blocks").alias("blocked"), F.col("top.key").alias("decided_by"),
                        "lists"))
    return seen.join(verdicts, ["url", "fetched_at"], "left").select(
        "id", "fetched_at", F.coalesce("blocked", F.lit(False)).alias("blocked"), "decided_by",
        F.coalesce("lists", F.array().cast("array<string>")).alias("lists"))
