"""Exported issue-search pages: parsing with a declared schema, quarantine, flattening."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fields read from a page and from each of its issues; a field of another type counts as missing.
ISSUES = ("$.issues", "array<variant>")
KEY = ("$.key", "string")
STATUS = ("$.fields.status.name", "string")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages stored twice (same export and page number) once, with the body parsed.

    ``_valid`` is false for bodies that are not valid JSON; those pages are quarantined.
    """
    once = pages.groupBy("export_id", "page_no").agg(
        F.min_by(F.struct("project_key", "body"), F.struct("fetched_at", "body")).alias("_p"))
    page = F.try_parse_json("_p.body")
    return once.select("export_id", "_p.project_key", "page_no", F.try_variant_get(page, *ISSUES).alias("issues"),
                       page.isNotNull().alias("_valid"))


def quarantined_pages(pages: DataFrame) -> DataFrame:
    return parse_pages(pages).where(~F.col("_valid")).select("export_id", "project_key", "page_no")


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One ``(issue_key, status)`` row per listed issue, in page then list order.

    Issues without a key (missing, NULL or empty) are dropped; a missing status, or one of
    another shape, is ''.
    """
    parsed = parse_pages(pages).where("_valid")
    rows = parsed.select("export_id", "project_key", "page_no", F.posexplode("issues").alias("pos", "issue"))
    return rows.select("export_id", "project_key", "page_no", F.col("pos").cast("int"),
                       F.try_variant_get("issue", *KEY).alias("issue_key"),
                       F.coalesce(F.try_variant_get("issue", *STATUS), F.lit("")).alias("status")
                       ).where("issue_key != ''")


def issue_union(frames: Sequence[DataFrame]) -> DataFrame:
    """All flattened issue lists end to end, duplicates kept, empty keys dropped."""
    merged = reduce(lambda a, b: a.unionByName(b), frames)
    return merged.where(F.col("issue_key").isNotNull() & (F.col("issue_key") != ""))
