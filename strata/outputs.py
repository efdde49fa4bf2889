"""Tables that jobs write again and again, without ever deleting anything.

A table is a folder. Each run writes a folder of its own in it, ``run=<number>/try=<token>``, which
counts once Spark has marked it complete. Readers take the newest complete run, so an output
replaces the one before it, a failed run changes nothing, and whoever still reads the earlier
output can finish. Earlier runs stay until someone clears them away.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators.joins import broadcast_if_small
from .session import checkpoint_root


def job_output(spark: SparkSession, folder: str, name: str) -> str:
    """Where job ``name`` keeps what it makes of the tables in ``folder``: the same on each run."""
    tables = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "outputs", tables, name)


def complete_runs(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder of each complete run of the table at ``path``; of repeated tries the newest."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "run=*", "try=*", "_SUCCESS"))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    runs = {}
    for mark in sorted(found or [], key=lambda s: s.getModificationTime()):
        folder = mark.getPath().getParent()
        runs[int(folder.getParent().getName().removeprefix("run="))] = folder.toString()
    return dict(sorted(runs.items()))


def next_run(spark: SparkSession, path: str) -> int:
    return max(complete_runs(spark, path), default=-1) + 1


def new_run(spark: SparkSession, path: str, run: int | None = None) -> str:
    """A fresh folder for one run of the table at ``path`` (by default the next one)."""
    run = next_run(spark, path) if run is None else run
    return os.path.join(path, f"run={run}", f"try=t{uuid.uuid4().hex[:12]}")


def current_run(spark: SparkSession, path: str) -> str:
    """The folder of the newest complete run."""
    runs = complete_runs(spark, path)
    if not runs:
        raise FileNotFoundError(f"no complete run in {path}")
    return runs[max(runs)]


def write_table(df: DataFrame, path: str, run: int | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as one run of the Parquet table at ``path`` and read this run back."""
    folder = new_run(df.sparkSession, path, run)
    df.write.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.parquet(folder)


def read_runs(spark: SparkSession, path: str, after: int = -1) -> DataFrame:
    """The rows of every complete run later than ``after``, with its number in ``run``."""
    folders = [folder for run, folder in complete_runs(spark, path).items() if run > after]
    if not folders:
        raise FileNotFoundError(f"no complete run after {after} in {path}")
    return spark.read.option("basePath", path).parquet(*folders).drop("try")


def newest_rows(spark: SparkSession, path: str, key: str, ledger: str | None = None) -> DataFrame:
    """For each value of ``key`` the rows of the newest run that wrote it.

    A run therefore needs to write only the keys that changed. With ``ledger``, another table
    written after this one under the same run numbers, the runs found there decide: a run that
    stopped before its entry there does not count.
    """
    rows = read_runs(spark, path)
    marks = rows if ledger is None else read_runs(spark, ledger)
    newest = marks.groupBy(F.col(key).alias("_key")).agg(F.max("run").alias("_run"))
    return rows.join(broadcast_if_small(newest), F.col(key).eqNullSafe(F.col("_key")) & (F.col("run") == F.col("_run")),
                     "left_semi").drop("run")
