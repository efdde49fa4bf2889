"""Session helpers: building a session, and the shared folders jobs write to."""

from __future__ import annotations

import ctypes
import os
import uuid
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES = 4 << 20
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "strata",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut long lineages by writing there, so it must be set by the cluster
    configuration (or by the caller, as tests do).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one job's tables."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint root and read it back.

    This cuts the lineage (a lost executor recomputes from the written files, not from
    the start of the job) and fixes any non-deterministic step so that every later
    reader sees the same rows.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def limit_batches(spark: SparkSession) -> None:
    """Hand rows over to Python in parts of at most ``BATCH_BYTES``, unless the session's limit is lower.

    Spark's own limits let one batch of long texts take tens of megabytes, several times over: in
    the JVM, in the Python worker and again on the way back.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set(key, str(BATCH_BYTES))


def plan_size_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate for ``df`` (None when it cannot be read)."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    except Exception:
        return None
    # py4j hands a Scala BigInt over as a Python int; older bridges return the object.
    return int(size) if isinstance(size, int) else int(str(size.toString()))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Pandas UDFs pickle references to functions of this package; executors need the
    package itself. It is zipped below the checkpoint root and added with ``addPyFile``.
    """
    import importlib.util
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    if importlib.util.find_spec("strata") is not None and sc.master.startswith("local") \
            and os.environ.get("PYTHONPATH", "").find(os.path.dirname(os.path.dirname(__file__))) >= 0:
        _SHIPPED.add(app)
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = scratch_path(spark, "strata-package")
    if target.startswith("file:"):
        target = target[len("file:"):]
    if not target.startswith("/"):
        # A remote checkpoint store: build the archive on the driver; addPyFile uploads it.
        import tempfile
        target = tempfile.mkdtemp(prefix="strata-package-")
    os.makedirs(target, exist_ok=True)
    archive = os.path.join(target, "strata.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql", ".json")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def gives_back_memory(step: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``step``, a function over a task's batches, which then returns what it freed to the system.

    Spark reuses its Python workers. Left alone, each holds on to the most that any step before
    has taken, in Arrow's memory pool and in the C library's.
    """
    @wraps(step)
    def run(batches: Iterator) -> Iterator:
        yield from step(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc only
            trim(0)
    return run
