import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from strata.session import BATCH_BYTES, gives_back_memory, limit_batches


def test_long_texts_reach_python_in_small_parts(spark):
    def sizes_of(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})

    limit_batches(spark)
    texts = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("x"), 100_000).alias("text"))
    sizes = [r.bytes for r in texts.mapInArrow(sizes_of, "bytes long").collect()]
    assert sum(sizes) >= 30_000_000 and max(sizes) < 1.1 * BATCH_BYTES


def held_mb() -> float:
    with open("/proc/self/smaps_rollup") as f:
        return next(int(line.split()[1]) for line in f if line.startswith("Anonymous:")) / 1024


def test_a_finished_step_holds_no_freed_memory():
    kept = []

    def step(batches):
        for batch in batches:
            blocks = [np.ones(10_000) for _ in range(2000)]  # 160 MB in blocks that the C library keeps
            kept.append(np.ones(10_000))  # stands above them, so they are not returned by themselves
            yield batch + len(blocks)

    before = held_mb()
    assert list(step([1])) == [2001] and held_mb() - before > 100
    assert list(gives_back_memory(step)([1, 2])) == [2001, 2002] and held_mb() - before < 20
