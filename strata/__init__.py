"""strata: composable PySpark DataFrame jobs for market panels, vehicle telemetry,
text corpora, traffic-light images and issue records.

Every public operator is a plain function over DataFrames (or a session and a path
for sources), so users chain them with ``DataFrame.transform`` and let Catalyst plan
the work.
"""

__version__ = "0.1.0"
