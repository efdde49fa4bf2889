"""Runnable jobs: each takes a session and the folder holding the input tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame."""
