"""Reusable DataFrame operators: series windows, global ordering and ranking,
sampling draws, profiling and joins."""
