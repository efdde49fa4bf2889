"""Readers that turn stored inputs (wide panels, CSV folders, telemetry, text and
image files, issue exports) into typed DataFrames."""
