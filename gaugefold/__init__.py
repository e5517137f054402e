"""Rollups, chart downsampling and table maintenance for per-second sensor telemetry on Spark."""

__version__ = "0.1.0"
