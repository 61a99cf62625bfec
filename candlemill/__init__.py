"""Market-bar research on Spark: ingest, indicators, signals, outcomes, models and reports."""

__version__ = "0.1.0"
