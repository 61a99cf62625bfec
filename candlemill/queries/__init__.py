"""The library's jobs and tables with default settings, as functions that take a SparkSession and a data directory.

The directory contains one ``<table>.parquet`` per input; see ``dataset.Dataset``. Jobs write their output to a new
directory under ``spark.checkpoint.dir``. Use ``candlemill.plans`` for custom paths and settings.
"""
