"""Predefined queries over a data directory, grouped by topic.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that also write
files take an ``output`` directory, which defaults to a new one under ``spark.checkpoint.dir``. The
accompanying ``.sql`` files are independent reference implementations; see ``definitions``.
"""
