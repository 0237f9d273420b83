"""Batch jobs.

Every job takes a SparkSession and ``data``, and returns a DataFrame. ``data`` is a directory containing the source
tables, a complete ``Settings`` object, or ``None`` to use the environment's settings.
"""
