"""Data repair and load jobs.

These jobs never modify the staging area. Each writes the affected tables to an ``output`` directory under
their staging names and returns a report of its changes. If ``output`` is omitted, a new directory is
created under ``spark.checkpoint.dir``.
"""
