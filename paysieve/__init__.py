"""Fraud detection on large, wide card payment tables with Spark.

``sources``    reads and writes tables, raw CSV files and checkpoints.
``functions``  provides column expressions.
``operators``  merges, profiles, cleans, encodes and evaluates tables.
``models``     trains, tunes, saves and explains classifiers.
``streaming``  updates the same results incrementally as rows arrive.
``plans``      composes these into jobs that run on a directory of tables.
"""

__version__ = "0.1.0"
