"""Runnable jobs: each reads the input tables of a data set folder and returns a DataFrame.

Every job has the signature ``job(spark, root, **parameters)``; ``root`` is the
folder holding the tables as ``<name>.parquet``.
"""
