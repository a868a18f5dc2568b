"""zonelens: DNS and domain-infrastructure analytics on Spark.

Stored DNS answers, worklists, per-domain state, host captures, event feeds and
network reference data are read as DataFrames; every job is a lazy Spark plan
(joins, aggregations, windows, streams) that the caller writes or collects.
No network lookups are made: collecting the answers is the collector's job.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
