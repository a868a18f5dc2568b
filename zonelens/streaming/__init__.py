"""Structured Streaming jobs: feed staging and routing, alerts, windowed monitors, ingest and change tracking.

Every query keeps its progress in a checkpoint folder, and every sink is either
Spark's exactly-once file sink or a ``foreachBatch`` writer that replaces the
folder of its batch id, so a replayed micro-batch writes nothing twice.
"""
