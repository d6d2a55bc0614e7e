"""Structured Streaming jobs of the warehouse.

Headers and lines arrive as files in landing folders; each job keeps its progress in
a checkpoint folder, so a restart resumes where it stopped.  Sinks are either the
exactly-once Parquet file sink (append-only results) or a ``foreachBatch`` writer
that stores each micro-batch under its batch id, replacing that batch's folder when
a batch is replayed after a failure (results that change over time).
"""
