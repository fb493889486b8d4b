"""Structured Streaming jobs over the raw exports.

Inputs are read with Spark's file source, so new export files landing in a
table's folder are picked up as new micro-batches.  Progress lives in a
checkpoint folder under the session's checkpoint location; a restarted job
resumes after the last committed batch.  Sinks are either Spark's Parquet
file sink (exactly-once through its commit log) or idempotent merges into
state tables from ``foreachBatch`` (a batch delivered twice changes nothing).
"""
