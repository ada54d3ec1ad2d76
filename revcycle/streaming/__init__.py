"""Structured Streaming jobs over landed claim files and transaction extracts.

Each stream keeps the latest version of every entity in Spark's state store
(a ``max`` aggregation per key, so arrival order and batching do not matter)
and merges every micro-batch into a versioned table named by the batch id.
A batch replayed after a failure rewrites the same version from the same
input, so a restart from the checkpoint neither loses nor doubles rows.
"""
