"""Structured Streaming versions of the load gate, the API landing audit and the latest-row
fact upsert.

Each stream keeps a keyed aggregate in Spark's state store (checkpointed in the query's
checkpoint folder) and writes the keys that each micro-batch updated to a sink that is merged
regularly (``keyed``).
"""
