"""Structured Streaming jobs: continuous upserts and counts that survive restarts.

Each job keeps its per-key state in Spark's state store (checkpointed under the
job's folder) and writes every micro-batch's output to its own `batch_id=<n>`
folder of an output log. A replayed batch overwrites exactly its own folder, so a
restart after a stop neither loses nor repeats rows. Readers resolve the log into
the current table.
"""
