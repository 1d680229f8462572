"""Structured Streaming jobs over arriving invoice lines and subscriber rows.

Every job checkpoints its offsets and state in a folder the caller names (under the
shared ``spark.checkpoint.dir`` by default), writes through ``foreachBatch`` sinks
that stay correct when a micro-batch is replayed after a failure, and can be stopped
and restarted at any point without loss or double counting.
"""
