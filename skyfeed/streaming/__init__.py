"""Structured Streaming jobs.

Every job takes each record in once, by a table of the ids delivered so far,
and writes each micro-batch through one ``foreachBatch`` function to folders
named ``batch_id=<n>``.  A replayed micro-batch overwrites its own folder, so
outputs are exactly-once together with the checkpoint.  Readers merge the
per-batch outputs: the latest state per key, sums for counts.
"""
