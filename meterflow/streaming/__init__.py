"""Structured Streaming versions of the ingest and monitoring jobs.

Every stream runs ``foreachBatch`` against the same batch operators, writing only to
folders named by the micro-batch id, so a replayed micro-batch (after a failure or a
restart from the checkpoint) overwrites its own earlier output and nothing is counted
twice.  Late rows of any age are accepted: there is no watermark, and results are reduced
on read from everything written so far.
"""
