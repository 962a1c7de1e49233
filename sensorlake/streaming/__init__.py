"""Incremental ingestion and rollups with Structured Streaming.

Both streams keep their progress in a checkpoint and write each micro-batch
idempotently (to a path named by the batch id), so a restart after a stop
at any point neither loses nor repeats data.  The same queries run as
incremental batch jobs with an available-now trigger.
"""
