"""Structured Streaming ingestion: results and rating batches arrive as files and
are upserted, one micro-batch at a time, into keyed tables; season counts and
team form are kept current from the changed matches only.

Every query checkpoints its progress, and every write is idempotent, so a
restart neither loses nor repeats rows.
"""
