"""Structured Streaming variants of capture, scoring and the live reports.

They reuse the batch transforms; sinks are append-only or keyed upserts and
every query keeps its progress in a checkpoint, so a restart neither loses
nor repeats rows."""
