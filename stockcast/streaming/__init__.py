"""Structured Streaming jobs that incrementally update persisted tables.

Late data is never dropped, so these jobs use no watermarks. Each micro-batch is written under its
batch ID, which makes replays after a restart idempotent.
"""
