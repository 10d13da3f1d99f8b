"""Structured Streaming jobs.

Each module builds `StreamJob`s, which can consume any stream or watch a directory. Its `stream_*`
functions backfill by replaying a stored table through a job, and return the final result.
Jobs never drop late data and process each row exactly once across restarts.
"""
