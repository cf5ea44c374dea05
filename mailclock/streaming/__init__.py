"""Structured Streaming jobs that incrementally update tables.

Events can arrive arbitrarily late, so no job uses a watermark or drops late data. Each job checkpoints
under its output directory and resumes from there. Batch processing is idempotent, so a job can safely
be stopped at any time. Static tables are snapshotted when a job starts; restart it to pick up changes.
A job whose state depends on its settings fails to resume if those settings have changed.
"""
