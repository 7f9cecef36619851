"""Structured Streaming jobs that incrementally update tables, statistics and models.

Each job stores its checkpoint and tables in one directory, and resumes from it with exactly-once
semantics. No job uses a watermark, so late data is never dropped.
"""
