"""Structured Streaming jobs that update tables incrementally.

Each job takes raw input streams and a directory for its tables and checkpoint, runs until the input is
drained or the job is interrupted, and returns its table. When restarted with the same directory, it
resumes without data loss or duplicates. Results match those of the batch operators, and open windows
show partial results.

No job uses a watermark or buffers rows in Spark's state store. Replayed records are deduplicated against
the stored keys for the same minute, and each micro-batch recomputes only the affected time range.
"""
