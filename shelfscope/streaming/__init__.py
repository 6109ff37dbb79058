"""Structured Streaming jobs that ingest Parquet files from a landing folder.

Late data is never dropped, so none of the jobs uses a watermark. Unbounded state is kept in a
persisted table rather than in executor state. Restarting a job with the same output folder
resumes it from where it stopped.
"""
