"""Structured Streaming jobs: event ingestion, keyed state, stream-stream correlation and sliding service windows.

Each job reads its input as a stream with a declared schema, keeps its
progress in a checkpoint folder so that a stopped run resumes where it left
off, and writes to tables that batch jobs read.  ``run_until_caught_up``
drives a query with ``trigger(availableNow=True)``; in production the same
query runs with a processing-time trigger.
"""
