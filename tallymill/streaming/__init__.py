"""Streaming versions of the batch jobs, which update their results as files arrive.

Each job takes a source and an output directory and returns a ``Feed``. The checkpoint
is stored in the output directory, so restarting a job on the same directory resumes it. Each
micro-batch commits one table version, which makes replays idempotent: rows count exactly once.
"""
