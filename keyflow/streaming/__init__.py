"""Structured Streaming versions of the jobs, resumable from their checkpoints."""
