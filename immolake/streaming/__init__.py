"""Incremental versions of the jobs on Structured Streaming (file sources, checkpoints, state)."""
