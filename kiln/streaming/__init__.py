"""Structured Streaming versions of the loads, restartable from checkpoints."""
