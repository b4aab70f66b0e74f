"""Structured Streaming jobs over the same tables, restartable from checkpoints."""
