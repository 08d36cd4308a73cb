"""Structured Streaming jobs over the landing zone, restartable from their checkpoints."""
