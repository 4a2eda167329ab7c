"""Structured Streaming jobs that run continuously and resume from a checkpoint."""
