"""Structured Streaming jobs. Each stores its tables and checkpoints in one directory and resumes from it."""
