"""Reaching files from inside tasks, on any store that the session can open."""
