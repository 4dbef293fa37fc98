"""Structured Streaming jobs that process new files as they arrive in input directories."""
