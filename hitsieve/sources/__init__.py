"""Data I/O: declared schemas, input tables, persisted results and scratch storage."""
