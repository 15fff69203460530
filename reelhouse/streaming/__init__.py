"""Streaming jobs that update stored tables with exactly-once semantics and without dropping late data."""
