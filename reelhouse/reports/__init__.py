"""Warehouse reports. They accept DataFrames, so they can run on stored tables or directly on the raw log."""
