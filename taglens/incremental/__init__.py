"""Persistent tables that are updated incrementally by processing only new data."""
