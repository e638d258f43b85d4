"""Transformations that take and return DataFrames and never read from or write to storage."""
