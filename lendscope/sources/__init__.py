"""Readers and writers for input tables, file directories, delimited text and job outputs."""
