"""Structured Streaming jobs that incrementally update results as files arrive in the input table directories."""
