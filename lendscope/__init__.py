"""Lending-market analytics on Spark: build loan tables, rate indices and models from stored pages."""

__version__ = "0.1.0"
