"""Batch jobs. Each takes a SparkSession and an input directory, and returns its main result.

Jobs that write output also accept `out_dir`, which defaults to a new directory under the
session's `spark.checkpoint.dir`. The `*_sql` modules provide independent reference implementations
in DuckDB SQL, which the tests use to verify job results.
"""
