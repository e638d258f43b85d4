"""Text preprocessing for language model training: extraction, filtering, deduplication, encoding and packing.

Nothing else in the library depends on this package. Its operators share these conventions:

- IDs are integers. A *word* is a run of characters other than the space and U+0009 to U+000D.
- Operators that add columns preserve the other input columns and overwrite any with the same name as an output.
- An empty input produces an empty result with the usual schema.
- Intermediate results are written to `spark.checkpoint.dir`, so losing an executor only reruns its active tasks.
"""
