"""Text preparation for LLM training: cleaning, deduplication, scoring, mixing and packing.

The rest of taglens does not depend on this package. All operators follow the same input rules:

- Operators select only the columns they need, so extra columns cannot cause name collisions.
- Rows with a null id are dropped.
- Rows are deduplicated by id, keeping the row that sorts highest on the selected columns.
- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.

Results depend only on the data and the seed, not on partitioning or task retries.
Intermediate tables are written to the shared directory set by `spark.checkpoint.dir`.
"""
