"""Batch jobs that update the ledger or publish tables.

Each job is a function `(spark, input_dir, output_dir=None, **options) -> DataFrame`. It leaves its
input unchanged, commits its tables atomically to the output directory, and returns its main result.
A rerun with the same input and output skips completed steps. Jobs that share an output directory
operate on the same ledger, each starting from the last committed state.

Deliveries are deduplicated by `delivery_id`, which defaults to a digest of the rows, so a copy with
a different path or timestamp is not reapplied. Resubmitting one with different rules is an error.
"""
