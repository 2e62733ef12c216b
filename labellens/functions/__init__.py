"""Row-level Spark SQL expressions and array helpers for Arrow batches."""
