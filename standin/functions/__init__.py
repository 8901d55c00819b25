"""Row-level column functions, implemented as native Spark expressions."""
