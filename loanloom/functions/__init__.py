"""Row-level transformations as Spark expressions. Each takes column names and returns a Column."""
