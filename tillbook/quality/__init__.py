"""Schema integrity constraints, implemented as Spark expressions and data quality reports."""
