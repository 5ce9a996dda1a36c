"""Row-level business rules and arithmetic helpers.

Business rules (`cleaning`, `features`, `risk`, `keys`, `services`) are Spark SQL expressions, so batch
DataFrames, streams and catalog views share one definition. Pass them to `selectExpr` or
`pyspark.sql.functions.expr`. The helpers in `numeric` and `dates` take and return columns.
"""
