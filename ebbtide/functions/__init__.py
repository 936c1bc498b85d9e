"""Column expressions and small value types. Nothing in this package triggers a Spark job."""
