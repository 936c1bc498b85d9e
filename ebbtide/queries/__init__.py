"""Standard queries: every job and report with its default settings, as a function of (spark, data_dir).

`data_dir` contains one unpartitioned `<table>.parquet` per input. Jobs write to a new directory under
`spark.checkpoint.dir`. Where a result can be expressed in plain SQL, a constant next to the query holds a
simple, unoptimised DuckDB reference implementation that the tests compare the query against.
"""
