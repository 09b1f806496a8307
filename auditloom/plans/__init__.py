"""Ready-to-run jobs.

Each job takes a SparkSession and a directory containing a store or plain ``<name>.parquet`` tables, and returns a
DataFrame. Extra keyword options are forwarded to the analysis of the same name. Jobs that write take a ``store_dir``
and initialise that store from the input tables, which are never modified. If ``store_dir`` is omitted, they create a
new store in the shared work directory.

``sql/`` contains an independent DuckDB reference query for every job with an exact expected result.
"""
