"""fxledger: multi-currency bank transaction validation and conversion on Spark.

The library validates transaction feeds and sets bad rows aside, reads daily
exchange-rate documents (landed files or a message stream), converts both legs
of every transaction to one currency at its own day's rate, keeps the results
in date-partitioned Parquet tables that are safe to rerun, and answers the
monthly and per-account reports built on them.

Everything is expressed with the DataFrame, Spark SQL and Structured Streaming
APIs; Python only runs on executors for the caller-supplied rate fetcher.
"""

__version__ = "0.1.0"
