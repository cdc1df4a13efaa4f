"""rowtide: change-data-capture processing on Apache Spark.

Database row changes arrive as JSON change events on message topics (one
topic per table, named ``server.database.table``).  rowtide decodes those
events with built-in Spark SQL expressions, rebuilds table state from them,
lands typed row versions as time-partitioned Parquet or CSV, and reports on
the health of the capture chain.  Every transform is a plain
``DataFrame -> DataFrame`` function, so the same code serves batch replays and
Structured Streaming jobs.
"""

__version__ = "0.1.0"
