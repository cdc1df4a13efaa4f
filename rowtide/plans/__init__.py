"""Query functions: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder of Parquet tables named ``<table>.parquet``
(``topic_messages``, ``schema_history_records``, ``source_columns``,
``product_rows_early``, ``product_rows_late``).
"""
