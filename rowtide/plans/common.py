"""Shared loading steps for the query functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators.envelope import change_records, decode_messages, distinct_changes
from rowtide.session import pin_utc, table_path
from rowtide.sources.tables import read_table
from rowtide.sources.topics import read_messages

SERVER = "mysqlsrv"


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All topic records, as exported."""
    pin_utc(spark)
    return read_messages(spark, table_path(tables_dir, "topic_messages"))


def decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All topic records with envelope columns."""
    return decode_messages(messages(spark, tables_dir))


def changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change records (c/u/d/r), copies included."""
    return change_records(messages(spark, tables_dir))


def distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct changes: each change once."""
    return distinct_changes(changes(spark, tables_dir))


def table_changes(spark: SparkSession, tables_dir: str, *names: str) -> DataFrame:
    """Change records of some tables, copies included; only their topics are read and decoded."""
    own = messages(spark, tables_dir).where(F.col("topic").isin(*[f"{SERVER}.{n}" for n in names]))
    return change_records(own).where(F.col("table_name").isin(*names))


def distinct_table_changes(spark: SparkSession, tables_dir: str, *names: str) -> DataFrame:
    """Distinct changes of some tables; only their topics are read and decoded."""
    return distinct_changes(table_changes(spark, tables_dir, *names))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Any other table of the folder."""
    pin_utc(spark)
    return read_table(spark, table_path(tables_dir, name))


#: DuckDB SQL decoding topic records independently of Spark's JSON reader:
#: one row per record with its envelope members, change identity and times.
#: Used as a common prefix of the reference SQL of several queries.
DECODED_RECORDS_SQL = r"""
WITH _raw AS (
  SELECT *,
    coalesce(try(decode(value)), replace(replace(regexp_replace(value::VARCHAR,
      '\\x([013-9A-F][0-9A-F]|2[013-9A-F]|5[0-9ABD-F])', '�', 'g'), '\x22', '"'), '\x5C', '\'))
      AS _text,
    try(decode(key)) AS _ktext
  FROM topic_messages
), _obj AS (
  SELECT *,
    CASE WHEN json_valid(_text) AND json_type(_text) = 'OBJECT' THEN _text::JSON END AS _o,
    CASE WHEN json_valid(_ktext) AND json_type(_ktext) = 'OBJECT' THEN _ktext::JSON END AS _k
  FROM _raw
), _env AS (
  SELECT *,
    CASE WHEN json_type(_o, '$.payload') = 'OBJECT' THEN json_extract(_o, '$.payload') ELSE _o END AS _e,
    CASE WHEN json_type(_k, '$.payload') = 'OBJECT' THEN json(json_extract(_k, '$.payload'))
         ELSE json(_k) END AS row_key
  FROM _obj
), records AS (
  SELECT topic, "partition", "offset", "timestamp", timestampType, key, value, row_key, _e AS envelope,
    value IS NULL AS tombstone,
    value IS NOT NULL AND _e IS NULL AS corrupt,
    _e ->> '$.op' AS op,
    _e ->> '$.source.db' || '.' || (_e ->> '$.source.table') AS table_name,
    _e ->> '$.source.file' AS binlog_file,
    TRY_CAST(_e ->> '$.source.pos' AS BIGINT) AS binlog_pos,
    TRY_CAST(_e ->> '$.source.row' AS INTEGER) AS binlog_row,
    TRY_CAST(_e ->> '$.source.ts_ms' AS BIGINT) AS commit_ms,
    TRY_CAST(_e ->> '$.ts_ms' AS BIGINT) AS ts_ms,
    make_timestamp(TRY_CAST(_e ->> '$.source.ts_ms' AS BIGINT) * 1000) AS commit_ts,
    _e ->> '$.transaction.id' AS transaction_id
  FROM _env
), changes AS (
  SELECT * FROM records WHERE op IN ('c', 'u', 'd', 'r')
), distinct_changes AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, row_key, binlog_file, binlog_pos, binlog_row
                                 ORDER BY "partition", "offset") AS _copy
    FROM changes) WHERE _copy = 1
)
"""


def iso_sql(expr: str) -> str:
    """DuckDB expression reading ISO-8601 text with a zone as a UTC timestamp."""
    pattern = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$"
    return (f"CASE WHEN regexp_matches({expr}, '{pattern}') "
            f"THEN timezone('UTC', TRY_CAST({expr} AS TIMESTAMPTZ)) END")


#: DuckDB SQL: the current row of every natural key (after DECODED_RECORDS_SQL).
CURRENT_STATE_SQL = DECODED_RECORDS_SQL + """
, _ranked AS (
  SELECT *, row_number() OVER (PARTITION BY table_name, row_key
                               ORDER BY binlog_file DESC, binlog_pos DESC, binlog_row DESC) AS _rn,
            count(*) OVER (PARTITION BY table_name, row_key) AS versions
  FROM distinct_changes
), current_rows AS (
  SELECT *, envelope -> '$.after' AS image FROM _ranked WHERE _rn = 1 AND op <> 'd'
)
"""
