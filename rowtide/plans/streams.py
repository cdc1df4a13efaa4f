"""Streaming queries over the exported topics, each read as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.session import new_work_dir, pin_utc, table_path
from rowtide.sources.topics import read_topic_stream
from rowtide.streaming import changes as sc
from rowtide.streaming import tables


def _stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_topic_stream(spark, table_path(tables_dir, "topic_messages"))


def stream_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every table, maintained while the topics stream in."""
    return sc.maintain_current_state(_stream(spark, tables_dir), new_work_dir(spark, "stream-state"))


def stream_dedupe_within_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change record once, compared only with changes recorded within 15 seconds of it."""
    return sc.dedupe_within_delay(_stream(spark, tables_dir), new_work_dir(spark, "stream-dedupe"))


def stream_hourly_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes per table and op in tumbling one-hour windows, as a stream."""
    return sc.hourly_change_counts(_stream(spark, tables_dir), new_work_dir(spark, "stream-hourly"))


def stream_update_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of each row's changes split by 30-minute quiet gaps, as a stream."""
    return sc.update_sessions(_stream(spark, tables_dir), new_work_dir(spark, "stream-sessions"))


def quarantine_corrupt_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that cannot be decoded, kept in their own table."""
    root = new_work_dir(spark, "quarantine")
    sc.quarantine_stream(_stream(spark, tables_dir), f"{root}/quarantine", f"{root}/decoded", f"{root}/checkpoint")
    schema = "topic string, partition int, offset bigint, value binary, reason string"
    rows = tables.read_batches(spark, f"{root}/quarantine")
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.select("topic", "partition", "offset", "value", "reason")
