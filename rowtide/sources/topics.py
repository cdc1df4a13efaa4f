"""Message-topic sources.

A topic is read either live from Kafka or from files holding the Kafka
source's seven columns, so that an exported topic and a live one feed the
same transforms.  Only these readers know which of the two they read.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.convert import utc_literal
from rowtide.session import path_has_entries

#: The columns of Spark's Kafka source, in its order.
MESSAGE_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def _split_file_path(path: str) -> tuple[str, str | None]:
    """A stream source needs a folder; a single file becomes folder plus filter."""
    local = path.replace("file:", "", 1)
    if "://" not in path and os.path.isfile(local):
        return os.path.dirname(local), os.path.basename(local)
    return path, None


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Bounded read of an exported topic table (Parquet, Kafka columns)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_topic_stream(
    spark: SparkSession,
    path: str,
    topics: list[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Unbounded read of topic records landed as Parquet files.

    New files appearing in the folder are picked up by later micro-batches;
    the stream's checkpoint remembers which files were read.  ``topics``
    keeps only the named topics (pushed down to the Parquet scan).
    """
    folder, name = _split_file_path(path)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(folder)
    if topics:
        df = df.where(F.col("topic").isin(topics))
    return df


def read_kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str],
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to live Kafka topics (needs the Kafka connector on the classpath).

    ``startingOffsets`` only applies when the query has no checkpoint yet;
    a restarted query resumes from its checkpointed offsets.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def replay_topic(
    messages: DataFrame,
    topic: str,
    start: str | Mapping[int, int] = "earliest",
) -> DataFrame:
    """One topic as a bounded table, from its oldest record or given offsets.

    ``start`` is ``"earliest"`` or a map from partition to first offset; a
    partition missing from the map keeps all of its records.  Both filters
    reach the Parquet scan as pushed predicates.
    """
    df = messages.where(F.col("topic") == topic)
    if isinstance(start, str):
        if start != "earliest":
            raise ValueError("start must be 'earliest' or a partition->offset map")
        return df
    return df.where(from_offsets(start))


def from_offsets(start: Mapping[int, int]) -> Column:
    """Whether a record lies at or after the first offset of its partition; partitions without one count whole."""
    keep = ~F.col("partition").isin(list(start))
    for part, first in start.items():
        keep = keep | ((F.col("partition") == int(part)) & (F.col("offset") >= int(first)))
    return keep


def deliver_messages(messages: DataFrame, inbox: str, records_per_file: int | None = None) -> None:
    """Add records to a folder that a stream reads, in files of at most so many records.

    Spark's writers put each file there whole, and a later delivery leaves earlier
    ones alone.  Records are sorted by offset, so that each file covers a short
    time.  A limit also lets the stream take a large delivery in several batches.
    """
    writer = messages.select(*MESSAGE_COLUMNS).sort("offset").write.mode("append")
    if records_per_file:
        writer = writer.option("maxRecordsPerFile", str(records_per_file))
    writer.parquet(inbox)


def offsets_at(messages: DataFrame, moment: datetime) -> dict[int, int]:
    """Each partition's first offset of a record at or after ``moment``; past its end if there is none."""
    late = F.min(F.when(F.col("timestamp") >= utc_literal(moment), F.col("offset")))
    first = messages.groupBy("partition").agg(F.coalesce(late, F.max("offset") + 1).alias("first"))
    return {r["partition"]: r["first"] for r in first.collect()}


def start_position(spark: SparkSession, checkpoint: str, start: str | Mapping[int, int]) -> str | Mapping[int, int]:
    """Where a stream with this checkpoint begins: at ``start`` the first time, and where it began ever after.

    The position is written into the checkpoint's folder before the first batch.
    A checkpoint without one began at the oldest record.
    """
    kept = f"{checkpoint.rstrip('/')}/start-position"
    if path_has_entries(spark, kept):
        rows = spark.read.schema("partition int, first bigint").json(kept).collect()
        return {r["partition"]: r["first"] for r in rows} or "earliest"
    if path_has_entries(spark, f"{checkpoint}/offsets") or isinstance(start, str):
        return "earliest"
    rows = [(int(p), int(o)) for p, o in start.items()]
    spark.createDataFrame(rows, "partition int, first bigint").coalesce(1).write.json(kept)
    return start


def kafka_starting_offsets(topic: str, start: str | Mapping[int, int]) -> str:
    """The same start position written as Kafka's ``startingOffsets`` option."""
    import json

    if isinstance(start, str):
        return start
    return json.dumps({topic: {str(p): int(o) for p, o in start.items()}})
