"""The landing job: topic records to typed, hour-partitioned files.

Each record of a table's topic becomes one typed row taken from its after
image; the rows are appended to Parquet (or header-less CSV) partitioned by
the UTC ``year/month/day/hour`` of a time column.  The job is one stateless
append query: decode, project, type, derive partitions, write.  Progress
lives in a checkpoint owned by the sink, so a restart resumes exactly after
the last committed micro-batch and the file sink's commit log keeps readers
from seeing files of failed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowtide.operators.envelope import decode_messages
from rowtide.operators.rows import LANDED_SCHEMA, PARTITION_COLUMNS, time_partitions, typed_job_columns
from rowtide.session import hadoop_path, path_has_entries, pin_utc
from rowtide.streaming.repairs import newest_repair, without_replaced

#: CSV options that keep microseconds, spaces, quotes, line ends and NULL-vs-empty; NULL is written as \N.
CSV_OPTIONS = {
    "header": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "nullValue": "\\N",
    "emptyValue": '""',
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": "", "multiLine": "true", "mode": "PERMISSIVE"}


#: Hash of a record's topic, partition and offset, which spreads rows over writers.
RECORD = "_record"
#: Times as many writers for rows without a time, which share one partition.
WRITERS_WITHOUT_TIME = 16


def job_rows(messages: DataFrame, on_empty: str = "keep", with_record: bool = False) -> DataFrame:
    """Typed job rows with hour partitions, one per record of the job topic.

    ``on_empty="keep"`` lands records without an after image (deletes,
    tombstones, corrupt values) as all-NULL rows, one per record;
    ``"drop"`` leaves them out.  ``with_record`` adds the column RECORD.
    """
    if on_empty not in ("keep", "drop"):
        raise ValueError("on_empty must be 'keep' or 'drop'")
    decoded = decode_messages(messages)
    if on_empty == "drop":
        decoded = decoded.where(F.col("after").isNotNull())
    record = [F.xxhash64("topic", "partition", "offset").alias(RECORD)] if with_record else []
    return time_partitions(decoded.select(*typed_job_columns("after"), *record), "start_date")


def ensure_sink_owns_checkpoint(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Refuse a fresh checkpoint on an output folder that already holds data.

    A new checkpoint would re-read the source from the start while the file
    sink's log already lists earlier batches, silently skipping or repeating
    input.  Resuming needs the checkpoint that wrote the folder.
    """
    fresh = not path_has_entries(spark, f"{checkpoint}/offsets")
    if fresh and path_has_entries(spark, output):
        raise RuntimeError(
            f"output {output} already holds data but checkpoint {checkpoint} is new; "
            "resume with the checkpoint that wrote it or land into a new folder"
        )


def start_landing(
    rows: DataFrame,
    output: str,
    checkpoint: str,
    fmt: str = "parquet",
    partition_by: list[str] = PARTITION_COLUMNS,
    trigger: dict | None = None,
    max_records_per_file: int | None = None,
    writers_per_partition: int | None = None,
) -> StreamingQuery:
    """Start an append query writing ``rows`` as partitioned files.

    ``trigger`` is passed to ``DataStreamWriter.trigger``; the default,
    ``{"availableNow": True}``, processes everything available in bounded
    batches and stops, which suits backfills and scheduled runs.

    By default every input task writes its own rows, which suits live
    micro-batches (each covers few hours, and a shuffle would funnel a
    batch's single hour into one task).  A backfill spans many hours per
    input task; ``writers_per_partition=k`` then hash-distributes rows by
    (partition, salt in 0..k-1), so writers run in parallel and each hour
    gets at most ``k`` files per batch.
    """
    spark = rows.sparkSession
    ensure_sink_owns_checkpoint(spark, output, checkpoint)
    if writers_per_partition:
        record = F.col(RECORD) if RECORD in rows.columns else F.xxhash64(*rows.columns)
        writers = F.when(F.col(partition_by[-1]).isNull(), writers_per_partition * WRITERS_WITHOUT_TIME).otherwise(writers_per_partition)
        rows = rows.repartition(*[F.col(c) for c in partition_by], F.pmod(record, writers))
    rows = rows.drop(RECORD)
    writer = (
        rows.writeStream.format(fmt)
        .outputMode("append")
        .partitionBy(*partition_by)
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def run_to_completion(query: StreamingQuery) -> None:
    """Wait until a query has processed all available input, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def land_changes(
    messages: DataFrame,
    output: str,
    checkpoint: str,
    on_empty: str = "keep",
    fmt: str = "parquet",
    trigger: dict | None = None,
    writers_per_partition: int | None = None,
) -> None:
    """Run the landing job once over the available input (the whole pipeline).

    ``messages`` is a streaming DataFrame of topic records (file or Kafka
    source).  Rerunning with the same checkpoint and output lands only
    records not landed before.
    """
    pin_utc(messages.sparkSession)
    query = start_landing(job_rows(messages, on_empty, bool(writers_per_partition)), output, checkpoint, fmt=fmt, trigger=trigger,
                          writers_per_partition=writers_per_partition)
    if trigger and "processingTime" in trigger:
        run_to_completion(query)
    else:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()


def read_landed(spark: SparkSession, output: str, fmt: str = "parquet", repaired: bool = True) -> DataFrame:
    """Read a landed folder with its explicit schema.

    The explicit schema keeps partition values as zero-padded strings
    (``'03'``, not ``3``); the sink's commit log limits the read to files
    of committed batches.  Rows of repaired hours come from the newest repair,
    unless ``repaired`` is off.
    """
    reader = spark.read.schema(LANDED_SCHEMA)
    if fmt == "csv":
        return reader.options(**CSV_READ_OPTIONS).csv(output)
    landed = reader.parquet(output)
    repair = newest_repair(spark, output) if repaired else None
    if repair is None:
        return landed
    return without_replaced(landed, spark.read.parquet(f"{repair}/replaced")).unionByName(reader.parquet(f"{repair}/rows"))


class StopSignal:
    """A file in shared storage that tells a running job to stop; anyone who can write there can ask."""

    def __init__(self, spark: SparkSession, path: str):
        self._files, self._path = hadoop_path(spark, path)

    def request(self) -> None:
        self._files.create(self._path, True).close()

    def requested(self) -> bool:
        return self._files.exists(self._path)


def run_until_stopped(query: StreamingQuery, signal: StopSignal, poll_seconds: float = 1.0) -> None:
    """Keep a landing query running, caught up or not, until ``signal`` asks it to stop.

    A batch that is under way then is given up.  Its files are never listed, and
    the next start with the same checkpoint lands its records.  If the query
    fails, this raises its error.
    """
    while not query.awaitTermination(poll_seconds):
        if signal.requested():
            query.stop()
            break
