"""The landing job over input that arrives in parts: resumed, by day, from a chosen position, or without an end."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.convert import utc_literal
from rowtide.plans.common import messages
from rowtide.plans.landing import JOB_TOPIC
from rowtide.session import new_work_dir, pin_utc
from rowtide.sources.topics import MESSAGE_SCHEMA, deliver_messages, from_offsets, offsets_at, read_topic_stream, replay_topic, start_position
from rowtide.streaming.landing import StopSignal, job_rows, land_changes, read_landed, run_until_stopped, start_landing

#: Records in one file of a backlog, and files that one batch takes.
RECORDS_PER_FILE = 250_000
FILES_PER_BATCH = 8
#: Fewest records for which a day's delivery gets one more file.
LEAST_RECORDS_PER_FILE = 2_000


def job_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records of the job table's topic."""
    return messages(spark, tables_dir).where(F.col("topic") == JOB_TOPIC)


def land_job_changes_continuously(
    spark: SparkSession,
    tables_dir: str,
    arrival: datetime = datetime(2024, 5, 1),
    records_per_file: int = RECORDS_PER_FILE,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Land the job topic without an end, until told to stop.

    Records before ``arrival`` are there when the job starts, and it works them off in
    batches of at most ``files_per_batch`` files.  The others come while it waits for
    more.  Returns the landed table read back.
    """
    pin_utc(spark)
    root = new_work_dir(spark, "continuous")
    inbox, output = f"{root}/inbox", f"{root}/data"
    topic, late = job_topic(spark, tables_dir), F.col("timestamp") >= utc_literal(arrival)
    deliver_messages(topic.where(~late), inbox, records_per_file)
    stream = read_topic_stream(spark, inbox, max_files_per_trigger=files_per_batch)
    query = start_landing(job_rows(stream), output, f"{root}/checkpoint", trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        deliver_messages(topic.where(late), inbox, records_per_file)
        query.processAllAvailable()
        signal = StopSignal(spark, f"{root}/stop")
        signal.request()
        run_until_stopped(query, signal)
    finally:
        query.stop()
    return read_landed(spark, output)


def land_from(spark: SparkSession, inbox: str, output: str, checkpoint: str, start: str | dict[int, int] = "earliest") -> None:
    """Land what a folder holds of a topic, beginning at ``start`` if the checkpoint is new.

    ``start`` is ``"earliest"`` or the first offset of each partition.  With an
    existing checkpoint it is ignored: the job goes on where it stopped, and
    what lay before its first position stays out.
    """
    begin = start_position(spark, checkpoint, start)
    land_changes(replay_topic(read_topic_stream(spark, inbox), JOB_TOPIC, begin), output, checkpoint)


def land_from_start_position(
    spark: SparkSession, tables_dir: str, start: datetime = datetime(2024, 3, 1), arrival: datetime = datetime(2024, 5, 1)
) -> DataFrame:
    """Land the job topic from ``start`` on, then once more when the rest has arrived.

    The second run is told to begin at the oldest record, but its checkpoint
    knows better.  Returns the landed table read back.
    """
    pin_utc(spark)
    root = new_work_dir(spark, "from-position")
    inbox, output, checkpoint = f"{root}/inbox", f"{root}/data", f"{root}/checkpoint"
    topic = job_topic(spark, tables_dir)
    later = from_offsets(offsets_at(topic, arrival))
    deliver_messages(topic.where(~later), inbox)
    land_from(spark, inbox, output, checkpoint, offsets_at(topic, start))
    deliver_messages(topic.where(later), inbox)
    land_from(spark, inbox, output, checkpoint)
    return read_landed(spark, output)


def resume_job_landing(spark: SparkSession, tables_dir: str, split: datetime = datetime(2024, 3, 1)) -> DataFrame:
    """Land the first part of the job topic, add the rest, and start again from the checkpoint."""
    pin_utc(spark)
    root = new_work_dir(spark, "resume")
    inbox, output, checkpoint = f"{root}/inbox", f"{root}/data", f"{root}/checkpoint"
    topic, late = job_topic(spark, tables_dir), F.col("timestamp") >= utc_literal(split)
    for part in (topic.where(~late), topic.where(late)):
        deliver_messages(part, inbox)
        land_changes(read_topic_stream(spark, inbox), output, checkpoint)
    return read_landed(spark, output)


def backfill_by_day(spark: SparkSession, tables_dir: str, first: date = date(2024, 1, 1), last: date = date(2024, 5, 31)) -> DataFrame:
    """Land the job topic's history in one bounded run for each UTC day, all with one checkpoint.

    A large day comes in as many files as there are cores, so that all of them decode it.
    """
    pin_utc(spark)
    root = new_work_dir(spark, "backfill")
    inbox, output, checkpoint = f"{root}/inbox", f"{root}/data", f"{root}/checkpoint"
    topic = job_topic(spark, tables_dir).withColumn("day", F.to_date("timestamp"))
    if not topic.where(~F.col("day").between(F.lit(first), F.lit(last))).isEmpty():
        raise ValueError("records outside the backfill range")
    topic.write.partitionBy("day").parquet(f"{root}/days")
    days = spark.read.schema(f"{MESSAGE_SCHEMA}, day date").parquet(f"{root}/days")
    records = {r["day"]: r["count"] for r in days.groupBy("day").count().collect()}
    cores = spark.sparkContext.defaultParallelism
    for k in range((last - first).days + 1):
        day = first + timedelta(days=k)
        per_file = max(LEAST_RECORDS_PER_FILE, -(-records.get(day, 0) // cores))
        deliver_messages(days.where(F.col("day") == F.lit(day)), inbox, per_file)
        land_changes(read_topic_stream(spark, inbox), output, checkpoint, writers_per_partition=1)
    return read_landed(spark, output)
