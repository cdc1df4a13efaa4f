"""Streaming jobs over shuffled input split into many files and micro-batches,
with a restart from the checkpoint halfway; results must equal batch results."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rowtide.plans import log
from rowtide.sources.topics import read_topic_stream
from rowtide.streaming import changes as sc
from tests.compare import rows_of

PARTS = 6


@pytest.fixture(scope="module")
def staged(spark, sf0001):
    root = tempfile.mkdtemp(prefix="rowtide-parts-")
    msgs = spark.read.parquet(os.path.join(sf0001, "topic_messages.parquet"))
    shuffled = msgs.select("*", F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(PARTS)).alias("_part"))
    for i in range(PARTS):
        shuffled.where(F.col("_part") == i).drop("_part").orderBy(F.rand(7)).coalesce(1).write.parquet(
            f"{root}/part{i}")
    return root


def deliver(root, inbox, parts):
    import glob
    import shutil

    os.makedirs(inbox, exist_ok=True)
    for i in parts:
        for f in glob.glob(f"{root}/part{i}/*.parquet"):
            shutil.copyfile(f, os.path.join(inbox, f"p{i}-{os.path.basename(f)}"))


def run_twice(spark, staged, job):
    work = tempfile.mkdtemp(prefix="rowtide-stream-")
    inbox = f"{work}/inbox"
    deliver(staged, inbox, range(PARTS // 2))
    job(read_topic_stream(spark, inbox, max_files_per_trigger=1), f"{work}/job")
    deliver(staged, inbox, range(PARTS // 2, PARTS))
    return job(read_topic_stream(spark, inbox, max_files_per_trigger=1), f"{work}/job")


def test_hourly_counts_any_batching(spark, sf0001, staged):
    got = run_twice(spark, staged, sc.hourly_change_counts).select(
        "table_name", F.col("window_start").alias("hour"), "op", "changes")
    assert rows_of(got.collect()) == rows_of(log.changes_per_table_hour(spark, sf0001).collect())


def test_sessions_any_batching(spark, sf0001, staged):
    from rowtide.plans.common import distinct

    got = run_twice(spark, staged, sc.update_sessions)
    want = sc.sessions_of(distinct(spark, sf0001))
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_dedupe_keeps_late_changes(spark, sf0001, staged):
    from rowtide.plans.common import distinct

    got = run_twice(spark, staged, sc.dedupe_within_delay)
    want = distinct(spark, sf0001).select(got.columns)
    assert rows_of(got.collect()) == rows_of(want.collect())
