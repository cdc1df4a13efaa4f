"""State rebuilding, histories and streaming jobs against brute-force folds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowtide.plans import  streams
from tests import brute
from tests.compare import rows_of


@pytest.fixture(scope="module")
def changes(sf001):
    return brute.distinct_changes(sf001)


def test_stream_hourly_counts_equal_batch(spark, sf001):
    from rowtide.plans import log

    got = streams.stream_hourly_change_counts(spark, sf001).select(
        "table_name", F.col("window_start").alias("hour"), "op", "changes")
    assert rows_of(got.collect()) == rows_of(log.changes_per_table_hour(spark, sf001).collect())
    ends = streams.stream_hourly_change_counts(spark, sf001).where(
        F.col("window_end") != F.col("window_start") + F.expr("INTERVAL 1 HOUR")).count()
    assert ends == 0


def test_stream_dedupe_keeps_each_change_once(spark, sf001, changes):
    got = streams.stream_dedupe_within_watermark(spark, sf001).collect()
    want = [(c["row_key"], c["binlog_file"], c["binlog_pos"], c["binlog_row"], c["op"], c["commit_ts"])
            for c in changes]
    assert rows_of([tuple(r)[1:] for r in got]) == rows_of(want)


def test_stream_sessions_match_fold(spark, sf001, changes):
    got = streams.stream_update_sessions(spark, sf001).collect()
    assert rows_of(got) == rows_of(brute.sessions(changes))
