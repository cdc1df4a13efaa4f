"""Landing input that arrives in parts."""

import datetime as dt

import pytest

from rowtide.plans import deliveries
from rowtide.sources.topics import deliver_messages, offsets_at, read_topic_stream, replay_topic
from rowtide.streaming.landing import StopSignal, job_rows, read_landed, run_until_stopped, start_landing
from tests.messages import T0, envelope, frame, record


def jobs(spark, first, last, partition=0):
    return frame(spark, [record(envelope("c", {"id": i}), offset=i, partition=partition, ts=T0 + dt.timedelta(hours=i)) for i in range(first, last)])


def landed_ids(spark, output):
    return sorted(r["id"] for r in read_landed(spark, output).collect())


def test_backlog_takes_several_bounded_batches_and_a_stop_repeats_nothing(spark, tmp_path):
    inbox, output, checkpoint = (f"{tmp_path}/{n}" for n in ("inbox", "data", "checkpoint"))
    deliver_messages(jobs(spark, 0, 60).coalesce(1), inbox, records_per_file=5)
    start = lambda: start_landing(job_rows(read_topic_stream(spark, inbox, max_files_per_trigger=3)), output, checkpoint, trigger={"processingTime": "0 seconds"})
    query = start()
    query.processAllAvailable()
    taken = [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]]
    assert sum(taken) == 60 and len(taken) >= 4 and max(taken) <= 15
    assert query.isActive
    signal = StopSignal(spark, f"{tmp_path}/stop")
    assert not signal.requested()
    signal.request()
    run_until_stopped(query, signal)
    assert not query.isActive
    deliver_messages(jobs(spark, 60, 70), inbox)
    query = start()
    query.processAllAvailable()
    query.stop()
    assert landed_ids(spark, output) == list(range(70))


def test_a_checkpoint_outweighs_a_new_start_position(spark, tmp_path):
    inbox, output, checkpoint = (f"{tmp_path}/{n}" for n in ("inbox", "data", "checkpoint"))
    deliver_messages(jobs(spark, 0, 10).union(jobs(spark, 100, 103, partition=1)), inbox)
    deliveries.land_from(spark, inbox, output, checkpoint, {0: 7})
    assert landed_ids(spark, output) == [7, 8, 9, 100, 101, 102]
    deliver_messages(jobs(spark, 3, 5).union(jobs(spark, 10, 12)), inbox)
    deliveries.land_from(spark, inbox, output, checkpoint, {0: 0})
    assert landed_ids(spark, output) == [7, 8, 9, 10, 11, 100, 101, 102]


def test_offsets_at_a_moment(spark):
    topic = jobs(spark, 0, 10).union(jobs(spark, 0, 3, partition=1))
    assert offsets_at(topic, T0 + dt.timedelta(hours=4)) == {0: 4, 1: 3}
