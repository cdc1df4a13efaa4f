"""Queries over long histories: work is done once, spread over the cores, and not held in memory.  All records are made up for the test."""

import datetime as dt
import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.rows import PARTITION_COLUMNS
from rowtide.plans import common, deliveries, jobs, streams
from tests.messages import T0, envelope, frame, record


def job(i, day):
    return {"id": i, "dag_id": f"export_{i}", "state": "failed" if i % 3 == 0 else "success", "job_type": "BackfillJob", "hostname": f"host-{i % 3}",
            "start_date": f"2024-{day}T0{i % 7}:00:00Z"}


def save(spark, folder, rows):
    frame(spark, rows).coalesce(1).write.parquet(os.path.join(folder, "topic_messages.parquet"))
    return str(folder)


def test_failure_model_reads_the_log_once(spark, tmp_path, monkeypatch):
    rows = [record(envelope("c", job(i, "04-02" if i < 40 else "05-02"), pos=i), {"id": i}, offset=i) for i in range(60)]
    tables = save(spark, tmp_path, [*rows, rows[50]])
    read, messages = spark.sparkContext.accumulator(0), common.messages

    @F.udf("boolean")
    def counted(offset):
        read.add(1)
        return True

    monkeypatch.setattr(common, "messages", lambda *a: messages(*a).where(counted("offset")))
    scored = jobs.predict_job_failure(spark, tables).collect()
    assert sorted(r.id for r in scored) == list(range(40, 60))
    assert all(r.label == (r.id % 3 == 0) and (r.p_failed > 0.5) == r.label for r in scored)
    assert read.value == 61


def test_quarantine_keeps_no_decoded_batch_in_memory(spark, tmp_path, monkeypatch):
    values = [envelope("c", {"id": 1}), b"{broken", b"\xff{}", None]
    tables = save(spark, tmp_path, [record(v, offset=i) for i, v in enumerate(values)])
    held = []
    for frames in (DataFrame, *DataFrame.__subclasses__()):
        monkeypatch.setattr(frames, "persist", lambda self, *level: held.append(self) or self)
    got = streams.quarantine_corrupt_messages(spark, tables).collect()
    assert sorted((r.offset, bytes(r.value), r.reason) for r in got) == [(1, b"{broken", "not_json"), (2, b"\xff{}", "bad_utf8")]
    assert not held


def test_a_large_day_is_decoded_by_several_tasks(spark, tmp_path, monkeypatch):
    day, records = T0.date(), 3 * deliveries.LEAST_RECORDS_PER_FILE
    tables = save(spark, tmp_path, [record(envelope("c", job(i, "03-05")), offset=i, ts=T0 + dt.timedelta(seconds=i)) for i in range(records)])
    monkeypatch.setattr(deliveries, "new_work_dir", lambda spark, name: f"{tmp_path}/{name}")
    landed = deliveries.backfill_by_day(spark, tables, day, day + dt.timedelta(days=1))
    assert sorted(r.id for r in landed.select("id").collect()) == list(range(records))
    assert spark.read.parquet(f"{tmp_path}/backfill/inbox").select(F.input_file_name()).distinct().count() >= min(3, spark.sparkContext.defaultParallelism)
    files = landed.select(*PARTITION_COLUMNS, F.input_file_name().alias("file")).distinct()
    assert {r["count"] for r in files.groupBy(PARTITION_COLUMNS).count().collect()} == {1}
