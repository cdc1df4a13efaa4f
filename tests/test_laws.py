"""Laws the queries promise, checked on the sf0.01 tables."""

import datetime as dt
import json

from pyspark.sql import functions as F

from rowtide.functions.convert import base64_decimal
from rowtide.plans import jobs, streams
from rowtide.plans.common import decoded
from tests.compare import rows_of


def test_quarantine_reasons(spark, sf001):
    q = streams.quarantine_corrupt_messages(spark, sf001).collect()
    dec = decoded(spark, sf001).select(
        "topic", "partition", "offset", "corrupt", "op",
        (F.col("value").isNotNull() & ~F.is_valid_utf8(F.col("value").cast("string"))).alias("bad"),
    ).collect()
    want = []
    for d in dec:
        schema_change = not d.corrupt and d.op is None and d.bad is not None
        if d.bad and not schema_change:
            want.append((d.topic, d.partition, d.offset, "bad_utf8"))
        elif d.corrupt:
            want.append((d.topic, d.partition, d.offset, "not_json"))
    assert rows_of([(r.topic, r.partition, r.offset, r.reason) for r in q]) == rows_of(want)


def test_jobs_running_per_hour_brute_force(spark, sf0001):
    cur = jobs.current_jobs(spark, sf0001).where("start_date IS NOT NULL").select("start_date", "end_date").collect()
    lo, hi = dt.datetime(2024, 1, 1), dt.datetime(2024, 6, 1)
    got = {r.hour: r.running for r in jobs.jobs_running_per_hour(spark, sf0001).collect()}
    assert len(got) == 3648
    for h in [lo + dt.timedelta(hours=i) for i in range(0, 3648, 37)]:
        n = 0
        for r in cur:
            end = r.end_date or hi
            if end <= r.start_date:
                continue
            if r.start_date < h + dt.timedelta(hours=1) and end > h:
                n += 1
        assert got[h] == n, h


def test_before_images_of_deletes_carry_ids(spark, sf001):
    rows = jobs.before_images(spark, sf001)
    assert rows.where("op = 'd' AND id IS NULL").count() == 0
    assert rows.where("op = 'd'").count() > 0
