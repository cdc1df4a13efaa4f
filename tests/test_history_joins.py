"""Orders with their customers of the time, landing times, daily job reports and bare topics, against plain scans."""

import datetime as dt
import json
import os
import statistics

import pytest

from rowtide.functions.json import payload_text
from rowtide.operators import freshness
from rowtide.plans import jobs, log
from tests import pyref
from tests.compare import rows_of


def whole(text):
    try:
        return int(text)
    except (TypeError, ValueError):
        return None


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def decoded(folder):
    return [pyref.decode(r) for r in pyref.load(folder)]


def test_landing_freshness(spark, folder, decoded):
    moment, batches = dt.datetime(2024, 5, 20), {}
    for b in pyref.load(folder, "landing_batches"):
        at = b["landed_at"].replace(tzinfo=None)
        if at <= moment:
            batches.setdefault((b["topic"], b["partition"]), []).append((b["first_offset"], b["last_offset"], at))
    tables = {}
    for d in {(d["topic"], d["partition"], d["offset"]): d for d in filter(pyref.is_change, decoded)}.values():
        if d["commit_ts"] < moment:
            landed = [at for a, b, at in batches.get((d["topic"], d["partition"]), []) if a <= d["offset"] <= b]
            tables.setdefault(d["table_name"], []).append((d["commit_ts"], min(landed, default=None)))
    want = []
    for name, rows in tables.items():
        lags = [(at - commit).total_seconds() for commit, at in rows if at]
        newest = max((c for c, at in rows if at), default=None)
        newest = newest and newest.replace(minute=0, second=0, microsecond=0)
        want.append((name, newest, newest and (moment - newest).total_seconds() / 3600, statistics.fmean(lags) if lags else None, max(lags, default=None), len(rows) - len(lags)))
    report = log.landing_freshness(spark, folder, moment)
    assert "NestedLoop" not in report._jdf.queryExecution().toString()
    close = lambda rows: [tuple(round(x, 3) if isinstance(x, float) else x for x in r) for r in rows_of(rows)]
    assert close(report.collect()) == close(want)


def test_stretches_of_overlapping_batches(spark):
    at = lambda day: dt.datetime(2024, 1, day)
    rows = [("t", 0, 1, 10, at(5)), ("t", 0, 5, 7, at(2)), ("t", 0, 5, 7, at(9)), ("t", 0, 20, 20, at(1)), ("t", 0, 9, 12, at(6)), ("t", 1, 3, 3, at(4)), ("t", 0, 30, 29, at(1))]
    got = freshness.landed_stretches(spark.createDataFrame(rows, "topic string, partition int, first_offset long, last_offset long, landed_at timestamp"))
    day = {(r["partition"], r["offset"]): r["landed_at"] and r["landed_at"].day for r in got.collect()}
    assert day == {(0, 1): 5, (0, 5): 2, (0, 8): 5, (0, 9): 5, (0, 11): 6, (0, 13): None, (0, 20): 1, (0, 21): None, (1, 3): 4, (1, 4): None}


def test_dag_daily_report(spark, folder, decoded):
    last = {}
    for d in sorted(pyref.distinct_changes(decoded), key=lambda d: d["pos"]):
        if d["table_name"] == "ops.job":
            last[d["row_key"]] = d

    def moment(text):
        if whole(text) is not None:
            return pyref.ms(text)
        try:
            at = dt.datetime.fromisoformat(text or "")
        except ValueError:
            return None
        return at.astimezone(dt.timezone.utc).replace(tzinfo=None) if at.tzinfo else None

    days = {}
    for d in last.values():
        image = d["after"]
        start = image and moment(image["start_date"])
        if start and image["dag_id"] is not None:
            days.setdefault((image["dag_id"], start.date()), []).append((image["state"], start, moment(image["end_date"])))
    want = []
    for day, rows in days.items():
        took = [(end - start).total_seconds() for state, start, end in rows if end and state in ("success", "failed")]
        states = [r[0] for r in rows]
        want.append((*day, len(rows), states.count("success"), states.count("failed"), statistics.median(took) if took else None, max(took, default=None)))
    assert rows_of(jobs.dag_daily_report(spark, folder).collect()) == rows_of(want)


def test_medians_of_odd_even_and_repeated_values(spark):
    hour = 3_600_000_000
    groups = {"odd": [5, 1, 9 * hour], "even": [1, 2 * hour, 4 * hour, 1], "one": [7], "same": [3] * 8, "none": [None]}
    rows = [(g, v) for g, values in groups.items() for v in values]
    got = jobs.exact_medians(spark.createDataFrame(rows, "g string, v long"), ["g"], "v").collect()
    assert {r["g"]: r["median"] for r in got} == {"odd": 5, "even": hour + 0.5, "one": 7, "same": 3}


@pytest.mark.parametrize("tombstones", [False, True])
def test_republish_bare_topics(spark, folder, decoded, tombstones):
    bare = lambda raw: None if raw is None else payload_text(raw.decode("utf-8", "replace"))
    want = [(d["topic"], d["partition"], d["offset"], bare(d["key"]), bare(d["value"])) for d in decoded if not d["corrupt"] and (tombstones or d["value"] is not None)]
    got = log.republish_bare_topics(spark, folder, tombstones)
    assert rows_of(got.collect()) == rows_of(want)
    assert not any(isinstance(json.loads(r.value).get("payload"), dict) for r in got.collect() if r.value)
    corrupt = spark.read.parquet(os.path.dirname(got.inputFiles()[0]).replace("kind=bare", "kind=corrupt"))
    assert corrupt.count() == sum(d["corrupt"] for d in decoded) > 0


def test_payload_is_cut_out_unchanged():
    inner = '{"a": 1.50, "b": null, "c": 123456789012345678901234567890.10, "d": "\\u00e9 } {"}'
    assert payload_text('{"schema": {"payload": 1}, "payload" : ' + inner + ' , "z": [1e5]}') == inner
    for text in (inner, "{}", "", "[]", "5", '{"payload": 5}', '{"payload": {}', '{"payload": {},}', '{"payload": {}} x', '{"payload" {}}'):
        assert payload_text(text) == text
