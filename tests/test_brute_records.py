"""Record-level queries against a plain-Python decoder of the same rows."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from rowtide.plans import jobs, log
from tests import pyref
from tests.compare import rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tdir(request):
    from tests.conftest import data_root

    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def dec(tdir):
    return [pyref.decode(r) for r in pyref.load(tdir)]


def test_parse_envelopes(spark, tdir, dec):
    got = log.parse_envelopes(spark, tdir).collect()
    want = [(d["topic"], d["partition"], d["offset"], d["tombstone"], d["corrupt"], d["wrapped"], d["op"],
             d["before"], d["after"], d["source"], d["ts_ms"],
             pyref.text_form(((d["env"] or {}).get("transaction") or {}).get("id"))) for d in dec]
    assert rows_of(got) == rows_of(want)


def test_compacted_topic_view(spark, tdir, dec):
    latest, unkeyed = {}, set()
    for d in dec:
        row = (d["key"], d["value"], d["topic"], d["partition"], d["offset"], d["timestamp"], d["timestampType"])
        if d["key"] is None:
            unkeyed.add(row)
            continue
        k = (d["topic"], d["partition"], d["key"])
        if k not in latest or latest[k][4] < d["offset"]:
            latest[k] = row
    want = [r for r in latest.values() if r[1] is not None] + list(unkeyed)
    assert rows_of(log.compacted_topic_view(spark, tdir).collect()) == rows_of(want)


def test_dedupe_republished(spark, tdir, dec):
    uniq = {(d["topic"], d["partition"], d["offset"]): d for d in dec}
    ordered = sorted(uniq.values(), key=lambda d: (d["partition"], d["offset"]))
    last_pos, ident_first = {}, {}
    for d in sorted(ordered, key=lambda d: (d["topic"], d["partition"], d["offset"])):
        chain = (d["topic"], d["partition"], d["row_key"])
        if pyref.is_change(d):
            ident = ("change", d["topic"], d["row_key"], d["pos"])
            last_pos[chain] = d["pos"]
        elif d["tombstone"]:
            ident = ("tomb", d["topic"], d["row_key"], last_pos.get(chain))
        else:
            ident = ("other", d["topic"], d["partition"], d["offset"])
        cur = ident_first.get(ident)
        if cur is None or (d["partition"], d["offset"]) < (cur["partition"], cur["offset"]):
            ident_first[ident] = d
    want = [(d["key"], d["value"], d["topic"], d["partition"], d["offset"], d["timestamp"], d["timestampType"])
            for d in ident_first.values()]
    assert rows_of(log.dedupe_republished(spark, tdir).collect()) == rows_of(want)


def test_republish_bursts(spark, tdir, dec):
    first = {}
    ch = [d for d in dec if pyref.is_change(d)]
    for d in ch:
        k = (d["topic"], d["partition"], d["row_key"], d["pos"])
        first[k] = min(first.get(k, d["offset"]), d["offset"])
    agg = defaultdict(list)
    for d in ch:
        if d["offset"] > first[(d["topic"], d["partition"], d["row_key"], d["pos"])]:
            agg[(d["topic"], d["partition"])].append(d["timestamp"])
    want = [(t, p, len(v), min(v), max(v)) for (t, p), v in agg.items()]
    assert rows_of(log.republish_bursts(spark, tdir).collect()) == rows_of(want)


@pytest.mark.parametrize("patterns", [None, ["sh.p", "audit"], []])
def test_include_databases(spark, tdir, dec, patterns):
    import re

    pats = ["shop", "ops"] if patterns is None else patterns
    want = []
    for d in dec:
        db = (d["env"].get("source") or {}).get("db") if d["env"] is not None else d["topic"].split(".")[1] if d["topic"].count(".") else None
        if db is not None and any(re.fullmatch(p, db) for p in pats):
            want.append((d["key"], d["value"], d["topic"], d["partition"], d["offset"], d["timestamp"], d["timestampType"]))
    assert rows_of(log.include_databases(spark, tdir, patterns).collect()) == rows_of(want)


def test_parse_timestamps_and_late_rows(spark, tdir, dec):
    import re

    iso = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})")

    def read_iso(t):
        if t is None or not iso.fullmatch(t):
            return None
        try:
            v = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
        except ValueError:
            return None
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)

    def epoch(t, unit):
        if t is None or not re.fullmatch(r"-?\d+", t):
            return None
        return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=int(t) * unit)

    want, late = [], []
    for d in dec:
        if d["topic"] != "mysqlsrv.ops.job" or d["after"] is None:
            continue
        for c in ("start_date", "end_date", "latest_heartbeat"):
            raw = d["after"].get(c)
            want.append((d["topic"], d["partition"], d["offset"], c, raw, read_iso(raw), epoch(raw, 1000),
                         epoch(raw, 1)))
        start = read_iso(d["after"].get("start_date"))
        cap = pyref.ms(d["ts_ms"])
        if start is not None and (cap - start).total_seconds() > 24 * 3600:
            idv = d["after"].get("id")
            late.append((d["topic"], d["partition"], d["offset"], int(idv) if idv and idv.lstrip("-").isdigit() else None,
                         start, cap, (cap - start).total_seconds() / 3600))
    assert rows_of(jobs.parse_timestamps(spark, tdir).collect()) == rows_of(want)
    assert rows_of(jobs.late_landed_rows(spark, tdir).collect()) == rows_of(late)


def test_zombie_jobs(spark, tdir, dec):
    as_of = dt.datetime(2024, 5, 31)
    latest = {}
    for d in pyref.distinct_changes(dec):
        if d["table_name"] != "ops.job" or d["commit_ts"] > as_of:
            continue
        k = d["row_key"]
        if k not in latest or latest[k]["pos"] < d["pos"]:
            latest[k] = d
    want = []
    for d in latest.values():
        if d["op"] == "d" or d["after"].get("state") != "running":
            continue
        hb_raw = d["after"].get("latest_heartbeat")
        hb = None
        if hb_raw and hb_raw.endswith("Z"):
            hb = dt.datetime.fromisoformat(hb_raw[:-1])
        silent = None if hb is None else (as_of - hb).total_seconds()
        if hb is None or silent > 300:
            a = d["after"]
            want.append((int(a["id"]), a.get("job_type"), a.get("hostname"), hb, silent))
    assert rows_of(jobs.zombie_jobs(spark, tdir).collect()) == rows_of(want)
