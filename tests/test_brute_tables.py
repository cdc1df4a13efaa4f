"""Typing, schema and analytics queries against plain-Python computations."""

import datetime as dt
import os
import json
import re
from collections import defaultdict

import pytest

from rowtide.plans import log
from tests import pyref
from tests.compare import rows_of

ISO = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tdir(request):
    from tests.conftest import data_root

    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def dec(tdir):
    return [pyref.decode(r) for r in pyref.load(tdir)]


@pytest.fixture(scope="module")
def declared(tdir):
    cols = defaultdict(list)
    for r in sorted(pyref.load(tdir, "source_columns"), key=lambda r: r["ordinal"]):
        cols[r["table_name"]].append(r)
    return cols


def convert(raw, col):
    if raw is None:
        return None
    enc, t = col["encoding"], col["data_type"]
    if enc == "iso":
        if not ISO.fullmatch(raw):
            return None
        try:
            return dt.datetime.fromisoformat(raw.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
        except ValueError:
            return None
    if enc == "epoch_days":
        return dt.date(1970, 1, 1) + dt.timedelta(days=int(raw)) if re.fullmatch(r"-?\d+", raw) else None
    if enc == "base64_decimal":
        return pyref.b64_decimal(raw)
    if t == "int":
        if not re.fullmatch(r"\s*[+-]?\d+\s*", raw):
            return None
        v = int(raw)
        return v if -(2**31) <= v < 2**31 else None
    return raw


def history(sf):
    out = {}
    for r in sorted(pyref.load(sf, "schema_history_records"), key=lambda r: (r["partition"], r["offset"])):
        v = json.loads(r["value"])
        ident = (v.get("databaseName"), v.get("ddl"), v["position"].get("file"), v["position"].get("pos"))
        if ident in out:
            out[ident]["n"] += 1
        else:
            out[ident] = {"v": v, "n": 1}
    return out


def test_include_tables_and_retention(spark, tdir, dec):
    def row(d):
        return (d["key"], d["value"], d["topic"], d["partition"], d["offset"], d["timestamp"], d["timestampType"])

    want = []
    for d in dec:
        if d["env"] is None:
            name = re.sub(r"^mysqlsrv\.", "", d["topic"])
        elif pyref.is_change(d) or d["op"] is not None:
            name = d["table_name"]
        else:
            name = None
        if name is not None and re.fullmatch(r"shop\.customers|shop\.orders", name):
            want.append(row(d))
    assert rows_of(log.include_tables(spark, tdir).collect()) == rows_of(want)
    cutoff = dt.datetime(2024, 5, 31) - dt.timedelta(days=90)
    kept = [row(d) for d in dec if (pyref.ms(d["ts_ms"]) if d["ts_ms"] is not None else d["timestamp"]) >= cutoff]
    assert rows_of(log.retain_changes(spark, tdir).collect()) == rows_of(kept)


def test_sketches_within_bounds(spark, tdir, dec):
    ch = [d for d in dec if pyref.is_change(d)]
    keys = defaultdict(set)
    for d in ch:
        keys[d["topic"]].add(d["row_key"])
    for r in log.approx_distinct_keys(spark, tdir).collect():
        assert abs(r.distinct_keys - len(keys[r.topic])) <= 0.05 * len(keys[r.topic])
    lags = defaultdict(list)
    for d in ch:
        if d["op"] != "r":
            lags[d["topic"]].append(int(d["timestamp"].timestamp() * 1000) - d["ts_ms"])
    for r in log.approx_lag_quantiles(spark, tdir).collect():
        v = sorted(lags[r.topic])
        assert r.records == len(v)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            import math

            exact = v[max(0, math.ceil(q * len(v)) - 1)]
            assert abs(est - exact) <= 0.05 * abs(exact) + 1e-9, (r.topic, q, est, exact)
    per_key, per_table = defaultdict(int), defaultdict(int)
    for d in ch:
        per_key[(d["table_name"], d["row_key"])] += 1
        per_table[d["table_name"]] += 1
    hot = {(r.table_name, r.row_key): r.est_changes for r in log.approx_hot_keys(spark, tdir).collect()}
    for k, n in per_key.items():
        share = n / per_table[k[0]]
        if share >= 0.02:
            assert k in hot and abs(hot[k] - n) <= 0.05 * n
        if share < 0.005:
            assert k not in hot
