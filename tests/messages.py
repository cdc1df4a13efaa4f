"""Builders for topic records in tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from rowtide.sources.topics import MESSAGE_SCHEMA

T0 = dt.datetime(2024, 3, 5, 8, 0, 0, tzinfo=dt.timezone.utc)


def envelope(op, after=None, before=None, pos=100, ts_ms=1709625600000, db="ops", table="job", file="mysql-bin.000010"):
    return {
        "before": before, "after": after,
        "source": {"name": "mysqlsrv", "ts_ms": ts_ms, "db": db, "table": table, "file": file, "pos": pos, "row": 0},
        "op": op, "ts_ms": ts_ms + 5, "transaction": None,
    }


def record(value, key=None, topic="mysqlsrv.ops.job", partition=0, offset=0, ts=T0):
    def enc(v):
        return None if v is None else (v if isinstance(v, bytes) else json.dumps(v).encode())

    return (enc(key), enc(value), topic, partition, offset, ts, 0)


def frame(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)
