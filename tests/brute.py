"""Brute-force folds over distinct changes decoded independently by DuckDB."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

from rowtide.plans.common import DECODED_RECORDS_SQL
from tests.compare import duckdb_rows


def distinct_changes(tables_dir: str) -> list[dict]:
    sql = DECODED_RECORDS_SQL + """
    SELECT table_name, row_key, binlog_file, binlog_pos, binlog_row, op, commit_ts,
           CAST(envelope -> '$.after' AS VARCHAR) AS after, CAST(envelope -> '$.before' AS VARCHAR) AS before
    FROM distinct_changes"""
    cols, rows = duckdb_rows(tables_dir, sql)
    out = []
    for r in rows:
        d = dict(zip(cols, r))
        d["after"] = json.loads(d["after"]) if d["after"] not in (None, "null") else None
        d["before"] = json.loads(d["before"]) if d["before"] not in (None, "null") else None
        out.append(d)
    return out


def by_key(changes: list[dict]) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for c in changes:
        groups[(c["table_name"], c["row_key"])].append(c)
    for g in groups.values():
        g.sort(key=lambda c: (c["binlog_file"], c["binlog_pos"], c["binlog_row"]))
    return groups


def version_history(changes: list[dict]) -> list[tuple]:
    out = []
    for (t, k), g in by_key(changes).items():
        v = 0
        for i, c in enumerate(g):
            if c["op"] == "d":
                continue
            v += 1
            nxt = g[i + 1]["commit_ts"] if i + 1 < len(g) else None
            out.append((t, k, v, c["op"], c["commit_ts"], nxt, nxt is None))
    return sorted(out, key=repr)


def sessions(changes: list[dict], gap_s: int = 1800) -> list[tuple]:
    out = []
    for (t, k), g in by_key(changes).items():
        cur = None
        for c in g:
            ts = c["commit_ts"]
            if cur is None or (ts - cur[1]).total_seconds() > gap_s:
                if cur:
                    out.append((t, k, cur[0], cur[1] + dt.timedelta(seconds=gap_s), cur[2]))
                cur = [ts, ts, 0]
            cur[1] = ts
            cur[2] += 1
        out.append((t, k, cur[0], cur[1] + dt.timedelta(seconds=gap_s), cur[2]))
    return sorted(out, key=repr)
