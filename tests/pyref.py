"""A plain-Python reference decoder of topic records, for brute-force tests."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pyarrow.parquet as pq

UTC = dt.timezone.utc


def load(tables_dir: str, name: str = "topic_messages") -> list[dict]:
    rows = pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()
    for r in rows:
        if isinstance(r.get("timestamp"), dt.datetime) and r["timestamp"].tzinfo is not None:
            r["timestamp"] = r["timestamp"].astimezone(UTC).replace(tzinfo=None)
    return rows


def text_form(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, Decimal)):
        return str(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse(raw: bytes | None):
    if raw is None:
        return None
    try:
        obj = json.loads(raw.decode("utf-8", errors="replace"), parse_float=Decimal)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def image(v):
    return None if not isinstance(v, dict) else {k: text_form(x) for k, x in v.items()}


def compact(v) -> str:
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def decode(r: dict) -> dict:
    d = dict(r)
    d["tombstone"] = r["value"] is None
    obj = parse(r["value"])
    d["corrupt"] = not d["tombstone"] and obj is None
    d["wrapped"] = obj is not None and isinstance(obj.get("payload"), dict)
    env = (obj["payload"] if d["wrapped"] else obj) if obj is not None else None
    d["env"] = env
    g = (env or {}).get
    d["op"] = g("op")
    d["before"], d["after"], d["source"] = image(g("before")), image(g("after")), image(g("source"))
    d["ts_ms"] = int(g("ts_ms")) if g("ts_ms") is not None else None
    src = g("source") or {}
    d["table_name"] = None if not env else f"{src.get('db')}.{src.get('table')}"
    k = parse(r["key"])
    if k is not None and isinstance(k.get("payload"), dict):
        k = k["payload"]
    d["row_key"] = compact(k) if k is not None else None
    d["pos"] = (src.get("file"), src.get("pos"), src.get("row")) if env else None
    d["commit_ts"] = ms(src.get("ts_ms")) if env else None
    return d


def ms(v):
    return None if v is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(v))


def is_change(d) -> bool:
    return d["op"] in ("c", "u", "d", "r")


def distinct_changes(decoded: list[dict]) -> list[dict]:
    seen, out = set(), []
    for d in sorted((d for d in decoded if is_change(d)), key=lambda d: (d["partition"], d["offset"])):
        ident = (d["topic"], d["row_key"], d["pos"])
        if ident not in seen:
            seen.add(ident)
            out.append(d)
    return out


def b64_decimal(text):
    import base64
    import re

    if text is None or not re.fullmatch(r"(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{4}|[A-Za-z0-9+/]{3}=|[A-Za-z0-9+/]{2}==)", text):
        return None
    n = int.from_bytes(base64.b64decode(text), "big", signed=True)
    val = Decimal(n).scaleb(-2)
    return val if abs(n) < 10**10 else None
