"""Missing transactions, compared with a plain scan of every record's GTID."""

import datetime as dt
import json
import os
import re

import pytest

from rowtide.plans import log
from tests.compare import rows_of


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_gtid_gaps(spark, request, tables):
    folder = request.getfixturevalue(tables)
    seen = {}
    for row in spark.read.parquet(os.path.join(folder, "branch_messages.parquet")).select("value").collect():
        try:
            value = json.loads(bytes(row.value or b"").decode("utf-8", "replace"))
        except ValueError:
            continue
        value = value.get("payload", value) if isinstance(value, dict) else None
        if not isinstance(value, dict) or value.get("op") not in ("c", "u", "d", "t"):
            continue
        found = re.fullmatch(r"(.*):([0-9]+)", (value.get("source") or {}).get("gtid") or "", re.S)
        if found:
            at = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=value["source"]["ts_ms"])
            seen.setdefault(found[1], {}).setdefault(int(found[2]), []).append(at)
    want = []
    for server, numbers in seen.items():
        order = sorted(numbers)
        for a, b in zip(order, order[1:]):
            if b > a + 1:
                want.append((server, a + 1, b - 1, b - a - 1, max(numbers[a]), min(numbers[b])))
    assert want
    assert rows_of(log.gtid_gaps(spark, folder).collect()) == rows_of(want)
