"""Branch queries against plain scans of every record."""

import json

import pytest

from rowtide.operators import keys, resets
from rowtide.operators.envelope import change_records
from rowtide.plans import branches
from tests import pyref
from tests.compare import rows_of
from tests.messages import envelope, frame, record

KEYS = {"stock.items": ["item_id"], "stock.moves": ["warehouse", "move_no"]}


def records(folder):
    return [pyref.decode(r) for r in pyref.load(folder, "branch_messages")]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_rebuild_after_resnapshot(spark, request, tables):
    folder = request.getfixturevalue(tables)
    decoded = [d for d in records(folder) if d["op"] in ("c", "u", "d", "r", "t")]
    finished = lambda d: d["op"] == "t" or d["op"] == "r" and d["source"]["snapshot"] == "last"
    reset = {}
    for d in filter(finished, decoded):
        reset[d["topic"]] = max(reset.get(d["topic"], d["pos"]), d["pos"])
    last = {}
    for d in decoded:
        if d["op"] == "t" or d["topic"] in reset and d["pos"] < reset[d["topic"]]:
            continue
        image = d["env"]["after"] or d["env"]["before"]
        key = (d["topic"], pyref.compact({c: image[c] for c in KEYS[d["table_name"]]}))
        if key not in last or (last[key]["pos"], last[key]["op"] == "r") < (d["pos"], d["op"] == "r"):
            last[key] = d
    want = [(*key, d["after"], d["commit_ts"]) for key, d in last.items() if d["op"] != "d"]
    assert want and len(want) < len(last)
    assert rows_of(branches.rebuild_after_resnapshot(spark, folder).collect()) == rows_of(want)


def test_only_finished_snapshots_and_truncates_void(spark):
    fields = "topic string, row_key string, op string, after string, commit_ts int, binlog_file string, binlog_pos long, binlog_row int, snapshot string"
    log = [("c", "a", 10, None), ("c", "b", 11, None), ("r", "a", 20, "true"), ("r", "c", 20, "last"), ("r", "a", 30, "true"), ("u", "d", 15, None), ("d", "c", 31, None)]
    rows = [("whole", key, op, key + str(pos), pos, "f", pos, 0, snap) for op, key, pos, snap in log]
    rows += [("broken", key, op, key + str(pos), pos, "f", pos, 0, snap and "true") for op, key, pos, snap in log]
    rows += [("emptied", None, "t", None, 12, "f", 12, 0, None), ("emptied", "a", "c", "old", 11, "f", 11, 0, None), ("emptied", "b", "c", "new", 13, "f", 13, 0, None)]
    got = resets.current_rows_after_resets(spark.createDataFrame(rows, fields)).select("topic", "row_key", "image").collect()
    assert sorted(map(tuple, got)) == [("broken", "a", "a30"), ("broken", "b", "b11"), ("broken", "d", "d15"), ("emptied", "b", "new"), ("whole", "a", "a30")]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_key_conflicts(spark, request, tables):
    folder = request.getfixturevalue(tables)
    want = []
    for d in filter(pyref.is_change, records(folder)):
        image = d["env"]["after"] or d["env"]["before"]
        own = {c: image.get(c) for c in KEYS[d["table_name"]]}
        if d["row_key"] is None or json.loads(d["row_key"]) != own:
            text = None if d["key"] is None else d["key"].decode()
            want.append((d["topic"], d["partition"], d["offset"], d["table_name"], d["op"], text, pyref.compact(own)))
    assert want
    assert rows_of(branches.key_conflicts(spark, folder).collect()) == rows_of(want)


def test_keys_agree_by_type_and_value_in_any_order(spark):
    image = {"warehouse": "Öst", "move_no": 1}
    given = [image, {"move_no": 1, "warehouse": "Öst"}, {"payload": image}, {**image, "move_no": "1"}, {**image, "warehouse": "öst"}, {**image, "x": None}, {"move_no": 1}, None, 5]
    rows = [record(envelope("c", image, db="stock", table="moves"), key=k, offset=i) for i, k in enumerate(given)]
    found = keys.key_conflicts(change_records(frame(spark, rows)), KEYS).orderBy("offset").collect()
    assert [r["offset"] for r in found] == [3, 4, 5, 6, 7, 8]
    assert {r["image_key"] for r in found} == {'{"warehouse":"Öst","move_no":1}'} and found[4]["message_key"] is None
