"""Net changes between two moments: applied to the old state they give the new one."""

from datetime import datetime

import pytest

from rowtide.operators.state import net_changes


def test_null_and_absent_members_differ_and_returned_rows_do_not(spark):
    """Made-up changes of four rows: a member gone, one changed back, one come and gone, one deleted."""
    log = [
        ("a", 1, "c", {"x": None, "y": "1"}, 1), ("a", 2, "u", {"y": "1"}, 3),
        ("b", 3, "c", {"x": "1"}, 1), ("b", 4, "u", {"x": "2"}, 3), ("b", 5, "u", {"x": "1"}, 3),
        ("c", 6, "c", {"x": "1"}, 3), ("c", 7, "d", None, 3),
        ("d", 8, "c", {"x": "1"}, 1), ("d", 9, "d", None, 3),
    ]
    rows = [("t", key, "f", pos, 0, op, after, datetime(2024, 1, day)) for key, pos, op, after, day in log]
    kinds = "table_name string, row_key string, binlog_file string, binlog_pos long, binlog_row int, op string, after map<string,string>, commit_ts timestamp"
    got = net_changes(spark.createDataFrame(rows, kinds), datetime(2024, 1, 2), datetime(2024, 1, 4)).collect()
    assert {(r.row_key, r.change) for r in got} == {("a", "update"), ("d", "delete")}
