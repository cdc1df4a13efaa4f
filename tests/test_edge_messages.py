"""The landing job and decoder on single edge-case messages (made-up records)."""

import datetime as dt
import json

import pytest

from rowtide.operators.envelope import decode_messages
from rowtide.operators.rows import typed_job_columns
from rowtide.streaming.landing import job_rows
from tests.messages import envelope, frame, record

INSERT = envelope("c", after={"id": 7, "start_date": "2024-03-05T07:08:09.123456Z"})


def land(spark, rows, on_empty="keep"):
    return job_rows(frame(spark, rows), on_empty).collect()


def test_insert_lands_with_hour_partition(spark):
    (r,) = land(spark, [record(INSERT, key={"id": 7})])
    assert r.id == 7 and (r.year, r.month, r.day, r.hour) == ("2024", "03", "05", "07")
    assert r.start_date == dt.datetime(2024, 3, 5, 7, 8, 9, 123456)
    assert r.dag_id is None and r.end_date is None


def test_wrapped_insert_equals_bare(spark):
    wrapped = {"schema": {"type": "struct", "fields": []}, "payload": INSERT}
    assert land(spark, [record(wrapped)]) == land(spark, [record(INSERT)])


def test_update_lands_after_image(spark):
    upd = envelope("u", before={"id": 7, "state": "queued"}, after={"id": 7, "state": "running"})
    (r,) = land(spark, [record(upd)])
    assert r.state == "running"


def test_delete_and_tombstone(spark):
    dele = envelope("d", before={"id": 7}, after=None)
    rows = [record(dele, offset=0), record(None, key={"id": 7}, offset=1)]
    kept = land(spark, rows)
    assert len(kept) == 2 and all(all(v is None for v in r) for r in kept)
    assert land(spark, rows, "drop") == []
    dec = decode_messages(frame(spark, rows)).select("tombstone", "corrupt",
                                                     *typed_job_columns("before")).collect()
    assert dec[0].id == 7 and not dec[0].tombstone
    assert dec[1].tombstone and not dec[1].corrupt


def test_truncated_value_is_corrupt_not_fatal(spark):
    rows = [record(b'{"op":"c","after":{"id"', offset=0), record(INSERT, offset=1)]
    dec = decode_messages(frame(spark, rows)).orderBy("offset").collect()
    assert dec[0].corrupt and dec[0].op is None and not dec[0].wrapped
    assert not dec[1].corrupt and dec[1].op == "c"
    assert len(land(spark, rows)) == 2


def test_invalid_utf8_inside_a_string_still_decodes(spark):
    raw = json.dumps(INSERT).replace('"start_date"', '"note": "x\\u0000", "start_date"').encode()
    raw = raw.replace(b"\\u0000", b"\xff")
    (d,) = decode_messages(frame(spark, [record(raw)])).collect()
    assert not d.corrupt and d.after["note"] == "x�"


def test_extra_column_is_ignored(spark):
    env = envelope("c", after={"id": 7, "queue": "default", "start_date": "2024-03-05T07:08:09Z"})
    (r,) = land(spark, [record(env)])
    assert r.id == 7 and "queue" not in r.asDict()


@pytest.mark.parametrize("bad", ["x", "1.5", 2147483648])
def test_bad_integer_becomes_null(spark, bad):
    (r,) = land(spark, [record(envelope("c", after={"id": bad}))])
    assert r.id is None


def test_zone_offset_partition_in_utc(spark):
    (r,) = land(spark, [record(envelope("c", after={"id": 1, "start_date": "2024-03-05T07:08:09+07:00"}))])
    assert r.hour == "00" and r.day == "05"


@pytest.mark.parametrize("raw", [1709622489123456, "0000-00-00 00:00:00"])
def test_epoch_and_zero_dates_are_null_as_iso(spark, raw):
    (r,) = land(spark, [record(envelope("c", after={"id": 1, "start_date": raw}))])
    assert r.start_date is None and r.year is None


def test_republished_event_lands_twice(spark):
    assert len(land(spark, [record(INSERT, offset=0), record(INSERT, offset=5)])) == 2


def test_schema_change_record_is_neither_corrupt_nor_change(spark):
    ddl = {"source": {"db": "ops", "table": None}, "databaseName": "ops", "ddl": "ALTER TABLE job", "tableChanges": []}
    (d,) = decode_messages(frame(spark, [record(ddl, topic="mysqlsrv")])).collect()
    assert not d.corrupt and not d.tombstone and d.op is None and d.after is None and d.source["db"] == "ops"


def test_empty_and_non_object_values_are_corrupt(spark):
    rows = [record(b"", offset=0), record(b"[1,2]", offset=1), record(b'"s"', offset=2)]
    assert [d.corrupt for d in decode_messages(frame(spark, rows)).orderBy("offset").collect()] == [True] * 3
