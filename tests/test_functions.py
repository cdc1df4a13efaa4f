"""Value conversions on small rows built here, odd values included."""

import base64
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rowtide.functions import convert as cv
from rowtide.functions.json import compact_json, unwrap_object


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first().o


@pytest.mark.parametrize("text,expected", [
    ("2024-03-05T07:08:09.123456Z", dt.datetime(2024, 3, 5, 7, 8, 9, 123456)),
    ("2024-03-05T07:08:09+07:00", dt.datetime(2024, 3, 5, 0, 8, 9)),
    ("2024-03-05T07:08:09-05:30", dt.datetime(2024, 3, 5, 12, 38, 9)),
    ("2024-03-05T07:08:09", None),
    ("0000-00-00 00:00:00", None),
    ("1709622489123456", None),
    ("not a time", None),
    (None, None),
])
def test_iso_timestamp(spark, text, expected):
    assert one(spark, cv.iso_timestamp, text) == expected


def test_epoch_readings(spark):
    assert one(spark, cv.epoch_micros_timestamp, "1709622489123456") == dt.datetime(2024, 3, 5, 7, 8, 9, 123456)
    assert one(spark, cv.epoch_millis_timestamp, "1709622489123") == dt.datetime(2024, 3, 5, 7, 8, 9, 123000)
    assert one(spark, cv.epoch_millis_timestamp, "-1000") == dt.datetime(1969, 12, 31, 23, 59, 59)
    assert one(spark, cv.epoch_millis_timestamp, "12.5") is None
    assert one(spark, cv.epoch_days_date, "19773") == dt.date(2024, 2, 20)


def b64(n: int, length: int | None = None) -> str:
    size = length or max(1, (n.bit_length() + 8) // 8)
    return base64.b64encode(n.to_bytes(size, "big", signed=True)).decode()


@pytest.mark.parametrize("text,expected", [
    ("AJiWgA==", Decimal("100000.00")),
    (b64(-200), Decimal("-2.00")),
    (b64(1), Decimal("0.01")),
    (b64(9999999999), Decimal("99999999.99")),
    (b64(10**10), None),
    (b64(-(10**10) + 1), Decimal("-99999999.99")),
    ("", None),
    ("@@@@", None),
    ("AJiWgA=", None),
])
def test_base64_decimal(spark, text, expected):
    assert one(spark, cv.base64_decimal, text) == expected


@pytest.mark.parametrize("text,expected", [("7", 7), ("-3", -3), ("1.5", None), ("2147483648", None), ("x", None)])
def test_int_value(spark, text, expected):
    assert one(spark, cv.int_value, text) == expected


def test_row_key_forms_agree(spark):
    bare = '{"id": 1232, "k":"a"}'
    wrapped = '{"schema":{"type":"struct"},"payload":{"id":1232,"k":"a"}}'
    df = spark.createDataFrame([(bare,), (wrapped,), ('{"id"',)], "v string")
    got = [r.o for r in df.select(unwrap_object(compact_json(F.col("v"))).alias("o")).collect()]
    assert got == ['{"id":1232,"k":"a"}', '{"id":1232,"k":"a"}', None]
