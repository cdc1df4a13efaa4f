"""Values that must survive decoding, typing and CSV unchanged.  All input is made up for the tests."""

import base64
from datetime import datetime
from decimal import Decimal


from rowtide.functions.convert import base64_decimal, epoch_micros_timestamp, epoch_millis_timestamp, millis_to_timestamp
from rowtide.operators.envelope import decode_messages
from rowtide.plans import common
from rowtide.streaming.landing import CSV_OPTIONS, CSV_READ_OPTIONS


def decoded(spark, *values):
    rows = [(i, bytearray(v.encode())) for i, v in enumerate(values)]
    return decode_messages(spark.createDataFrame(rows, "i int, value binary")).orderBy("i").collect()


def test_numbers_keep_their_text(spark):
    (row,) = decoded(spark, '{"op":"u","after":{"a":1.10,"b":1e2,"c":123456789012345678901234567890,"d":"x 1.50","e":-3}}')
    assert row.after == {"a": "1.10", "b": "1e2", "c": "123456789012345678901234567890", "d": "x 1.50", "e": "-3"}


def test_invalid_numbers_are_corrupt(spark):
    invalid = ['{"op":"c","after":{"a":01.5}}', '{1.5:"x","op":"c"}', '{"op":"c","after":{"a":1.5.5}}', '{"op":"c","after":{"a":.5}}', '{"op":"c","after":{"a":5.}}']
    assert [r.corrupt for r in decoded(spark, *invalid)] == [True] * 5


def test_only_one_whole_object_is_valid(spark):
    rows = decoded(spark, '{"op":"c"} more', '{"op":"c"}{"op":"d"}', '{"op":"c"', "5", "", '{"op":"c","payload":"text"}')
    assert [r.corrupt for r in rows] == [True] * 5 + [False]
    assert rows[-1].op == "c"


def test_decimals_of_any_byte_length(spark):
    numbers = [(100, 9), (-100, 9), (0, 12), (-1, 16), (10**37, 16), (-(10**35) - 7, 20), (2**63, 9), (-(2**63), 8)]
    text = [(base64.b64encode(n.to_bytes(size, "big", signed=True)).decode(), i) for i, (n, size) in enumerate(numbers)]
    got = spark.createDataFrame(text, "t string, i int").orderBy("i").select(base64_decimal("t", 38, 2).alias("d")).collect()
    assert [r.d for r in got] == [Decimal(f"{n}E-2") for n, _ in numbers]


def test_numbers_out_of_range_are_null(spark):
    rows = spark.createDataFrame([("99999999999999999",), ("9999999999999999999",), ("1700000000000",)], "t string")
    out = rows.select(epoch_millis_timestamp("t").alias("a"), millis_to_timestamp("t").alias("b"), epoch_micros_timestamp("t").alias("c"))
    assert [r.a is None for r in out.collect()] == [r.b is None for r in out.collect()] == [True, True, False]


def test_csv_returns_the_same_strings(spark, tmp_path):
    texts = ["", "a\rb", "a\nb", "a\r\nb", 'q"x"', "\\", None, '""', " s ", "a,b\\"]
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "t string, i int")
    rows.write.options(**CSV_OPTIONS).csv(f"{tmp_path}/out")
    back = spark.read.schema("t string, i int").options(**CSV_READ_OPTIONS).csv(f"{tmp_path}/out")
    assert [r.t for r in back.orderBy("i").collect()] == texts


def test_one_table_reads_its_topic_only(spark, sf0001):
    plan = common.distinct_table_changes(spark, sf0001, "ops.job")._jdf.queryExecution().toString()
    assert "EqualTo(topic,mysqlsrv.ops.job)" in plan
