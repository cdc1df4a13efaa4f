"""Capture round trip, published records, landing variants and filters."""

import datetime as dt
import json

from pyspark.sql import functions as F

from rowtide.plans import capture, log
from rowtide.plans.common import decoded, table


def test_roundtrip_reproduces_late_copy(spark, sf001):
    got = capture.roundtrip_capture_apply(spark, sf001)
    late = table(spark, sf001, "product_rows_late")
    assert got.schema == late.schema
    assert got.exceptAll(late).count() == 0 and late.exceptAll(got).count() == 0


def test_captured_changes_by_op(spark, sf001):
    old, new = table(spark, sf001, "product_rows_early"), table(spark, sf001, "product_rows_late")
    ch = {r.op: r.n for r in capture.capture_product_changes(spark, sf001).groupBy("op").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    keys_old = {r.product_code for r in old.select("product_code").collect()}
    keys_new = {r.product_code for r in new.select("product_code").collect()}
    assert ch.get("c", 0) == len(keys_new - keys_old)
    assert ch.get("d", 0) == len(keys_old - keys_new)


def test_published_records(spark, sf001):
    recs = capture.publish_product_changes(spark, sf001).collect()
    deletes = [r for r in recs if r.seq == 0 and json.loads(r.value)["op"] == "d"]
    tombs = [r for r in recs if r.seq == 1]
    assert len(tombs) == len(deletes) and all(t.value is None for t in tombs)
    assert {t.key for t in tombs} == {d.key for d in deletes}
    for r in recs:
        assert r.topic == "mysqlsrv.shop.products"
        assert set(json.loads(r.key)) == {"product_code"}
        if r.value:
            env = json.loads(r.value)
            assert set(env) == {"before", "after", "source", "op", "ts_ms", "transaction"}
            assert env["transaction"] is None and env["source"]["db"] == "shop"
            img = env["after"] or env["before"]
            assert len(img) == 10
            assert img["last_modified"].endswith("Z") and len(img["last_modified"]) == 27
            assert isinstance(img["buy_price"], str) and img["buy_price"].split(".")[1].__len__() == 2


def test_wrapped_payload_equals_bare_envelope(spark, sf001):
    bare = {json.loads(r.key)["product_code"]: json.loads(r.value)
            for r in capture.publish_product_changes(spark, sf001).where("seq = 0").collect()}
    for r in capture.wrap_with_schema(spark, sf001).collect():
        doc = json.loads(r.value)
        assert set(doc) == {"schema", "payload"} and doc["payload"] == bare[r.product_code]
        fields = doc["schema"]["fields"]
        assert [f["field"] for f in fields] == ["before", "after", "source", "op", "ts_ms", "transaction"]
        optional = {f["field"] for f in fields[0]["fields"] if f["optional"]}
        assert optional == {"product_line", "product_description", "msrp"}


def test_snapshot_keeps_every_row(spark, sf001):
    snap = capture.snapshot_product_table(spark, sf001)
    early = table(spark, sf001, "product_rows_early")
    assert snap.count() == early.count()
    assert snap.drop("op", "snapshot_ts").exceptAll(early).count() == 0


def test_include_databases_law(spark, sf001):
    kept = log.include_databases(spark, sf001)
    assert kept.where(F.col("topic") == "mysqlsrv.audit.sessions").count() == 0
    assert kept.where(F.col("topic") == "mysqlsrv.ops.job").count() > 0


def test_include_tables_and_whitelist(spark, sf001):
    kept = log.include_tables(spark, sf001)
    assert {r.topic for r in kept.select("topic").distinct().collect()} == {
        "mysqlsrv.shop.customers", "mysqlsrv.shop.orders"}
    assert log.include_tables(spark, sf001, [r"ops\..*"]).where(F.col("topic") != "mysqlsrv.ops.job").count() == 0


def test_retention_keeps_recent_and_judges_by_capture_time(spark, sf001):
    kept = log.retain_changes(spark, sf001, dt.datetime(2024, 5, 31), 90)
    dec = decoded(spark, sf001)
    cutoff = dt.datetime(2024, 3, 2)
    when = F.coalesce(F.timestamp_millis("ts_ms"), F.col("timestamp"))
    assert kept.count() == dec.where(when >= F.lit(cutoff)).count()
