"""Append-only streaming tables: replays are idempotent, newest bucket wins."""

import tempfile

from pyspark.sql import functions as F

from rowtide.streaming import tables as vt


def frame(spark, rows):
    return spark.createDataFrame(rows, "k string, v int").select("*", vt.bucket_of("k").alias(vt.BUCKET))


def test_bucket_versions_and_replay(spark):
    root = tempfile.mkdtemp(prefix="rowtide-buckets-") + "/t"
    first = frame(spark, [(f"k{i}", 0) for i in range(40)])
    vt.write_buckets(first, root, 0)
    one_bucket = first.select(vt.BUCKET).first()[0]
    update = first.where(F.col(vt.BUCKET) == one_bucket).select("k", F.lit(1).alias("v"), vt.BUCKET)
    vt.write_buckets(update, root, 1)
    vt.write_buckets(update, root, 1)
    got = {r.k: r.v for r in vt.read_buckets(spark, root).collect()}
    assert len(got) == 40
    changed = {r.k for r in update.collect()}
    assert all(v == (1 if k in changed else 0) for k, v in got.items())
    assert vt.pending_buckets(spark, root, [one_bucket], 1) == []
    assert vt.pending_buckets(spark, root, [one_bucket], 2) == [one_bucket]
    older = {r.k: r.v for r in vt.read_buckets(spark, root, before=1).collect()}
    assert set(older.values()) == {0}


def test_versioned_table_replay_keeps_one_copy(spark):
    root = tempfile.mkdtemp(prefix="rowtide-versions-") + "/t"
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    vt.write_batch_version(df, root, 0)
    vt.write_batch_version(df, root, 0)
    assert vt.latest(spark, root).count() == 2
    assert vt.latest_before(spark, root, 0) is None
    assert vt.read_batches(spark, root).count() == 2
