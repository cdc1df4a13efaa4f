"""Record-level reports and clean-ups on topic exports.

These work on the seven Kafka columns, grouped by topic partition.  Every
grouping is a hash aggregate that combines map-side; ordered scans over a
partition's offsets go through :func:`rowtide.operators.sequence.sequence`
with offset ranges as buckets, so one very large partition is still
processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.convert import millis_to_timestamp
from rowtide.operators.envelope import POSITION, with_row_key
from rowtide.operators.sequence import sequence
from rowtide.session import materialize
from rowtide.sources.topics import MESSAGE_COLUMNS

#: Offsets per ordered slice when scanning a partition in offset order.
OFFSET_SLICE = 1 << 20
#: Ops of records that show their transaction was published.
PUBLISHED_OPS = ["c", "u", "d", "t"]


def topic_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: records, offsets, time range and tombstones."""
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("offset").alias("distinct_offsets"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("tombstones"),
    )


def duplicate_records(messages: DataFrame) -> DataFrame:
    """Topic, partition and offset values carried by more than one row."""
    return (
        messages.groupBy("topic", "partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Holes between consecutive distinct offsets of each topic partition."""
    offsets = messages.select("topic", "partition", "offset").distinct()
    offsets = offsets.select("*", F.floor(F.col("offset") / OFFSET_SLICE).alias("_slice"))
    seq = sequence(offsets, ["topic", "partition"], ["offset"], "_slice", carry=["offset"])
    nxt = F.col("next.offset")
    return seq.where(nxt > F.col("offset") + 1).select(
        "topic", "partition",
        (F.col("offset") + 1).alias("gap_start"),
        (nxt - 1).alias("gap_end"),
        (nxt - F.col("offset") - 1).alias("missing"),
    )


def compacted_topic_view(messages: DataFrame) -> DataFrame:
    """What log compaction keeps: the latest record per key, tombstoned keys gone.

    Keys compare as raw bytes per topic partition.  Records without a key
    are all kept (each offset is its own group, so identical repeated rows
    collapse to one).  One aggregation, one scan.
    """
    group_offset = F.when(F.col("key").isNull(), F.col("offset"))
    latest = messages.groupBy("topic", "partition", "key", group_offset.alias("_own")).agg(
        F.max_by(F.struct(*MESSAGE_COLUMNS), F.col("offset")).alias("_r")
    )
    return latest.where(F.col("_own").isNotNull() | F.col("_r.value").isNotNull()).select("_r.*")


def dedupe_republished(decoded: DataFrame) -> DataFrame:
    """Each change, tombstone or other record once, as its first delivery.

    Change records are identified by topic, row key and log position.  A
    tombstone takes the log position of the latest change record with its
    topic and row key at a lower offset of its partition (found by an
    ordered scan, not a pairwise join).  Other records keep their own
    topic, partition and offset.  Each identity keeps the copy with the
    smallest (partition, offset).
    """
    src = F.col("source")
    is_change = F.coalesce(F.col("op").isin("c", "u", "d", "r"), F.lit(False))
    base = with_row_key(decoded.dropDuplicates(["topic", "partition", "offset"])).select(
        *MESSAGE_COLUMNS, "tombstone", is_change.alias("_is_change"), "row_key",
        F.when(is_change, F.struct(src["file"].alias("binlog_file"),
                                   src["pos"].try_cast("bigint").alias("binlog_pos"),
                                   src["row"].try_cast("int").alias("binlog_row"))).alias("_pos"),
        F.floor(F.col("offset") / OFFSET_SLICE).alias("_slice"),
    )
    base = materialize(base, "republish-input")
    keyed = base.where(F.col("_is_change") | F.col("tombstone"))
    seq = sequence(keyed, ["topic", "partition", "row_key"], ["offset"], "_slice",
                   last_seen={"_prior_pos": F.col("_pos")})
    keyed_ids = seq.select(
        *MESSAGE_COLUMNS,
        F.when(F.col("_is_change"), F.lit("change")).otherwise(F.lit("tombstone")).alias("_kind"),
        F.col("row_key").alias("_id_key"),
        F.when(F.col("_is_change"), F.col("_pos")).otherwise(F.col("_prior_pos")).alias("_id_pos"),
        F.lit(None).cast("int").alias("_id_partition"),
        F.lit(None).cast("bigint").alias("_id_offset"),
    )
    others = base.where(~(F.col("_is_change") | F.col("tombstone"))).select(
        *MESSAGE_COLUMNS,
        F.lit("other").alias("_kind"),
        F.lit(None).cast("string").alias("_id_key"),
        F.lit(None).cast(keyed_ids.schema["_id_pos"].dataType).alias("_id_pos"),
        F.col("partition").alias("_id_partition"),
        F.col("offset").alias("_id_offset"),
    )
    ids = keyed_ids.unionByName(others)
    first = ids.groupBy("topic", "_kind", "_id_key", "_id_pos", "_id_partition", "_id_offset").agg(
        F.min_by(F.struct(*MESSAGE_COLUMNS), F.struct("partition", "offset")).alias("_r")
    )
    return first.select("_r.*")


def republish_bursts(changes: DataFrame) -> DataFrame:
    """Per topic partition, the change records published again after a restart.

    A row is a republication when a lower offset of its partition holds a
    change with the same row key and log position.  The grouping key holds
    the position, so groups are only as large as the number of copies.
    """
    ident = ["topic", "partition", "row_key", *POSITION]
    first = F.min("offset").over(Window.partitionBy(*ident))
    marked = changes.select("topic", "partition", "offset", "timestamp", first.alias("_first_offset"))
    return (
        marked.where(F.col("offset") > F.col("_first_offset"))
        .groupBy("topic", "partition")
        .agg(F.count(F.lit(1)).alias("republished"), F.min("timestamp").alias("first_ts"),
             F.max("timestamp").alias("last_ts"))
    )


def gtid_gaps(decoded: DataFrame) -> DataFrame:
    """Runs of transaction numbers that a server must have used but no record carries.

    Takes decoded records.  A GTID is ``server:number``; other forms, and
    records that are no row change or truncate, are ignored.  Each server's
    numbers are scanned in slices, so one busy server spreads over many tasks.
    """
    gtid = F.col("source")["gtid"]
    carried = decoded.where(F.col("op").isin(PUBLISHED_OPS)).select(
        F.regexp_extract(gtid, "(?s)^(.*):([0-9]+)$", 1).alias("server_uuid"),
        F.regexp_extract(gtid, "(?s)^(.*):([0-9]+)$", 2).try_cast("bigint").alias("number"),
        millis_to_timestamp(F.col("source")["ts_ms"].try_cast("bigint")).alias("commit_ts"),
    ).where(F.col("number").isNotNull())
    published = materialize(carried.groupBy("server_uuid", "number").agg(
        F.min("commit_ts").alias("earliest"), F.max("commit_ts").alias("latest")
    ).withColumn("_slice", F.expr(f"number div {OFFSET_SLICE}")), "published-transactions")
    seq = sequence(published, ["server_uuid"], ["number"], "_slice", carry=["number", "latest"])
    before = F.col("prev.number")
    return seq.where(F.col("number") > before + 1).select(
        "server_uuid",
        (before + 1).alias("first_missing"),
        (F.col("number") - 1).alias("last_missing"),
        (F.col("number") - before - 1).alias("missing"),
        F.col("prev.latest").alias("last_before"),
        F.col("earliest").alias("first_after"),
    )
