"""Reports on the topics and the change log: volume, lag, health, filters."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.json import bare_text, decoded_text
from rowtide.operators import filters, freshness, records
from rowtide.operators.envelope import NATURAL_KEY, decode_messages
from rowtide.plans.common import DECODED_RECORDS_SQL, changes, decoded, distinct, messages, table
from rowtide.session import new_work_dir, pin_utc, ship_package, table_path
from rowtide.sources.topics import MESSAGE_COLUMNS, read_messages
from rowtide.sources.topics import replay_topic as replay


def topic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which topics exist and what each partition holds."""
    return records.topic_summary(messages(spark, tables_dir))


def duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records exported more than once (same topic, partition and offset)."""
    return records.duplicate_records(messages(spark, tables_dir))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holes in each topic partition's offsets."""
    return records.offset_gaps(messages(spark, tables_dir))


def gtid_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions of the branch servers that the capture never published."""
    pin_utc(spark)
    return records.gtid_gaps(decode_messages(read_messages(spark, table_path(tables_dir, "branch_messages"))))


def compacted_topic_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a log-compacted topic would retain."""
    return records.compacted_topic_view(messages(spark, tables_dir))


def replay_topic(spark: SparkSession, tables_dir: str, topic: str = "mysqlsrv.shop.orders",
                 start="earliest") -> DataFrame:
    """One topic as a bounded table from its oldest record or given offsets."""
    return replay(messages(spark, tables_dir), topic, start)


def parse_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record decoded into envelope columns; bad values flagged, not fatal."""
    return decoded(spark, tables_dir).select(
        "topic", "partition", "offset", "tombstone", "corrupt", "wrapped", "op",
        "before", "after", "source", "ts_ms", F.col("transaction")["id"].alias("transaction_id"),
    )


def change_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operation, times, origin, position, transaction and statement per change."""
    src = F.col("source")
    return changes(spark, tables_dir).select(
        "topic", "partition", "offset", "op", "capture_ts", "commit_ts",
        src["name"].alias("server"), src["db"].alias("db"), src["table"].alias("table_name"),
        src["snapshot"].alias("snapshot"), "binlog_file", "binlog_pos", "binlog_row",
        src["gtid"].alias("gtid"), src["query"].alias("query"),
        F.col("transaction")["id"].alias("transaction_id"),
    )


def landing_freshness(spark: SparkSession, tables_dir: str, as_of: datetime = datetime(2024, 6, 1)) -> DataFrame:
    """Per table, how old its newest landed hour is and how long changes take to land."""
    return freshness.landing_freshness(changes(spark, tables_dir), table(spark, tables_dir, "landing_batches"), as_of)


def write_bare_messages(records_: DataFrame, output: str, tombstones: bool = False) -> None:
    """Write topic records with bare JSON text into ``output/kind=bare``, and corrupt ones as they came into ``output/kind=corrupt``.

    Keys and values lose their schema wrappers, and nothing inside them changes.
    The null values that follow deletes are left out unless ``tombstones`` is set;
    a topic needs them for log compaction.
    """
    ship_package(records_.sparkSession)
    decoded_ = decode_messages(records_)
    if not tombstones:
        decoded_ = decoded_.where(~F.col("tombstone"))
    kind = F.when(F.col("corrupt"), "corrupt").otherwise("bare").alias("kind")
    text = lambda name: F.when(F.col("corrupt"), decoded_text(name)).otherwise(bare_text(decoded_text(name))).alias(name)
    decoded_.select("topic", "partition", "offset", text("key"), text("value"), kind).write.partitionBy("kind").parquet(output)


def republish_bare_topics(spark: SparkSession, tables_dir: str, tombstones: bool = False) -> DataFrame:
    """All topics as bare JSON messages; corrupt records are set aside in a table of their own."""
    output = f"{new_work_dir(spark, 'bare-topics')}/messages"
    write_bare_messages(messages(spark, tables_dir), output, tombstones)
    written = spark.read.schema("topic string, partition int, offset bigint, key string, value string, kind string").parquet(output)
    return written.where("kind = 'bare'").drop("kind")


def include_databases(spark: SparkSession, tables_dir: str, patterns: list[str] | None = None) -> DataFrame:
    """Records of databases on the include list (default shop and ops)."""
    return filters.include_databases(decoded(spark, tables_dir), patterns).select(*MESSAGE_COLUMNS)


def include_tables(spark: SparkSession, tables_dir: str, patterns: list[str] | None = None) -> DataFrame:
    """Records of tables on the include list (default shop.customers, shop.orders)."""
    return filters.include_tables(decoded(spark, tables_dir), patterns).select(*MESSAGE_COLUMNS)


def retain_changes(spark: SparkSession, tables_dir: str, as_of: datetime = datetime(2024, 5, 31),
                   days: int = 90) -> DataFrame:
    """Records inside the retention period ending at ``as_of``."""
    return filters.retain_changes(decoded(spark, tables_dir), as_of, days).select(*MESSAGE_COLUMNS)


def dedupe_republished(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change, tombstone and other record once, at its first delivery."""
    return records.dedupe_republished(decoded(spark, tables_dir))


def republish_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where a connector restart published changes again."""
    return records.republish_bursts(changes(spark, tables_dir))


def capture_lag_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit-to-capture and capture-to-topic lag per topic (snapshot reads excluded)."""
    c = changes(spark, tables_dir).where(F.col("op") != "r")
    capture = F.col("ts_ms") - F.col("commit_ms")
    delivery = F.unix_millis(F.col("timestamp")) - F.col("ts_ms")
    return c.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg(capture).alias("avg_capture_lag_ms"),
        F.max(capture).alias("max_capture_lag_ms"),
        F.avg(delivery).alias("avg_delivery_lag_ms"),
        F.max(delivery).alias("max_delivery_lag_ms"),
    )


def approx_lag_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 100_000) -> DataFrame:
    """Median and tail delivery lag per topic from a mergeable quantile sketch."""
    c = changes(spark, tables_dir).where(F.col("op") != "r")
    delivery = F.unix_millis(F.col("timestamp")) - F.col("ts_ms")
    q = F.percentile_approx(delivery, [0.5, 0.9, 0.99], accuracy)
    return c.groupBy("topic").agg(F.count(F.lit(1)).alias("records"), q.alias("_q")).select(
        "topic", "records",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def approx_distinct_keys(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct row keys per topic from a HyperLogLog++ sketch (about 1% error)."""
    return changes(spark, tables_dir).groupBy("topic").agg(
        F.approx_count_distinct("row_key", rsd).cast("double").alias("distinct_keys")
    )


def approx_hot_keys(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Heavy-hitter keys per table: every key with at least ``min_share`` of its table.

    Counts are exact; they are combined map-side, so a hot key costs one
    counter per task.  Table totals are summed from the per-key counts, so
    the log is scanned and decoded once.
    """
    per_key = changes(spark, tables_dir).groupBy(*NATURAL_KEY).agg(F.count(F.lit(1)).alias("n"))
    totals = per_key.groupBy("table_name").agg(F.sum("n").alias("total"))
    return per_key.join(totals, "table_name").where(F.col("n") >= F.col("total") * min_share).select(
        "table_name", "row_key", F.col("n").cast("double").alias("est_changes")
    )


def changes_per_table_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct changes per table, UTC commit hour and operation."""
    return hourly_changes_by_op(distinct(spark, tables_dir))


def hourly_changes_by_op(distinct_changes: DataFrame) -> DataFrame:
    return distinct_changes.groupBy(
        "table_name", F.date_trunc("hour", F.col("commit_ts")).alias("hour"), "op"
    ).agg(F.count(F.lit(1)).alias("changes"))


def transaction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, tables and commit span of each source transaction."""
    c = distinct(spark, tables_dir).where(F.col("transaction").isNotNull())
    return c.groupBy(F.col("transaction")["id"].alias("transaction_id")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.array_sort(F.collect_set("table_name")).alias("tables"),
        F.min("commit_ts").alias("first_commit"),
        F.max("commit_ts").alias("last_commit"),
        F.max(F.col("transaction")["total_order"].try_cast("bigint")).alias("max_total_order"),
    )




#: Reference SQL (DuckDB): per topic partition record counts and ranges.
TOPIC_SUMMARY_SQL = """
SELECT topic, "partition", count(*) AS records, count(DISTINCT "offset") AS distinct_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(*) FILTER (WHERE value IS NULL) AS tombstones
FROM topic_messages GROUP BY topic, "partition"
"""

#: Reference SQL (DuckDB): offsets carried by more than one row.
DUPLICATE_RECORDS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM topic_messages GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

#: Reference SQL (DuckDB): holes between consecutive distinct offsets.
OFFSET_GAPS_SQL = """
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM (SELECT topic, "partition", "offset",
             lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages))
WHERE nxt > "offset" + 1
"""

#: Reference SQL (DuckDB): the orders topic from its earliest record.
REPLAY_TOPIC_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM topic_messages WHERE topic = 'mysqlsrv.shop.orders'
"""

#: Reference SQL (DuckDB): capture and delivery lag per topic.
CAPTURE_LAG_BY_TOPIC_SQL = DECODED_RECORDS_SQL + """
SELECT topic, count(*) AS records,
       avg(ts_ms - commit_ms) AS avg_capture_lag_ms, max(ts_ms - commit_ms) AS max_capture_lag_ms,
       avg(epoch_ms("timestamp") - ts_ms) AS avg_delivery_lag_ms,
       max(epoch_ms("timestamp") - ts_ms) AS max_delivery_lag_ms
FROM changes WHERE op <> 'r' GROUP BY topic
"""

#: Reference SQL (DuckDB): distinct changes per table, commit hour and op.
CHANGES_PER_TABLE_HOUR_SQL = DECODED_RECORDS_SQL + """
SELECT table_name, date_trunc('hour', commit_ts) AS hour, op, count(*) AS changes
FROM distinct_changes GROUP BY ALL
"""

#: Reference SQL (DuckDB): size, tables and span of each transaction.
TRANSACTION_SUMMARY_SQL = DECODED_RECORDS_SQL + """
SELECT transaction_id, count(*) AS changes, list_sort(list(DISTINCT table_name)) AS tables,
       min(commit_ts) AS first_commit, max(commit_ts) AS last_commit,
       max(TRY_CAST(envelope ->> '$.transaction.total_order' AS BIGINT)) AS max_total_order
FROM distinct_changes WHERE json_type(envelope, '$.transaction') = 'OBJECT'
GROUP BY transaction_id
"""

#: Reference SQL (DuckDB): envelope metadata of every change record.
CHANGE_METADATA_SQL = DECODED_RECORDS_SQL + """
SELECT topic, "partition", "offset", op, make_timestamp(ts_ms * 1000) AS capture_ts, commit_ts,
       envelope ->> '$.source.name' AS server, envelope ->> '$.source.db' AS db,
       envelope ->> '$.source.table' AS table_name, envelope ->> '$.source.snapshot' AS snapshot,
       binlog_file, binlog_pos, binlog_row, envelope ->> '$.source.gtid' AS gtid,
       envelope ->> '$.source.query' AS query, transaction_id
FROM changes
"""

#: Reference SQL (DuckDB): records of the shop and ops databases.
INCLUDE_DATABASES_SQL = DECODED_RECORDS_SQL + """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM records
WHERE regexp_full_match(CASE WHEN tombstone OR corrupt THEN split_part(topic, '.', 2)
                             ELSE envelope ->> '$.source.db' END, 'shop|ops')
"""

#: Reference SQL (DuckDB): records inside the 90 days up to 2024-05-31.
RETAIN_CHANGES_SQL = DECODED_RECORDS_SQL + """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM records
WHERE coalesce(make_timestamp(ts_ms * 1000), timezone('UTC', "timestamp")) >= TIMESTAMP '2024-03-02 00:00:00'
"""

#: Reference SQL (DuckDB): records of shop.customers and shop.orders.
INCLUDE_TABLES_SQL = DECODED_RECORDS_SQL + """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType FROM records
WHERE regexp_full_match(CASE WHEN tombstone OR corrupt THEN regexp_replace(topic, '^mysqlsrv\\.', '')
                             WHEN op IS NOT NULL AND (envelope ->> '$.source.table') IS NOT NULL THEN table_name
                        END, 'shop\\.customers|shop\\.orders')
"""

#: Reference SQL (DuckDB): change records published again after a restart.
REPUBLISH_BURSTS_SQL = DECODED_RECORDS_SQL + """
SELECT topic, "partition", count(*) AS republished, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM (SELECT *, min("offset") OVER (PARTITION BY topic, "partition", row_key, binlog_file, binlog_pos, binlog_row)
                 AS first_offset
      FROM changes)
WHERE "offset" > first_offset GROUP BY topic, "partition"
"""

#: Reference SQL (DuckDB): the latest record per raw key, tombstoned keys removed.
COMPACTED_TOPIC_VIEW_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestampType FROM (
  SELECT *, max("offset") OVER (PARTITION BY topic, "partition", key) AS last_offset FROM topic_messages)
WHERE key IS NULL OR ("offset" = last_offset AND value IS NOT NULL)
"""
