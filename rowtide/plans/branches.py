"""Queries over the topics of many small branch servers, whose logs have gaps, new snapshots and wrong keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.convert import millis_to_timestamp
from rowtide.operators import keys, resets
from rowtide.operators.envelope import change_records, decode_messages
from rowtide.session import pin_utc, table_path
from rowtide.sources.topics import read_messages

#: Key columns of each table with their types, in the order in which keys are written.
BRANCH_KEYS = {"stock.items": {"item_id": "bigint"}, "stock.moves": {"warehouse": "string", "move_no": "bigint"}}


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_messages(spark, table_path(tables_dir, "branch_messages"))


def _image_key(table: Column, tables: dict[str, dict[str, str]]) -> Column:
    """The key columns of a row image as compact JSON."""
    image, out = F.coalesce("after", "before"), F.lit(None)
    for name, columns in tables.items():
        key = F.struct(*[image[c].try_cast(kind).alias(c) for c, kind in columns.items()])
        out = F.when(table == name, F.to_json(key, {"ignoreNullFields": "false"})).otherwise(out)
    return out


def rebuild_after_resnapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows of all branches, without those that were deleted while the log had gaps.

    Message keys may be wrong there, so rows are named by their images.
    """
    source = F.col("source")
    changes = decode_messages(_messages(spark, tables_dir)).select(
        "topic", "op", "after", _image_key(F.concat_ws(".", source["db"], source["table"]), BRANCH_KEYS).alias("row_key"),
        source["file"].alias("binlog_file"), source["pos"].try_cast("bigint").alias("binlog_pos"), source["row"].try_cast("int").alias("binlog_row"),
        source["snapshot"].alias("snapshot"), millis_to_timestamp(source["ts_ms"]).alias("commit_ts"),
    )
    return resets.current_rows_after_resets(changes)


def key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes whose message key isn't that of their row image: a merge by message key would go wrong there."""
    found = keys.key_conflicts(change_records(_messages(spark, tables_dir)), {t: list(columns) for t, columns in BRANCH_KEYS.items()})
    return found.select("topic", "partition", "offset", "table_name", "op", "message_key", "image_key")
