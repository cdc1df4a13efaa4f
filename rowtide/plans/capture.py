"""Capture queries over the two copies of the products table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.operators import capture as cap
from rowtide.plans.common import SERVER, table

KEYS = ["product_code"]
DB, TABLE = "shop", "products"
#: NOT NULL columns of shop.products (its table definition).
PRODUCTS_NOT_NULL = [
    "product_code", "product_name", "product_scale", "product_vendor", "quantity_in_stock", "buy_price",
    "last_modified",
]
#: When the early and late copies were taken.
EARLY_AT = datetime(2024, 1, 1, tzinfo=timezone.utc)
LATE_AT = datetime(2024, 4, 1, tzinfo=timezone.utc)


def _copies(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, tables_dir, "product_rows_early"), table(spark, tables_dir, "product_rows_late")


def capture_product_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert, update and delete events between the early and late products copies."""
    old, new = _copies(spark, tables_dir)
    return cap.capture_changes(old, new, KEYS)


def snapshot_product_table(spark: SparkSession, tables_dir: str, snapshot_ts: datetime = EARLY_AT) -> DataFrame:
    """The early products copy as snapshot-read events."""
    old, _ = _copies(spark, tables_dir)
    return cap.snapshot_table(old, snapshot_ts)


def _ts_ms(at: datetime) -> int:
    return int(at.timestamp() * 1000)


def publish_product_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product changes as topic records with a tombstone after every delete."""
    old, new = _copies(spark, tables_dir)
    ch = cap.capture_changes(old, new, KEYS)
    return cap.publish(ch, old.schema, KEYS, SERVER, DB, TABLE, _ts_ms(LATE_AT))


def wrap_with_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product change events as schema-wrapped JSON values."""
    old, new = _copies(spark, tables_dir)
    ch = cap.capture_changes(old, new, KEYS)
    enc = cap.encode_envelopes(ch, old.schema, SERVER, DB, TABLE, _ts_ms(LATE_AT))
    schema_json = cap.envelope_schema(old.schema, PRODUCTS_NOT_NULL, SERVER, DB, TABLE)
    return enc.select("product_code", "op", cap.wrap_with_schema(enc, schema_json).alias("value"))


def roundtrip_capture_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture, publish, decode and apply product changes to the early copy.

    The result equals the late copy when every stage is lossless.
    """
    old, new = _copies(spark, tables_dir)
    ch = cap.capture_changes(old, new, KEYS)
    records = cap.publish(ch, old.schema, KEYS, SERVER, DB, TABLE, _ts_ms(LATE_AT))
    decoded = cap.decode_published(records, old.schema, KEYS)
    return cap.apply_changes(old, decoded, KEYS).select(*[F.col(c) for c in old.columns])


#: Reference SQL (DuckDB): the early products copy as snapshot-read events.
SNAPSHOT_PRODUCT_TABLE_SQL = """
SELECT 'r' AS op, TIMESTAMP '2024-01-01 00:00:00' AS snapshot_ts, * FROM product_rows_early
"""
