"""Capture side: snapshots, change detection, encoding, routing and applying.

These rebuild, as Spark jobs, the data work a log-based capture connector
does: emit a table's rows as snapshot reads, derive insert/update/delete
events between two copies of a table, serialise them as JSON topic records
(bare or schema-wrapped, with tombstones after deletes), and apply decoded
events back onto a table.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.functions.convert import iso_timestamp, utc_literal

#: Timestamp text in change events: ISO-8601 UTC with microseconds and ``Z``.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def snapshot_table(rows: DataFrame, snapshot_ts: datetime) -> DataFrame:
    """A table's existing rows as snapshot-read events (``op = 'r'``)."""
    return rows.select(F.lit("r").alias("op"), utc_literal(snapshot_ts).alias("snapshot_ts"), *rows.columns)


def capture_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Insert, update and delete events between two copies of a table.

    A full outer join on the primary key pairs each row with its other
    version; a row counts as updated when any column differs null-safely.
    Output: ``op``, the key columns, and ``before``/``after`` row structs.
    Two copies yield net changes only: versions between them are not seen.
    """
    cols = [c for c in old.columns]
    o = old.select(*[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("_o"))
    n = new.select(*[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("_n"))
    cond = [o[f"o_{k}"] == n[f"n_{k}"] for k in keys]
    j = o.join(n, cond, "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    before = F.struct(*[F.col(f"o_{c}").alias(c) for c in cols])
    after = F.struct(*[F.col(f"n_{c}").alias(c) for c in cols])
    op = F.when(F.col("_o").isNull(), "c").when(F.col("_n").isNull(), "d").when(~same, "u")
    return j.select(
        op.alias("op"),
        *[F.coalesce(F.col(f"n_{k}"), F.col(f"o_{k}")).alias(k) for k in keys],
        F.when(F.col("_o").isNotNull(), before).alias("before"),
        F.when(F.col("_n").isNotNull(), after).alias("after"),
    ).where(F.col("op").isNotNull())


def _event_value(field: T.StructField, col: Column) -> Column:
    """A column as written inside a change event."""
    dt = field.dataType
    if isinstance(dt, T.DecimalType):
        return col.cast("string")
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(col, EVENT_TIME_FORMAT)
    if isinstance(dt, T.DateType):
        return F.unix_date(col)
    return col


def event_image(image: str, schema: T.StructType) -> Column:
    """A row struct with event encodings (decimal text, ISO UTC times); NULL stays NULL."""
    img = F.col(image)
    return F.when(img.isNotNull(), F.struct(*[_event_value(f, img[f.name]).alias(f.name) for f in schema.fields]))


def route_topic(server: str, db: str, table: str) -> str:
    """The topic of a table's changes: ``server.database.table``."""
    return f"{server}.{db}.{table}"


def encode_envelopes(changes: DataFrame, schema: T.StructType, server: str, db: str, table: str,
                     ts_ms: int) -> DataFrame:
    """Add ``envelope``: the bare JSON envelope of each change, NULL members kept."""
    source = F.struct(
        F.lit("mysql").alias("connector"), F.lit(server).alias("name"), F.lit(ts_ms).alias("ts_ms"),
        F.lit("false").alias("snapshot"), F.lit(db).alias("db"), F.lit(table).alias("table"),
    )
    txn = F.lit(None).cast("struct<id: string, total_order: bigint, data_collection_order: bigint>")
    env = F.struct(
        event_image("before", schema).alias("before"),
        event_image("after", schema).alias("after"),
        source.alias("source"),
        F.col("op").alias("op"),
        F.lit(ts_ms).alias("ts_ms"),
        txn.alias("transaction"),
    )
    return changes.select("*", F.to_json(env, {"ignoreNullFields": "false"}).alias("envelope"))


def message_key(keys: list[str]) -> Column:
    """JSON message key from the key columns."""
    return F.to_json(F.struct(*[F.col(k) for k in keys]), {"ignoreNullFields": "false"})


def publish(changes: DataFrame, schema: T.StructType, keys: list[str], server: str, db: str, table: str,
            ts_ms: int, tombstones: bool = True) -> DataFrame:
    """Topic records of change events: key, bare envelope, topic, and ``seq``.

    With ``tombstones`` each delete is followed by a record with the same key
    and a NULL value (``seq`` 1), so log compaction can drop the key; both
    come from one ``explode``, in a single pass.
    """
    enc = encode_envelopes(changes, schema, server, db, table, ts_ms)
    seqs = F.when((F.col("op") == "d") & F.lit(tombstones), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    out = enc.select("*", F.explode(seqs).alias("seq"))
    return out.select(
        F.lit(route_topic(server, db, table)).alias("topic"),
        message_key(keys).alias("key"),
        F.when(F.col("seq") == 0, F.col("envelope")).alias("value"),
        F.col("seq").cast("int").alias("seq"),
    )


_CONNECT_TYPES = {
    T.StringType: "string", T.IntegerType: "int32", T.LongType: "int64", T.ShortType: "int16",
    T.ByteType: "int8", T.BooleanType: "boolean", T.DoubleType: "double", T.FloatType: "float",
}


def _connect_field(f: T.StructField, optional: bool) -> dict:
    dt = f.dataType
    if isinstance(dt, T.DecimalType):
        return {"type": "string", "optional": optional, "field": f.name}
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return {"type": "string", "optional": optional, "field": f.name}
    if isinstance(dt, T.DateType):
        return {"type": "int32", "optional": optional, "field": f.name}
    return {"type": _CONNECT_TYPES.get(type(dt), "string"), "optional": optional, "field": f.name}


def envelope_schema(schema: T.StructType, required: list[str], server: str, db: str, table: str) -> str:
    """The JSON schema that describes a table's change envelope.

    Row fields are optional unless listed in ``required`` (the table's
    NOT NULL columns).
    """
    row_fields = [_connect_field(f, f.name not in required) for f in schema.fields]
    value_name = f"{server}.{db}.{table}.Value"
    source_fields = [
        {"type": "string", "optional": False, "field": "connector"},
        {"type": "string", "optional": False, "field": "name"},
        {"type": "int64", "optional": False, "field": "ts_ms"},
        {"type": "string", "optional": True, "field": "snapshot"},
        {"type": "string", "optional": False, "field": "db"},
        {"type": "string", "optional": True, "field": "table"},
    ]
    txn_fields = [
        {"type": "string", "optional": False, "field": "id"},
        {"type": "int64", "optional": False, "field": "total_order"},
        {"type": "int64", "optional": False, "field": "data_collection_order"},
    ]
    doc = {
        "type": "struct",
        "fields": [
            {"type": "struct", "fields": row_fields, "optional": True, "name": value_name, "field": "before"},
            {"type": "struct", "fields": row_fields, "optional": True, "name": value_name, "field": "after"},
            {"type": "struct", "fields": source_fields, "optional": False, "name": "source", "field": "source"},
            {"type": "string", "optional": False, "field": "op"},
            {"type": "int64", "optional": True, "field": "ts_ms"},
            {"type": "struct", "fields": txn_fields, "optional": True, "name": "transaction", "field": "transaction"},
        ],
        "optional": False,
        "name": f"{server}.{db}.{table}.Envelope",
    }
    return json.dumps(doc, separators=(",", ":"))


def wrap_with_schema(enveloped: DataFrame, schema_json: str) -> Column:
    """``{"schema": ..., "payload": <envelope>}`` text for each change."""
    return F.concat(F.lit('{"schema":' + schema_json + ',"payload":'), F.col("envelope"), F.lit("}"))


def decode_published(records: DataFrame, schema: T.StructType, keys: list[str]) -> DataFrame:
    """Parse published records back into typed changes (tombstones skipped)."""
    text_row = ", ".join(f"`{f.name}` string" for f in schema.fields)
    parsed = records.where(F.col("value").isNotNull()).select(
        F.from_json("value", f"struct<op: string, before: struct<{text_row}>, after: struct<{text_row}>>").alias("e"),
        F.from_json("key", ", ".join(f"`{k}` string" for k in keys)).alias("k"),
    )

    def typed(image: str) -> Column:
        img = F.col(f"e.{image}")
        parts = []
        for f in schema.fields:
            raw = img[f.name]
            if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
                val = iso_timestamp(raw).cast(f.dataType)
            elif isinstance(f.dataType, T.DateType):
                val = F.date_from_unix_date(raw.try_cast("int"))
            else:
                val = raw.try_cast(f.dataType)
            parts.append(val.alias(f.name))
        return F.when(img.isNotNull(), F.struct(*parts))

    return parsed.select(
        F.col("e.op").alias("op"),
        *[F.col(f"k.{k}").try_cast(schema[k].dataType).alias(k) for k in keys],
        typed("before").alias("before"), typed("after").alias("after"),
    )


def apply_changes(table: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Apply net changes to a table by key: c inserts, u replaces, d removes.

    ``changes`` holds at most one change per key (net changes between two
    copies).  A full outer join on the key; rows without a change pass
    through unchanged.
    """
    cols = table.columns
    t = table.select(*[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("_t"))
    ch = changes.select(*[F.col(k).alias(f"c_{k}") for k in keys], "op", "after")
    j = t.join(ch, [t[f"t_{k}"] == ch[f"c_{k}"] for k in keys], "full_outer")
    keep = F.col("op").isNull() | F.col("op").isin("c", "u", "r")
    return j.where(keep).select(*[
        F.when(F.col("op").isNull(), F.col(f"t_{c}")).otherwise(F.col("after")[c]).alias(c) for c in cols
    ])
