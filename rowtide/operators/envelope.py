"""Decode message records into change envelopes.

A record's value is UTF-8 JSON holding the envelope ``{before, after,
source, op, ts_ms, transaction}``, either bare or wrapped as ``{"schema":
..., "payload": <envelope>}``.  The value is parsed as the single item of an
array, which rejects cut-short values and anything after the object.  The text
of a ``payload`` object is parsed once more.  Each parse result is materialised
through a generator (``explode`` of a one-item array), so later filters on
envelope fields do not re-run the JSON parser.  Numbers that the parser would
write differently, such as ``1.10``, are quoted first and so keep their text.

Values that are not one whole JSON object are flagged ``corrupt`` through the
parser instead of failing the job; a NULL value is a
tombstone.  Row images stay ``map<string,string>`` of JSON text forms, which
keeps unknown or dropped columns harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.convert import millis_to_timestamp
from rowtide.functions.json import compact_json, decoded_text, unwrap_object

CHANGE_OPS = ["c", "u", "d", "r"]

_ENVELOPE_FIELDS = (
    "before map<string,string>, after map<string,string>, source map<string,string>, "
    "op string, ts_ms string, transaction map<string,string>"
)
VALUE_SCHEMA = f"array<struct<payload: string, {_ENVELOPE_FIELDS}>>"
#: Whether a text may hold a number with a fraction, an exponent or over 18 digits: most have none.
_LONG_NUMBER = r"[0-9](?:[.eE][0-9+-][0-9eE+-]*+\s*+[,}\]]|[0-9]{18})"
#: Strings, whole numbers of up to 18 digits and all else, then a valid number of another form, which ends a value.
_EXACT_NUMBER = (
    r'\G((?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9-]++|-?+[0-9]{1,18}+(?![0-9.eE]))*+)'
    r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?=\s*+[,}\]])"
)

#: Columns added by :func:`decode_messages`.
ENVELOPE_COLUMNS = [
    "tombstone", "corrupt", "wrapped", "op", "before", "after", "source", "ts_ms", "transaction",
]


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add envelope columns to message records, never failing on bad input.

    Adds ``tombstone`` (value is NULL), ``corrupt`` (value present but not a
    JSON object), ``wrapped`` (schema wrapper present), and the envelope
    members ``op``, ``before``, ``after``, ``source``, ``ts_ms`` (bigint) and
    ``transaction``.  Tombstones and corrupt records carry NULL envelope
    members, even when a cut-short value starts with readable members.
    Schema-change records decode with NULL ``op`` and images.
    """
    text = decoded_text("value")
    exact = F.when(text.rlike(_LONG_NUMBER), F.regexp_replace(text, _EXACT_NUMBER, '$1"$2"')).otherwise(text)
    parsed = F.from_json(F.concat(F.lit("["), exact, F.lit("]")), VALUE_SCHEMA)
    df = messages.select("*", F.explode(F.array(parsed)).alias("_items"))
    first = F.when(F.size("_items") == 1, F.get("_items", F.lit(0)))
    inner = F.when(F.startswith(first["payload"], F.lit("{")), F.from_json(first["payload"], f"struct<{_ENVELOPE_FIELDS}>"))
    df = df.select("*", F.explode(F.array(F.struct(first.alias("outer"), inner.alias("inner")))).alias("_env"))
    tombstone = F.col("value").isNull()
    ok = (~tombstone) & F.col("_env.outer").isNotNull()
    wrapped = ok & F.col("_env.inner").isNotNull()

    def member(name: str) -> Column:
        return F.when(ok, F.when(wrapped, F.col("_env.inner")[name]).otherwise(F.col("_env.outer")[name]))

    return df.select(
        *[c for c in messages.columns],
        tombstone.alias("tombstone"),
        ((~tombstone) & ~ok).alias("corrupt"),
        F.coalesce(wrapped, F.lit(False)).alias("wrapped"),
        member("op").alias("op"),
        member("before").alias("before"),
        member("after").alias("after"),
        member("source").alias("source"),
        member("ts_ms").try_cast("bigint").alias("ts_ms"),
        member("transaction").alias("transaction"),
    )


def row_key_json(key: Column | str = "key") -> Column:
    """The record's row key as compact JSON, schema wrapper removed (expression form).

    Wrapped and bare forms of one key give the same text (member order kept).
    :func:`with_row_key` computes the same value with each parse run once.
    """
    return unwrap_object(compact_json(decoded_text(key)))


def with_row_key(df: DataFrame, key: str = "key", out: str = "row_key") -> DataFrame:
    """Add the compact row-key JSON, parsing the key text exactly twice per row.

    Each parse result is materialised through a one-row generator, so the
    later references to it do not re-run the JSON parser.
    """
    cols = df.columns
    arr = F.from_json(F.concat(F.lit("["), decoded_text(key), F.lit("]")), "array<string>")
    step = df.select("*", F.inline_outer(F.array(F.struct(arr.alias("_karr")))))
    first = F.get(F.col("_karr"), 0)
    whole = F.when((F.size("_karr") == 1) & F.startswith(first, F.lit("{")), first)
    step = step.select(*cols, whole.alias("_kwhole"))
    payload = F.from_json(F.col("_kwhole"), "struct<payload: string>").getField("payload")
    step = step.select("*", F.inline_outer(F.array(F.struct(payload.alias("_kpayload")))))
    unwrapped = F.when(F.startswith(F.col("_kpayload"), F.lit("{")), F.col("_kpayload")).otherwise(F.col("_kwhole"))
    return step.select(*cols, unwrapped.alias(out))


def with_change_fields(decoded: DataFrame) -> DataFrame:
    """Add the identity and position of each change.

    ``table_name`` is ``source.db + '.' + source.table``; ``row_key`` the
    compact key JSON; the log position is ``binlog_file`` (text),
    ``binlog_pos`` and ``binlog_row``, which orders all changes by commit;
    ``commit_ts`` is ``source.ts_ms`` and ``capture_ts`` the envelope
    ``ts_ms``, both as UTC timestamps.
    """
    src = F.col("source")
    return with_row_key(decoded).select(
        "*",
        F.concat_ws(".", src["db"], src["table"]).alias("table_name"),
        src["file"].alias("binlog_file"),
        src["pos"].try_cast("bigint").alias("binlog_pos"),
        src["row"].try_cast("int").alias("binlog_row"),
        src["ts_ms"].try_cast("bigint").alias("commit_ms"),
    ).select(
        *[c for c in decoded.columns], "table_name", "row_key", "binlog_file", "binlog_pos", "binlog_row",
        "commit_ms",
        millis_to_timestamp("commit_ms").alias("commit_ts"),
        millis_to_timestamp("ts_ms").alias("capture_ts"),
    )


def change_records(messages: DataFrame) -> DataFrame:
    """Decoded records whose envelope ``op`` is c, u, d or r, with change fields.

    Tombstones, corrupt values and schema-change records are left out.
    Repeated and republished copies are kept; see :func:`distinct_changes`.
    """
    return with_change_fields(decode_messages(messages).where(F.col("op").isin(CHANGE_OPS)))


#: Columns that identify one change: a republished copy shares all of them.
CHANGE_ID = ["topic", "row_key", "binlog_file", "binlog_pos", "binlog_row"]
#: The natural key of a row: its table and its row key.
NATURAL_KEY = ["table_name", "row_key"]
#: Log-position columns, in ordering significance.
POSITION = ["binlog_file", "binlog_pos", "binlog_row"]


def position() -> Column:
    """Orderable log position ``(file, pos, row)``."""
    return F.struct(*[F.col(c) for c in POSITION])


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per distinct change: repeated and republished copies collapse.

    Copies share topic, row key and log position and carry identical
    content.  ``dropDuplicates`` combines map-side, and its key includes the log
    position, so a hot row key spreads over many reducers.
    """
    return changes.dropDuplicates(CHANGE_ID)
