"""Row-image projections and typing.

Row images are ``map<string,string>``; these operators turn them into
flat, typed columns.  A missing member is NULL, an undeclared member is
ignored, and a value that does not convert is NULL (``try_`` casts), so a
bad value never stops a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.convert import decode_declared, int_value, iso_timestamp

#: The job table's columns as landed, in order, with their Spark types.
JOB_COLUMNS = [
    ("id", "int"),
    ("dag_id", "string"),
    ("state", "string"),
    ("job_type", "string"),
    ("start_date", "timestamp"),
    ("end_date", "timestamp"),
    ("latest_heartbeat", "timestamp"),
    ("executor_class", "string"),
    ("hostname", "string"),
    ("unixname", "string"),
]
PARTITION_COLUMNS = ["year", "month", "day", "hour"]
LANDED_SCHEMA = ", ".join(f"{n} {t}" for n, t in JOB_COLUMNS) + ", " + ", ".join(
    f"{p} string" for p in PARTITION_COLUMNS
)


def image_columns(image: Column | str, fields: list[str]) -> list[Column]:
    """One text column per named member of a row image (NULL when absent)."""
    img = F.col(image) if isinstance(image, str) else image
    return [img[f].alias(f) for f in fields]


def after_image(changes: DataFrame, fields: list[str], keep: list[str] | None = None) -> DataFrame:
    """Project the new row image into one string column per field."""
    return changes.select(*(keep or []), *image_columns("after", fields))


def before_image(changes: DataFrame, fields: list[str], keep: list[str] | None = None) -> DataFrame:
    """Project the old row image, which still holds a deleted row's values."""
    return changes.select(*(keep or []), *image_columns("before", fields))


def typed_job_columns(image: Column | str) -> list[Column]:
    """The ten job columns from a row image: int id, ISO times, text strings."""
    img = F.col(image) if isinstance(image, str) else image
    out = []
    for name, dtype in JOB_COLUMNS:
        if dtype == "int":
            out.append(int_value(img[name]).alias(name))
        elif dtype == "timestamp":
            out.append(iso_timestamp(img[name]).alias(name))
        else:
            out.append(img[name].alias(name))
    return out


def time_partitions(rows: DataFrame, column: str = "start_date") -> DataFrame:
    """Add zero-padded ``year, month, day, hour`` strings from a timestamp.

    Rendered in the session zone, which the jobs pin to UTC.
    """
    ts = F.col(column)
    return rows.select(
        "*",
        F.date_format(ts, "yyyy").alias("year"),
        F.date_format(ts, "MM").alias("month"),
        F.date_format(ts, "dd").alias("day"),
        F.date_format(ts, "HH").alias("hour"),
    )


def declared_columns(image: Column | str, columns: list[tuple[str, str, str | None]]) -> list[Column]:
    """Typed columns of a row image from declared ``(name, type, encoding)``."""
    img = F.col(image) if isinstance(image, str) else image
    return [decode_declared(img[n], t, e).alias(n) for n, t, e in columns]


def apply_row_schema(rows: DataFrame, columns: list[tuple[str, str, str | None]], image: str = "after",
                     keep: list[str] | None = None) -> DataFrame:
    """Type a row image by declared columns in one projection."""
    return rows.select(*(keep or []), *declared_columns(image, columns))
