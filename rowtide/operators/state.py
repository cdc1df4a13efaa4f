"""Table state rebuilt from the change log.

The log holds every row version; these operators fold it by natural key
(table name, row key) in log-position order.  Folding uses aggregates that
combine map-side (``max_by`` / ``min_by`` over the position), so a row key
holding a large share of all changes is reduced in every map task before
the shuffle and never gathered into one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.convert import utc_literal
from rowtide.operators.envelope import NATURAL_KEY, POSITION, position
from rowtide.operators.sequence import sequence

STATE_COLUMNS = ["table_name", "row_key", "image", "last_op", "commit_ts", "versions"]


def current_state(changes: DataFrame) -> DataFrame:
    """Latest version per natural key, deleted keys removed.

    ``changes`` must be distinct changes.  Output: ``table_name, row_key,
    image`` (after image), ``last_op``, ``commit_ts`` and ``versions`` (the
    key's number of distinct changes).
    """
    last = F.max_by(F.struct("op", "after", "commit_ts"), position())
    folded = changes.groupBy(*NATURAL_KEY).agg(last.alias("_last"), F.count(F.lit(1)).alias("versions"))
    return folded.where(F.col("_last.op") != "d").select(
        *NATURAL_KEY,
        F.col("_last.after").alias("image"),
        F.col("_last.op").alias("last_op"),
        F.col("_last.commit_ts").alias("commit_ts"),
        "versions",
    )


def state_as_of(changes: DataFrame, as_of: datetime) -> DataFrame:
    """The tables as they stood at ``as_of`` (UTC): only changes committed by then."""
    return current_state(changes.where(F.col("commit_ts") <= utc_literal(as_of)))


def net_changes(changes: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """The rows that differ between two moments, with their images then and now.

    ``change`` is ``insert``, ``update`` or ``delete``; ``before`` and ``after`` are null where
    the row is absent.  Both states come from one pass over the log.  Images are
    equal when they have the same members with the same text; a null member is
    not an absent one.
    """
    known = lambda moment: F.max_by(F.struct("op", "after"), F.when(F.col("commit_ts") <= utc_literal(moment), position()))
    image = lambda last: F.when(F.col(last)["op"] != "d", F.col(last)["after"])
    states = changes.groupBy(*NATURAL_KEY).agg(known(start).alias("_old"), known(end).alias("_new"))
    states = states.select(*NATURAL_KEY, image("_old").alias("before"), image("_new").alias("after"))
    members = lambda name: F.array_sort(F.map_entries(name))
    change = F.when(F.col("before").isNull(), "insert").when(F.col("after").isNull(), "delete").otherwise("update")
    return states.where(~members("before").eqNullSafe(members("after"))).select(*NATURAL_KEY, change.alias("change"), "before", "after")


def key_lifecycles(changes: DataFrame) -> DataFrame:
    """Per natural key: first op, first and last commit, counts, deleted flag."""
    pos = position()
    return changes.groupBy(*NATURAL_KEY).agg(
        F.min_by("op", pos).alias("first_op"),
        F.min_by("commit_ts", pos).alias("first_ts"),
        F.max_by("commit_ts", pos).alias("last_ts"),
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("op") == "u", 1)).alias("updates"),
        (F.max_by("op", pos) == "d").alias("deleted"),
    )


def version_history(changes: DataFrame) -> DataFrame:
    """Row versions with validity ranges, one per non-delete change.

    ``version`` numbers a key's non-delete changes from 1; ``valid_to`` is
    the commit time of the key's next change of any op (a delete closes a
    version and opens none); ``is_current`` marks open versions.
    """
    seq = sequence(
        changes,
        keys=NATURAL_KEY,
        order=POSITION,
        bucket="binlog_file",
        carry=["commit_ts"],
        counts={"version": F.col("op") != "d"},
    )
    return seq.where(F.col("op") != "d").select(
        *NATURAL_KEY,
        F.col("version").cast("int").alias("version"),
        "op",
        F.col("after").alias("image"),
        F.col("commit_ts").alias("valid_from"),
        F.col("next.commit_ts").alias("valid_to"),
        F.col("next").isNull().alias("is_current"),
    )


def top_changed_keys(changes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most changed natural keys per table, ties by row key text.

    Counting combines map-side; the rank filter lets Spark keep only ``k``
    rows per table in each task before the final shuffle.
    """
    from pyspark.sql import Window

    counts = changes.groupBy(*NATURAL_KEY).agg(F.count(F.lit(1)).alias("changes"))
    w = Window.partitionBy("table_name").orderBy(F.col("changes").desc(), F.col("row_key").asc())
    return counts.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= k).select(
        "table_name", "row_key", "changes", F.col("rank").cast("int").alias("rank")
    )
