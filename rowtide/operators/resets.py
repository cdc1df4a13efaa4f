"""Table state from logs that lost changes and were mended by truncates and new snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.envelope import CHANGE_OPS, POSITION, position


def current_rows_after_resets(changes: DataFrame) -> DataFrame:
    """The last image of each row that no later reset of its topic voids, deleted rows left out.

    ``changes`` has ``topic, row_key, op, after, commit_ts``, the log position and
    ``snapshot``.  A reset is a truncate, or a snapshot that was finished: its
    reads share one position, and one of them is marked ``last``.  It voids what
    lies below its position.  A snapshot that was broken off voids nothing, and
    its reads count as changes.  At one position a read outranks other changes,
    since it shows the row as it stood there.

    Both groupings combine map-side, so copies and hot rows cost little.
    """
    finished = (F.col("op") == "t") | ((F.col("op") == "r") & (F.col("snapshot") == "last"))
    resets = changes.where(finished).groupBy("topic").agg(F.max(position()).alias("_reset"))
    rank = F.struct(*POSITION, (F.col("op") == "r").alias("read"))
    last = F.max_by(F.struct("op", "after", "commit_ts"), rank).alias("last")
    rows = changes.where(F.col("op").isin(CHANGE_OPS)).groupBy("topic", "row_key").agg(last, F.max(position()).alias("_at"))
    valid = rows.join(resets, "topic", "left").where("(_reset is null or _at >= _reset) and last.op <> 'd'")
    return valid.select("topic", "row_key", F.col("last.after").alias("image"), F.col("last.commit_ts").alias("commit_ts"))
