"""When changes landed, from the log of landing batches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.functions.convert import utc_literal
from rowtide.operators.asof import as_of
from rowtide.operators.records import OFFSET_SLICE
from rowtide.operators.sequence import sequence
from rowtide.session import materialize

PARTITION = ["topic", "partition"]


def _sliced(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_slice", F.expr(f"offset div {OFFSET_SLICE}"))


def landed_stretches(batches: DataFrame) -> DataFrame:
    """Offset ranges that do not overlap, with the earliest time at which a batch wrote them.

    ``topic, partition, offset, landed_at``: a stretch begins at ``offset`` and ends
    where the next one begins; ``landed_at`` is NULL for gaps between batches.  The
    ends of all batches are numbered in order, and a batch counts for each
    stretch between its own two.
    """
    once = batches.where("first_offset <= last_offset").groupBy(*PARTITION, "first_offset", "last_offset").agg(F.min("landed_at").alias("landed_at"))
    once = materialize(once.withColumn("end", F.col("last_offset") + 1), "batches")
    edges = once.select(*PARTITION, F.explode(F.array("first_offset", "end")).alias("offset")).distinct()
    numbered = materialize(sequence(_sliced(edges), PARTITION, ["offset"], "_slice", counts={"number": F.lit(True)}).drop("_slice"), "edges")
    place = lambda column, name: numbered.select(*PARTITION, F.col("offset").alias(column), F.col("number").alias(name))
    placed = once.join(place("first_offset", "low"), [*PARTITION, "first_offset"]).join(place("end", "high"), [*PARTITION, "end"])
    covered = placed.select(*PARTITION, F.explode(F.sequence("low", F.col("high") - 1)).alias("number"), "landed_at")
    earliest = covered.groupBy(*PARTITION, "number").agg(F.min("landed_at").alias("landed_at"))
    return numbered.join(earliest, [*PARTITION, "number"], "left").select(*PARTITION, "offset", "landed_at")


def landing_times(changes: DataFrame, batches: DataFrame) -> DataFrame:
    """Add ``landed_at``, when the first batch that holds a record's offset was written; NULL if none does."""
    stretches = _sliced(landed_stretches(batches))
    found = as_of(_sliced(changes), stretches, PARTITION, ["offset"], "_slice", F.struct("landed_at"), "_stretch")
    return found.withColumn("landed_at", F.col("_stretch.landed_at")).drop("_stretch", "_slice")


def landing_freshness(changes: DataFrame, batches: DataFrame, moment: datetime) -> DataFrame:
    """Per table, the age of its newest landed hour and the delay from commit to landing, as of ``moment``.

    ``changes`` has ``topic, partition, offset, table_name, commit_ts``.  Copies of one
    record count once.  What no batch had written by then is pending.
    """
    at = utc_literal(moment)
    own = changes.where(F.col("commit_ts") < at).select(*PARTITION, "offset", "table_name", "commit_ts")
    landed = landing_times(materialize(own.dropDuplicates([*PARTITION, "offset"]), "committed"), batches.where(F.col("landed_at") <= at))
    lag = F.unix_micros("landed_at") - F.unix_micros("commit_ts")
    newest = F.date_trunc("hour", F.max(F.when(F.col("landed_at").isNotNull(), F.col("commit_ts"))))
    report = landed.groupBy("table_name").agg(
        newest.alias("newest_hour"), (F.avg(lag) / 1e6).alias("mean_lag_s"), (F.max(lag) / 1e6).alias("max_lag_s"), F.count_if(F.col("landed_at").isNull()).alias("pending")
    )
    age = (F.unix_micros(at) - F.unix_micros("newest_hour")) / 3.6e9
    return report.select("table_name", "newest_hour", age.alias("age_h"), "mean_lag_s", "max_lag_s", "pending")
