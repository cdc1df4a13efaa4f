"""Joins by time: each row with what another table's history said at that moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.operators.sequence import sequence


def as_of(facts: DataFrame, history: DataFrame, key: list[str], order: list[str], bucket: str, value: Column, out: str) -> DataFrame:
    """Add to each fact the ``value`` of the last history row of its key that is not later.

    Both tables have the columns ``key``, ``order`` and ``bucket`` (see ``sequence``).
    They are merged into one ordered sequence, so there is no range join, every
    fact comes out exactly once, and a hot key is spread by buckets.  ``out`` is
    NULL where there is no such row.
    """
    shared = list(dict.fromkeys([*key, *order, bucket]))
    told = history.dropna(subset=key).select(*shared, F.lit(0).alias("_kind"), value.alias("_told"))
    merged = facts.withColumn("_kind", F.lit(1)).unionByName(told, allowMissingColumns=True)
    seen = sequence(merged, key, [*order, "_kind"], bucket, last_seen={out: F.col("_told")})
    return seen.where("_kind = 1").select(*facts.columns, out)
