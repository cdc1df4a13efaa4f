"""Per-key sequences that stay balanced when one key is very hot.

Version chains, status periods and run detection need, for each change,
its neighbours in log-position order within its key, or a running count.
A plain window partitioned by the key sends every change of a hot key to
one task.  Here the window is partitioned by ``(key, bucket)`` instead,
where the bucket is an order-preserving coarse slice of the position (the
binlog file: a file holds a bounded amount of log, so no slice grows with
the data).  A small per-bucket summary, one row per ``(key, bucket)``,
carries neighbours and counts across slice edges, and is joined back.
The result is exact; no task holds more than one slice of one key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _key_join(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Left join on ``cols`` treating NULL keys as equal."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                           *[c for c in right.columns if c not in cols])
    cond = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols]
    return left.join(renamed, cond, "left").drop(*[f"_r_{c}" for c in cols])


def sequence(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: str,
    carry: list[str] | None = None,
    counts: dict[str, Column] | None = None,
    last_seen: dict[str, Column] | None = None,
    sums: dict[str, Column] | None = None,
    prev_name: str = "prev",
    next_name: str = "next",
) -> DataFrame:
    """Attach previous/next rows and running counts within each key.

    ``order`` must be unique within a key and ``bucket`` must not decrease
    along it.  ``carry`` columns of the neighbouring rows are attached as
    structs ``prev_name`` and ``next_name`` (NULL at the ends).  ``counts``
    maps an output name to a boolean condition; the output is the number of
    rows of the key up to and including this one where it holds.
    ``last_seen`` maps an output name to a column; the output is that
    column's last non-NULL value strictly before this row within the key.
    ``sums`` maps an output name to a whole number to add up like ``counts``.
    """
    carry = carry or []
    counts = {name: F.when(cond, 1).otherwise(0) for name, cond in (counts or {}).items()} | (sums or {})
    last_seen = last_seen or {}
    ordcol = F.struct(*[F.col(c) for c in order])
    work = df.select("*", ordcol.alias("_ord"))
    if carry:
        work = work.select("*", F.struct(*[F.col(c) for c in carry]).alias("_item"))
    for name, amount in counts.items():
        work = work.select("*", amount.alias(f"_c_{name}"))
    for name, val in last_seen.items():
        work = work.select("*", val.alias(f"_v_{name}"))

    w = Window.partitionBy(*keys, bucket).orderBy("_ord")
    w_run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = [c for c in work.columns]
    if carry:
        local += [F.lag("_item").over(w).alias("_prev_in"), F.lead("_item").over(w).alias("_next_in")]
    local += [F.sum(f"_c_{n}").over(w_run).alias(f"_l_{n}") for n in counts]
    w_before = w.rowsBetween(Window.unboundedPreceding, -1)
    local += [F.last(f"_v_{n}", ignorenulls=True).over(w_before).alias(f"_lv_{n}") for n in last_seen]
    work = work.select(*local)

    aggs = []
    if carry:
        aggs += [F.min_by("_item", "_ord").alias("_first"), F.max_by("_item", "_ord").alias("_last")]
    aggs += [F.sum(f"_c_{n}").alias(f"_b_{n}") for n in counts]
    aggs += [F.max_by(f"_v_{n}", F.when(F.col(f"_v_{n}").isNotNull(), F.col("_ord"))).alias(f"_bv_{n}")
             for n in last_seen]
    summary = work.groupBy(*keys, bucket).agg(*aggs)
    wb = Window.partitionBy(*keys).orderBy(bucket)
    wb_before = wb.rowsBetween(Window.unboundedPreceding, -1)
    cols = [*keys, bucket]
    if carry:
        cols += [F.lag("_last").over(wb).alias("_prev_b"), F.lead("_first").over(wb).alias("_next_b")]
    cols += [F.coalesce(F.sum(f"_b_{n}").over(wb_before), F.lit(0)).alias(f"_o_{n}") for n in counts]
    cols += [F.last(f"_bv_{n}", ignorenulls=True).over(wb_before).alias(f"_ov_{n}") for n in last_seen]
    summary = summary.select(*cols)

    out = _key_join(work, summary, [*keys, bucket])
    final = [c for c in df.columns]
    if carry:
        final += [F.coalesce("_prev_in", "_prev_b").alias(prev_name),
                  F.coalesce("_next_in", "_next_b").alias(next_name)]
    final += [(F.col(f"_l_{n}") + F.col(f"_o_{n}")).alias(n) for n in counts]
    final += [F.coalesce(f"_lv_{n}", f"_ov_{n}").alias(n) for n in last_seen]
    return out.select(*final)
