"""Uniform shuffling into shards of exact sizes by a hypergeometric communication matrix."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.tables import with_few
from rowtide.session import materialize

ROWS_PER_BLOCK = 50_000
_EXACT_DRAWS = 900_000_000


def _from_shard(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows fall on a shard with ``good`` free places; normal beyond numpy's range."""
    if good + bad < _EXACT_DRAWS:
        return int(rng.hypergeometric(good, bad, drawn)) if drawn else 0
    n, p = good + bad, good / (good + bad)
    value = rng.normal(drawn * p, np.sqrt(drawn * p * (1 - p) * (n - drawn) / (n - 1)))
    return int(min(max(round(value), drawn - bad, 0), good, drawn))


def communication_matrix(block_rows: list[int], shard_rows: list[int], seed: int) -> np.ndarray:
    """Rows that each block sends to each shard, as a uniform shuffle of all rows would send them.

    Each row of the matrix sums to the block's size and each column to the
    shard's, exactly.
    """
    rng = np.random.default_rng(seed)
    free = np.array(shard_rows, np.int64)
    out = np.zeros((len(block_rows), len(free)), np.int64)
    for b, left in enumerate(block_rows):
        bad = int(free.sum())
        for s in range(len(free)):
            bad -= int(free[s])
            out[b, s] = _from_shard(rng, int(free[s]), bad, left)
            left -= out[b, s]
        free -= out[b]
    return out


def shuffle_into_shards(rows: DataFrame, key: str, shards: int, seed: int = 17, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Add ``shard`` and ``slot``: a uniform shuffle into ``shards`` whose sizes differ by at most one.

    Slots count from 0 without gaps in each shard.  ``key`` should name each
    row.  The same rows, shard count and seed then give the same places.  Rows that
    repeat a key or have none are spread like any others, but by their place in the input.  An empty table gives an empty
    one; columns named ``shard`` or ``slot`` are replaced.

    Rows fall into blocks by a hash of the key.  The driver sees only the
    blocks' sizes, from which it draws how many rows each block sends to each
    shard.  Each block permutes its rows and deals them out by these counts;
    each shard permutes what it gets, in parts of the size of a block.
    """
    spark = rows.sparkSession
    rows = rows.drop("shard", "slot")
    total = rows.count()
    blocks = max(1, -(-total // rows_per_block))
    parts = max(1, -(-total // (rows_per_block * shards)))
    repeated = rows.groupBy(F.col(key).alias("_key")).count().where("count > 1 and _key is not null").select("_key", F.lit(True).alias("_again"))
    repeated = materialize(repeated, "repeated-keys")
    again = F.col(key).isNull()
    if not repeated.isEmpty():
        rows, again = with_few(rows, repeated, F.col(key) == F.col("_key"), "left"), again | F.col("_again").isNotNull()
    rows = rows.withColumn("_row", F.when(again, F.monotonically_increasing_id())).drop("_key", "_again")
    rows = materialize(rows, "rows")  # so that each row keeps its number
    draw = lambda salt: F.xxhash64(F.lit(seed + salt), F.col(key), F.col("_row"))
    rows = rows.withColumn("_block", F.pmod(draw(0), F.lit(blocks)))
    sizes = {r["_block"]: r["count"] for r in rows.groupBy("_block").count().collect()}
    order = sorted(sizes)
    targets = [total // shards + (s < total % shards) for s in range(shards)]
    ends = np.cumsum(communication_matrix([sizes[b] for b in order], targets, seed), axis=1)
    sends = spark.createDataFrame([(b, e) for b, e in zip(order, ends.tolist(), strict=True)], "_block long, _ends array<long>")
    permuted = Window.partitionBy("_block").orderBy(draw(1), key, "_row")
    dealt = rows.withColumn("_place", F.row_number().over(permuted)).join(sends, "_block")
    dealt = dealt.withColumn("shard", F.size(F.filter("_ends", lambda e: e < F.col("_place"))))
    dealt = materialize(dealt.drop("_block", "_place", "_ends").withColumn("_part", F.pmod(draw(2), F.lit(parts))), "dealt")
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = dealt.groupBy("shard", "_part").count()
    starts = counts.select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    again = Window.partitionBy("shard", "_part").orderBy(draw(3), key, "_row")
    placed = dealt.withColumn("_at", F.row_number().over(again)).join(starts, ["shard", "_part"])
    return placed.withColumn("slot", F.col("_start") + F.col("_at") - 1).drop("_part", "_at", "_start", "_row")
