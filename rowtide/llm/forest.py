"""Nearest neighbours by a hash-prefix forest: sorted arrays of long hash strings, one per tree."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.session import materialize

HASH_BITS = 32
TREES = 8
#: Vectors in one page of a tree's sorted array, and queries compared with a page at once.
PAGE_ROWS = 20_000
QUERY_BLOCK = 5_000


def _planes(dimensions: int, trees: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).normal(size=(dimensions, trees * HASH_BITS))


def hash_strings(vectors: np.ndarray, trees: int, seed: int) -> np.ndarray:
    """A string of HASH_BITS signs per vector and tree, as integers whose order is the strings' order."""
    signs = (vectors @ _planes(vectors.shape[1], trees, seed) > 0).reshape(len(vectors), trees, HASH_BITS)
    return signs @ (np.int64(1) << np.arange(HASH_BITS - 1, -1, -1))


def prefix_length(cosine: np.ndarray, trees: int, recall: float) -> np.ndarray:
    """The longest prefix at which a neighbour of this cosine shares a subtree with chance ``recall``."""
    same = 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
    each = 1 - (1 - recall) ** (1 / trees)
    return np.clip(np.floor(np.log(each) / np.log(np.clip(same, 1e-9, 1 - 1e-12))), 0, HASH_BITS).astype(np.int64)


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` of the rows whose vector is not null, empty, zero or partly null or not finite."""
    vector = F.col(vector_col).cast("array<double>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = (F.size(vector) > 0) & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)
    return rows.where(whole).select(F.col(id_col).alias("id"), vector.alias("vector"))


def _best_in_page(key: tuple, queries: pd.DataFrame, points: pd.DataFrame, k: int) -> pd.DataFrame:
    empty = pd.DataFrame({"query": pd.Series(dtype="int64"), "point": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})
    if not len(queries) or not len(points):
        return empty
    points = points.drop_duplicates("point")  # a page may hold parts of several trees
    data, ids, found = np.stack(points["vector"]), points["point"].to_numpy(), []
    asked, least = queries["query"].to_numpy(), queries["least"].to_numpy()
    for at in range(0, len(queries), 512):
        rows = np.stack(queries["vector"].iloc[at : at + 512])
        scores = rows @ data.T
        last = max(len(ids) - k, 0)
        kth = np.partition(scores, last, axis=1)[:, last]
        # What ties with the k-th, but for rounding, goes along: the smallest ids are chosen from all pages together.
        row, col = np.nonzero(scores >= np.maximum(kth - np.abs(kth) * 1e-12 - 1e-15, least[at : at + 512])[:, None])
        found.append(pd.DataFrame({"query": asked[at + row], "point": ids[col], "score": scores[row, col]}))
    return pd.concat(found)


def nearest(rows: DataFrame, queries: DataFrame, k: int, id_col: str = "id", vector_col: str = "vector", trees: int = TREES, recall: float = 0.93, seed: int = 11) -> DataFrame:
    """The ``k`` rows of largest inner product with each query, by a hash-prefix forest.

    ``queries`` are rows of the same table.  Returns ``query_id, rank, id, score``:
    ranks count from 1, ties go to the smaller id, and a query is never its own
    neighbour.  Scores are inner products in double precision.  Vectors that
    are null, zero, or hold null or non-finite components take no part; all
    others must have one length.  Other columns are ignored.

    Equal vectors are one point that carries its ``k + 1`` smallest ids, which
    is all that any answer can use.  Each tree keeps the points in order of
    their hash strings, in pages of PAGE_ROWS.  A query first descends to
    the page with its longest matching prefixes in every tree.  What it finds
    there tells how far all trees must ascend together: to the prefix length at
    which a neighbour as near as its ``k``-th is in one of the subtrees with
    chance ``recall``.  It then visits the pages of those subtrees.  Longer or
    shorter vectors than one are hashed by direction only.
    """
    spark = rows.sparkSession
    vectors = usable_vectors(rows, id_col, vector_col)
    digest = F.xxhash64("vector")
    first = Window.partitionBy("digest", "vector").orderBy("id")
    small = vectors.withColumn("digest", digest).withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1)
    points = small.groupBy("digest", "vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    points = materialize(points.select(F.element_at("ids", 1).alias("point"), "vector", "ids"), "points")
    asked = usable_vectors(queries, id_col, vector_col).join(points.select("point", "vector"), "vector").select("id", "point")
    asked = materialize(asked, "asked")
    total = points.count()
    if not total:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")

    @F.arrow_udf("array<long>")
    def hashed(column: pa.Array) -> pa.Array:
        width = len(column[0]) if len(column) else 1
        codes = hash_strings(column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width), trees, seed)
        return pa.array(list(codes), pa.list_(pa.int64()))

    coded = materialize(points.select("point", "vector", hashed("vector").alias("codes")), "codes")
    pages = max(1, -(-total * trees // PAGE_ROWS))
    arrays = coded.select("point", "vector", F.posexplode("codes").alias("tree", "code"))
    arrays = arrays.repartitionByRange(pages, "tree", "code", "point").sortWithinPartitions("tree", "code", "point")
    place = F.monotonically_increasing_id()
    arrays = materialize(arrays.withColumn("part", F.shiftright(place, 33)).withColumn("at", place.bitwiseAND((1 << 33) - 1)), "sorted-arrays")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = arrays.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    page = F.expr(f"cast((start + at) div {PAGE_ROWS} as int)")
    arrays = arrays.join(F.broadcast(starts), "part").select("point", "vector", "tree", "code", page.alias("page"))
    listed = arrays.groupBy("page").agg(F.min(F.struct("tree", "code")).alias("low"), F.max(F.struct("tree", "code")).alias("high"))
    directory = listed.select("page", "low.*", F.col("high.tree").alias("t2"), F.col("high.code").alias("c2")).orderBy("page").toPandas()
    low = (directory["tree"].to_numpy(np.int64) << HASH_BITS) + directory["code"].to_numpy()
    high = (directory["t2"].to_numpy(np.int64) << HASH_BITS) + directory["c2"].to_numpy()
    number = directory["page"].to_numpy()

    @F.arrow_udf("array<int>")
    def subtree_pages(codes: pa.Array, lengths: pa.Array) -> pa.Array:
        out = []
        for own, length in zip(codes.to_pylist(), lengths.to_pylist(), strict=True):
            free = HASH_BITS - length
            start = (np.arange(trees, dtype=np.int64) << HASH_BITS) + (np.array(own) >> free << free)
            a = np.searchsorted(high, start)
            b = np.searchsorted(low, start + (1 << free) - 1, side="right")
            leaf = np.minimum(a, len(number) - 1)
            out.append(np.unique(np.concatenate([number[leaf], *[number[x:y] for x, y in zip(a, b, strict=True)]])))
        return pa.array(out, pa.list_(pa.int32()))

    @F.arrow_udf("int")
    def ascent(cosine: pa.Array) -> pa.Array:
        return pa.array(prefix_length(cosine.to_numpy(zero_copy_only=False), trees, recall), pa.int32())

    seekers = coded.join(asked.select("point").distinct(), "point").withColumnRenamed("point", "query")
    parts = max(1, -(-seekers.count() // QUERY_BLOCK))
    result = "query long, point long, score double"

    def visit(routed: DataFrame) -> DataFrame:
        """The best points of each page for the queries sent there; a page is repeated for each block of queries."""
        sent = routed.select("query", "vector", "least", F.explode("pages").alias("page"), F.pmod(F.xxhash64("query"), F.lit(parts)).alias("block"))
        held = arrays.select("point", "vector", "page", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("block"))
        found = sent.groupBy("page", "block").cogroup(held.groupBy("page", F.col("block").cast("long")))
        return found.applyInPandas(lambda key, q, p: _best_in_page(key, q, p, k + 1), result)

    def merged(found: DataFrame) -> DataFrame:
        """The best ``k + 1`` points of each query and all that tie with the last; products may differ in the last bits."""
        own = Window.partitionBy("query")
        once = found.groupBy("query", "point").agg(F.max("score").alias("score"))
        ranked = once.withColumn("n", F.row_number().over(own.orderBy(F.desc("score"))))
        last = F.min(F.when(F.col("n") <= k + 1, F.col("score"))).over(own)
        return ranked.withColumn("last", last).where(F.col("score") >= F.col("last") - F.abs("last") * 1e-12 - 1e-15).drop("n", "last")

    descended = seekers.withColumn("pages", subtree_pages("codes", F.lit(HASH_BITS)))
    near = materialize(merged(visit(descended.withColumn("least", F.lit(float("-inf"))))), "descended")
    norm = lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda a, x: a + x * x))
    kth = F.when(F.count("*") > k, F.min("score")).otherwise(float("-inf"))  # a little lower with ties
    farthest = near.groupBy("query").agg(F.min_by("point", "score").alias("point"), kth.alias("score"))
    farthest = farthest.join(points.select("point", norm(F.col("vector")).alias("norm")), "point").select("query", "score", "norm")
    climbing = descended.join(farthest, "query").withColumn("length", ascent(F.col("score") / F.col("norm") / norm(F.col("vector"))))
    # Pages need only tell what is as near as the k-th so far, but for rounding.
    climbing = climbing.withColumn("least", F.col("score") - F.abs("score") * 1e-9 - 1e-12)
    climbing = climbing.withColumn("pages", F.array_except(subtree_pages("codes", "length"), "pages"))
    wide = visit(climbing).unionByName(near.select("query", "point", "score"))
    best = merged(wide).select("query", "point")
    pair = best.join(points.select("point", "vector", "ids"), "point").join(points.select(F.col("point").alias("query"), F.col("vector").alias("own")), "query")
    product = F.aggregate(F.zip_with("own", "vector", lambda a, b: a * b), F.lit(0.0), lambda a, x: a + x)
    scored = pair.select("query", "ids", product.alias("score"))
    answers = asked.withColumnRenamed("id", "query_id").withColumnRenamed("point", "query").join(scored, "query")
    answers = answers.select("query_id", F.explode("ids").alias(id_col), "score").where(F.col(id_col) != F.col("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), id_col))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", id_col, "score")
