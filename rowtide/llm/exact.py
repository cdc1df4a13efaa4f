"""Exact duplicates: grouped by a 128-bit content hash, then compared byte by byte."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.tables import with_few
from rowtide.session import materialize


def one_space(text: Column) -> Column:
    """The text with each run of spaces and the controls 9 to 13 as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", content_hash=F.md5) -> DataFrame:
    """One row per document with the one that stays of its group of equal texts.

    Returns ``id_col, keep_id, group_size, kept, text_sha256``.  Texts are equal
    when their bytes are, after ``one_space``; the smallest id stays.  Null
    counts as empty, so all empty texts are one group.  Rows that repeat an id
    count as members and stay or go together.  Other columns are not read.

    Only ids and hashes are grouped, with partial counts before the shuffle,
    so a group may hold any share of the rows.  Texts that share a hash are
    then compared with the text of their group's smallest id; those that
    differ from it are grouped by the texts themselves.
    """
    text = one_space(F.col(text_col))
    own = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    hashed = materialize(own.select("id", F.unhex(content_hash("text")).alias("hash"), F.unhex(F.sha2("text", 256)).alias("sha")), "hashes")
    groups = hashed.groupBy("hash").agg(F.min("id").alias("keep"), F.count("*").alias("size"))
    shared = groups.where("size > 1")
    members = hashed.select("id", "hash").distinct().join(shared, "hash").select("id", "hash", "keep")
    keyed = own.withColumn("hash", F.unhex(content_hash("text")))
    texts = materialize(with_few(keyed, materialize(members, "members"), ["id", "hash"]), "copies")
    first = texts.where("id = keep").groupBy("hash").agg(F.min("text").alias("first_text"))
    other = materialize(texts.join(first, "hash").where("text <> first_text").select("id", "hash", "text"), "collisions")
    regrouped = other.groupBy("hash", "text").agg(F.min("id").alias("own_keep"), F.count("*").alias("own_size"))
    moved = other.join(regrouped, ["hash", "text"]).select("id", "hash", "own_keep", "own_size").distinct()
    lost = other.groupBy("hash").agg(F.count("*").alias("lost"))
    joined = hashed.join(groups.join(lost, "hash", "left"), "hash").join(moved, ["id", "hash"], "left")
    keep = F.coalesce("own_keep", "keep")
    return joined.select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("own_size", F.col("size") - F.coalesce("lost", F.lit(0))).alias("group_size"),
        (F.col("id") == keep).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )
