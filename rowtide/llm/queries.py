"""Queries over the tables ``documents``, ``labels`` and ``embeddings``: (spark, tables folder) -> DataFrame."""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm import bpe, clustering, exact, forest, language, negatives, quality, repeats, separators, severity, sharding, similarity
from rowtide.llm.tables import read_input
from rowtide.session import materialize

SHARDS = 24
SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
#: The end mark of flat token files, whose ids fit in two bytes.
FILE_END_OF_TEXT = 50256
FILE_ID_BYTES = 2
#: Documents of at least this chance to be good count as good.
LEAST_QUALITY = 0.3

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256 FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       text_sha256
FROM texts
WINDOW same AS (PARTITION BY text_sha256)
"""


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the smallest ``doc_id`` of the same text, white space aside."""
    return exact.exact_duplicates(read_input(spark, sf_dir, "documents"))


def training_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents shuffled uniformly into 24 shards of equal row counts, with their place there."""
    text = F.coalesce("text", F.lit(""))
    rows = read_input(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 8).alias("size"), F.crc32(text).alias("text_crc32")
    )
    shuffled = sharding.shuffle_into_shards(rows, "doc_id", SHARDS)
    return shuffled.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def encoding_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of the text that they decode to."""
    definition = bpe.tokenizer_file("byte_bpe_50k.json")
    coded = bpe.roundtrip(read_input(spark, sf_dir, "documents").select("doc_id", "text"), definition)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents written as flat token files, and the tokens of each as a scan for end marks finds them there."""
    docs = read_input(spark, sf_dir, "documents")
    definition = bpe.tokenizer_file("byte_bpe_50k.json")
    folder, contents = separators.write_token_files(docs, definition, FILE_END_OF_TEXT, id_bytes=FILE_ID_BYTES)
    found = separators.scan_token_files(spark, folder, FILE_END_OF_TEXT, FILE_ID_BYTES)
    return contents.join(found, ["file", "document"]).select("doc_id", "file", "document", "start", "n_tokens", "ended")


def token_pieces(docs: DataFrame, definition: str, end_id: int, longest: int) -> DataFrame:
    """Each document's tokens and end mark in pieces of at most ``longest`` ids.

    Returns ``doc_id, piece, start, length, ids_crc32``; a null or empty text is its
    end mark alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = end_id.to_bytes(4, "little")

    @F.arrow_udf("array<struct<length: long, ids_crc32: long>>")
    def cut(text: pa.Array) -> pa.Array:
        step = 4 * longest
        rows = (ids + end for ids in bpe.codec(shared.value).encode_column(text))
        parts = [[(min(step, len(r) - k) // 4, zlib.crc32(r[k : k + step])) for k in range(0, len(r), step)] for r in rows]
        return pa.array(parts, pa.list_(pa.struct([("length", pa.int64()), ("ids_crc32", pa.int64())])))

    cuts = docs.select("doc_id", F.posexplode(cut("text")).alias("piece", "cut"))
    return cuts.select("doc_id", "piece", (F.col("piece").cast("long") * longest).alias("start"), "cut.length", "cut.ids_crc32")


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those that name theirs."""
    docs = read_input(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    network = language.train(docs.where(~held_out), "text", "lang", "doc_id")
    found = docs.select("doc_id", held_out.alias("held_out"), language.predict(F.col("text"), network).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's expected toxicity grade, learned from ``labels``, and whether that is high enough to count as toxic."""
    docs = read_input(spark, sf_dir, "documents").select("doc_id", "text")
    graded = docs.join(read_input(spark, sf_dir, "labels").select("doc_id", "toxic"), "doc_id")
    model = severity.train(graded, "doc_id", "text", "toxic")
    least = model.cutoff(1) if model else float("inf")
    return docs.select("doc_id", severity.severity(F.col("text"), model).alias("severity")).withColumn("toxic", F.col("severity") >= least)


def similar_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 vectors of largest inner product for every twentieth vector, among all others."""
    rows = read_input(spark, sf_dir, "embeddings")
    return forest.nearest(rows, rows.where("vec_id % 20 = 0"), 20, "vec_id", "embedding")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere in strings of 200 bytes, with a digest of the rest."""
    rest = repeats.remove_repeats(read_input(spark, sf_dir, "documents").select("doc_id", "text"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the smallest ``doc_id`` that links of similar word shingles lead to."""
    return similarity.near_duplicates(read_input(spark, sf_dir, "documents"))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector's cluster among eight, after ten rounds, with distances and inertia in exact integers."""
    found = clustering.cluster(read_input(spark, sf_dir, "embeddings"), "vec_id", "embedding")
    digest = clustering.centroid_digest(F.col("centroid"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def contrastive_triples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near rows of the same label and hard negatives of others, for every fiftieth vector.

    Every seventh vector counts as of the next label, which gives labels some noise.
    """
    next_label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_input(spark, sf_dir, "embeddings").withColumn("label", next_label)
    return negatives.hard_negatives(rows, rows.where("vec_id % 50 = 0"), "vec_id", "embedding")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is a good text, learned from those that ``labels`` trusts among four fifths of all."""
    docs = read_input(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    learned = docs.where(~held_out)
    trusted = learned.join(read_input(spark, sf_dir, "labels").where("quality = 1").select("doc_id"), "doc_id", "left_semi")
    network = quality.train(trusted, learned, "doc_id", "text")
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality(F.col("text"), network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))
