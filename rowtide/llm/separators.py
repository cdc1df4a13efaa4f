"""Token counts of documents in flat token files that have no index."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.llm.bpe import codec
from rowtide.session import hadoop_path, materialize, new_work_dir

BLOCK_BYTES = 4 << 20
#: Bytes of token files that one task reads, block by block.
BYTES_PER_TASK = 64 << 20
_BLOCKS_PER_SPAN = 1024


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a full path, as Hadoop writes it, and the path there."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def write_token_files(docs: DataFrame, definition: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", id_bytes: int = 4) -> tuple[str, DataFrame]:
    """Write all texts as flat files of little-endian ids, an end mark after each; return their folder and contents.

    The contents are ``file, document, id_col``: which document has which place in
    which file.  The folder is a new one under the shared folder, in any store
    that pyarrow can open.  A task that runs twice leaves a file that the contents do not
    name.  Null and empty texts are an end mark alone.  A text that holds the
    written form of an end mark is encoded as ordinary text, so it never splits.
    """
    spark = docs.sparkSession
    system, folder = hadoop_path(spark, new_work_dir(spark, "token-files"))
    folder = system.makeQualified(folder).toString()
    shared = spark.sparkContext.broadcast(definition)
    end = end_id.to_bytes(id_bytes, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, document = f"tokens-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.bin", 0
        store, path = _opened(f"{folder}/{name}")
        with store.open_output_stream(path) as out:
            for batch in batches:
                for ids in codec(shared.value, added_tokens=False).encode_column(batch.column(1)):
                    out.write(np.frombuffer(ids, "<u4").astype(f"<u{id_bytes}").tobytes() + end)
                places = pa.array(np.arange(document, document + batch.num_rows))
                document += batch.num_rows
                yield pa.RecordBatch.from_arrays([pa.array([name] * batch.num_rows, pa.string()), places, batch.column(0)], ["file", "document", id_col])

    rows = docs.select(id_col, text_col)
    kind = rows.schema[id_col].dataType.simpleString()
    return folder, materialize(rows.mapInArrow(write, f"file string, document long, `{id_col}` {kind}"), "token-file-contents")


def _ends(raw: pa.Buffer | bytes, end_id: int, id_bytes: int) -> tuple[int, np.ndarray]:
    """How many ids a block has, and where its end marks are."""
    ids = np.frombuffer(raw, f"<u{id_bytes}")
    return len(ids), np.flatnonzero(ids == end_id).astype(np.int32)


def scan_token_files(spark: SparkSession, path: str, end_id: int, id_bytes: int = 4, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents of all flat token files in a folder, as ``separator_scan`` returns them; ``file`` is a file's name.

    Files may have any size: each is read in ranges of ``block_bytes``, a multiple of
    ``id_bytes``, which are dealt out over all tasks.  Ids cut short at the end of a file are ignored.
    """
    files = spark.read.format("binaryFile").load(path).select("path", (F.col("length") - F.col("length") % id_bytes).alias("length"))
    tasks = -(-(files.agg(F.sum("length")).first()[0] or 0) // BYTES_PER_TASK)
    blocks = F.sequence(F.lit(0).cast("long"), F.greatest(F.lit(0), F.expr(f"(length - 1) div {block_bytes}")))
    ranges = files.select("path", "length", F.explode(blocks).alias("block")).repartition(max(1, tasks), "path", "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                store, place = _opened(r["path"])
                start = r["block"] * block_bytes
                with store.open_input_file(place) as f:
                    n, ends = _ends(f.read_at(min(block_bytes, r["length"] - start), start), end_id, id_bytes)
                name = r["path"].rsplit("/", 1)[-1]
                yield pa.record_batch({"file": [name], "block": [r["block"]], "ids": [n], "ends": pa.array([ends], pa.list_(pa.int32()))})

    return _stitched(ranges.mapInArrow(search, "file string, block long, ids long, ends array<int>"))


def separator_scan(blocks: DataFrame, end_id: int, id_bytes: int = 4) -> DataFrame:
    """Find the documents of flat token files and count their tokens.

    ``blocks`` holds ``file, block, content``: consecutive pieces of each file,
    numbered from 0, each of whole little-endian ids of ``id_bytes`` bytes.
    Returns ``file, document, start, n_tokens, ended``: documents count from 0
    in each file, ``start`` is the place of the first id, and the end-of-document
    id is not counted.  Ids after a file's last end mark are one more
    document that has not ended.  Two end marks in a row enclose an empty
    document.  Null or empty pieces hold no ids; other columns are ignored.

    Each block is searched by itself.  Sums and last end marks of all blocks
    then pass through a prefix scan in two levels, first in spans of blocks and
    then over the spans, which joins documents that run on across blocks.
    """

    @F.arrow_udf("struct<ids: long, ends: array<int>>")
    def searched(content: pa.Array) -> pa.Array:
        found = [_ends(x.as_buffer() if x.is_valid else b"", end_id, id_bytes) for x in content]
        return pa.array([{"ids": n, "ends": ends} for n, ends in found], pa.struct([("ids", pa.int64()), ("ends", pa.list_(pa.int32()))]))

    scanned = blocks.select("file", F.col("block").cast("long").alias("block"), searched(F.col("content").cast("binary")).alias("s"))
    return _stitched(scanned.select("file", "block", "s.ids", "s.ends"))


def _stitched(searched: DataFrame) -> DataFrame:
    """Documents from ``file, block, ids, ends``: the number of ids and the places of end marks in each block."""
    scanned = materialize(searched.withColumn("span", F.expr(f"block div {_BLOCKS_PER_SPAN}")), "separators")
    summary = scanned.select("file", "block", "span", "ids", F.size("ends").alias("marks"), F.when(F.size("ends") > 0, F.element_at("ends", -1)).alias("last"))
    in_span = Window.partitionBy("file", "span").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    spans_before = Window.partitionBy("file").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    zero = lambda c: F.coalesce(c, F.lit(0))
    local = summary.withColumn("at", zero(F.sum("ids").over(in_span))).withColumn("n", zero(F.sum("marks").over(in_span)))
    local = local.withColumn("mark", F.max(F.col("at") + F.col("last")).over(in_span))
    spans = local.groupBy("file", "span").agg(F.sum("ids").alias("ids"), F.sum("marks").alias("marks"), F.max(F.col("at") + F.col("last")).alias("last"))
    spans = spans.withColumn("span_at", zero(F.sum("ids").over(spans_before))).withColumn("span_n", zero(F.sum("marks").over(spans_before)))
    spans = spans.withColumn("span_mark", F.coalesce(F.max(F.col("span_at") + F.col("last")).over(spans_before), F.lit(-1)))
    start = local.join(spans.select("file", "span", "span_at", "span_n", "span_mark"), ["file", "span"]).select(
        "file", "block", (F.col("span_at") + F.col("at")).alias("at"), (F.col("span_n") + F.col("n")).alias("n"),
        F.coalesce(F.col("span_at") + F.col("mark"), F.col("span_mark")).alias("mark"),
    )
    ended = scanned.join(start, ["file", "block"]).select("file", "at", "n", "mark", "ends", F.posexplode("ends").alias("i", "end"))
    first = F.when(F.col("i") == 0, F.col("mark")).otherwise(F.col("at") + F.get("ends", F.col("i") - 1)) + 1
    ended = ended.select("file", (F.col("n") + F.col("i")).alias("document"), first.alias("start"), (F.col("at") + F.col("end") - first).alias("n_tokens"), F.lit(True).alias("ended"))
    files = spans.groupBy("file").agg(F.sum("ids").alias("ids"), F.sum("marks").alias("document"), (F.coalesce(F.max(F.col("span_at") + F.col("last")), F.lit(-1)) + 1).alias("start"))
    open_end = files.where("ids > start").select("file", "document", "start", (F.col("ids") - F.col("start")).alias("n_tokens"), F.lit(False).alias("ended"))
    return ended.unionByName(open_end)
