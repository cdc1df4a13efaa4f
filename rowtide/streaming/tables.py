"""Append-only tables updated from ``foreachBatch``.

Every micro-batch attempt writes a new folder ``batch=<id>/attempt=<uuid>``
under the table root and never overwrites or deletes anything.  A folder
counts once its write job committed (``_SUCCESS``); files of a failed write
stay invisible.  A batch re-run after a failure writes a second attempt with
the same content, and readers take one committed attempt per batch id.

Two shapes are kept this way:

* versioned tables, where each batch writes the whole (small) table and
  readers take the newest batch;
* bucketed tables, where rows are partitioned by a hash bucket of their key,
  each batch writes only the buckets it touched, and readers take, per
  bucket, the newest batch that wrote it.  A batch then costs the size of
  its buckets, not of the whole table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.session import hadoop_path

#: Key-hash buckets of streaming state tables.
STATE_BUCKETS = 64
BUCKET = "_bucket"


def bucket_of(*cols: str) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(STATE_BUCKETS)).cast("int")


def attempt_path(root: str, batch_id: int) -> str:
    """A fresh folder for one write attempt of one batch."""
    return f"{root}/batch={batch_id}/attempt={uuid.uuid4().hex}"


def committed(spark: SparkSession, root: str) -> dict[int, str]:
    """Batch id to one committed attempt folder (listing only, no data read)."""
    fs, p = hadoop_path(spark, root)
    out: dict[int, str] = {}
    if not fs.exists(p):
        return out
    for b in fs.listStatus(p):
        name = b.getPath().getName()
        if not name.startswith("batch="):
            continue
        batch = int(name.split("=", 1)[1])
        for a in fs.listStatus(b.getPath()):
            if a.getPath().getName().startswith("attempt=") and fs.exists(a.getPath().suffix("/_SUCCESS")):
                out.setdefault(batch, a.getPath().toString())
    return out


def _read(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    return spark.read.option("basePath", root).parquet(*paths).drop("batch", "attempt")


# Versioned tables ---------------------------------------------------------

def write_batch_version(df: DataFrame, root: str, batch_id: int) -> None:
    """Write the whole table as this batch's version (a new folder)."""
    df.write.mode("errorifexists").parquet(attempt_path(root, batch_id))


def latest_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The newest committed version older than ``batch_id``, if any."""
    older = {b: p for b, p in committed(spark, root).items() if b < batch_id}
    return spark.read.parquet(older[max(older)]) if older else None


def latest(spark: SparkSession, root: str) -> DataFrame | None:
    versions = committed(spark, root)
    return spark.read.parquet(versions[max(versions)]) if versions else None


# Bucketed tables ----------------------------------------------------------

def bucket_index(spark: SparkSession, root: str, up_to: int | None = None) -> dict[int, tuple[int, str]]:
    """Bucket to (batch, folder) of the newest committed write of that bucket."""
    fs, _ = hadoop_path(spark, root)
    index: dict[int, tuple[int, str]] = {}
    for batch, path in sorted(committed(spark, root).items()):
        if up_to is not None and batch > up_to:
            continue
        for st in fs.listStatus(hadoop_path(spark, path)[1]):
            name = st.getPath().getName()
            if name.startswith(f"{BUCKET}="):
                index[int(name.split("=", 1)[1])] = (batch, st.getPath().toString())
    return index


def pending_buckets(spark: SparkSession, root: str, touched: list[int], batch_id: int) -> list[int]:
    """Touched buckets not yet written by a committed attempt of this batch."""
    index = bucket_index(spark, root)
    return [b for b in touched if index.get(b, (-1, ""))[0] != batch_id]


def read_buckets(spark: SparkSession, root: str, buckets: list[int] | None = None,
                 before: int | None = None) -> DataFrame | None:
    """Newest rows of the given buckets (all buckets when ``None``).

    ``before`` limits the read to batches older than that id.
    """
    index = bucket_index(spark, root, None if before is None else before - 1)
    wanted = index if buckets is None else {b: index[b] for b in buckets if b in index}
    if not wanted:
        return None
    return _read(spark, root, [p for _, p in wanted.values()])


def write_buckets(df: DataFrame, root: str, batch_id: int) -> None:
    """Write the buckets present in ``df`` as this batch's rows for them.

    Rows are shuffled by bucket first, so each bucket is one file; size
    ``STATE_BUCKETS`` so that a bucket stays around a file's worth.
    """
    (df.repartition(F.col(BUCKET)).write.mode("errorifexists").partitionBy(BUCKET)
     .parquet(attempt_path(root, batch_id)))


def read_batches(spark: SparkSession, root: str, up_to: int | None = None,
                 buckets: list[int] | None = None) -> DataFrame | None:
    """Rows of every committed batch (one attempt each), optionally by bucket."""
    fs, _ = hadoop_path(spark, root)
    paths = []
    for batch, path in sorted(committed(spark, root).items()):
        if up_to is not None and batch > up_to:
            continue
        if buckets is None:
            paths.append(path)
            continue
        for st in fs.listStatus(hadoop_path(spark, path)[1]):
            name = st.getPath().getName()
            if name.startswith(f"{BUCKET}=") and int(name.split("=", 1)[1]) in buckets:
                paths.append(st.getPath().toString())
    return _read(spark, root, paths) if paths else None
