"""Small-file compaction of a partitioned table into a new folder.

A streaming sink writes one file per task per partition per batch, so a
long-running landing job accumulates many small files.  Compaction rewrites
the rows into a new folder with the same partition layout and, per
partition, as many files as its size needs at the target file size: the
partition's bytes (read from each file's metadata, not from the driver)
set a file count, rows are spread over that many hash slots, and a
shuffle on (partition, slot) makes each slot one writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TARGET_FILE_BYTES = 128 * 1024 * 1024


def files_per_partition(df: DataFrame, partition_by: list[str], target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Output file count of each partition, from the input files' sizes.

    Only file metadata columns are read, one row per input file; the result
    has one row per partition.
    """
    files = df.select(*partition_by, F.col("_metadata.file_path").alias("_file"),
                      F.col("_metadata.file_size").alias("_size")).dropDuplicates([*partition_by, "_file"])
    sizes = files.groupBy(*partition_by).agg(F.sum("_size").alias("_bytes"))
    return sizes.select(*partition_by, "_bytes", F.greatest(F.lit(1), F.ceil(F.col("_bytes") / F.lit(
        target_bytes))).cast("int").alias("_files"))


def compaction_plan(df: DataFrame, files: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows tagged with their output slot within their partition."""
    renamed = files.drop("_bytes").withColumnsRenamed({c: f"_p_{c}" for c in partition_by})
    row = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    rows = df.select("*", row.alias("_row"))
    joined = rows.join(renamed, [rows[c].eqNullSafe(F.col(f"_p_{c}")) for c in partition_by], "left")
    slot = F.pmod(F.col("_row"), F.col("_files"))
    return joined.select(*df.columns, slot.alias("_slot"))


def compact(df: DataFrame, output: str, partition_by: list[str], target_bytes: int = TARGET_FILE_BYTES,
            fmt: str = "parquet") -> None:
    """Rewrite ``df`` (a file-backed table) into ``output`` with few, large files.

    Each (partition, slot) pair hashes to exactly one writer task, so a
    partition never gets more files than its slots, whatever the writer
    count.  Writers are sized by bytes (about two per target file's worth
    of data, at least the default parallelism),
    and the explicit count keeps adaptive execution from merging them
    into a handful of tasks.
    """
    files = files_per_partition(df, partition_by, target_bytes).persist()
    try:
        totals = files.agg(F.sum("_files").alias("slots"), F.sum("_bytes").alias("bytes")).first()
        slots, nbytes = int(totals.slots or 1), int(totals.bytes or 0)
        by_size = 2 * max(1, -(-nbytes // target_bytes))
        writers = max(df.sparkSession.sparkContext.defaultParallelism, min(slots, by_size))
        planned = compaction_plan(df, files, partition_by)
        (planned.repartition(writers, *[F.col(c) for c in partition_by], F.col("_slot")).drop("_slot")
         .write.mode("errorifexists").partitionBy(*partition_by).format(fmt).save(output))
    finally:
        files.unpersist()
