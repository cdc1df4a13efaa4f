"""Reading input tables for operators that run Python on the executors."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import rowtide
from rowtide.session import materialize, materialize_alone, table_path

#: Narrow rows that may be broadcast, some 16 MB.
BROADCAST_ROWS = 500_000

#: Rows that go to Python at once: whole texts are long.
ROWS_PER_BATCH = 1000

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once in each application.

    Operators import it there, and a cluster need not have it installed.  The
    session then passes texts to Python in small batches, to bound its memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    folder = os.path.dirname(os.path.abspath(rowtide.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="rowtide-package-"), "rowtide_package")
    context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(folder), os.path.basename(folder)))
    _shipped.add(context.applicationId)


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder, with the package ready on the executors."""
    ship_package(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write a step's rows and read them back, as ``materialize`` does, and let go of the shuffle files behind them.

    Spark deletes shuffle files that no plan refers to once the JVM of its driver
    collects garbage.  Where that has little to do, files of many steps would pile up first.
    """
    written = materialize(df, name)
    df.sparkSession.sparkContext._jvm.System.gc()
    return written


def settle_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """``settle`` for what ``make`` returns; the tables that ``make`` has written go as well."""
    written = materialize_alone(make, name)
    written.sparkSession.sparkContext._jvm.System.gc()
    return written


def with_few(rows: DataFrame, few: DataFrame, on: str | list[str] | Column, how: str = "inner") -> DataFrame:
    """Join rows that carry texts with a written table of narrow rows, without moving texts if that table is small.

    It is broadcast up to BROADCAST_ROWS rows; a larger one is shuffled with the texts.
    """
    small = few.count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(few) if small else few.hint("shuffle_hash"), on, how)
