"""Session settings and working folders shared by the jobs."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_local_scratch: dict[str, str] = {}
_shipped: set[str] = set()
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once in each application, for jobs that run its Python there.

    A cluster need not have it installed.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    folder = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="rowtide-package-"), "rowtide_package")
    context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(folder), os.path.basename(folder)))
    _shipped.add(context.applicationId)


def pin_utc(spark: SparkSession) -> SparkSession:
    """Render and parse times in UTC, whatever the host's zone.

    Hour partitions and epoch conversions depend on the session zone, so
    every job pins it before building its plan.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and persisted job tables.

    Read from ``spark.checkpoint.dir``.  On a local master with no setting a
    private temporary folder is created once per application and registered
    as the checkpoint directory; on a cluster the setting is required,
    because a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder (HDFS, object store) "
            "before running jobs that persist state"
        )
    app = spark.sparkContext.applicationId
    if app not in _local_scratch:
        _local_scratch[app] = tempfile.mkdtemp(prefix="rowtide-")
    root = _local_scratch[app]
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root, unique to one run of one job."""
    path = f"{shared_root(spark)}/rowtide/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def table_path(base: str, name: str) -> str:
    """Path of a named table inside a folder of Parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def hadoop_path(spark: SparkSession, path: str):
    """The file system of a path, and the path, as Hadoop knows them."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_has_entries(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one file or folder."""
    fs, p = hadoop_path(spark, path)
    if not fs.exists(p):
        return False
    return len(fs.listStatus(p)) > 0


def path_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds, or of the file itself; none if there is no such path."""
    fs, p = hadoop_path(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []


def count_files(spark: SparkSession, path: str, suffix: str) -> dict[str, int]:
    """Number of files ending in ``suffix`` per sub-folder of ``path``."""
    fs, p = hadoop_path(spark, path)
    out: dict[str, int] = {}
    it = fs.listFiles(p, True)
    base = fs.makeQualified(p).toString().rstrip("/")
    while it.hasNext():
        st = it.next()
        name = st.getPath().toString()
        if not name.endswith(suffix) or "/_" in name[len(base):]:
            continue
        folder = name[len(base) + 1 : name.rfind("/")]
        out[folder] = out.get(folder, 0) + 1
    return out


def materialize(df, name: str):
    """Write ``df`` once to a fresh folder under the shared root and read it back.

    Used when a decoded DataFrame feeds several branches of one plan: the
    JSON decoding runs once, later branches read column-pruned Parquet, and
    the lineage is cut (a lost executor re-reads files instead of
    re-decoding the log).
    """
    spark = df.sparkSession
    folder = new_work_dir(spark, name)
    passing = _on_the_way.get()
    if passing is not None:
        passing.append(folder)
    path = f"{folder}/data"
    df.write.parquet(path)
    return spark.read.parquet(path)


def materialize_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Write what ``make`` returns, as ``materialize`` does, then remove the tables that ``make`` has written.

    For jobs of many steps, whose tables would fill the shared folder.  Only
    the result may be read afterwards.
    """
    token = _on_the_way.set(passing := [])
    try:
        df = make()
    finally:
        _on_the_way.reset(token)
    written = materialize(df, name)
    for folder in passing:
        fs, p = hadoop_path(df.sparkSession, folder)
        fs.delete(p, True)
    return written
