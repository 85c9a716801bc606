"""Small file-system helpers over Hadoop's FileSystem API.

They work on any Hadoop-compatible URI (local, HDFS, object stores) through
the session's Hadoop configuration, and are used only for table metadata:
existence checks, version folders and sizes.  No data passes through them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


#: Spark's setting that deletes the shuffle files of a query at its end.
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Work folders made by this process, with names of their own.
_made: set[str] = set()


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at `path`."""
    fs, hpath = _fs_and_path(spark, path)
    fs.create(hpath, True).close()


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under `path` (empty when it is missing)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files below `path`."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return 0
    return int(fs.getContentSummary(hpath).getLength())


def data_file_sizes(spark: SparkSession, path: str) -> list[int]:
    """Sizes of the Parquet data files directly under `path`."""
    fs, hpath = _fs_and_path(spark, path)
    return [
        int(s.getLen())
        for s in fs.listStatus(hpath)
        if s.isFile() and s.getPath().getName().endswith(".parquet")
    ]


def work_root(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the cluster's checkpoint folder.

    `spark.checkpoint.dir` names storage every executor can reach; a job that
    needs durable state (stream checkpoints, stored layers) puts it there.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for stored layers")
    root = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    _made.add(root)
    return root


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder inside a work folder that this process made; refuse any other."""
    if not any(path.startswith(f"{root}/") for root in _made) or ".." in path:
        raise ValueError(f"{path} is not in a work folder of this run")
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to the new folder `path` and read it back.

    Its columns are packed, so it takes less room than a checkpoint, and
    `remove_own` can delete it as soon as it has been used.  The shuffle files
    of `df` are deleted when it is written, not when the session ends.
    """
    conf = df.sparkSession.conf
    before = conf.get(CLEAN_SHUFFLES, None)
    conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.unset(CLEAN_SHUFFLES) if before is None else conf.set(CLEAN_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write `df` to the cluster's checkpoint folder and read it back.

    The folder is `spark.checkpoint.dir` of the session (shared storage, so a
    lost executor does not lose the rows); the context is pointed at it when it
    was set after the context started.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        sc.setCheckpointDir(base)
    return df.checkpoint(eager=True)
