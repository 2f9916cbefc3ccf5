"""Where jobs put their tables, archives and checkpoints.

Everything lands under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local-mode session with no such setting gets
a fresh temporary folder, so nothing ever depends on a machine-local path on a
cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local runs if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="flightdeck-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/flightdeck/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its Hadoop file system (local or cluster)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create an empty folder on its Hadoop file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def rename_path(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder on its Hadoop file system, replacing nothing."""
    jvm = spark.sparkContext._jvm
    src = jvm.org.apache.hadoop.fs.Path(source)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    fs = src.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(dst):
        raise FileExistsError(target)
    if not fs.rename(src, dst):
        raise OSError(f"could not rename {source} to {target}")


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (never one given by a caller)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]


def first_line(spark: SparkSession, folder: str) -> str | None:
    """The first line of one of the folder's data files, read without the rest; None if all are empty."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(conf)
    for status in fs.listStatus(hpath):
        path = status.getPath()
        if status.isDirectory() or not status.getLen() or path.getName()[0] in "_.":
            continue
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
        stream = fs.open(path)
        try:
            lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(
                codec.createInputStream(stream) if codec else stream, "UTF-8"))
            line = lines.readLine()
        finally:
            stream.close()
        if line:
            return line
    return None


def folder_stamps(spark: SparkSession, root: str) -> DataFrame:
    """``folder, stamp`` of each folder under ``root`` that holds files; a stamp changes when its files do.

    Files are listed, not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    parts = F.regexp_extract("path", r"([^/]+)/([^/]+)$", 1).alias("folder"), F.hash("path", "length", "modificationTime").alias("file")
    return files.select(*parts).groupBy("folder").agg(F.array_sort(F.collect_list("file")).alias("files")).select(
        "folder", F.xxhash64("files").alias("stamp"))
