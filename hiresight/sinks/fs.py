"""Minimal file-system helpers over Hadoop's FileSystem, so the same code
works on local disk, HDFS and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Files matching a glob pattern (or the files of a folder), sorted."""
    fs, p = _fs_and_path(spark, pattern)
    statuses = fs.globStatus(p) or []
    out = []
    for st in statuses:
        if st.isDirectory():
            out.extend(str(c.getPath()) for c in fs.listStatus(st.getPath())
                       if c.isFile() and not c.getPath().getName().startswith(("_", ".")))
        else:
            out.append(str(st.getPath()))
    return sorted(out)


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file (its header), read without Spark."""
    jvm = spark.sparkContext._jvm
    fs, p = _fs_and_path(spark, path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()
