"""Folder operations on the cluster file system through Hadoop's FileSystem API.

Used only for the steps the DataFrame writer cannot express: listing the
partition folders of a table, and writing the small files that name its
versions. Works on any Hadoop-compatible store the session can write to.
"""

from __future__ import annotations

import datetime as dt
from functools import lru_cache

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@lru_cache(maxsize=8)
def _path_class(spark: SparkSession):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path


def _path(spark: SparkSession, path: str):
    jpath = _path_class(spark)(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def _children(spark: SparkSession, path: str):
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return list(fs.listStatus(p))


def has_files(spark: SparkSession, path: str, suffix: str = "") -> bool:
    """True if ``path`` is a file, or a folder holding a visible file ending in ``suffix``."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return False
    if fs.getFileStatus(p).isFile():
        return True
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            return True
    return False


def partition_values(spark: SparkSession, root: str, key: str) -> list[str]:
    """Values of the ``key=value`` folders directly under ``root``."""
    prefix = f"{key}="
    out = []
    for st in _children(spark, root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix):
            out.append(name[len(prefix):])
    return sorted(out)


def has_partitions(spark: SparkSession, root: str, key: str) -> bool:
    return bool(partition_values(spark, root, key))


def date_value(value: str) -> dt.date | None:
    """The date written in a partition folder name, or None if it is not one."""
    try:
        return dt.date.fromisoformat(value)
    except ValueError:
        return None


def delete(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.delete(p, True)


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible files directly under ``path``; none if there is no such folder."""
    names = [st.getPath().getName() for st in _children(spark, path) if st.isFile()]
    return [n for n in names if not n.startswith(("_", "."))]


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _path(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small new file. False, and nothing written, if there is one already."""
    fs, p = _path(spark, path)
    if fs.exists(p):
        return False
    try:
        stream = fs.create(p, False)
    except Py4JJavaError as error:
        if fs.exists(p):
            return False
        raise OSError(f"could not create {path}") from error
    stream.write(text.encode())
    stream.close()
    return True


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme, as file listings give it."""
    fs, p = _path(spark, path)
    return str(fs.makeQualified(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def newest_modification(spark: SparkSession, path: str, suffix: str = ".parquet") -> int | None:
    """Latest modification time (epoch seconds) of the visible files ending in
    ``suffix`` under ``path``, from the file system's metadata only."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return None
    newest = None
    files = fs.listFiles(p, True)
    while files.hasNext():
        st = files.next()
        name = st.getPath().getName()
        if name.startswith(("_", ".")) or not name.endswith(suffix):
            continue
        stamp = int(st.getModificationTime()) // 1000
        newest = stamp if newest is None else max(newest, stamp)
    return newest
