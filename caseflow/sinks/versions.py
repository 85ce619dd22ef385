"""Versions of a partitioned table: which of its folders hold its rows.

Every write puts its partitions into a folder of its own, ``<root>/load=<id>/<key>=<value>/``,
that no version names yet, so nobody reads it. Creating the small file
``<root>/_versions/<number>``, which lists the folders that count from then on, makes the
whole write visible at once. A write that fails before that leaves the
table as it was, for readers and writers alike, and a reader that has begun keeps its
files, since no write moves or deletes what an earlier one stored.

A folder of plain ``<key>=<value>`` partitions without versions is a table
too; its first write here keeps those partitions in place.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from caseflow.sinks import fs

FOLDER = "_versions"
LOAD = "load"


class ConcurrentWriteError(RuntimeError):
    """Another write changed the table while this one was under way."""


@dataclass(frozen=True)
class Version:
    """The live folders of a table, relative to its root, and the number the next version gets."""

    folders: tuple[str, ...]
    following: int


def value_of(folder: str) -> str:
    """The partition value that a folder name ends with."""
    return folder.rsplit("=", 1)[1]


def current(spark: SparkSession, root: str, key: str) -> Version:
    """The newest whole version; one that a stopped write left unfinished is passed over."""
    names = sorted(fs.file_names(spark, f"{root}/{FOLDER}"), reverse=True)
    following = int(names[0]) + 1 if names else 1
    for name in names:
        try:
            return Version(tuple(json.loads(fs.read_text(spark, f"{root}/{FOLDER}/{name}"))), following)
        except json.JSONDecodeError:
            continue
    return Version(tuple(f"{key}={v}" for v in fs.partition_values(spark, root, key)), following)


def has_versions(spark: SparkSession, root: str) -> bool:
    return bool(fs.file_names(spark, f"{root}/{FOLDER}"))


def write(spark: SparkSession, root: str, key: str, store: Callable[[str], None], before: Version, kept: Iterable[str]) -> list[str]:
    """Let ``store`` write partitions into a new folder and publish them beside the ``kept`` ones.

    ``before`` is the version that the write was worked out from. Returns the partition values written.
    """
    load = f"{LOAD}={uuid.uuid4().hex}"
    try:
        store(f"{root}/{load}")
        values = fs.partition_values(spark, f"{root}/{load}", key)
        folders = [*kept, *(f"{load}/{key}={v}" for v in values)]
        if not fs.create_text(spark, f"{root}/{FOLDER}/{before.following:010d}", json.dumps(folders)):
            raise ConcurrentWriteError(f"{root} was changed by another write; run this one again")
    except BaseException:
        if not set(current(spark, root, key).folders) & {f"{load}/{key}={v}" for v in fs.partition_values(spark, f"{root}/{load}", key)}:
            fs.delete(spark, f"{root}/{load}")
        raise
    return values


def read(
    spark: SparkSession, root: str, key: str, wanted: Callable[[str], bool] = lambda value: True, schema: T.StructType | None = None
) -> DataFrame:
    """The table's rows in the partitions whose value is ``wanted``; the files of others are not even listed.

    With a schema, a table without such partitions reads as an empty one.
    """
    root = root.rstrip("/")
    folders = [f for f in current(spark, root, key).folders if wanted(value_of(f))]
    if not folders and schema is not None:
        return spark.createDataFrame([], schema)
    # Plain partitions lie one level higher, and Spark reads one depth at a time.
    groups = [g for g in ([f for f in folders if "/" not in f], [f for f in folders if "/" in f]) if g]
    parts = [spark.read.option("basePath", root).parquet(*(f"{root}/{f}" for f in g)).drop(LOAD) for g in groups]
    return reduce(DataFrame.unionByName, parts)


def superseded(spark: SparkSession, root: str, key: str) -> list[str]:
    """Partition folders that the current version no longer uses, for whoever clears old data away.

    They serve readers that began before the last write, and going back to an earlier version.
    """
    live = set(current(spark, root, key).folders)
    stored = [f"{key}={v}" for v in fs.partition_values(spark, root, key)]
    for load in fs.partition_values(spark, root, LOAD):
        stored += [f"{LOAD}={load}/{key}={v}" for v in fs.partition_values(spark, f"{root}/{LOAD}={load}", key)]
    return [f for f in stored if f not in live]
