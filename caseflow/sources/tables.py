"""Parquet readers for the snapshot, the daily table and named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from caseflow.sinks import fs


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def scan_snapshot(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """All ``*.parquet`` files directly under ``path`` (or the file itself) as one table.

    Marker and checksum files beside the data are skipped by the glob filter.
    Given a schema, an existing folder without data files reads as an empty
    table with that schema.
    """
    reader = spark.read.option("pathGlobFilter", "*.parquet")
    if schema is not None:
        if not fs.has_files(spark, path, suffix=".parquet"):
            return spark.createDataFrame([], schema)
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_partitioned(
    spark: SparkSession,
    root: str,
    keys: tuple[str, ...] = ("updated",),
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read a ``key=value`` partitioned folder, restoring the keys as columns.

    The path is a directory glob with one level per key, so files at the
    root or under other folder names (``day=...``) are not scanned and the
    partition filters of the query prune whole folders. With a schema, the
    key types come from it instead of being inferred from folder names, and
    a root without partitions reads as an empty table.
    """
    glob = "/".join(f"{k}=*" for k in keys)
    reader = spark.read.option("basePath", root).option("pathGlobFilter", "*.parquet")
    if schema is not None:
        if not fs.has_partitions(spark, root, keys[0]):
            return spark.createDataFrame([], schema)
        reader = reader.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{glob}")
