"""Checks of a date-partitioned folder from its file listing.

A listing is a DataFrame of ``path, modification_time, length`` (see
:func:`caseflow.sources.listing.list_files`). All parsing is done with
built-in string and date functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _file_name(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def is_data_file(path: Column) -> Column:
    """A Parquet data file: ends in '.parquet', not hidden ('.') or a marker ('_')."""
    name = _file_name(path)
    return name.endswith(".parquet") & ~name.startswith("_") & ~name.startswith(".")


def _valid_partition_dir(name: Column, key: str) -> Column:
    value = F.substring(name, len(key) + 2, 64)
    parsed = F.try_to_date(value, "yyyy-MM-dd")
    return (
        name.startswith(f"{key}=")
        & value.rlike(r"^\d{4}-\d{2}-\d{2}$")
        & parsed.isNotNull()
        & (F.date_format(parsed, "yyyy-MM-dd") == value)
    )


def audit_layout(listing: DataFrame, root: str, key: str = "updated") -> DataFrame:
    """Every data file under ``root``: its relative path, the folder names
    between the root and the file, and whether they are exactly one valid
    ``key=YYYY-MM-DD`` folder."""
    prefix = root.rstrip("/") + "/"
    path = F.col("path")
    rel = F.when(path.startswith(prefix), F.substring(path, len(prefix) + 1, 1 << 20)).otherwise(path)
    parts = F.split(rel, "/")
    dirs = F.slice(parts, 1, F.size(parts) - 1)
    valid = (F.size(dirs) == 1) & F.coalesce(_valid_partition_dir(F.try_element_at(dirs, F.lit(1)), key), F.lit(False))
    return (
        listing.where(is_data_file(path))
        .select(rel.alias("rel_path"), dirs.alias("partition_values"), valid.alias("is_valid"))
    )


def partition_sizes(listing: DataFrame, root: str, key: str = "updated") -> DataFrame:
    """Files, bytes and latest modification per valid date partition directly under ``root``."""
    prefix = root.rstrip("/") + "/"
    path = F.col("path")
    rel = F.substring(path, len(prefix) + 1, 1 << 20)
    parts = F.split(rel, "/")
    folder = F.element_at(parts, 1)
    ok = path.startswith(prefix) & (F.size(parts) == 2) & is_data_file(path) & _valid_partition_dir(folder, key)
    return (
        listing.where(ok)
        .groupBy(F.try_to_date(F.substring(folder, len(key) + 2, 10), "yyyy-MM-dd").alias(key))
        .agg(
            F.count("*").cast("bigint").alias("files"),
            F.sum("length").cast("bigint").alias("bytes"),
            F.max("modification_time").alias("last_modified"),
        )
    )


def audit_partition_layout(spark, root: str, key: str = "updated") -> DataFrame:
    """Audit a live folder: list its files (metadata only) and check their layout."""
    from caseflow.sinks.fs import qualified
    from caseflow.sources.listing import list_files

    return audit_layout(list_files(spark, root), qualified(spark, root), key)
