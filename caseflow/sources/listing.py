"""File listings as DataFrames.

A listing has the columns ``path``, ``modification_time`` and ``length``,
the shape of a recursive folder listing. :func:`list_files` builds one from
a live folder with Spark's ``binaryFile`` source, reading file metadata only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every visible file under ``root`` with its modification time and length.

    The file contents are never read: only metadata columns are selected.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select(
        F.col("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        F.col("length"),
    )
