"""The quarantine folder: feed rows the cleaning drops, kept with their reason."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from caseflow.operators.cleaning import quarantine

#: Spark's setting for the files that a task may write at a time. By default it is one, for which the rows are sorted by folder.
_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
#: More than there are reasons.
_FILES = "8"


def write_quarantine(feed: DataFrame, path: str, start: dt.date | None) -> None:
    """Store every feed row the cleaning drops, with all its columns and the
    first rule it fails, partitioned by that rule; one new folder per run.

    A task keeps one file open for each rule, so it need not hold and sort its rows.
    """
    spark = feed.sparkSession
    before = spark.conf.get(_OPEN_FILES)
    spark.conf.set(_OPEN_FILES, _FILES)
    try:
        quarantine(feed, start).write.mode("errorifexists").partitionBy("reason").parquet(path)
    finally:
        spark.conf.set(_OPEN_FILES, before)
