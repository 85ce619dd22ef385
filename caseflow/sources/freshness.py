"""Conditional reload of the snapshot: copy it only when the source is newer.

Each load is copied into a new folder ``<landing>/snapshot=<epoch>_<run>``, and the
freshness stamp (epoch seconds of the newest snapshot loaded) is written as a
new one-row table ``<state>/stamp=<epoch>``. Nothing is overwritten or
deleted: the newest landed copy and the largest stamp are current, and the
stamp advances only after its copy has been written completely, so a failed
copy is retried at the next check.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from caseflow.sinks import fs

STATE_SCHEMA = T.StructType([T.StructField("loaded_at", T.TimestampType())])


def read_stamp(spark: SparkSession, state: str) -> int:
    """The stored stamp, 0 when no state has been written yet."""
    stamps = [int(v) for v in fs.partition_values(spark, state, "stamp") if v.isdigit()]
    return max(stamps, default=0)


def write_stamp(spark: SparkSession, state: str, stamp: int) -> None:
    """Record ``stamp`` as a new one-row state table, unless it is there already."""
    if fs.exists(spark, f"{state.rstrip('/')}/stamp={stamp}/_SUCCESS"):
        return
    row = spark.sql("SELECT current_timestamp() AS loaded_at")
    row.coalesce(1).write.mode("errorifexists").parquet(f"{state.rstrip('/')}/stamp={stamp}")


def _landed_stamp(value: str) -> int | None:
    head = value.split("_", 1)[0]
    return int(head) if head.isdigit() else None


def latest_landed(spark: SparkSession, landing: str) -> str | None:
    """The newest complete copy under ``landing``, or None."""
    copies = [(s, v) for v in fs.partition_values(spark, landing, "snapshot") if (s := _landed_stamp(v)) is not None]
    for _, value in sorted(copies, reverse=True):
        path = f"{landing.rstrip('/')}/snapshot={value}"
        if fs.exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def source_epoch(spark: SparkSession, source: str) -> int | None:
    """Newest modification time of the source's Parquet files, in epoch seconds.

    Read from the file system's metadata; no file is opened.
    """
    return fs.newest_modification(spark, source, ".parquet")


def check_source(spark: SparkSession, source: str, state: str) -> dict:
    """Decide whether a snapshot that is read in place is strictly newer than the stamp. Nothing is copied or stored."""
    before, remote = read_stamp(spark, state), source_epoch(spark, source)
    action = "error" if remote is None else "load" if remote > before else "skip"
    return {"action": action, "stamp_before": before, "stamp_after": max(before, remote or 0), "landed": None}


def ingest_if_modified(spark: SparkSession, source: str, landing: str, state: str) -> dict:
    """Copy the whole snapshot under ``landing`` if it is strictly newer than the stamp.

    One newer file means a new snapshot, so every file is copied again. A
    landing folder that holds no copy yet is always filled, whatever the
    stamp says. Returns the decision, the stamps before and after and the
    landed copy to read.
    """
    before = read_stamp(spark, state)
    remote = source_epoch(spark, source)
    landed = latest_landed(spark, landing)
    if remote is None:
        return {"action": "error", "stamp_before": before, "stamp_after": before, "landed": landed}
    if remote <= before and landed is not None:
        return {"action": "skip", "stamp_before": before, "stamp_after": before, "landed": landed}
    target = f"{landing.rstrip('/')}/snapshot={remote}_{uuid.uuid4().hex[:12]}"
    spark.read.parquet(source).write.mode("errorifexists").parquet(target)
    after = max(before, remote)
    write_stamp(spark, state, after)
    return {"action": "load", "stamp_before": before, "stamp_after": after, "landed": target}
