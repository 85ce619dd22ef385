"""Streaming jobs over the feed, the freshness log and the daily folder listing.

Every job reads its table as a file stream, keeps its progress in a
checkpoint under the session's shared root and writes either to a Parquet
file sink (exactly once through the sink's commit log) or, for keyed
totals, upserts each micro-batch into a Parquet store. The
``(spark, tables_dir, ...)`` functions run the stream until every file
present has been read (``availableNow``) and return the stored result. A
stopped job started again with the same locations resumes from its
checkpoint.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from caseflow import schema as S
from caseflow.functions.dates import utc_day
from caseflow.functions.places import clean_report, fill_coordinates, region_label
from caseflow.operators import layout
from caseflow.operators.cleaning import clean_feed, dashboard_range, filter_time_range, quarantine
from caseflow.operators.freshness import remote_epoch
from caseflow.operators.rollups import REGIONAL_KEYS
from caseflow.plans import DEFAULT_AS_OF
from caseflow.plans.feed_reports import CLEAN_SQL, LABEL_SQL
from caseflow.plans.quality import DEFAULT_DAILY_ROOT, FILLED_COLUMNS_SQL
from caseflow.session import new_work_dir
from caseflow.sinks import fs, versions
from caseflow.streaming.upsert import key_bucket, upsert


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint(s) and output(s)."""

    root: str

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def output(self, name: str) -> str:
        return f"{self.root}/{name}"


def table_stream(spark: SparkSession, tables_dir: str, name: str, batch_bytes: int = 64 << 30) -> DataFrame:
    """The table ``<tables_dir>/<name>.parquet`` as a stream, in batches of about ``batch_bytes``.

    A folder is read with every file that it holds or gets later. A single
    file is found through its parent folder, by its exact name.
    """
    table = f"{tables_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(table).schema).option("maxBytesPerTrigger", batch_bytes)
    if fs.is_folder(spark, table):
        return reader.option("pathGlobFilter", "*.parquet").parquet(table)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _start(writer, available_now: bool = True):
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


def _finish(*queries, available_now: bool = True):
    """With ``availableNow``, wait until every query has read all present input."""
    if available_now:
        for query in queries:
            query.awaitTermination()
            if query.exception() is not None:
                raise query.exception()
    return queries if len(queries) > 1 else queries[0]


def _run(writer, available_now: bool = True):
    return _finish(_start(writer, available_now), available_now=available_now)


# ----------------------------------------------------------------------------
# Continuous cleaning


def start_daily_clean(stream: DataFrame, paths: StreamPaths, start: dt.date | None = None, available_now: bool = True):
    """Append clean rows to the partitioned daily table and dropped rows to a
    quarantine folder, each through its own exactly-once file sink."""
    # Grouped by date before the sink, so a micro-batch writes about one file
    # per date it touches instead of one per date and input split.
    clean = clean_feed(stream, start).repartition(S.UPDATED)
    daily = (
        clean.writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint("daily"))
        .option("maxRecordsPerFile", S.MAX_ROWS_PER_FILE)
        .partitionBy(S.UPDATED)
        .outputMode("append")
    )
    dropped = (
        quarantine(stream, start)
        .writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint("quarantine"))
        .partitionBy("reason")
        .outputMode("append")
    )
    q1 = _start(daily.option("path", paths.output("daily")), available_now)
    q2 = _start(dropped.option("path", paths.output("quarantine")), available_now)
    return _finish(q1, q2, available_now=available_now)


def stream_daily_clean(spark: SparkSession, tables_dir: str, start: dt.date | None = None, paths: StreamPaths | None = None) -> DataFrame:
    """Clean the feed as a stream into the daily table and return its rows."""
    paths = paths or StreamPaths(new_work_dir(spark, "stream-daily"))
    start_daily_clean(table_stream(spark, tables_dir, "case_reports"), paths, start)
    # The file sink's commit log decides which files belong to the table.
    out = spark.read.schema(S.FEED_SCHEMA).parquet(paths.output("daily"))
    return out.select([F.col(f.name).cast(f.dataType) for f in S.FEED_SCHEMA.fields])


# ----------------------------------------------------------------------------
# Keyed totals upserted into stores


def _upsert_sink(store: str, keys, partition_col: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, store, keys, partition_col)

    return write


def start_country_totals(stream: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Per (date, country) totals kept in state and upserted into a store."""
    totals = (
        stream.where(clean_report())
        .groupBy(S.UPDATED, F.col(S.COUNTRY).alias("country"))
        .agg(
            F.sum(S.DEATHS_CHANGE).cast("bigint").alias("death"),
            F.sum(S.CONFIRMED_CHANGE).cast("bigint").alias("confirmed"),
        )
        .withColumn("month", F.trunc(S.UPDATED, "month"))
    )
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint("country"))
        .foreachBatch(_upsert_sink(paths.output("country"), [S.UPDATED, "country"], "month"))
    )
    return _run(writer, available_now)


def stream_country_totals(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Country totals per date kept current as feed rows arrive."""
    paths = paths or StreamPaths(new_work_dir(spark, "stream-country"))
    start_country_totals(table_stream(spark, tables_dir, "case_reports"), paths)
    return _read_store(spark, paths.output("country"), ["updated", "country", "death", "confirmed"])


def start_regional_totals(stream: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Per place row totals kept in state and upserted into a store."""
    totals = (
        stream.where(clean_report())
        .withColumns(fill_coordinates())
        .groupBy(*REGIONAL_KEYS)
        .agg(
            F.sum(S.DEATHS_CHANGE).cast("bigint").alias("death"),
            F.sum(S.CONFIRMED_CHANGE).cast("bigint").alias("confirmed"),
        )
        .withColumn("region", region_label())
        .withColumn("month", F.trunc(S.UPDATED, "month"))
    )
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint("regional"))
        .foreachBatch(_upsert_sink(paths.output("regional"), list(REGIONAL_KEYS), "month"))
    )
    return _run(writer, available_now)


REGIONAL_TOTAL_COLUMNS = [
    "updated", "country_region", "admin_region_1", "admin_region_2", "region", "latitude", "longitude", "death", "confirmed",
]


def stream_regional_totals(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Place totals per date kept current as feed rows arrive."""
    paths = paths or StreamPaths(new_work_dir(spark, "stream-regional"))
    start_regional_totals(table_stream(spark, tables_dir, "case_reports"), paths)
    return _read_store(spark, paths.output("regional"), REGIONAL_TOTAL_COLUMNS)


def _read_store(spark: SparkSession, store: str, columns: list[str], partition_col: str = "month") -> DataFrame:
    return versions.read(spark, store, partition_col).select(*columns)


def start_top_regions(stream: DataFrame, paths: StreamPaths, start: dt.date, end: dt.date, available_now: bool = True):
    """Per label confirmed totals for a fixed range, upserted into a bucketed store."""
    totals = (
        stream.transform(filter_time_range, start, end)
        .where(clean_report())
        .groupBy(region_label().alias("region"))
        .agg(F.sum(S.CONFIRMED_CHANGE).cast("bigint").alias("metric"))
        .withColumn("bucket", key_bucket(["region"], 16))
    )
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint("top"))
        .foreachBatch(_upsert_sink(paths.output("label_totals"), ["region"], "bucket"))
    )
    return _run(writer, available_now)


def stream_top_regions(
    spark, tables_dir, start=None, end=None, k: int = 10, as_of: dt.date = DEFAULT_AS_OF, paths: StreamPaths | None = None
) -> DataFrame:
    """The current top-k labels by new confirmed cases for a fixed range."""
    start, end = dashboard_range(as_of, start, end)
    paths = paths or StreamPaths(new_work_dir(spark, "stream-top"))
    start_top_regions(table_stream(spark, tables_dir, "case_reports"), paths, start, end)
    store = paths.output("label_totals")
    schema = T.StructType([T.StructField("region", T.StringType()), T.StructField("metric", T.LongType())])
    totals = versions.read(spark, store, "bucket", schema=schema)
    return totals.orderBy(F.desc("metric"), F.asc("region")).limit(k).select("region", "metric")


# ----------------------------------------------------------------------------
# Load lag per arrival day


LAG_FIGURES = ["window_start", "loaded", "undated", "late", "max_lag_days"]

COMPLETE_DAY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("loaded", T.LongType()),
        T.StructField("undated", T.LongType()),
        T.StructField("late", T.LongType()),
        T.StructField("max_lag_days", T.IntegerType()),
        T.StructField("revision", T.IntegerType()),
        T.StructField("month", T.DateType()),
    ]
)


def report_complete_days(spark: SparkSession, days_store: str, complete_store: str) -> None:
    """Report every load day that a later one has followed, and report it anew when its figures have changed.

    ``revision`` counts the reports of a day: 1 for the first, more for corrections.
    What to report follows from the two stores alone, so a batch that is
    replayed after a stop reports nothing twice and leaves nothing out.
    """
    days = versions.read(spark, days_store, "month")
    newest = days.agg(F.max("window_start").alias("newest"))
    told = versions.read(spark, complete_store, "month", schema=COMPLETE_DAY_SCHEMA).select(
        F.col("window_start").alias("day"), F.struct(*LAG_FIGURES).alias("told"), "revision"
    )
    passed = days.join(F.broadcast(newest), F.col("window_start") < F.col("newest")).join(told, F.col("window_start") == F.col("day"), "left")
    changed = passed.where(~F.struct(*LAG_FIGURES).eqNullSafe(F.col("told")))
    revision = (F.coalesce("revision", F.lit(0)) + 1).cast("int").alias("revision")
    upsert(changed.select(*LAG_FIGURES, revision, "month"), complete_store, ["window_start"], "month")


def start_load_lag_windows(stream: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Per UTC day of load_time: rows, undated rows, rows older than the
    lookback and the largest lag.

    Every row counts, however late it comes: there is no watermark, as the
    state holds one row for each day of load_time. Days that load_time has moved past are
    reported in the output ``complete`` (:func:`report_complete_days`).
    """
    rows = stream.where(F.col(S.LOAD_TIME).isNotNull()).withColumn("_lt", F.col(S.LOAD_TIME).cast("timestamp"))
    load_day = utc_day(S.LOAD_TIME)
    lag = F.datediff(load_day, F.col(S.UPDATED))
    windows = (
        rows.groupBy(F.window("_lt", "1 day").alias("w"))
        .agg(
            F.count("*").cast("bigint").alias("loaded"),
            F.count(F.when(F.col(S.UPDATED).isNull(), 1)).cast("bigint").alias("undated"),
            F.count(F.when(F.col(S.UPDATED) < F.date_sub(load_day, 2), 1)).cast("bigint").alias("late"),
            F.max(lag).cast("int").alias("max_lag_days"),
        )
        .select(
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            "loaded",
            "undated",
            "late",
            "max_lag_days",
        )
        .withColumn("month", F.trunc(F.to_date("window_start"), "month"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, paths.output("lag"), ["window_start"], "month")
        report_complete_days(batch.sparkSession, paths.output("lag"), paths.output("complete"))

    writer = windows.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint("lag")).foreachBatch(write)
    return _run(writer, available_now)


def stream_load_lag_windows(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """Rows loaded per UTC day and how many of them missed the refresh lookback."""
    paths = paths or StreamPaths(new_work_dir(spark, "stream-lag"))
    start_load_lag_windows(table_stream(spark, tables_dir, "case_reports"), paths)
    return _read_store(spark, paths.output("lag"), LAG_FIGURES)


# ----------------------------------------------------------------------------
# Freshness rule with checkpointed state

DECISION_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("remote_epoch", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("stamp_after", T.LongType()),
    ]
)
STAMP_STATE_SCHEMA = T.StructType([T.StructField("stamp", T.LongType())])


def _apply_rule(key, batches, state):
    """Carry the stamp through one micro-batch of checks, in fetch_id order."""
    stamp = state.get[0] if state.exists else 0
    frames = list(batches)
    if not frames:
        return
    checks = pd.concat(frames).sort_values("fetch_id", kind="stable")
    remote = checks["remote_epoch"].astype("Float64")
    ok = checks["transfer_ok"].astype("boolean").fillna(False).to_numpy(dtype=bool)
    has_remote = remote.notna().to_numpy()
    committed = np.where(ok & has_remote, remote.fillna(0).to_numpy(dtype="float64"), 0.0)
    after = np.maximum.accumulate(np.maximum(committed, float(stamp)))
    before = np.concatenate([[float(stamp)], after[:-1]])
    values = remote.fillna(-1).to_numpy(dtype="float64")
    action = np.where(~has_remote, "error", np.where(values > before, "load", "skip"))
    state.update((int(after[-1]),))
    yield pd.DataFrame(
        {
            "fetch_id": checks["fetch_id"].astype("int64").to_numpy(),
            "remote_epoch": checks["remote_epoch"].astype("Int64"),
            "action": action,
            "stamp_after": after.astype("int64"),
        }
    )


def start_freshness_decisions(stream: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Decisions per check, the stamp kept in the stream's state store.

    The log is one sequence, so all checks share one state key; each
    micro-batch's checks are processed together, vectorised.
    """
    checks = remote_epoch(stream).select(F.lit("log").alias("_log"), "fetch_id", "remote_epoch", "transfer_ok")
    decisions = checks.groupBy("_log").applyInPandasWithState(
        _apply_rule, DECISION_SCHEMA, STAMP_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    writer = (
        decisions.writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint("freshness"))
        .option("path", paths.output("decisions"))
        .outputMode("append")
    )
    return _run(writer, available_now)


def stream_freshness_decisions(spark: SparkSession, tables_dir: str, paths: StreamPaths | None = None) -> DataFrame:
    """The freshness rule run as a stream over the check log."""
    paths = paths or StreamPaths(new_work_dir(spark, "stream-freshness"))
    start_freshness_decisions(table_stream(spark, tables_dir, "feed_fetches"), paths)
    return spark.read.parquet(paths.output("decisions")).select("fetch_id", "remote_epoch", "action", "stamp_after")


# ----------------------------------------------------------------------------
# Watch over the daily folder's listing


def start_partition_watch(stream: DataFrame, paths: StreamPaths, root: str = DEFAULT_DAILY_ROOT, key: str = "updated", available_now: bool = True):
    """Per-date partition sizes upserted into a store; misplaced files go to a side output."""
    sizes = layout.partition_sizes(stream, root, key)
    writer = (
        sizes.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint("sizes"))
        .foreachBatch(_upsert_sink(paths.output("sizes"), [key], key))
    )
    misplaced = (
        layout.audit_layout(stream, root, key)
        .where(~F.col("is_valid"))
        .writeStream.format("parquet")
        .option("checkpointLocation", paths.checkpoint("misplaced"))
        .option("path", paths.output("misplaced"))
        .outputMode("append")
    )
    return _finish(_start(writer, available_now), _start(misplaced, available_now), available_now=available_now)


def stream_partition_watch(spark: SparkSession, tables_dir: str, root: str = DEFAULT_DAILY_ROOT, paths: StreamPaths | None = None) -> DataFrame:
    """Per-date partition sizes of the daily folder, kept current from its listing."""
    paths = paths or StreamPaths(new_work_dir(spark, "stream-watch"))
    start_partition_watch(table_stream(spark, tables_dir, "daily_listing"), paths, root)
    return _read_store(spark, paths.output("sizes"), ["updated", "files", "bytes", "last_modified"], "updated")


# Reference SQL (DuckDB dialect): the final result once the whole table has been read.
STREAM_DAILY_CLEAN_SQL = f"SELECT {FILLED_COLUMNS_SQL} FROM case_reports WHERE {CLEAN_SQL}"

STREAM_COUNTRY_TOTALS_SQL = f"""
SELECT updated, country_region AS country, CAST(SUM(deaths_change) AS BIGINT) AS death,
       CAST(SUM(confirmed_change) AS BIGINT) AS confirmed
FROM case_reports WHERE {CLEAN_SQL} GROUP BY 1, 2
"""

STREAM_REGIONAL_TOTALS_SQL = f"""
SELECT updated, country_region, admin_region_1, admin_region_2, {LABEL_SQL} AS region,
       COALESCE(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END, 0) AS latitude,
       COALESCE(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END, 0) AS longitude,
       CAST(SUM(deaths_change) AS BIGINT) AS death, CAST(SUM(confirmed_change) AS BIGINT) AS confirmed
FROM case_reports WHERE {CLEAN_SQL}
GROUP BY updated, country_region, admin_region_1, admin_region_2, 6, 7
"""

STREAM_LOAD_LAG_WINDOWS_SQL = """
SELECT CAST(CAST(load_time AS DATE) AS TIMESTAMP) AS window_start, CAST(COUNT(*) AS BIGINT) AS loaded,
       CAST(COUNT(*) FILTER (WHERE updated IS NULL) AS BIGINT) AS undated,
       CAST(COUNT(*) FILTER (WHERE updated < CAST(load_time AS DATE) - 2) AS BIGINT) AS late,
       CAST(MAX(CAST(load_time AS DATE) - updated) AS INT) AS max_lag_days
FROM case_reports WHERE load_time IS NOT NULL GROUP BY 1
"""

STREAM_PARTITION_WATCH_SQL = """
WITH f AS (
  SELECT string_split(substr(path, length('file:/lake/casefeed/daily/') + 1), '/') AS parts, length AS len, modification_time
  FROM daily_listing WHERE starts_with(path, 'file:/lake/casefeed/daily/')
    AND regexp_extract(path, '[^/]*$') LIKE '%.parquet' AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_')
    AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.'))
SELECT CAST(substr(parts[1], 9) AS DATE) AS updated, CAST(COUNT(*) AS BIGINT) AS files, CAST(SUM(len) AS BIGINT) AS bytes,
       MAX(modification_time) AS last_modified
FROM f WHERE len(parts) = 2 AND regexp_matches(parts[1], '^updated=\\d{4}-\\d{2}-\\d{2}$')
  AND strftime(try_strptime(substr(parts[1], 9), '%Y-%m-%d'), '%Y-%m-%d') = substr(parts[1], 9)
GROUP BY 1
"""

STREAM_TOP_REGIONS_SQL = f"""
SELECT {LABEL_SQL} AS region, CAST(SUM(confirmed_change) AS BIGINT) AS metric
FROM case_reports WHERE {CLEAN_SQL} AND updated BETWEEN DATE '2021-12-25' AND DATE '2021-12-31'
GROUP BY 1 ORDER BY metric DESC, region LIMIT 10
"""
