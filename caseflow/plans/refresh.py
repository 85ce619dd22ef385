"""The scheduled refresh and the maintenance jobs that write.

* daily table: cleaned feed rows under ``updated=YYYY-MM-DD/``, a range of
  dates replaced per run, files capped at 262,144 rows and sorted;
* regional and country serving tables: the two rollups, a range of dates
  replaced per run, older rows kept with their ids;
* interactive single-date loads that append without purging;
* compaction of the daily table and repair of duplicate serving loads.

The ``(spark, tables_dir, ...)`` functions run a job against the tables of
a folder, writing into a fresh work folder under the session's shared root,
and return what the job stored, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow import schema as S
from caseflow.operators.cleaning import clean_feed, filter_on_date, filter_since
from caseflow.operators.graphs import cut_lineage, stored
from caseflow.operators.rollups import (
    country_violations,
    regional_violations,
    rollup_country,
    rollup_regional,
    to_country_serving,
    to_regional_serving,
)
from caseflow.plans import DEFAULT_AS_OF
from caseflow.plans.feed_reports import CLEAN_SQL, LABEL_SQL, LAT_SQL, LON_SQL
from caseflow.plans.quality import DEFAULT_LAST_OK, DEFAULT_NOW, FILLED_COLUMNS_SQL, catch_up_range
from caseflow.session import new_work_dir, shared_root
from caseflow.sinks import fs, serving, versions
from caseflow.sinks.partitions import append_partitions, replace_partitions, write_partitioned, write_tasks
from caseflow.sinks.quarantine import write_quarantine
from caseflow.sources.freshness import check_source, ingest_if_modified, write_stamp
from caseflow.sources.jdbc import Database, replace_jdbc_since
from caseflow.sources.tables import read_table


class ServingContractError(ValueError):
    """A rollup holds rows the serving table cannot store as they are."""


# ----------------------------------------------------------------------------
# Jobs on explicit locations


def refresh_daily(feed: DataFrame, daily_root: str, start: dt.date) -> dict[str, list[str]]:
    """Clean the feed from ``start`` on and replace those date partitions.

    Partitions before ``start`` are untouched; partitions from ``start`` on
    that get no clean rows are removed, so a re-run gives the same table.

    The cleaned rows are kept (memory, then local disk) while they are
    written: they are counted by date before they are shuffled, and without
    the cache both passes would rescan the whole snapshot for the few dates being refreshed. A lost executor's
    share is recomputed from the snapshot.
    """
    clean = clean_feed(feed, start).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return replace_partitions(clean, daily_root, since=start)
    finally:
        clean.unpersist()


def read_daily(spark: SparkSession, daily_root: str, start: dt.date | None = None, days: Iterable[dt.date] | None = None) -> DataFrame:
    """The daily table in feed column order: all of it, from ``start`` on, or of the given ``days``.
    Other partitions are not even listed."""
    chosen = None if days is None else set(days)

    def wanted(value: str) -> bool:
        day = fs.date_value(value)
        return (start is None or (day is not None and day >= start)) and (chosen is None or day in chosen)

    df = versions.read(spark, daily_root, S.UPDATED, wanted, S.FEED_SCHEMA)
    return df.select([F.col(f.name).cast(f.dataType) for f in S.FEED_SCHEMA.fields])


def checked_rollup(rollup: DataFrame, violations_of, on_violation: str, report_path: str | None) -> DataFrame:
    """Store the rollup once, then report or refuse rows the serving table cannot hold."""
    rollup = stored(rollup, "rollup")
    bad = violations_of(rollup)
    if on_violation == "fail":
        if bad.limit(1).count():
            raise ServingContractError(f"{bad.count()} rollup rows break the serving contract")
    elif report_path is not None:
        bad.write.mode("append").parquet(report_path)
    return rollup


def _replace_range(spark: SparkSession, target: str | Database, table: str, rows: DataFrame, start: dt.date, schema) -> dict[str, list[str]]:
    if isinstance(target, Database):
        name = {"regional": target.regional_table, "country": target.country_table}[table]
        replace_jdbc_since(rows, target, name, start)
        return {"replaced": [f">={start}"], "removed": []}
    return serving.replace_range(spark, target, rows, start, schema)


def refresh_regional(
    spark: SparkSession,
    clean_since_start: DataFrame,
    store: str | Database,
    start: dt.date,
    on_violation: str = "cut",
    report_path: str | None = None,
) -> dict[str, list[str]]:
    """Replace the regional serving rows dated >= ``start`` with a new place rollup.

    ``store`` is the folder of a Parquet store, or a database that holds the table.

    ``on_violation="cut"`` stores over-long labels cut and counts clamped
    and appends the affected rows to ``report_path``; ``"fail"`` refuses to
    write anything when a row breaks the contract.
    """
    rollup = checked_rollup(rollup_regional(clean_since_start), regional_violations, on_violation, report_path)
    return _replace_range(spark, store, "regional", to_regional_serving(rollup), start, S.REGIONAL_SERVING_SCHEMA)


def refresh_country(
    spark: SparkSession,
    clean_since_start: DataFrame,
    store: str | Database,
    start: dt.date,
    on_violation: str = "cut",
    report_path: str | None = None,
) -> dict[str, list[str]]:
    """Replace the country serving rows dated >= ``start`` with a new country rollup."""
    rollup = checked_rollup(rollup_country(clean_since_start), country_violations, on_violation, report_path)
    return _replace_range(spark, store, "country", to_country_serving(rollup), start, S.COUNTRY_SERVING_SCHEMA)


def rebuild_regional(spark: SparkSession, feed: DataFrame, daily_root: str, store: str) -> DataFrame:
    """Replace the whole daily table, then the whole regional serving table, from the feed's full history.

    Labels too long for the serving table are cut and listed in
    ``<store>-violations``. Returns the place rollup as it was before the cut.
    """
    replace_partitions(clean_feed(feed), daily_root)
    rollup = checked_rollup(rollup_regional(read_daily(spark, daily_root)), regional_violations, "cut", f"{store}-violations")
    serving.replace_range(spark, store, to_regional_serving(rollup), EARLIEST, S.REGIONAL_SERVING_SCHEMA)
    return rollup


#: Before any stored date; Spark takes no year of fewer than four digits.
EARLIEST = dt.date(1000, 1, 1)

JOBS = ("daily", "regional", "country")


@dataclass
class RefreshConfig:
    """Locations of one refresh. ``source`` is the snapshot folder or file."""

    source: str
    daily_root: str | None = None
    regional_store: str | None = None
    country_store: str | None = None
    landing: str | None = None
    state: str | None = None
    quarantine_root: str | None = None
    #: What to do with rows that a serving table cannot hold: "fail" refuses the
    #: load, "cut" stores them shortened and lists them in ``<store>-violations``.
    on_violation: str = "fail"
    #: A SQL database that holds the serving tables, in place of the two stores.
    database: Database | None = None

    def serving_target(self, table: str) -> str | Database | None:
        return self.database or {"regional": self.regional_store, "country": self.country_store}[table]

    def violations_path(self, table: str) -> str:
        """Where rows are listed that the serving table could only take cut or capped."""
        target = self.serving_target(table)
        return f"{target}-violations" if isinstance(target, str) else f"{self.daily_root}-violations/{table}"

    def validate(self, jobs: tuple[str, ...]) -> None:
        unknown = [j for j in jobs if j not in JOBS]
        if unknown:
            raise LookupError(f"unknown job(s): {', '.join(unknown)}")
        if self.on_violation not in ("fail", "cut"):
            raise ValueError("on_violation must be fail or cut")
        if not self.daily_root:
            raise ValueError("an output path for the daily table is required")
        for table in ("regional", "country"):
            if table in jobs and not self.serving_target(table):
                raise ValueError(f"the {table} serving table location is required")
        if self.database is not None:
            if self.regional_store or self.country_store:
                raise ValueError("the serving tables are either in stores or in a database")
            self.database.validate()


def run_refresh(spark: SparkSession, config: RefreshConfig, start: dt.date, jobs: tuple[str, ...] = JOBS) -> dict:
    """The whole refresh as one application: freshness check, then the jobs in order.

    Every setting is checked before any work. The snapshot is copied to the
    landing folder only when it is strictly newer than the stored stamp; the
    later jobs run either way, reading the landed copy. Without a landing folder the snapshot is read
    in place, and the stamp advances once all jobs have succeeded. The rollups read only
    the daily partitions from ``start`` on.
    """
    config.validate(jobs)
    source = config.source
    fetched = None
    if config.landing and config.state:
        fetched = ingest_if_modified(spark, config.source, config.landing, config.state)
        source = fetched["landed"] or config.source
    elif config.state:
        fetched = check_source(spark, config.source, config.state)
    feed = spark.read.parquet(source)
    out = {"ingest": fetched}
    if "daily" in jobs:
        out["daily"] = refresh_daily(feed, config.daily_root, start)
        if config.quarantine_root:
            run_dir = f"{config.quarantine_root.rstrip('/')}/run={dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
            write_quarantine(feed, run_dir, start)
    clean = read_daily(spark, config.daily_root, start)
    # The two serving refreshes are independent: their Spark jobs run side by
    # side from two driver threads, each writing only its own store.
    steps = {}
    if "regional" in jobs:
        steps["regional"] = lambda: refresh_regional(
            spark, clean, config.serving_target("regional"), start, on_violation=config.on_violation, report_path=config.violations_path("regional")
        )
    if "country" in jobs:
        steps["country"] = lambda: refresh_country(
            spark, clean, config.serving_target("country"), start, on_violation=config.on_violation, report_path=config.violations_path("country")
        )
    out.update(_run_side_by_side(steps))
    if config.state and fetched["stamp_after"] > fetched["stamp_before"] and not config.landing:
        write_stamp(spark, config.state, fetched["stamp_after"])
    return out


def _run_side_by_side(steps: dict) -> dict:
    """Run independent driver-side steps on threads; the first failure is raised."""
    if len(steps) <= 1:
        return {name: step() for name, step in steps.items()}
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        return {name: future.result() for name, future in futures.items()}


# ----------------------------------------------------------------------------
# Jobs against a folder of tables


def _start(as_of: dt.date, start: dt.date | None) -> dt.date:
    return as_of - dt.timedelta(days=3) if start is None else start


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_reports")


def _seeded_store(spark: SparkSession, tables_dir: str, table: str) -> str:
    store = new_work_dir(spark, table)
    serving.seed_store(read_table(spark, tables_dir, table), store)
    return store


def daily_clean_refresh(spark: SparkSession, tables_dir: str, start: dt.date | None = None, as_of: dt.date = DEFAULT_AS_OF, daily_root: str | None = None) -> DataFrame:
    """Rebuild the daily table from ``start`` on and return its rows from ``start`` on."""
    start = _start(as_of, start)
    daily_root = daily_root or new_work_dir(spark, "daily")
    refresh_daily(_feed(spark, tables_dir), daily_root, start)
    return read_daily(spark, daily_root, start)


def regional_refresh(spark: SparkSession, tables_dir: str, start: dt.date | None = None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Refresh the regional serving table from ``start`` and return the whole table."""
    start = _start(as_of, start)
    store = _seeded_store(spark, tables_dir, "regional_based")
    clean = clean_feed(_feed(spark, tables_dir), start)
    refresh_regional(spark, clean, store, start, report_path=store + "-violations")
    return serving.read_store(spark, store, S.REGIONAL_SERVING_SCHEMA)


def country_refresh(spark: SparkSession, tables_dir: str, start: dt.date | None = None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Refresh the country serving table from ``start`` and return the whole table."""
    start = _start(as_of, start)
    store = _seeded_store(spark, tables_dir, "country_based")
    clean = clean_feed(_feed(spark, tables_dir), start)
    refresh_country(spark, clean, store, start, report_path=store + "-violations")
    return serving.read_store(spark, store, S.COUNTRY_SERVING_SCHEMA)


def refresh_totals(spark, daily_root: str, regional_store: str, country_store: str, start: dt.date) -> DataFrame:
    """Per-date row counts and sums of the three refresh targets from ``start`` on."""
    def totals(df, target, death, confirmed):
        return (
            filter_since(df, start)
            .groupBy(S.UPDATED)
            .agg(
                F.count("*").cast("bigint").alias("rows"),
                F.sum(death).cast("bigint").alias("death"),
                F.sum(confirmed).cast("bigint").alias("confirmed"),
            )
            .select(F.lit(target).alias("target"), S.UPDATED, "rows", "death", "confirmed")
        )

    daily = read_daily(spark, daily_root, start)
    regional = serving.read_store(spark, regional_store, S.REGIONAL_SERVING_SCHEMA, start=start)
    country = serving.read_store(spark, country_store, S.COUNTRY_SERVING_SCHEMA, start=start)
    return (
        totals(daily, "daily", S.DEATHS_CHANGE, S.CONFIRMED_CHANGE)
        .unionByName(totals(regional, "regional_based", "death", "confirmed"))
        .unionByName(totals(country, "country_based", "death", "confirmed"))
    )


def regional_full_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the daily and the regional table from the whole feed and return the place rollup."""
    store = _seeded_store(spark, tables_dir, "regional_based")
    return rebuild_regional(spark, _feed(spark, tables_dir), new_work_dir(spark, "daily"), store)


def restart_catch_up_range(
    spark: SparkSession, tables_dir: str, last_ok: dt.datetime = DEFAULT_LAST_OK, now: dt.datetime = DEFAULT_NOW, lookback_days: int = 3
) -> DataFrame:
    """After an outage, run the three refreshes from the date that recovers all missed rows.

    Returns that date and what was missed.
    """
    shared_root(spark)
    missed = catch_up_range(_feed(spark, tables_dir), last_ok, now, lookback_days).checkpoint()
    _refresh_tables(spark, tables_dir, missed.first()["catch_up_start"])
    return missed


def refresh_all(spark: SparkSession, tables_dir: str, start: dt.date | None = None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run the freshness check and the three refreshes, then report per-date totals."""
    start = _start(as_of, start)
    config = _refresh_tables(spark, tables_dir, start)
    return refresh_totals(spark, config.daily_root, config.regional_store, config.country_store, start)


def _refresh_tables(spark: SparkSession, tables_dir: str, start: dt.date) -> RefreshConfig:
    """Run the whole refresh on copies of the serving tables in a new work folder."""
    work = new_work_dir(spark, "refresh")
    config = RefreshConfig(
        on_violation="cut",
        source=f"{tables_dir.rstrip('/')}/case_reports.parquet",
        daily_root=f"{work}/daily",
        regional_store=f"{work}/regional_based",
        country_store=f"{work}/country_based",
        state=f"{work}/state",
    )
    _run_side_by_side(
        {
            "regional": lambda: serving.seed_store(read_table(spark, tables_dir, "regional_based"), config.regional_store),
            "country": lambda: serving.seed_store(read_table(spark, tables_dir, "country_based"), config.country_store),
        }
    )
    run_refresh(spark, config, start)
    return config


def notebook_day_load(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_AS_OF, runs: int = 1) -> DataFrame:
    """Append one date's clean rows to a new daily folder ``runs`` times, without purging."""
    root = new_work_dir(spark, "daily-day")
    day_rows = clean_feed(filter_on_date(_feed(spark, tables_dir), day))
    for _ in range(runs):
        append_partitions(day_rows, root)
    return read_daily(spark, root)


def day_rollups_append(spark: SparkSession, tables_dir: str, day: dt.date = DEFAULT_AS_OF, runs: int = 1) -> DataFrame:
    """Append one date's rollups to both serving tables ``runs`` times, deleting nothing.

    Returns the country serving table afterwards.
    """
    regional_store = _seeded_store(spark, tables_dir, "regional_based")
    country_store = _seeded_store(spark, tables_dir, "country_based")
    day_rows = clean_feed(filter_on_date(_feed(spark, tables_dir), day)).checkpoint()
    regional_rows = to_regional_serving(rollup_regional(day_rows))
    country_rows = to_country_serving(rollup_country(day_rows))
    for _ in range(runs):
        serving.append_rows(spark, regional_store, regional_rows, S.REGIONAL_SERVING_SCHEMA)
        serving.append_rows(spark, country_store, country_rows, S.COUNTRY_SERVING_SCHEMA)
    return serving.read_store(spark, country_store, S.COUNTRY_SERVING_SCHEMA)


def compact_daily(spark: SparkSession, daily_root: str) -> dict[str, list[str]]:
    """Rewrite partitions that several loads or other tools left in pieces into sorted files of at most 262,144 rows.

    A partition that one sorted write of this library stored is as it should be and stays.
    The old files of a partition count until its new ones are complete. Dates that lie in no more files than their rows
    need are sorted file by file; only the others are shuffled to bring their pieces together.
    """
    pieces: dict[str, list[str]] = {}
    for folder in versions.current(spark, daily_root, S.UPDATED).folders:
        pieces.setdefault(versions.value_of(folder), []).append(folder)
    loose = [value for value, folders in pieces.items() if len(folders) > 1 or not folders[0].startswith(versions.LOAD)]
    days = [day for day in map(fs.date_value, loose) if day]
    if not days:
        return {"replaced": [], "removed": []}
    # Counting rows reads no column, only what the files say of themselves.
    files = read_daily(spark, daily_root, days=days).groupBy(S.UPDATED, F.input_file_name()).agg(F.count("*").alias("rows"))
    dates = files.groupBy(S.UPDATED).agg(F.count("*").alias("files"), F.sum("rows").alias("rows"), F.max("rows").alias("most"))
    full = {row[0] for row in dates.where((F.col("files") <= F.ceil(F.col("rows") / S.MAX_ROWS_PER_FILE)) & (F.col("most") <= S.MAX_ROWS_PER_FILE)).collect()}
    out: dict[str, list[str]] = {"replaced": [], "removed": []}
    for part, keys in (([d for d in days if d in full], None), ([d for d in days if d not in full], S.DAILY_SORT_KEYS)):
        if part:
            rows = read_daily(spark, daily_root, days=part)
            done = replace_partitions(rows if keys else rows.sortWithinPartitions(*S.DAILY_SORT_KEYS), daily_root, values=part, sort_keys=keys)
            out = {name: sorted(out[name] + done[name]) for name in out}
    return out


def daily_file_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the daily table as unsorted appends, compact it, and read it back."""
    root = new_work_dir(spark, "daily-compact")
    # Appends as interactive loads leave them: one unsorted file per date and writer.
    feed = clean_feed(_feed(spark, tables_dir))
    appended = feed.repartition(write_tasks(feed), S.UPDATED)
    write_partitioned(appended, root, sort_keys=None, mode="append", private=True)
    compact_daily(spark, root)
    return read_daily(spark, root)


def dedupe_store(spark: SparkSession, store: str, schema, keys: list[str]) -> dict[str, list[str]]:
    """Keep the first-loaded row of each set of identical loads, rewriting only
    the months that hold duplicates. ``keys`` are all columns but the id."""
    loads = serving.read_store(spark, store, schema).groupBy(*keys).agg(F.min(S.ID).alias(S.ID), F.count("*").alias("loads"))
    kept = cut_lineage(loads)
    months = [r[0] for r in kept.where("loads > 1").select(serving.month_of().alias("m")).distinct().collect()]
    if not months:
        return {"replaced": [], "removed": []}
    return serving.rewrite_months(spark, store, kept.where(serving.month_of().isin(months)), months, schema)


def serving_dedupe_regional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove duplicate loads from the regional serving table, in place."""
    store = _seeded_store(spark, tables_dir, "regional_based")
    dedupe_store(spark, store, S.REGIONAL_SERVING_SCHEMA, [S.UPDATED, "region", S.LATITUDE, S.LONGITUDE, "death", "confirmed"])
    return serving.read_store(spark, store, S.REGIONAL_SERVING_SCHEMA)


def serving_dedupe_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove duplicate loads from the country serving table, in place."""
    store = _seeded_store(spark, tables_dir, "country_based")
    dedupe_store(spark, store, S.COUNTRY_SERVING_SCHEMA, [S.UPDATED, "country", "death", "confirmed"])
    return serving.read_store(spark, store, S.COUNTRY_SERVING_SCHEMA)


# Reference SQL (DuckDB dialect) of what each job stores, at its default parameters.

DAILY_CLEAN_REFRESH_SQL = f"""
SELECT {FILLED_COLUMNS_SQL} FROM case_reports WHERE {CLEAN_SQL} AND updated >= DATE '2021-12-28'
"""

NOTEBOOK_DAY_LOAD_SQL = f"""
SELECT {FILLED_COLUMNS_SQL} FROM case_reports WHERE {CLEAN_SQL} AND updated = DATE '2021-12-31'
"""

REGIONAL_FULL_REBUILD_SQL = f"""
SELECT updated, country_region, admin_region_1, admin_region_2, {LABEL_SQL} AS region,
       {LAT_SQL} AS latitude, {LON_SQL} AS longitude,
       CAST(SUM(deaths_change) AS BIGINT) AS death, CAST(SUM(confirmed_change) AS BIGINT) AS confirmed
FROM case_reports WHERE {CLEAN_SQL}
GROUP BY updated, country_region, admin_region_1, admin_region_2, 6, 7
"""

RESTART_CATCH_UP_RANGE_SQL = f"""
SELECT LEAST(DATE '2021-12-18', COALESCE(MIN(updated), DATE '2021-12-18')) AS catch_up_start,
       CAST(COUNT(*) AS BIGINT) AS missed_rows, CAST(COUNT(DISTINCT updated) AS BIGINT) AS missed_dates
FROM case_reports WHERE {CLEAN_SQL} AND load_time >= TIMESTAMP '2021-12-20 00:00:00'
  AND load_time < TIMESTAMP '2022-01-01 00:00:00'
"""

DAILY_FILE_COMPACTION_SQL = f"SELECT {FILLED_COLUMNS_SQL} FROM case_reports WHERE {CLEAN_SQL}"

SERVING_DEDUPE_REGIONAL_SQL = """
SELECT * FROM regional_based WHERE id IN (
  SELECT MIN(id) FROM regional_based GROUP BY updated, region, latitude, longitude, death, confirmed)
"""

SERVING_DEDUPE_COUNTRY_SQL = """
SELECT * FROM country_based WHERE id IN (
  SELECT MIN(id) FROM country_based GROUP BY updated, country, death, confirmed)
"""

REFRESH_ALL_SQL = f"""
WITH clean AS (SELECT * FROM case_reports WHERE {CLEAN_SQL} AND updated >= DATE '2021-12-28'),
regional AS (
  SELECT updated, LEAST(SUM(deaths_change), 2147483647) AS death, LEAST(SUM(confirmed_change), 2147483647) AS confirmed
  FROM clean GROUP BY updated, country_region, admin_region_1, admin_region_2,
    COALESCE(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END, 0),
    COALESCE(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END, 0)),
country AS (
  SELECT updated, LEAST(SUM(deaths_change), 2147483647) AS death, LEAST(SUM(confirmed_change), 2147483647) AS confirmed
  FROM clean GROUP BY updated, country_region)
SELECT 'daily' AS target, updated, CAST(COUNT(*) AS BIGINT) AS rows, CAST(SUM(deaths_change) AS BIGINT) AS death,
       CAST(SUM(confirmed_change) AS BIGINT) AS confirmed FROM clean GROUP BY updated
UNION ALL
SELECT 'regional_based', updated, CAST(COUNT(*) AS BIGINT), CAST(SUM(death) AS BIGINT), CAST(SUM(confirmed) AS BIGINT)
FROM regional GROUP BY updated
UNION ALL
SELECT 'country_based', updated, CAST(COUNT(*) AS BIGINT), CAST(SUM(death) AS BIGINT), CAST(SUM(confirmed) AS BIGINT)
FROM country GROUP BY updated
"""
