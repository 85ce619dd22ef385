"""Checks of the feed, the daily folder, the freshness log and the serving
tables, and the replay of the scheduled refresh history."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow import schema as S
from caseflow.functions.dates import day_start
from caseflow.functions.places import clean_report
from caseflow.operators import layout, quality
from caseflow.operators.cleaning import (
    clean_feed,
    dashboard_range,
    filter_time_range,
    preview,
)
from caseflow.operators.freshness import freshness_decisions
from caseflow.operators.rollups import (
    country_violations,
    regional_violations,
    rollup_country,
    rollup_regional,
)
from caseflow.plans import DEFAULT_AS_OF
from caseflow.plans.feed_reports import CLEAN_SQL, LABEL_SQL
from caseflow.session import new_work_dir
from caseflow.sinks.quarantine import write_quarantine
from caseflow.sources.freshness import write_stamp
from caseflow.sources.tables import read_table

log = logging.getLogger(__name__)

# Where the listed daily folder lives, as its listing names it.
DEFAULT_DAILY_ROOT = "file:/lake/casefeed/daily"

# Default first and last day of the replayed refresh schedule.
DEFAULT_FIRST_RUN = dt.date(2020, 2, 2)
DEFAULT_LAST_RUN = dt.date(2022, 1, 1)

# Default window of a catch-up after an outage: last good run and now.
DEFAULT_LAST_OK = dt.datetime(2021, 12, 20)
DEFAULT_NOW = dt.datetime(2022, 1, 1)


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_reports")


def _refresh_start(as_of: dt.date, start: dt.date | None) -> dt.date:
    return as_of - dt.timedelta(days=3) if start is None else start


def feed_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed ids present more than once and what their copies add to the totals."""
    return quality.feed_duplicates(_feed(spark, tables_dir))


def restated_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places reported more than once for a date under different ids."""
    return quality.restated_reports(_feed(spark, tables_dir))


def late_arrivals_report(spark: SparkSession, tables_dir: str, lookback_days: int = 3) -> DataFrame:
    """Per date, clean rows loaded too late for any scheduled run to pick up."""
    return quality.late_arrivals(_feed(spark, tables_dir), lookback_days)


def place_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place names that differ only by case, outer white space or composition."""
    return quality.name_variants(_feed(spark, tables_dir))


def worldwide_vs_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """World-total rows against the sum of place rows per date."""
    return quality.world_vs_parts(_feed(spark, tables_dir))


def feed_column_profile(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Rows, NULLs, NaNs and distinct values per feed column.

    The snapshot's columns are checked against the expected feed schema;
    with ``strict`` a difference raises instead of being logged.
    """
    feed = _feed(spark, tables_dir)
    problems = quality.schema_mismatches(feed.schema)
    if problems and strict:
        raise ValueError("snapshot schema differs: " + "; ".join(problems))
    for problem in problems:
        log.warning("snapshot schema differs: %s", problem)
    return quality.column_profile(feed)


def future_dated_reports(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Feed rows dated after the run date."""
    return quality.future_dated(_feed(spark, tables_dir), as_of)


def rejected_rows_quarantine(spark: SparkSession, tables_dir: str, start: dt.date | None = None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every feed row the daily cleaning drops, with the first rule it fails.

    The rows are stored with all their columns in a quarantine folder (as the
    daily refresh does beside the daily table) and read back.
    """
    start = _refresh_start(as_of, start)
    path = new_work_dir(spark, "quarantine")
    write_quarantine(_feed(spark, tables_dir), path, start)
    return spark.read.parquet(path).select(S.ID, S.UPDATED, S.COUNTRY, "reason")


def quarantine_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date and rule, the rows the cleaning drops and the changes they carry."""
    return quality.rejections_by_reason(_feed(spark, tables_dir))


def reporting_gaps(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per place, its reporting span and the dates it skipped within it."""
    return quality.reporting_gaps(_feed(spark, tables_dir), as_of)


def country_staleness(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per country, how long since its last report and how active its last week was."""
    return quality.country_staleness(_feed(spark, tables_dir), as_of)


def place_reporting_lag(spark: SparkSession, tables_dir: str, lookback_days: int = 3) -> DataFrame:
    """Per place, its typical and worst delay between report date and load."""
    return quality.reporting_lag(_feed(spark, tables_dir), lookback_days)


def preview_daily(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The first rows of the cleaned daily table in its sort order."""
    daily = clean_feed(_feed(spark, tables_dir))
    return preview(daily, n, order_by=[*S.DAILY_SORT_KEYS, S.ID])


def serving_contract_regional(spark: SparkSession, tables_dir: str, start: dt.date | None = None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Place rollup rows since ``start`` that break the regional table's limits."""
    clean = clean_feed(_feed(spark, tables_dir), _refresh_start(as_of, start))
    return regional_violations(rollup_regional(clean))


def serving_contract_country(spark: SparkSession, tables_dir: str, start: dt.date | None = None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Country rollup rows since ``start`` that break the country table's limits."""
    clean = clean_feed(_feed(spark, tables_dir), _refresh_start(as_of, start))
    return country_violations(rollup_country(clean))


def serving_tables_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, whether both serving tables hold the same totals."""
    return quality.tables_consistency(
        read_table(spark, tables_dir, "regional_based"), read_table(spark, tables_dir, "country_based")
    )


def serving_vs_feed_diff(spark: SparkSession, tables_dir: str, start=None, end=None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per date, stored regional rows against what the current feed yields."""
    start, end = dashboard_range(as_of, start, end)
    stored = read_table(spark, tables_dir, "regional_based").transform(filter_time_range, start, end)
    fresh = rollup_regional(clean_feed(_feed(spark, tables_dir).transform(filter_time_range, start, end)))
    return quality.serving_vs_fresh(stored, fresh)


def serving_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of identical loads in the regional serving table."""
    return quality.serving_duplicates(read_table(spark, tables_dir, "regional_based"))


def daily_layout_audit(spark: SparkSession, tables_dir: str, root: str = DEFAULT_DAILY_ROOT) -> DataFrame:
    """Every data file of the daily folder's listing and whether it sits in a valid partition."""
    return layout.audit_layout(read_table(spark, tables_dir, "daily_listing"), root)


def daily_partition_stats(spark: SparkSession, tables_dir: str, root: str = DEFAULT_DAILY_ROOT) -> DataFrame:
    """Files, bytes and latest change per date partition of the daily folder."""
    return layout.partition_sizes(read_table(spark, tables_dir, "daily_listing"), root)


def snapshot_freshness(spark: SparkSession, tables_dir: str, state: str | None = None) -> DataFrame:
    """Reload decisions and the stored stamp through the freshness check log.

    The final stamp is stored as a one-row state table under ``state``
    (a new work folder by default), where the next check picks it up.
    """
    state = state or new_work_dir(spark, "freshness-state")
    decisions = freshness_decisions(read_table(spark, tables_dir, "feed_fetches")).checkpoint()
    final = decisions.agg(F.max("stamp_after")).first()[0]
    write_stamp(spark, state, int(final or 0))
    return decisions


def daily_runs_replay(
    spark, tables_dir, first_run: dt.date = DEFAULT_FIRST_RUN, last_run: dt.date = DEFAULT_LAST_RUN, lookback_days: int = 3
) -> DataFrame:
    """The country serving table after replaying every scheduled run.

    The run on day r replaces dates >= r - lookback with the rollup of rows
    loaded before 00:00 UTC of r. The last run to touch date u is
    min(u + lookback, last_run), so the final table is one rollup in which
    each row is kept when it was loaded before its date's deciding run: no
    run is executed one by one.
    """
    clean = _feed(spark, tables_dir).where(clean_report())
    u = F.col(S.UPDATED)
    deciding_run = F.least(F.date_add(u, lookback_days), F.lit(last_run))
    visible = F.col(S.LOAD_TIME).isNull() | (F.col(S.LOAD_TIME) < day_start(deciding_run))
    rows = clean.where((F.date_add(u, lookback_days) >= F.lit(first_run)) & visible)
    return rollup_country(rows).select(S.UPDATED, "country", "death", "confirmed")


def catch_up_range(feed: DataFrame, last_ok: dt.datetime, now: dt.datetime, lookback_days: int = 3) -> DataFrame:
    """The start date one catch-up run needs after an outage, and what it recovers.

    Rows loaded from the last good run until now are missed; the catch-up
    starts at the earliest of their dates, and no later than the range the
    next scheduled run would have covered (d - 2 for a run on day d).
    """
    d = last_ok.date()
    missed = feed.where(
        clean_report() & (F.col(S.LOAD_TIME) >= F.lit(last_ok)) & (F.col(S.LOAD_TIME) < F.lit(now))
    )
    return missed.agg(
        F.least(F.lit(d - dt.timedelta(days=lookback_days - 1)), F.min(S.UPDATED)).alias("catch_up_start"),
        F.count("*").cast("bigint").alias("missed_rows"),
        F.count_distinct(S.UPDATED).cast("bigint").alias("missed_dates"),
    )


# Reference SQL (DuckDB dialect) at the default parameters.

FEED_DUPLICATE_REPORT_SQL = """
SELECT id, CAST(COUNT(*) AS BIGINT) AS copies, ANY_VALUE(updated) AS updated, ANY_VALUE(country_region) AS country_region,
       CAST((COUNT(*) - 1) * ANY_VALUE(confirmed_change) AS BIGINT) AS extra_confirmed
FROM case_reports GROUP BY id HAVING COUNT(*) > 1
"""

RESTATED_REPORTS_SQL = """
SELECT updated, country_region, admin_region_1, admin_region_2, CAST(COUNT(DISTINCT id) AS BIGINT) AS ids,
       MIN(confirmed_change) AS min_confirmed_change, MAX(confirmed_change) AS max_confirmed_change,
       MAX(load_time) AS last_load
FROM case_reports WHERE updated IS NOT NULL
GROUP BY updated, country_region, admin_region_1, admin_region_2 HAVING COUNT(DISTINCT id) > 1
"""

LATE_ARRIVALS_REPORT_SQL = f"""
SELECT updated, CAST(COUNT(*) AS BIGINT) AS late_rows, CAST(SUM(confirmed_change) AS BIGINT) AS late_confirmed,
       CAST(SUM(deaths_change) AS BIGINT) AS late_death, CAST(MAX(CAST(load_time AS DATE) - updated) AS INT) AS max_lag_days
FROM case_reports WHERE {CLEAN_SQL} AND load_time IS NOT NULL AND updated < CAST(load_time AS DATE) - 2
GROUP BY updated
"""

WORLDWIDE_VS_PARTS_SQL = f"""
SELECT updated,
       CAST(COUNT(*) FILTER (WHERE country_region = 'Worldwide') AS BIGINT) AS world_rows,
       CAST(SUM(confirmed_change) FILTER (WHERE country_region = 'Worldwide') AS BIGINT) AS world_confirmed,
       CAST(COALESCE(SUM(confirmed_change) FILTER (WHERE {CLEAN_SQL}), 0) AS BIGINT) AS parts_confirmed
FROM case_reports WHERE updated IS NOT NULL AND (country_region = 'Worldwide' OR ({CLEAN_SQL}))
GROUP BY updated
"""

FUTURE_DATED_REPORTS_SQL = """
SELECT id, updated, country_region, load_time, CAST(updated - DATE '2021-12-31' AS INT) AS days_ahead
FROM case_reports WHERE updated > DATE '2021-12-31'
"""

REJECTED_ROWS_QUARANTINE_SQL = """
SELECT id, updated, country_region, reason FROM (
  SELECT id, updated, country_region, CASE
    WHEN updated IS NULL THEN 'no_date'
    WHEN updated < DATE '2021-12-28' THEN 'before_start'
    WHEN country_region IS NULL THEN 'no_country'
    WHEN country_region = 'Worldwide' THEN 'total_row'
    WHEN confirmed_change IS NULL OR deaths_change IS NULL THEN 'null_change'
    WHEN confirmed_change < 0 OR deaths_change < 0 THEN 'negative_change' END AS reason
  FROM case_reports) WHERE reason IS NOT NULL
"""

FILLED_COLUMNS_SQL = """
id, updated, COALESCE(confirmed, 0) AS confirmed, confirmed_change, COALESCE(deaths, 0) AS deaths, deaths_change,
COALESCE(recovered, 0) AS recovered, COALESCE(recovered_change, 0) AS recovered_change,
COALESCE(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END, 0) AS latitude,
COALESCE(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END, 0) AS longitude,
iso2, iso3, country_region, admin_region_1, iso_subdivision, admin_region_2, load_time
"""

PREVIEW_DAILY_SQL = f"""
SELECT {FILLED_COLUMNS_SQL} FROM case_reports WHERE {CLEAN_SQL}
ORDER BY updated NULLS FIRST, country_region NULLS FIRST, admin_region_1 NULLS FIRST, admin_region_2 NULLS FIRST, id
LIMIT 100
"""

_REGIONAL_ROLLUP_SQL = f"""
SELECT updated, {LABEL_SQL} AS region,
       COALESCE(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END, 0) AS latitude,
       COALESCE(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END, 0) AS longitude,
       CAST(SUM(deaths_change) AS BIGINT) AS death, CAST(SUM(confirmed_change) AS BIGINT) AS confirmed
FROM case_reports WHERE {CLEAN_SQL} AND updated >= DATE '2021-12-28'
GROUP BY updated, country_region, admin_region_1, admin_region_2, 3, 4
"""

SERVING_CONTRACT_REGIONAL_SQL = f"""
SELECT * FROM (
  SELECT *, concat_ws(',',
    CASE WHEN length(region) > 128 THEN 'too_long:region' END,
    CASE WHEN death > 2147483647 THEN 'overflow:death' END,
    CASE WHEN confirmed > 2147483647 THEN 'overflow:confirmed' END,
    CASE WHEN latitude < -9999.999999 OR latitude > 9999.999999 THEN 'range:latitude' END,
    CASE WHEN longitude < -9999.999999 OR longitude > 9999.999999 THEN 'range:longitude' END) AS violations
  FROM ({_REGIONAL_ROLLUP_SQL})) WHERE violations <> ''
"""

SERVING_CONTRACT_COUNTRY_SQL = f"""
SELECT * FROM (
  SELECT *, concat_ws(',',
    CASE WHEN length(country) > 32 THEN 'too_long:country' END,
    CASE WHEN death > 2147483647 THEN 'overflow:death' END,
    CASE WHEN confirmed > 2147483647 THEN 'overflow:confirmed' END) AS violations
  FROM (SELECT updated, country_region AS country, CAST(SUM(deaths_change) AS BIGINT) AS death,
               CAST(SUM(confirmed_change) AS BIGINT) AS confirmed
        FROM case_reports WHERE {CLEAN_SQL} AND updated >= DATE '2021-12-28' GROUP BY 1, 2))
WHERE violations <> ''
"""

SERVING_TABLES_CONSISTENCY_SQL = """
WITH r AS (SELECT updated, CAST(SUM(confirmed) AS BIGINT) AS rc, CAST(SUM(death) AS BIGINT) AS rd FROM regional_based GROUP BY 1),
     c AS (SELECT updated, CAST(SUM(confirmed) AS BIGINT) AS cc, CAST(SUM(death) AS BIGINT) AS cd FROM country_based GROUP BY 1)
SELECT COALESCE(r.updated, c.updated) AS updated, COALESCE(rc, 0) AS regional_confirmed, COALESCE(rd, 0) AS regional_death,
       COALESCE(cc, 0) AS country_confirmed, COALESCE(cd, 0) AS country_death,
       COALESCE(rc, 0) = COALESCE(cc, 0) AND COALESCE(rd, 0) = COALESCE(cd, 0) AS same
FROM r FULL OUTER JOIN c ON r.updated = c.updated
"""

SERVING_VS_FEED_DIFF_SQL = f"""
WITH s AS (SELECT updated, COUNT(*) AS n, CAST(SUM(confirmed) AS BIGINT) AS c, CAST(SUM(death) AS BIGINT) AS d
           FROM regional_based WHERE updated BETWEEN DATE '2021-12-25' AND DATE '2021-12-31' GROUP BY 1),
     g AS (SELECT updated, SUM(confirmed_change) AS c, SUM(deaths_change) AS d
           FROM case_reports WHERE {CLEAN_SQL} AND updated BETWEEN DATE '2021-12-25' AND DATE '2021-12-31'
           GROUP BY updated, country_region, admin_region_1, admin_region_2,
                    COALESCE(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END, 0),
                    COALESCE(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END, 0)),
     f AS (SELECT updated, COUNT(*) AS n, CAST(SUM(c) AS BIGINT) AS c, CAST(SUM(d) AS BIGINT) AS d FROM g GROUP BY 1)
SELECT COALESCE(s.updated, f.updated) AS updated,
       CAST(COALESCE(s.n, 0) AS BIGINT) AS stored_rows, COALESCE(s.c, 0) AS stored_confirmed, COALESCE(s.d, 0) AS stored_death,
       CAST(COALESCE(f.n, 0) AS BIGINT) AS fresh_rows, COALESCE(f.c, 0) AS fresh_confirmed, COALESCE(f.d, 0) AS fresh_death,
       COALESCE(s.n, 0) = COALESCE(f.n, 0) AND COALESCE(s.c, 0) = COALESCE(f.c, 0) AND COALESCE(s.d, 0) = COALESCE(f.d, 0) AS same
FROM s FULL OUTER JOIN f ON s.updated = f.updated
"""

SERVING_DUPLICATE_REPORT_SQL = """
SELECT updated, region, latitude, longitude, death, confirmed, CAST(COUNT(*) AS BIGINT) AS copies, MIN(id) AS first_id,
       CAST((COUNT(*) - 1) * confirmed AS BIGINT) AS extra_confirmed
FROM regional_based GROUP BY updated, region, latitude, longitude, death, confirmed HAVING COUNT(*) > 1
"""

_DATA_FILE_SQL = """
regexp_extract(path, '[^/]*$') LIKE '%.parquet' AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_')
AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.')
"""

DAILY_LAYOUT_AUDIT_SQL = f"""
WITH f AS (
  SELECT substr(path, length('file:/lake/casefeed/daily/') + 1) AS rel_path FROM daily_listing
  WHERE {_DATA_FILE_SQL} AND starts_with(path, 'file:/lake/casefeed/daily/')),
d AS (SELECT rel_path, string_split(rel_path, '/')[1:-2] AS partition_values FROM f)
SELECT rel_path, partition_values,
       len(partition_values) = 1 AND COALESCE(
         regexp_matches(partition_values[1], '^updated=\\d{{4}}-\\d{{2}}-\\d{{2}}$')
         AND strftime(try_strptime(substr(partition_values[1], 9), '%Y-%m-%d'), '%Y-%m-%d') = substr(partition_values[1], 9), false)
       AS is_valid
FROM d
"""

DAILY_PARTITION_STATS_SQL = f"""
WITH f AS (
  SELECT string_split(substr(path, length('file:/lake/casefeed/daily/') + 1), '/') AS parts, length AS len, modification_time
  FROM daily_listing WHERE {_DATA_FILE_SQL} AND starts_with(path, 'file:/lake/casefeed/daily/'))
SELECT CAST(substr(parts[1], 9) AS DATE) AS updated, CAST(COUNT(*) AS BIGINT) AS files, CAST(SUM(len) AS BIGINT) AS bytes,
       MAX(modification_time) AS last_modified
FROM f WHERE len(parts) = 2 AND regexp_matches(parts[1], '^updated=\\d{{4}}-\\d{{2}}-\\d{{2}}$')
  AND strftime(try_strptime(substr(parts[1], 9), '%Y-%m-%d'), '%Y-%m-%d') = substr(parts[1], 9)
GROUP BY 1
"""

DAILY_RUNS_REPLAY_SQL = f"""
SELECT updated, country_region AS country, CAST(SUM(deaths_change) AS BIGINT) AS death,
       CAST(SUM(confirmed_change) AS BIGINT) AS confirmed
FROM case_reports
WHERE {CLEAN_SQL} AND updated + 3 >= DATE '2020-02-02'
  AND (load_time IS NULL OR load_time < CAST(LEAST(updated + 3, DATE '2022-01-01') AS TIMESTAMP))
GROUP BY 1, 2
"""

QUARANTINE_BY_REASON_SQL = """
SELECT updated, reason, CAST(COUNT(*) AS BIGINT) AS rows, CAST(SUM(confirmed_change) AS BIGINT) AS confirmed_change,
       CAST(SUM(deaths_change) AS BIGINT) AS deaths_change
FROM (SELECT *, CASE
    WHEN updated IS NULL THEN 'no_date'
    WHEN country_region IS NULL THEN 'no_country'
    WHEN country_region = 'Worldwide' THEN 'total_row'
    WHEN confirmed_change IS NULL OR deaths_change IS NULL THEN 'null_change'
    WHEN confirmed_change < 0 OR deaths_change < 0 THEN 'negative_change' END AS reason
  FROM case_reports) WHERE reason IS NOT NULL
GROUP BY 1, 2
"""

REPORTING_GAPS_SQL = f"""
SELECT country_region, admin_region_1, admin_region_2, MIN(updated) AS first_date, MAX(updated) AS last_date,
       CAST(COUNT(DISTINCT updated) AS BIGINT) AS reported_days,
       CAST(MAX(updated) - MIN(updated) + 1 - COUNT(DISTINCT updated) AS BIGINT) AS missing_days
FROM case_reports WHERE {CLEAN_SQL} AND updated <= DATE '2021-12-31' GROUP BY 1, 2, 3
"""

COUNTRY_STALENESS_SQL = f"""
SELECT country_region AS country, MAX(updated) AS last_report, MAX(load_time) AS last_load,
       CAST(DATE '2021-12-31' - MAX(updated) AS INT) AS days_silent,
       CAST(COUNT(*) FILTER (WHERE updated >= DATE '2021-12-25') AS BIGINT) AS recent_reports
FROM case_reports WHERE {CLEAN_SQL} AND updated <= DATE '2021-12-31' GROUP BY 1
"""
