"""Repaired and versioned histories over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow import schema as S
from caseflow.operators import histories
from caseflow.plans.feed_reports import CLEAN_SQL
from caseflow.session import new_work_dir
from caseflow.sinks import fs, versions
from caseflow.sinks.partitions import replace_partitions
from caseflow.sources.tables import read_table


def corrections_carried_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily changes of every place after downward corrections have been taken off the days they correct."""
    settled = histories.settle_corrections(read_table(spark, tables_dir, "case_reports"))
    return settled.drop("confirmed_left", "death_left")


def backlog_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily cases of every place with backlog dumps spread over the days they belong to."""
    return histories.spread_backlogs(read_table(spark, tables_dir, "case_reports"))


def country_waves(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2020, 2, 1), end: dt.date = dt.date(2021, 12, 31)) -> DataFrame:
    """Each country's epidemic waves with their start, peak, end and size."""
    return histories.country_waves(read_table(spark, tables_dir, "case_reports"), start, end)


def place_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the master list of places and return it as stored."""
    store = f"{new_work_dir(spark, 'places')}/registry"
    histories.place_registry(read_table(spark, tables_dir, "case_reports")).write.parquet(store)
    return spark.read.parquet(store)


_TYPES = {f.name: f.dataType for f in S.FEED_SCHEMA.fields}
HISTORY_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES[c]) for c in histories.VERSION_COLUMNS] + [T.StructField(c, T.TimestampNTZType()) for c in ("valid_from", "valid_to")]
)


def extend_history(spark: SparkSession, feed: DataFrame, store: str) -> list[dt.date]:
    """Add the reports that the history under ``store`` does not have yet, and end the versions they follow.

    Only the months of new reports are rewritten, all at once, so a run that fails or is repeated
    changes nothing. Returns those months.
    """
    month = F.trunc(S.UPDATED, "month").alias("month")
    known = versions.read(spark, store, "month", schema=HISTORY_SCHEMA)
    new = feed.where(F.col(S.UPDATED).isNotNull() & F.col(S.COUNTRY).isNotNull()).join(known.select(S.ID), S.ID, "left_anti")
    months = sorted(row[0] for row in new.select(month).distinct().collect())
    if months:
        stored = versions.read(spark, store, "month", lambda value: fs.date_value(value) in months, HISTORY_SCHEMA)
        columns = [*histories.VERSION_COLUMNS, S.LOAD_TIME]
        rows = stored.withColumnRenamed("valid_from", S.LOAD_TIME).select(columns).union(new.select(columns))
        content = histories.report_versions(rows).withColumn("month", month)
        replace_partitions(content, store, key="month", values=months, sort_keys=("month", S.UPDATED), fixed_tasks=False)
    return months


def report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store every version of each report with the time it was valid, and return the history."""
    store = new_work_dir(spark, "history")
    extend_history(spark, read_table(spark, tables_dir, "case_reports"), store)
    return versions.read(spark, store, "month", schema=HISTORY_SCHEMA).select([F.col(f.name).cast(f.dataType) for f in HISTORY_SCHEMA.fields])


# Reference SQL (DuckDB dialect) at the default parameters.
REPORT_HISTORY_SQL = """
WITH once AS (
  SELECT DISTINCT ON (id) *, COALESCE(load_time, TIMESTAMP '1970-01-01') AS valid_from FROM case_reports
  WHERE updated IS NOT NULL AND country_region IS NOT NULL)
SELECT id, updated, country_region, admin_region_1, admin_region_2, confirmed_change, deaths_change, valid_from,
       LEAD(valid_from) OVER (PARTITION BY updated, country_region, admin_region_1, admin_region_2 ORDER BY valid_from, id) AS valid_to
FROM once
"""

BACKLOG_SPREAD_SQL = f"""
WITH daily AS (
  SELECT updated, country_region AS c, admin_region_1 AS a, admin_region_2 AS b, CAST(SUM(confirmed_change) AS BIGINT) AS n
  FROM case_reports WHERE {CLEAN_SQL} GROUP BY ALL),
usual AS (SELECT *, MEDIAN(n) OVER (PARTITION BY c, a, b) AS u FROM daily),
dumps AS (SELECT *, n >= 1000 AND n > 20 * u AS dump FROM usual),
parts AS (
  SELECT *, COALESCE(SUM(dump::INT) OVER (PARTITION BY c, a, b ORDER BY updated ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS k FROM dumps),
shares AS (SELECT c, a, b, k, MAX(n - u) FILTER (WHERE dump) AS rest, SUM(1 + n) FILTER (WHERE NOT dump) AS w FROM parts GROUP BY ALL)
SELECT updated, p.c AS country_region, p.a AS admin_region_1, p.b AS admin_region_2, n AS reported,
       CAST(CASE WHEN NOT dump THEN n + COALESCE(rest * (1 + n) / w, 0) WHEN w IS NULL THEN n ELSE u END AS DOUBLE) AS confirmed
FROM parts p JOIN shares s ON p.k = s.k AND p.c = s.c AND p.a IS NOT DISTINCT FROM s.a AND p.b IS NOT DISTINCT FROM s.b
"""
