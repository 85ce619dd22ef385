"""Country estimates and outbreak areas over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import estimates, outbreaks
from caseflow.operators.cleaning import dashboard_range
from caseflow.plans import DEFAULT_AS_OF
from caseflow.plans.feed_reports import CLEAN_SQL
from caseflow.sources.tables import read_table


def outbreak_areas(
    spark: SparkSession, tables_dir: str, start=None, end=None, min_cases: int = 100, distance_km: float = 100.0, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Connected areas of places with many new cases, across region and country borders."""
    start, end = dashboard_range(as_of, start, end)
    return outbreaks.outbreak_areas(read_table(spark, tables_dir, "regional_based"), start, end, min_cases, distance_km)


def country_totals_counted_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily country totals in which copies, restatements, spellings and place levels count once."""
    return estimates.country_totals_counted_once(read_table(spark, tables_dir, "case_reports"))


def country_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases of the last seven days per 100,000 inhabitants, so that countries of any size compare."""
    return estimates.country_incidence(read_table(spark, tables_dir, "case_reports"), read_table(spark, tables_dir, "country_population"))


def recent_days_nowcast(spark: SparkSession, tables_dir: str, today: dt.date = DEFAULT_AS_OF + dt.timedelta(1)) -> DataFrame:
    """The last two weeks' case counts with what late reports are still expected to add."""
    return estimates.recent_days_nowcast(read_table(spark, tables_dir, "case_reports"), today)


# Reference SQL (DuckDB dialect) at the default parameters.
COUNTRY_INCIDENCE_SQL = f"""
WITH daily AS (SELECT iso2, updated, SUM(confirmed_change) AS cases FROM case_reports WHERE {CLEAN_SQL} AND iso2 IS NOT NULL GROUP BY ALL),
weekly AS (
  SELECT d.iso2, d.updated, CAST(SUM(w.cases) AS BIGINT) AS cases_7d
  FROM daily d JOIN daily w ON w.iso2 = d.iso2 AND w.updated BETWEEN d.updated - 6 AND d.updated GROUP BY ALL),
valued AS (
  SELECT *, (SELECT arg_max(population, (valid_from, pop_id)) FROM country_population p
             WHERE p.iso2 = weekly.iso2 AND p.population > 0 AND p.valid_from <= weekly.updated) AS population
  FROM weekly)
SELECT iso2, updated, cases_7d, population, cases_7d * 100000 / population AS incidence FROM valued
"""

RECENT_DAYS_NOWCAST_SQL = f"""
WITH known AS (
  SELECT country_region AS country, updated, confirmed_change AS n, CAST(load_time AS DATE) - updated AS delay
  FROM case_reports WHERE {CLEAN_SQL} AND load_time < TIMESTAMP '2022-01-01'),
recent AS (
  SELECT country, updated, CAST(SUM(n) AS BIGINT) AS reported FROM known
  WHERE updated BETWEEN DATE '2022-01-01' - 14 AND DATE '2021-12-31' GROUP BY ALL),
old AS (SELECT * FROM known WHERE updated BETWEEN DATE '2022-01-01' - 300 AND DATE '2022-01-01' - 121),
shares AS (
  SELECT r.*, (SELECT SUM(CASE WHEN delay <= DATE '2021-12-31' - r.updated THEN n ELSE 0 END) / NULLIF(SUM(n), 0)
               FROM old WHERE old.country = r.country) AS completeness
  FROM recent r)
SELECT country, updated, reported, completeness, reported / NULLIF(completeness, 0) AS estimate FROM shares
"""
