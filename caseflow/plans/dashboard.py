"""The dashboard's panels, read from the serving tables.

Two maps (confirmed, deaths) with severity bands, two top-ten lists, two
country lines and the country selector, plus the stored map-builder queries
(latest snapshot, label centroids) and a range read of the regional table.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow import schema as S
from caseflow.operators import reports as R
from caseflow.operators.cleaning import dashboard_range, filter_time_range
from caseflow.plans import DEFAULT_AS_OF, DEFAULT_COUNTRY
from caseflow.sources.jdbc import Database, scan_jdbc
from caseflow.sources.tables import read_table


PANEL_COLUMNS = {"panel": "string", "time": "date", "label": "string", "latitude": "double", "longitude": "double", "metric": "bigint"}


def panels(regional: DataFrame, by_country: DataFrame, as_of: dt.date = DEFAULT_AS_OF, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """All seven panels as one table, from the serving tables wherever they are stored.

    One row per panel row: ``panel, time, label, latitude, longitude, metric``. ``label`` is the
    region, or the country in the lines and the selector; columns that a panel lacks are null.
    """
    start, end = dashboard_range(as_of, None, None)
    found = {"countries": R.country_list(by_country).withColumnRenamed("country", "label")}
    for name, metric in (("confirmed", "confirmed"), ("death", "death")):
        found[f"map_{name}"] = R.map_points(regional, metric, start, end).withColumnRenamed("region", "label")
        found[f"top_{name}"] = R.top_regions(regional, metric, start, end).withColumnRenamed("region", "label")
        found[f"trend_{name}"] = R.country_trend(by_country, country, metric, start, end).withColumn("label", F.lit(country))
    shaped = []
    for name, rows in found.items():
        rows = rows.withColumn("panel", F.lit(name))
        shaped.append(rows.select(*((F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in PANEL_COLUMNS.items())))
    return reduce(DataFrame.union, shaped)


def dashboard_panels(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Everything the dashboard shows on one day, in one table."""
    return panels(_regional(spark, tables_dir), _country(spark, tables_dir), as_of, country)


def database_panels(spark: SparkSession, database: Database, as_of: dt.date = DEFAULT_AS_OF, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """All seven panels, answered from the serving tables in a SQL database."""
    database.validate()
    regional = scan_jdbc(spark, database, database.regional_table, dashboard_range(as_of, None, None))
    return panels(regional, scan_jdbc(spark, database, database.country_table), as_of, country)


def _regional(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "regional_based")


def _country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "country_based")


def map_points_confirmed(spark: SparkSession, tables_dir: str, start=None, end=None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Confirmed-cases map: total per label and coordinate over the range (default last 7 days)."""
    start, end = dashboard_range(as_of, start, end)
    return R.map_points(_regional(spark, tables_dir), "confirmed", start, end)


def map_points_death(spark: SparkSession, tables_dir: str, start=None, end=None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Deaths map: total per label and coordinate over the range (default last 7 days)."""
    start, end = dashboard_range(as_of, start, end)
    return R.map_points(_regional(spark, tables_dir), "death", start, end)


def severity_bands_confirmed(spark: SparkSession, tables_dir: str, start=None, end=None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Confirmed map points without zero totals, with bands at 100, 1000, 5000, 10000."""
    points = map_points_confirmed(spark, tables_dir, start, end, as_of)
    return R.severity_bands(points, S.CONFIRMED_BAND_CUTS)


def severity_bands_death(spark: SparkSession, tables_dir: str, start=None, end=None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Deaths map points without zero totals, with bands at 10, 100, 500, 1000."""
    points = map_points_death(spark, tables_dir, start, end, as_of)
    return R.severity_bands(points, S.DEATH_BAND_CUTS)


def top_regions_confirmed(spark: SparkSession, tables_dir: str, start=None, end=None, k: int = 10, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The ten labels with the most new confirmed cases over the range."""
    start, end = dashboard_range(as_of, start, end)
    return R.top_regions(_regional(spark, tables_dir), "confirmed", start, end, k)


def top_regions_death(spark: SparkSession, tables_dir: str, start=None, end=None, k: int = 10, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The ten labels with the most new deaths over the whole range."""
    start, end = dashboard_range(as_of, start, end)
    return R.top_regions(_regional(spark, tables_dir), "death", start, end, k)


def country_trend_confirmed(
    spark, tables_dir, country: str = DEFAULT_COUNTRY, start=None, end=None, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """One country's stored daily new confirmed cases, ordered by date."""
    start, end = dashboard_range(as_of, start, end)
    return R.country_trend(_country(spark, tables_dir), country, "confirmed", start, end)


def country_trend_death(
    spark, tables_dir, country: str = DEFAULT_COUNTRY, start=None, end=None, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """One country's stored daily new deaths, ordered by date."""
    start, end = dashboard_range(as_of, start, end)
    return R.country_trend(_country(spark, tables_dir), country, "death", start, end)


def country_trend_any_case(
    spark, tables_dir, country: str = DEFAULT_COUNTRY, start=None, end=None, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Country line matching the name while ignoring case, accents and trailing spaces."""
    start, end = dashboard_range(as_of, start, end)
    return R.country_trend_any_case(_country(spark, tables_dir), country, "confirmed", start, end)


def country_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country selector: distinct stored countries in binary order."""
    return R.country_list(_country(spark, tables_dir))


def country_list_any_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The country selector as a case- and accent-insensitive database groups it."""
    return R.country_list_any_case(_country(spark, tables_dir))


def latest_snapshot_regional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional serving rows of the table's latest date."""
    return R.latest_snapshot(_regional(spark, tables_dir))


def region_centroids_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean coordinates per label on the table's latest date."""
    return R.region_centroids(R.latest_snapshot(_regional(spark, tables_dir)))


def serving_range_read(spark: SparkSession, tables_dir: str, lower: dt.date | None = None, upper: dt.date | None = None) -> DataFrame:
    """The regional serving table for an optional date range, rows unchanged."""
    return _regional(spark, tables_dir).transform(filter_time_range, lower, upper)


# Reference SQL (DuckDB dialect) of the panels, at their default parameters.
_RANGE = "updated BETWEEN DATE '2021-12-25' AND DATE '2021-12-31'"

MAP_POINTS_CONFIRMED_SQL = f"""
SELECT MIN(updated) AS time, CAST(SUM(confirmed) AS BIGINT) AS metric,
       CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude, region
FROM regional_based WHERE {_RANGE}
GROUP BY region, latitude, longitude
"""

MAP_POINTS_DEATH_SQL = MAP_POINTS_CONFIRMED_SQL.replace("SUM(confirmed)", "SUM(death)")

SEVERITY_BANDS_CONFIRMED_SQL = f"""
SELECT *, CAST((metric >= 100)::INT + (metric >= 1000)::INT + (metric >= 5000)::INT
               + (metric >= 10000)::INT AS INT) AS band
FROM ({MAP_POINTS_CONFIRMED_SQL}) WHERE metric <> 0
"""

SEVERITY_BANDS_DEATH_SQL = f"""
SELECT *, CAST((metric >= 10)::INT + (metric >= 100)::INT + (metric >= 500)::INT
               + (metric >= 1000)::INT AS INT) AS band
FROM ({MAP_POINTS_DEATH_SQL}) WHERE metric <> 0
"""

TOP_REGIONS_CONFIRMED_SQL = f"""
SELECT region, CAST(SUM(confirmed) AS BIGINT) AS metric FROM regional_based
WHERE {_RANGE} GROUP BY region ORDER BY metric DESC, region LIMIT 10
"""

TOP_REGIONS_DEATH_SQL = TOP_REGIONS_CONFIRMED_SQL.replace("SUM(confirmed)", "SUM(death)")

COUNTRY_TREND_CONFIRMED_SQL = f"""
SELECT updated AS time, CAST(confirmed AS BIGINT) AS metric FROM country_based
WHERE country = 'Valdoria' AND {_RANGE} ORDER BY time
"""

COUNTRY_TREND_DEATH_SQL = COUNTRY_TREND_CONFIRMED_SQL.replace("CAST(confirmed", "CAST(death")

COUNTRY_TREND_ANY_CASE_SQL = f"""
SELECT updated AS time, CAST(confirmed AS BIGINT) AS metric FROM country_based
WHERE lower(strip_accents(rtrim(country, ' '))) = 'valdoria' AND {_RANGE} ORDER BY time
"""

COUNTRY_LIST_SQL = "SELECT DISTINCT country FROM country_based ORDER BY country"

COUNTRY_LIST_ANY_CASE_SQL = """
SELECT MIN(country) AS country, CAST(COUNT(*) AS BIGINT) AS variants
FROM (SELECT DISTINCT country FROM country_based)
GROUP BY lower(strip_accents(rtrim(country, ' '))) ORDER BY country
"""

LATEST_SNAPSHOT_REGIONAL_SQL = """
SELECT * FROM regional_based WHERE updated = (SELECT MAX(updated) FROM regional_based)
"""

REGION_CENTROIDS_LATEST_SQL = """
SELECT region, AVG(CAST(latitude AS DOUBLE)) AS latitude, AVG(CAST(longitude AS DOUBLE)) AS longitude
FROM regional_based WHERE updated = (SELECT MAX(updated) FROM regional_based) GROUP BY region
"""

SERVING_RANGE_READ_SQL = "SELECT * FROM regional_based"
