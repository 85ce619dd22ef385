"""Reports computed straight from the raw feed, without the serving tables:
panel answers, full rebuilds, per-country series, place diagnostics and
approximate summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow import schema as S
from caseflow.functions.bands import severity_band
from caseflow.functions.places import clean_report, fill_coordinates, region_label
from caseflow.operators import approx, quality, timeseries
from caseflow.operators.cleaning import dashboard_range, filter_time_range
from caseflow.operators.imputation import impute_coordinates
from caseflow.operators.reports import top_k_per_group, top_labels
from caseflow.plans import DEFAULT_AS_OF, DEFAULT_COUNTRY
from caseflow.sources.tables import read_table


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "case_reports")


def _clean_in_range(spark: SparkSession, tables_dir: str, start, end) -> DataFrame:
    return _feed(spark, tables_dir).transform(filter_time_range, start, end).where(clean_report())


def top_regions_from_feed(spark: SparkSession, tables_dir: str, start=None, end=None, k: int = 10, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Top-k labels by new confirmed cases over a range, cleaned and rolled up on the fly."""
    start, end = dashboard_range(as_of, start, end)
    rows = _clean_in_range(spark, tables_dir, start, end).withColumn("region", region_label())
    return top_labels(rows, S.CONFIRMED_CHANGE, k)


def map_points_from_feed(spark: SparkSession, tables_dir: str, start=None, end=None, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Confirmed map points with severity bands, straight from the feed."""
    start, end = dashboard_range(as_of, start, end)
    rows = _clean_in_range(spark, tables_dir, start, end).withColumns(fill_coordinates())
    return (
        rows.groupBy(region_label().alias("region"), S.LATITUDE, S.LONGITUDE)
        .agg(F.min(S.UPDATED).alias("time"), F.sum(S.CONFIRMED_CHANGE).cast("bigint").alias("metric"))
        .where(F.col("metric") != 0)
        .select("time", "metric", S.LATITUDE, S.LONGITUDE, "region", severity_band("metric", S.CONFIRMED_BAND_CUTS).alias("band"))
    )


def country_trend_from_feed(
    spark, tables_dir, country: str = DEFAULT_COUNTRY, start=None, end=None, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """One country's daily new cases and deaths over a range, all levels and repeats counted."""
    start, end = dashboard_range(as_of, start, end)
    rows = _clean_in_range(spark, tables_dir, start, end).where(F.col(S.COUNTRY) == F.lit(country))
    return (
        rows.groupBy(F.col(S.UPDATED).alias("time"))
        .agg(
            F.sum(S.CONFIRMED_CHANGE).cast("bigint").alias("confirmed"),
            F.sum(S.DEATHS_CHANGE).cast("bigint").alias("death"),
        )
        .orderBy("time")
    )


def top_places_per_country(
    spark, tables_dir, start=None, end=None, k: int = 3, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """The k labels with the most new confirmed cases within each country over a range."""
    start, end = dashboard_range(as_of, start, end)
    totals = (
        _clean_in_range(spark, tables_dir, start, end)
        .groupBy(F.col(S.COUNTRY).alias("country"), region_label().alias("region"))
        .agg(F.sum(S.CONFIRMED_CHANGE).cast("bigint").alias("metric"))
    )
    ranked = top_k_per_group(totals, ["country"], [F.desc("metric"), F.asc("region")], k)
    return ranked.select("country", "region", "metric", F.col("rank").cast("int"))


def region_label_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels that come from more than one arrangement of the subdivision levels."""
    return quality.label_collisions(_feed(spark, tables_dir))


def moved_coordinates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels reported under more than one coordinate pair."""
    return quality.moved_coordinates(_feed(spark, tables_dir))


def country_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly new cases, deaths and reports per country."""
    return timeseries.monthly_totals(_feed(spark, tables_dir))


def country_running_totals(spark: SparkSession, tables_dir: str, start: dt.date | None = None) -> DataFrame:
    """Running totals per country by date, from the daily changes."""
    return timeseries.running_totals(timeseries.country_daily(_feed(spark, tables_dir), start))


def country_rolling_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day rolling sum and mean of new confirmed cases per country."""
    return timeseries.rolling_7d(timeseries.country_daily(_feed(spark, tables_dir)))


def country_week_over_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and date: new cases of the last 7 days against the 7 before."""
    return timeseries.week_over_week(timeseries.country_daily(_feed(spark, tables_dir)))


def country_growth_rate(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, window_days: int = 14) -> DataFrame:
    """Fitted daily exponential growth of new confirmed cases and the doubling time."""
    return timeseries.growth_rate(_feed(spark, tables_dir), as_of, window_days)


def country_forecast(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, history_days: int = 28, horizon: int = 7) -> DataFrame:
    """Next-seven-day forecast of new cases and deaths per country."""
    return timeseries.forecast(_feed(spark, tables_dir), as_of, history_days, horizon)


def spike_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backlog dumps and sign flips in the places' daily changes."""
    return timeseries.spikes(_feed(spark, tables_dir))


def cumulative_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates where a place's running totals and daily changes disagree."""
    return timeseries.cumulative_gaps(_feed(spark, tables_dir))


def coordinate_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled coordinates for places reported without usable ones."""
    return impute_coordinates(_feed(spark, tables_dir))


def approx_distinct_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct labels per country."""
    return approx.distinct_places(_feed(spark, tables_dir))


def approx_change_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of daily new cases per country."""
    return approx.change_quantiles(_feed(spark, tables_dir))


def approx_top_regions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten labels with the largest confirmed totals over the whole history."""
    return approx.top_labels_by_total(_feed(spark, tables_dir), k)


# Reference SQL (DuckDB dialect) at the default parameters.
CLEAN_SQL = (
    "updated IS NOT NULL AND country_region IS NOT NULL AND country_region <> 'Worldwide' "
    "AND confirmed_change >= 0 AND deaths_change >= 0"
)
LABEL_SQL = "concat_ws(', ', country_region, admin_region_1, admin_region_2)"
RANGE_SQL = "updated BETWEEN DATE '2021-12-25' AND DATE '2021-12-31'"
LAT_SQL = "COALESCE(CASE WHEN isnan(latitude) THEN NULL ELSE latitude END, 0)"
LON_SQL = "COALESCE(CASE WHEN isnan(longitude) THEN NULL ELSE longitude END, 0)"

TOP_REGIONS_FROM_FEED_SQL = f"""
SELECT {LABEL_SQL} AS region, CAST(SUM(confirmed_change) AS BIGINT) AS metric
FROM case_reports WHERE {CLEAN_SQL} AND {RANGE_SQL}
GROUP BY 1 ORDER BY metric DESC, region LIMIT 10
"""

MAP_POINTS_FROM_FEED_SQL = f"""
SELECT time, metric, latitude, longitude, region,
       CAST((metric >= 100)::INT + (metric >= 1000)::INT + (metric >= 5000)::INT + (metric >= 10000)::INT AS INT) AS band
FROM (SELECT MIN(updated) AS time, CAST(SUM(confirmed_change) AS BIGINT) AS metric,
             {LAT_SQL} AS latitude, {LON_SQL} AS longitude, {LABEL_SQL} AS region
      FROM case_reports WHERE {CLEAN_SQL} AND {RANGE_SQL}
      GROUP BY 3, 4, 5)
WHERE metric <> 0
"""

COUNTRY_TREND_FROM_FEED_SQL = f"""
SELECT updated AS time, CAST(SUM(confirmed_change) AS BIGINT) AS confirmed, CAST(SUM(deaths_change) AS BIGINT) AS death
FROM case_reports WHERE {CLEAN_SQL} AND {RANGE_SQL} AND country_region = 'Valdoria'
GROUP BY 1 ORDER BY 1
"""

TOP_PLACES_PER_COUNTRY_SQL = f"""
SELECT country, region, metric, rank FROM (
  SELECT country, region, metric,
         CAST(ROW_NUMBER() OVER (PARTITION BY country ORDER BY metric DESC, region) AS INT) AS rank
  FROM (SELECT country_region AS country, {LABEL_SQL} AS region, CAST(SUM(confirmed_change) AS BIGINT) AS metric
        FROM case_reports WHERE {CLEAN_SQL} AND {RANGE_SQL} GROUP BY 1, 2))
WHERE rank <= 3
"""

REGION_LABEL_COLLISIONS_SQL = f"""
SELECT region, CAST(COUNT(*) AS BIGINT) AS arrangements, CAST(SUM(n) AS BIGINT) AS rows FROM (
  SELECT {LABEL_SQL} AS region, admin_region_1, admin_region_2, COUNT(*) AS n
  FROM case_reports WHERE {CLEAN_SQL} GROUP BY 1, 2, 3)
GROUP BY region HAVING COUNT(*) > 1
"""

MOVED_COORDINATES_REPORT_SQL = f"""
SELECT region, CAST(COUNT(DISTINCT (lat, lon)) AS BIGINT) AS pairs, CAST(COUNT(*) AS BIGINT) AS rows
FROM (SELECT {LABEL_SQL} AS region, {LAT_SQL} AS lat, {LON_SQL} AS lon FROM case_reports WHERE {CLEAN_SQL})
GROUP BY region HAVING COUNT(DISTINCT (lat, lon)) > 1
"""

COUNTRY_MONTHLY_TOTALS_SQL = f"""
SELECT country_region AS country, CAST(date_trunc('month', updated) AS DATE) AS month,
       CAST(SUM(confirmed_change) AS BIGINT) AS confirmed, CAST(SUM(deaths_change) AS BIGINT) AS death,
       CAST(COUNT(*) AS BIGINT) AS reports
FROM case_reports WHERE {CLEAN_SQL} GROUP BY 1, 2
"""

_DAILY_SQL = f"""
SELECT country_region AS country, updated,
       CAST(SUM(confirmed_change) AS BIGINT) AS confirmed_daily, CAST(SUM(deaths_change) AS BIGINT) AS death_daily
FROM case_reports WHERE {CLEAN_SQL} GROUP BY 1, 2
"""

COUNTRY_RUNNING_TOTALS_SQL = f"""
SELECT country, updated, confirmed_daily, death_daily,
       CAST(SUM(confirmed_daily) OVER w AS BIGINT) AS confirmed_total,
       CAST(SUM(death_daily) OVER w AS BIGINT) AS death_total
FROM ({_DAILY_SQL})
WINDOW w AS (PARTITION BY country ORDER BY updated ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

COUNTRY_ROLLING_7D_SQL = f"""
SELECT country, updated, confirmed_daily,
       CAST(SUM(confirmed_daily) OVER w AS BIGINT) AS confirmed_7d,
       SUM(confirmed_daily) OVER w / 7.0 AS mean_7d
FROM ({_DAILY_SQL})
WINDOW w AS (PARTITION BY country ORDER BY updated RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
"""

COUNTRY_GROWTH_RATE_SQL = f"""
WITH d AS (
  SELECT country_region AS country, updated, SUM(confirmed_change) AS y
  FROM case_reports WHERE {CLEAN_SQL} AND updated BETWEEN DATE '2021-12-18' AND DATE '2021-12-31'
  GROUP BY 1, 2),
s AS (
  SELECT country, SUM(ln(y + 1)) AS sz, SUM(ln(y + 1) * (updated - DATE '2021-12-18')) AS stz FROM d GROUP BY 1),
f AS (SELECT country, (14 * stz - 91 * sz) / (14 * 819 - 91 * 91) AS b FROM s)
SELECT country, b AS growth, CASE WHEN b > 1e-12 THEN ln(2) / b END AS doubling_days FROM f
"""

APPROX_TOP_REGIONS_SQL = f"""
SELECT {LABEL_SQL} AS region, CAST(SUM(confirmed_change) AS DOUBLE) AS metric
FROM case_reports WHERE {CLEAN_SQL} GROUP BY 1 ORDER BY metric DESC, region LIMIT 10
"""

COUNTRY_WEEK_OVER_WEEK_SQL = f"""
SELECT country, updated, confirmed_7d, previous_7d, confirmed_7d - previous_7d AS change,
       CASE WHEN previous_7d <> 0 THEN confirmed_7d / previous_7d END AS ratio
FROM (SELECT country, updated,
             CAST(SUM(confirmed_daily) OVER w AS BIGINT) AS confirmed_7d,
             CAST(COALESCE(SUM(confirmed_daily) OVER p, 0) AS BIGINT) AS previous_7d
      FROM ({_DAILY_SQL})
      WINDOW w AS (PARTITION BY country ORDER BY updated RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW),
             p AS (PARTITION BY country ORDER BY updated RANGE BETWEEN INTERVAL 13 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING))
"""
