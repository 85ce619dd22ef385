"""Jobs that keep old dates right: late and restated reports, and proof that the rollups lose no case.

The daily refresh recomputes the last few dates. Reports that arrive later
touch dates it no longer looks at; :func:`refresh_corrected_dates` recomputes
just those. :func:`add_repaired_reports` brings back reports that the cleaning dropped for a gap
that the feed itself can fill. :func:`rollup_conservation` compares the tables as they are stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow import schema as S
from caseflow.functions.places import clean_report
from caseflow.operators import histories
from caseflow.operators.cleaning import clean_feed
from caseflow.operators.graphs import cut_lineage
from caseflow.operators.rollups import country_violations, regional_violations, rollup_country, rollup_regional, to_country_serving, to_regional_serving
from caseflow.plans.feed_reports import CLEAN_SQL, LAT_SQL, LON_SQL
from caseflow.plans.refresh import EARLIEST, checked_rollup, read_daily
from caseflow.session import new_work_dir
from caseflow.sinks import serving
from caseflow.sinks.partitions import append_partitions, replace_partitions
from caseflow.sources.freshness import read_stamp, write_stamp
from caseflow.sources.tables import read_table

DEFAULT_SINCE = dt.datetime(2021, 12, 25)


class ConservationError(RuntimeError):
    """A stored rollup holds other totals than the daily table, and capped counts do not explain it."""


def changed_dates(feed: DataFrame, since: dt.datetime) -> list[dt.date]:
    """Dates of the clean rows loaded at or after ``since`` (UTC). A row without load time marks none."""
    loaded = feed.where(clean_report() & (F.col(S.LOAD_TIME).cast("timestamp_ntz") >= F.lit(since).cast("timestamp_ntz")))
    return sorted(row[0] for row in loaded.select(S.UPDATED).distinct().collect())


def _replace_rollups(spark: SparkSession, clean: DataFrame, regional_store: str, country_store: str, days: list[dt.date]) -> None:
    """Make both serving tables hold the rollups of ``clean`` on the given days."""
    regional = checked_rollup(rollup_regional(clean), regional_violations, "cut", f"{regional_store}-violations")
    serving.replace_dates(spark, regional_store, to_regional_serving(regional), days, S.REGIONAL_SERVING_SCHEMA)
    country = checked_rollup(rollup_country(clean), country_violations, "cut", f"{country_store}-violations")
    serving.replace_dates(spark, country_store, to_country_serving(country), days, S.COUNTRY_SERVING_SCHEMA)


def refresh_corrected_dates(
    spark: SparkSession,
    feed: DataFrame,
    daily_root: str,
    regional_store: str,
    country_store: str,
    since: dt.datetime | None = None,
    state: str | None = None,
) -> list[dt.date]:
    """Recompute the dates that rows loaded since the last such run belong to, however old, in all three tables.

    Without ``since``, the time stored under ``state`` counts (at first, the
    beginning of 1970). Each table changes as a whole or not at all, and other dates keep
    their rows and ids. Names that are cut and counts that are capped are listed in
    ``<store>-violations``. Only after all tables are written, ``state`` takes the load time
    up to which the feed has been seen; rows of that very second are looked at again. Returns the dates.
    """
    epoch = dt.datetime(1970, 1, 1)
    if since is None:
        if state is None:
            raise ValueError("either since or state is required")
        since = epoch + dt.timedelta(seconds=read_stamp(spark, state))
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    # A load time in the future is a mistake and must not hide what is loaded until then.
    seen = feed.where(F.col(S.LOAD_TIME).cast("timestamp_ntz") <= F.lit(now).cast("timestamp_ntz")).agg(F.max(S.LOAD_TIME).cast("timestamp_ntz")).first()[0]
    days = changed_dates(feed, since)
    if days:
        replace_partitions(clean_feed(feed), daily_root, values=days)
        _replace_rollups(spark, read_daily(spark, daily_root, days=days), regional_store, country_store, days)
    if state is not None and seen is not None:
        write_stamp(spark, state, int((seen - epoch).total_seconds()))
    return days


def corrected_dates_refresh(spark: SparkSession, tables_dir: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Bring late and restated reports into copies of the serving tables and return the country table."""
    work = new_work_dir(spark, "corrections")
    stores = {name: f"{work}/{name}" for name in ("regional_based", "country_based")}
    for name, store in stores.items():
        serving.seed_store(read_table(spark, tables_dir, name), store)
    refresh_corrected_dates(spark, read_table(spark, tables_dir, "case_reports"), f"{work}/daily", *stores.values(), since=since, state=f"{work}/state")
    return serving.read_store(spark, stores["country_based"], S.COUNTRY_SERVING_SCHEMA)


def add_repaired_reports(spark: SparkSession, repaired: DataFrame, daily_root: str, regional_store: str, country_store: str) -> list[dt.date]:
    """Add the usable rows of :func:`histories.repair_reports` to the daily table and recompute both rollups of their dates.

    Reports that the daily table has by date and id are not added again. It takes the new ones last, so a run that failed
    is done over in full, and one that is repeated changes nothing. Returns the dates.
    """
    rows = clean_feed(repaired.where("usable").select(*S.FEED_COLUMNS))
    # The daily table holds 32-bit counts; a change between two totals can be larger.
    rows = rows.withColumns({c: F.least(F.col(c), F.lit(S.INT32_MAX)).cast("int") for c in (S.CONFIRMED_CHANGE, S.DEATHS_CHANGE)})
    new = cut_lineage(rows.join(read_daily(spark, daily_root).select(S.UPDATED, S.ID), [S.UPDATED, S.ID], "left_anti").select(*S.FEED_COLUMNS))
    days = sorted(row[0] for row in new.select(S.UPDATED).distinct().collect())
    if days:
        _replace_rollups(spark, read_daily(spark, daily_root, days=days).union(new), regional_store, country_store, days)
        append_partitions(new, daily_root)
    return days


def recover_dropped_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the daily table, bring back the reports it lacks for a missing country or change, and list what became of each."""
    feed, work = read_table(spark, tables_dir, "case_reports"), new_work_dir(spark, "recovered")
    replace_partitions(clean_feed(feed), f"{work}/daily")
    repaired = cut_lineage(histories.repair_reports(feed))
    add_repaired_reports(spark, repaired, f"{work}/daily", f"{work}/regional", f"{work}/country")
    return repaired.select(S.ID, S.UPDATED, S.COUNTRY, S.CONFIRMED_CHANGE, S.DEATHS_CHANGE, F.col("usable").alias("recovered"))


COUNTS = ("confirmed", "death")


def _over(count: str) -> Column:
    """How far a sum lies above what a serving table can store."""
    return F.greatest(F.col(count) - S.INT32_MAX, F.lit(0))


def rollup_conservation(daily: DataFrame, rollups: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Compare stored tables by date: the daily table with each rollup, given as (sums before capping, stored rows).

    Returns per date the totals of all tables, ``clamped`` (how many stored counts were capped) and
    ``conserved``. Raises :class:`ConservationError` if a total falls short by anything but what capping cut off.
    """
    totals = {f"daily_{n}": F.col(c) for n, c in (("confirmed", S.CONFIRMED_CHANGE), ("death", S.DEATHS_CHANGE))}
    names = [*totals, *(f"{r}_{n}" for r in rollups for n in COUNTS), *(f"{r}_{n}_cut" for r in rollups for n in COUNTS), "clamped"]

    def part(df: DataFrame, values: dict[str, Column]) -> DataFrame:
        return df.groupBy(S.UPDATED).agg(*(F.sum(values.get(name, F.lit(0))).cast("long").alias(name) for name in names))

    found = part(daily, totals)
    for name, (sums, stored) in rollups.items():
        cuts = {f"{name}_{n}_cut": _over(n) for n in COUNTS}
        clamped = sum(((F.col(n) > S.INT32_MAX).cast("int") for n in COUNTS), F.lit(0))
        found = found.union(part(sums, cuts | {"clamped": clamped})).union(part(stored, {f"{name}_{n}": F.col(n) for n in COUNTS}))
    found = cut_lineage(found.groupBy(S.UPDATED).agg(*(F.sum(name).alias(name) for name in names)))
    explained, conserved = F.lit(True), F.lit(True)
    for name in rollups:
        for n in COUNTS:
            conserved &= F.col(f"daily_{n}") == F.col(f"{name}_{n}")
            explained &= F.col(f"daily_{n}") == F.col(f"{name}_{n}") + F.col(f"{name}_{n}_cut")
    wrong = [str(row[0]) for row in found.where(~explained).select(S.UPDATED).orderBy(S.UPDATED).limit(10).collect()]
    if wrong:
        raise ConservationError(f"rollups and daily table differ on {', '.join(wrong)} (first dates)")
    return found.select(S.UPDATED, *(n for n in names if not n.endswith("_cut") and n != "clamped"), "clamped", conserved.alias("conserved"))


def serving_rollup_conservation(spark: SparkSession, tables_dir: str, start: dt.date | None = None) -> DataFrame:
    """Write the daily table and both rollups, then prove by date that the stored rollups carry every case."""
    work = new_work_dir(spark, "conservation")
    replace_partitions(clean_feed(read_table(spark, tables_dir, "case_reports"), start), f"{work}/daily")
    daily = read_daily(spark, f"{work}/daily")
    kinds = {
        "regional": (rollup_regional, regional_violations, to_regional_serving, S.REGIONAL_SERVING_SCHEMA),
        "country": (rollup_country, country_violations, to_country_serving, S.COUNTRY_SERVING_SCHEMA),
    }
    rollups = {}
    for name, (rollup, violations, to_serving, schema) in kinds.items():
        store = f"{work}/{name}"
        sums = checked_rollup(rollup(daily), violations, "cut", f"{store}-violations")
        serving.replace_range(spark, store, to_serving(sums), EARLIEST, schema)
        rollups[name] = (sums, serving.read_store(spark, store, schema))
    return rollup_conservation(daily, rollups)


# Reference SQL (DuckDB dialect) at the default parameters.
CORRECTED_DATES_REFRESH_SQL = f"""
WITH clean AS (SELECT * FROM case_reports WHERE {CLEAN_SQL}),
changed AS (SELECT DISTINCT updated FROM clean WHERE load_time >= TIMESTAMP '2021-12-25')
SELECT updated, country, death, confirmed FROM country_based WHERE updated NOT IN (FROM changed)
UNION ALL
SELECT updated, substr(country_region, 1, 32), CAST(LEAST(SUM(deaths_change), 2147483647) AS INT),
       CAST(LEAST(SUM(confirmed_change), 2147483647) AS INT)
FROM clean WHERE updated IN (FROM changed) GROUP BY updated, country_region
"""

SERVING_ROLLUP_CONSERVATION_SQL = f"""
WITH clean AS (SELECT *, {LAT_SQL} AS lat, {LON_SQL} AS lon FROM case_reports WHERE {CLEAN_SQL}),
daily AS (SELECT updated, SUM(confirmed_change) AS c, SUM(deaths_change) AS d FROM clean GROUP BY updated),
places AS (
  SELECT updated, SUM(confirmed_change) AS c, SUM(deaths_change) AS d FROM clean
  GROUP BY updated, country_region, admin_region_1, admin_region_2, lat, lon),
countries AS (SELECT updated, SUM(confirmed_change) AS c, SUM(deaths_change) AS d FROM clean GROUP BY updated, country_region),
stored AS (
  SELECT updated, LEAST(c, 2147483647) AS rc, LEAST(d, 2147483647) AS rd, 0 AS cc, 0 AS cd, (c > 2147483647)::INT + (d > 2147483647)::INT AS k FROM places
  UNION ALL
  SELECT updated, 0, 0, LEAST(c, 2147483647), LEAST(d, 2147483647), (c > 2147483647)::INT + (d > 2147483647)::INT FROM countries),
sums AS (SELECT updated, SUM(rc) AS rc, SUM(rd) AS rd, SUM(cc) AS cc, SUM(cd) AS cd, SUM(k) AS k FROM stored GROUP BY updated)
SELECT updated, c::BIGINT AS daily_confirmed, d::BIGINT AS daily_death, rc::BIGINT AS regional_confirmed, rd::BIGINT AS regional_death,
       cc::BIGINT AS country_confirmed, cd::BIGINT AS country_death, k::BIGINT AS clamped, c = rc AND c = cc AND d = rd AND d = cd AS conserved
FROM daily JOIN sums USING (updated)
"""

RECOVER_DROPPED_REPORTS_SQL = """
WITH used AS (
  SELECT DISTINCT ON (id) * FROM case_reports
  WHERE updated IS NOT NULL AND iso2 IS NOT NULL AND country_region IS DISTINCT FROM 'Worldwide'),
names AS (
  SELECT iso2, country_region AS name FROM used WHERE country_region IS NOT NULL GROUP BY iso2, country_region
  QUALIFY ROW_NUMBER() OVER (PARTITION BY iso2 ORDER BY COUNT(*) DESC, country_region) = 1),
dates AS (
  SELECT DISTINCT ON (iso2, admin_region_1, admin_region_2, updated) * FROM used
  ORDER BY iso2, admin_region_1, admin_region_2, updated, load_time DESC NULLS LAST, id DESC),
earlier AS (
  SELECT iso2, admin_region_1 AS a, admin_region_2 AS b, updated, LAG(confirmed) OVER place AS c, LAG(deaths) OVER place AS d
  FROM dates WINDOW place AS (PARTITION BY iso2, admin_region_1, admin_region_2 ORDER BY updated)),
repaired AS (
  SELECT u.id, u.updated, COALESCE(u.country_region, n.name) AS country_region,
         COALESCE(u.confirmed_change, CASE WHEN u.confirmed >= e.c THEN u.confirmed::BIGINT - e.c END) AS confirmed_change,
         COALESCE(u.deaths_change, CASE WHEN u.deaths >= e.d THEN u.deaths::BIGINT - e.d END) AS deaths_change
  FROM used u LEFT JOIN names n USING (iso2)
  JOIN earlier e ON u.iso2 = e.iso2 AND u.updated = e.updated AND u.admin_region_1 IS NOT DISTINCT FROM e.a AND u.admin_region_2 IS NOT DISTINCT FROM e.b
  WHERE u.country_region IS NULL OR u.confirmed_change IS NULL OR u.deaths_change IS NULL)
SELECT *, COALESCE(country_region IS NOT NULL AND confirmed_change >= 0 AND deaths_change >= 0, FALSE) AS recovered FROM repaired
"""
