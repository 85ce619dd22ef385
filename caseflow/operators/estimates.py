"""Country figures that need more than a sum: totals that count each case once, seven-day
incidence, and estimates of the newest days.

Every operator first adds up or picks rows by date and place, within each task
before anything is shuffled; joins and windows see only the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow import schema as S
from caseflow.functions.dates import utc_day
from caseflow.functions.names import variant_key
from caseflow.functions.places import clean_report

MEASURES = (("confirmed", S.CONFIRMED_CHANGE), ("death", S.DEATHS_CHANGE))


def _sum(value: Column | str) -> Column:
    return F.sum(value).cast("long")


def country_totals_counted_once(feed: DataFrame) -> DataFrame:
    """New cases and deaths per country and date, each counted once.

    Of the reports of a place for a date, the one loaded last counts (a null load
    time is the earliest; of equal ones the largest id). A country's own report
    stands for all its parts; without one, its first-level regions add up, each by its own report or
    else by its second-level ones. Names compare without regard to case,
    outer white space and Unicode composition; null and '' are different. Returns
    ``country, updated, confirmed, death, source``, source being 'country' or 'parts'.
    """
    changes = (S.CONFIRMED_CHANGE, S.DEATHS_CHANGE)
    dated = F.col(S.UPDATED).isNotNull() & F.col(S.COUNTRY).isNotNull()
    reports = feed.where(dated & (F.col(changes[0]) >= 0) & (F.col(changes[1]) >= 0))
    # F.max ranks a struct by its fields in order, and null below any load time.
    latest = F.max(F.struct(S.LOAD_TIME, S.ID, *changes)).alias("latest")
    reports = reports.groupBy(S.UPDATED, *S.PLACE_LEVELS).agg(latest)

    # Names are folded once per different name, not per report.
    names = feed.select(F.explode(F.array(*S.PLACE_LEVELS)).alias("name")).where("name is not null").distinct()
    names = names.select("name", variant_key("name").alias("key"))
    for level in S.PLACE_LEVELS:
        keys = names.select(F.col("name").alias(level), F.col("key").alias(f"{level}_key"))
        reports = reports.join(keys, level, "left")
    country, region, part = (F.col(f"{level}_key") for level in S.PLACE_LEVELS)
    reports = reports.where(country != S.WORLD_TOTAL_MARKER.lower())
    places = reports.groupBy(S.UPDATED, country.alias("country"), region.alias("region"), part.alias("part")).agg(F.max("latest").alias("latest"))

    own, below = F.col("part").isNull(), F.col("part").isNotNull()
    counts = F.struct(*(F.col(f"latest.{c}").cast("long").alias(n) for n, c in MEASURES))
    sums = [_sum(F.when(below, F.col(f"latest.{c}"))).alias(n) for n, c in MEASURES]
    regions = places.groupBy(S.UPDATED, "country", "region").agg(F.max(F.when(own, counts)).alias("own"), *sums)
    top, named = F.col("region").isNull(), F.col("region").isNotNull()
    parts = [_sum(F.coalesce(F.when(named, F.col(f"own.{n}")), F.col(n))).alias(n) for n, _ in MEASURES]
    countries = regions.groupBy(S.UPDATED, "country").agg(F.max(F.when(top, F.col("own"))).alias("own"), *parts)
    picked = [F.coalesce(F.col(f"own.{n}"), F.col(n)).alias(n) for n, _ in MEASURES]
    source = F.when(F.col("own").isNotNull(), "country").otherwise("parts").alias("source")
    return countries.select("country", S.UPDATED, *picked, source)


def country_incidence(feed: DataFrame, population: DataFrame, days: int = 7) -> DataFrame:
    """New cases of the last ``days`` dates per 100,000 inhabitants, by country code and date.

    ``population(pop_id, iso2, valid_from, population)`` holds estimates; the one valid
    last on a date counts, of those published for the same day the largest pop_id.
    Unknown ones (null or not above 0) are passed over, and without any the incidence is null.
    """
    daily = feed.where(clean_report() & F.col("iso2").isNotNull()).groupBy("iso2", S.UPDATED).agg(_sum(S.CONFIRMED_CHANGE).alias("cases"))
    recent = Window.partitionBy("iso2").orderBy(F.unix_date(S.UPDATED)).rangeBetween(1 - days, 0)
    daily = daily.withColumn(f"cases_{days}d", F.sum("cases").over(recent))

    known = population.where((F.col("population") > 0) & F.col("valid_from").isNotNull() & F.col("iso2").isNotNull())
    known = known.groupBy("iso2", "valid_from").agg(F.max_by("population", "pop_id").cast("long").alias("population"))
    until = F.lead("valid_from").over(Window.partitionBy("iso2").orderBy("valid_from"))
    known = known.select(F.col("iso2").alias("of"), "valid_from", until.alias("until"), "population")
    valid = (F.col("iso2") == F.col("of")) & (F.col(S.UPDATED) >= F.col("valid_from")) & (F.col("until").isNull() | (F.col(S.UPDATED) < F.col("until")))
    incidence = (F.col(f"cases_{days}d") * 100_000 / F.col("population")).cast("double").alias("incidence")
    return daily.join(known, valid, "left").select("iso2", S.UPDATED, f"cases_{days}d", "population", incidence)


def recent_days_nowcast(feed: DataFrame, today: dt.date, days: int = 14, history: tuple[int, int] = (300, 121)) -> DataFrame:
    """What the last ``days`` dates will reach once late reports are in, by country.

    How much of a date's cases is in after so many days is learned from the country's own older
    reports, dated between the ``history`` days before today. Returns ``country,
    updated, reported, completeness, estimate``; both estimates are null for a country without such history.
    """
    back = lambda n: F.lit(today - dt.timedelta(n))
    known = feed.where(clean_report() & (F.col(S.LOAD_TIME) < F.lit(today).cast("timestamp_ntz")))
    recent = known.where(F.col(S.UPDATED).between(back(days), back(1))).groupBy(F.col(S.COUNTRY).alias("country"), S.UPDATED)
    recent = recent.agg(_sum(S.CONFIRMED_CHANGE).alias("reported"))

    delay = F.datediff(utc_day(S.LOAD_TIME), F.col(S.UPDATED))
    within = [F.coalesce(_sum(F.when(delay <= d, F.col(S.CONFIRMED_CHANGE))), F.lit(0)) for d in range(days)]
    old = known.where(F.col(S.UPDATED).between(back(history[0]), back(history[1]))).groupBy(F.col(S.COUNTRY).alias("country"))
    old = old.agg(F.array(*within).alias("within"), _sum(S.CONFIRMED_CHANGE).alias("all"))

    age = F.datediff(back(1), F.col(S.UPDATED))
    share = F.when(F.col("all") > 0, F.get("within", age) / F.col("all"))
    found = recent.join(old, "country", "left").withColumn("completeness", share)
    estimate = F.when(F.col("completeness") > 0, F.col("reported") / F.col("completeness")).alias("estimate")
    return found.select("country", S.UPDATED, "reported", "completeness", estimate)
