"""Repaired and versioned histories of places and countries.

All but the waves are window functions over one row per place and date, so a
place with very many repeated reports is added up before it is ordered. The waves of a country are
found on its daily levels, one number a date.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow import schema as S
from caseflow.functions.names import variant_key
from caseflow.functions.places import clean_report, is_world_row

PLACE = S.PLACE_LEVELS
#: A report is a backlog dump from so many cases on, if it is also so many times the place's usual report.
DUMP_CASES, DUMP_TIMES = 1000, 20
#: Dates on either side that a day's level looks at, and the level that a wave must reach.
WAVE_REACH, WAVE_LEVEL = 14, 10


def settle_corrections(feed: DataFrame) -> DataFrame:
    """Take negative changes off the nearest earlier counts of the same place.

    Per place and date the report loaded last counts (null is earliest; of equal ones the largest id), and a
    null change is 0. Going back in time, what corrections still have to take off is a sum that
    never falls below 0, which two running aggregates give without a loop. Returns one row per place
    and date: ``confirmed`` and ``death`` after settling, and ``confirmed_left`` and
    ``death_left``, what this date and the earlier ones still owe: on a place's first date, what nothing covers.
    """
    reports = feed.where(F.col(S.UPDATED).isNotNull() & F.col(S.COUNTRY).isNotNull() & ~is_world_row())
    changes = {"confirmed": S.CONFIRMED_CHANGE, "death": S.DEATHS_CHANGE}
    latest = F.max(F.struct(S.LOAD_TIME, S.ID, *changes.values())).alias("latest")
    found = reports.groupBy(S.UPDATED, *PLACE).agg(latest)
    found = found.select(S.UPDATED, *PLACE, *(F.coalesce(F.col(f"latest.{c}").cast("long"), F.lit(0)).alias(n) for n, c in changes.items()))
    back = Window.partitionBy(*PLACE).orderBy(F.desc(S.UPDATED))
    so_far = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = found.withColumns({f"{n}_owed": F.sum(-F.col(n)).over(so_far) for n in changes})
    found = found.withColumns({f"{n}_left": F.col(f"{n}_owed") - F.least(F.lit(0), F.min(f"{n}_owed").over(so_far)) for n in changes})
    settled = [(F.col(n) + F.col(f"{n}_left") - F.coalesce(F.lag(f"{n}_left").over(back), F.lit(0))).alias(n) for n in changes]
    return found.select(S.UPDATED, *PLACE, *settled, *(f"{n}_left" for n in changes))


def uncovered_corrections(settled: DataFrame) -> DataFrame:
    """Per place, what no earlier date could cover, from the rows of :func:`settle_corrections`."""
    first = [F.min_by(f"{n}_left", S.UPDATED).alias(n) for n in ("confirmed", "death")]
    return settled.groupBy(*PLACE).agg(*first).where("confirmed > 0 or death > 0")


def spread_backlogs(feed: DataFrame) -> DataFrame:
    """Spread backlog dumps over the place's dates since its previous dump, in proportion to 1 + their cases.

    A dump is a date with at least DUMP_CASES cases and more than DUMP_TIMES the place's median. The median stays on its
    date; without a date to take the rest, all of it stays. Returns per place and date ``reported`` and ``confirmed``.
    """
    daily = feed.where(clean_report()).groupBy(S.UPDATED, *PLACE).agg(F.sum(S.CONFIRMED_CHANGE).cast("long").alias("reported"))
    place = Window.partitionBy(*PLACE)
    # Sorted by date at once, the rows serve both of the next windows; each further sort would hold them in memory again.
    daily = daily.repartition(*PLACE).sortWithinPartitions(*PLACE, S.UPDATED)
    daily = daily.withColumn("usual", F.median("reported").over(place))
    daily = daily.withColumn("dump", (F.col("reported") >= DUMP_CASES) & (F.col("reported") > DUMP_TIMES * F.col("usual")))
    earlier = place.orderBy(S.UPDATED).rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.withColumn("after", F.coalesce(F.sum(F.col("dump").cast("int")).over(earlier), F.lit(0)))
    # A stretch holds the dates after one dump up to and with the next.
    stretch = Window.partitionBy(*PLACE, "after")
    rest = F.max(F.when(F.col("dump"), F.col("reported") - F.col("usual"))).over(stretch)
    weight = F.sum(F.when(~F.col("dump"), 1 + F.col("reported"))).over(stretch)
    taken = F.col("reported") + F.coalesce(rest * (1 + F.col("reported")) / weight, F.lit(0.0))
    kept = F.when(weight.isNull(), F.col("reported")).otherwise(F.col("usual"))
    return daily.select(S.UPDATED, *PLACE, "reported", F.when(F.col("dump"), kept).otherwise(taken).cast("double").alias("confirmed"))


def find_waves(cases: np.ndarray) -> list[tuple[int, float, int, int]]:
    """Waves in a series of daily cases: (peak, level at the peak, first day, last day)."""
    padded = np.concatenate([np.full(WAVE_REACH, np.nan), cases.astype(float), np.full(WAVE_REACH, np.nan)])
    level = np.nanmedian(np.lib.stride_tricks.sliding_window_view(padded, 2 * WAVE_REACH + 1), axis=1)
    waves = []
    for day in np.flatnonzero(level >= WAVE_LEVEL):
        # The neighbours settle most days without looking at the whole stretch.
        if (day and level[day - 1] >= level[day]) or (day + 1 < len(level) and level[day + 1] > level[day]):
            continue
        low = np.flatnonzero(level <= level[day] / 2)
        place = np.searchsorted(low, day)
        first = int(low[place - 1]) + 1 if place else 0
        last = int(low[place]) - 1 if place < len(low) else len(level) - 1
        if level[first : last + 1].argmax() + first == day:
            waves.append((int(day), float(level[day]), first, last))
    return waves


def country_waves(feed: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Epidemic waves per country code: peak, level, first and last date, and cases.

    The level of a date is the median of the daily cases around it; dates without reports count as 0. A
    wave reaches from its peak, at least WAVE_LEVEL high, to where the level falls to half of that.
    """
    inside = F.col(S.UPDATED).between(start, end) & F.col("iso2").isNotNull()
    daily = feed.where(clean_report() & inside).groupBy("iso2", S.UPDATED).agg(F.sum(S.CONFIRMED_CHANGE).cast("long").alias("cases"))
    days = (end - start).days + 1

    def waves(own: pd.DataFrame) -> pd.DataFrame:
        cases = np.zeros(days, np.int64)
        cases[[(day - start).days for day in own[S.UPDATED]]] = own["cases"]
        date = lambda k: start + dt.timedelta(k)
        rows = [(own["iso2"].iloc[0], date(p), h, date(a), date(b), int(cases[a : b + 1].sum())) for p, h, a, b in find_waves(cases)]
        return pd.DataFrame(rows, columns=["iso2", "peak_date", "level", "start_date", "end_date", "confirmed"])

    return daily.groupBy("iso2").applyInPandas(waves, "iso2 string, peak_date date, level double, start_date date, end_date date, confirmed long")


VERSION_COLUMNS = (S.ID, S.UPDATED, *PLACE, S.CONFIRMED_CHANGE, S.DEATHS_CHANGE)


def report_versions(reports: DataFrame) -> DataFrame:
    """Every version of each report with the time it was valid: until the next one of the same date and place was loaded.

    Rows with equal id count once. A null load time counts as the beginning of 1970; the last version has no end.
    """
    loaded = F.coalesce(F.col(S.LOAD_TIME), F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))).alias("valid_from")
    rows = reports.where(F.col(S.UPDATED).isNotNull() & F.col(S.COUNTRY).isNotNull()).select(*VERSION_COLUMNS, loaded)
    rows = rows.groupBy(S.ID).agg(F.min(F.struct("valid_from", *VERSION_COLUMNS[1:])).alias("row")).select(S.ID, "row.*")
    order = Window.partitionBy(S.UPDATED, *PLACE).orderBy("valid_from", S.ID)
    return rows.select(*VERSION_COLUMNS, "valid_from", F.lead("valid_from").over(order).alias("valid_to"))


def place_registry(feed: DataFrame) -> DataFrame:
    """The master list of places: one entry per country code and pair of names, whatever their spelling and order.

    An entry carries the commonest spelling and coordinates of its reports. ``place_id`` is a digest of what
    makes the place one, so it is the same in every run and needs no table of ids given so far.
    """
    levels = (S.ADMIN1, S.ADMIN2)
    used = feed.where(F.col("iso2").isNotNull() & (F.col(S.COUNTRY).isNull() | ~is_world_row())).dropDuplicates([S.ID])
    names = used.select(F.explode(F.array(*levels)).alias("name")).where("name is not null").distinct().select("name", variant_key("name").alias("key"))
    for level in levels:
        used = used.join(names.select(F.col("name").alias(level), F.col("key").alias(f"{level}_key")), level, "left")
    one, other = (F.col(f"{level}_key") for level in levels)
    used = used.where((F.coalesce(one, F.lit("-")) != "") & (F.coalesce(other, F.lit("-")) != ""))
    used = used.withColumn("names", F.array_sort(F.array_compact(F.array(one, other))))
    whole = ~F.isnan(S.LATITUDE) & ~F.isnan(S.LONGITUDE)
    at = F.when(F.col(S.LATITUDE).isNotNull() & F.col(S.LONGITUDE).isNotNull() & whole, F.struct(S.LATITUDE, S.LONGITUDE)).alias("at")
    # Reports are counted by spelling and position first; a place then picks among few rows.
    dates = [F.min(S.UPDATED).alias("first_date"), F.max(S.UPDATED).alias("last_date")]
    kinds = used.groupBy("iso2", "names", F.struct(*levels).alias("raw"), at).agg(F.count("*").alias("n"), *dates)

    def commonest(value: str) -> DataFrame:
        counted = kinds.where(F.col(value).isNotNull()).groupBy("iso2", "names", value).agg(F.sum("n").alias("n"))
        return counted.groupBy("iso2", "names").agg(F.min(F.struct(-F.col("n"), value)).alias(value)).select("iso2", "names", f"{value}.{value}")

    places = kinds.groupBy("iso2", "names").agg(F.sum("n").alias("reports"), F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))
    places = places.join(commonest("raw"), ["iso2", "names"]).join(commonest("at"), ["iso2", "names"], "left")
    place_id = F.sha2(F.to_json(F.struct("iso2", "names")), 256).alias("place_id")
    return places.select(place_id, "iso2", "raw.*", "at.latitude", "at.longitude", "reports", "first_date", "last_date")


def repair_reports(feed: DataFrame) -> DataFrame:
    """Reports without a country or a daily change, with what the rest of the feed tells about them.

    A country is taken from the country code: the name that most of its reports carry, the smallest of equally
    common ones. A change is the running total less that of the place's nearest earlier date, where of several reports
    the one loaded last counts (null is earliest; of equal ones the largest id). It stays null if either total is missing
    or the total fell. Values that are present stay. Rows with equal id count once; rows without date or country
    code and world totals are left out. Returns all feed columns and ``usable``: whether the cleaning would keep the row now.
    """
    used = feed.where(F.col(S.UPDATED).isNotNull() & F.col("iso2").isNotNull() & (F.col(S.COUNTRY).isNull() | ~is_world_row()))
    changes = {S.CONFIRMED_CHANGE: "confirmed", S.DEATHS_CHANGE: "deaths"}

    named = used.where(F.col(S.COUNTRY).isNotNull()).select(S.ID, "iso2", S.COUNTRY).distinct()
    names = named.groupBy("iso2", S.COUNTRY).agg(F.count("*").alias("n")).groupBy("iso2").agg(F.min(F.struct(-F.col("n"), S.COUNTRY)).alias("most"))

    # All reports of a place meet once, with few columns; only broken ones bring the others along.
    # The hash comes first, as numbers are sorted faster than names.
    place = ("iso2", S.ADMIN1, S.ADMIN2)
    broken = F.greatest(*(F.col(c).isNull() for c in (S.COUNTRY, *changes)))
    totals = F.struct(S.UPDATED, S.LOAD_TIME, S.ID, *changes.values()).alias("totals")
    reports = used.select(F.xxhash64(*place).alias("place"), *place, S.UPDATED, totals, F.when(broken, F.struct(*S.FEED_COLUMNS)).alias("report"))
    earlier = Window.partitionBy("place", *place).orderBy(F.unix_date(S.UPDATED).cast("long")).rangeBetween(Window.unboundedPreceding, -1)
    found = reports.withColumn("before", F.max("totals").over(earlier)).where("report is not null").select("report.*", "before").dropDuplicates([S.ID])
    found = found.join(names.select("iso2", F.col(f"most.{S.COUNTRY}").alias("usual_name")), "iso2", "left")

    def change(name: str, total: str) -> Column:
        grown = F.col(total).cast("long") - F.col(f"before.{total}")
        return F.coalesce(F.col(name).cast("long"), F.when(grown >= 0, grown)).alias(name)

    repaired = {S.COUNTRY: F.coalesce(S.COUNTRY, "usual_name").alias(S.COUNTRY)} | {name: change(name, total) for name, total in changes.items()}
    return found.select(*(repaired.get(c, F.col(c)) for c in S.FEED_COLUMNS)).withColumn("usable", F.coalesce(clean_report(), F.lit(False)))
