"""Per-country and per-place daily series built from the cleaned feed.

A series is first reduced to one row per (key, date) with a partial
aggregation, so the windows below run over at most one row per calendar
date of a key, however many reports the feed carries for it.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow import schema as S
from caseflow.functions.places import clean_report


def country_daily(feed: DataFrame, start: dt.date | None = None) -> DataFrame:
    """Daily sums of both changes per exact country over clean rows."""
    rows = feed.where(clean_report())
    if start is not None:
        rows = rows.where(F.col(S.UPDATED) >= F.lit(start))
    return _daily_sums(rows, F.col(S.UPDATED))


def _daily_sums(rows: DataFrame, date: Column) -> DataFrame:
    return rows.groupBy(F.col(S.COUNTRY).alias("country"), date.alias(S.UPDATED)).agg(
        F.sum(S.CONFIRMED_CHANGE).cast("bigint").alias("confirmed_daily"),
        F.sum(S.DEATHS_CHANGE).cast("bigint").alias("death_daily"),
    )


def monthly_totals(feed: DataFrame) -> DataFrame:
    """New cases, deaths and report counts per country and calendar month."""
    return (
        feed.where(clean_report())
        .groupBy(F.col(S.COUNTRY).alias("country"), F.trunc(S.UPDATED, "month").alias("month"))
        .agg(
            F.sum(S.CONFIRMED_CHANGE).cast("bigint").alias("confirmed"),
            F.sum(S.DEATHS_CHANGE).cast("bigint").alias("death"),
            F.count("*").cast("bigint").alias("reports"),
        )
    )


def running_totals(daily: DataFrame) -> DataFrame:
    """Cumulative sums of the daily values per country, in date order."""
    w = Window.partitionBy("country").orderBy(S.UPDATED).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "country",
        S.UPDATED,
        "confirmed_daily",
        "death_daily",
        F.sum("confirmed_daily").over(w).cast("bigint").alias("confirmed_total"),
        F.sum("death_daily").over(w).cast("bigint").alias("death_total"),
    )


def rolling_7d(daily: DataFrame, days: int = 7) -> DataFrame:
    """Sum and mean of the last ``days`` calendar dates per country.

    The frame is a range over day numbers, so a date without reports counts
    as 0 and the mean always divides by ``days``.
    """
    w = Window.partitionBy("country").orderBy(F.unix_date(S.UPDATED)).rangeBetween(-(days - 1), 0)
    total = F.sum("confirmed_daily").over(w).cast("bigint")
    return daily.select(
        "country",
        S.UPDATED,
        "confirmed_daily",
        total.alias("confirmed_7d"),
        (total / F.lit(float(days))).alias("mean_7d"),
    )


def week_over_week(daily: DataFrame) -> DataFrame:
    """New confirmed cases of the last 7 calendar dates against the 7 before.

    ``ratio`` is NULL when the earlier week had no cases; dates without
    reports count as 0 in both sums.
    """
    order = F.unix_date(S.UPDATED)
    this_week = Window.partitionBy("country").orderBy(order).rangeBetween(-6, 0)
    last_week = Window.partitionBy("country").orderBy(order).rangeBetween(-13, -7)
    cur = F.sum("confirmed_daily").over(this_week).cast("bigint")
    prev = F.coalesce(F.sum("confirmed_daily").over(last_week), F.lit(0)).cast("bigint")
    return daily.select("country", S.UPDATED, cur.alias("confirmed_7d"), prev.alias("previous_7d")).select(
        "*",
        (F.col("confirmed_7d") - F.col("previous_7d")).alias("change"),
        F.when(F.col("previous_7d") != 0, F.col("confirmed_7d") / F.col("previous_7d")).alias("ratio"),
    )


def _log_moments(value: str, first: dt.date):
    """Sums of z and of t z for z = ln(y+1), t days after ``first``; a NULL date adds nothing.

    Dates without rows have y = 0, so they add nothing either and the fit
    needs no gap filling.
    """
    t = F.datediff(F.col(S.UPDATED), F.lit(first))
    z = F.when(t.isNotNull(), F.log1p(F.col(value).cast("double"))).otherwise(0.0)
    return F.sum(z), F.sum(z * F.coalesce(t, F.lit(0)))


def _log_linear_fit(sz, stz, days: int):
    """Least-squares a and b of z = a + b t over ``days`` dates; the moments of t are fixed by their number."""
    n = float(days)
    st = n * (n - 1) / 2
    stt = (n - 1) * n * (2 * n - 1) / 6
    b = (F.lit(n) * stz - F.lit(st) * sz) / F.lit(n * stt - st * st)
    return (sz - b * F.lit(st)) / F.lit(n), b


def growth_rate(feed: DataFrame, as_of: dt.date, window_days: int = 14) -> DataFrame:
    """Exponential growth per day of new confirmed cases over the window ending at ``as_of``."""
    first = as_of - dt.timedelta(days=window_days - 1)
    daily = country_daily(feed.where(F.col(S.UPDATED).between(F.lit(first), F.lit(as_of))))
    sz, stz = _log_moments("confirmed_daily", first)
    sums = daily.groupBy("country").agg(sz.alias("sz"), stz.alias("stz"))
    _, b = _log_linear_fit(F.col("sz"), F.col("stz"), window_days)
    return sums.select(
        "country",
        b.alias("growth"),
        # A slope this small is rounding error of a constant series.
        F.when(b > 1e-12, F.lit(math.log(2)) / b).alias("doubling_days"),
    )


def forecast(
    feed: DataFrame,
    as_of: dt.date,
    history_days: int = 28,
    horizon: int = 7,
    damping: float = 0.8,
) -> DataFrame:
    """Seven-day forecast of new cases and deaths per country.

    A log-linear trend is fitted to each series over the ``history_days``
    ending at ``as_of``; the forecast starts from the fitted level at
    ``as_of`` and follows the fitted growth damped by ``damping`` per day
    ahead (1.0 extrapolates the trend unchanged, 0.0 holds the level). The
    log scale keeps backlog dumps from dragging the level, and the forecast
    is never negative. A country that reported only before the history
    window gets a forecast of 0.
    """
    first = as_of - dt.timedelta(days=history_days - 1)
    # Older reports fall into one row per country, which keeps it in the result.
    recent = F.when(F.col(S.UPDATED) >= F.lit(first), F.col(S.UPDATED))
    daily = _daily_sums(feed.where(clean_report() & (F.col(S.UPDATED) <= F.lit(as_of))), recent)
    (cz, ctz), (dz, dtz) = _log_moments("confirmed_daily", first), _log_moments("death_daily", first)
    sums = daily.groupBy("country").agg(cz.alias("cz"), ctz.alias("ctz"), dz.alias("dz"), dtz.alias("dtz"))
    ca, cb = _log_linear_fit(F.col("cz"), F.col("ctz"), history_days)
    da, db = _log_linear_fit(F.col("dz"), F.col("dtz"), history_days)
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    fit = sums.select("country", ca.alias("ca"), cb.alias("cb"), da.alias("da"), db.alias("db"), steps)
    h = F.col("horizon").cast("double")
    # Sum of damping^i for i = 1..h: how many days of growth are applied at step h.
    if damping == 1.0:
        growth_days = h
    else:
        growth_days = F.lit(damping) * (F.lit(1.0) - F.pow(F.lit(damping), h)) / F.lit(1.0 - damping)
    t_end = F.lit(float(history_days - 1))

    def extrapolate(a, b):
        return F.greatest(F.expm1(F.col(a) + F.col(b) * (t_end + growth_days)), F.lit(0.0))

    return fit.select(
        "country",
        F.date_add(F.lit(as_of), F.col("horizon")).alias(S.UPDATED),
        F.col("horizon").cast("int").alias("horizon"),
        extrapolate("ca", "cb").alias("confirmed_forecast"),
        extrapolate("da", "db").alias("death_forecast"),
        F.col("cb").alias("confirmed_growth"),
        F.col("db").alias("death_growth"),
    )


PLACE = [S.COUNTRY, S.ADMIN1, S.ADMIN2]


def place_daily_changes(feed: DataFrame) -> DataFrame:
    """Daily confirmed change per exact place, negatives kept (corrections).

    ``lowest`` is the smallest single report of the day.
    """
    rows = feed.where(
        F.col(S.UPDATED).isNotNull()
        & F.col(S.COUNTRY).isNotNull()
        & (F.col(S.COUNTRY) != S.WORLD_TOTAL_MARKER)
        & F.col(S.CONFIRMED_CHANGE).isNotNull()
    )
    return rows.groupBy(*PLACE, S.UPDATED).agg(
        F.sum(S.CONFIRMED_CHANGE).cast("bigint").alias("change"),
        F.min(S.CONFIRMED_CHANGE).cast("bigint").alias("lowest"),
        F.count("*").alias("reports"),
    )


def spikes(
    feed: DataFrame,
    baseline_days: int = 28,
    min_history: int = 7,
    z: float = 6.0,
    ratio: float = 10.0,
) -> DataFrame:
    """Days whose change is implausible for their place.

    The baseline is the mean and standard deviation of the place's daily
    changes over the days it reported within the previous ``baseline_days``.
    A day is a ``backlog_dump`` when its change is more than ``z`` deviations
    above the mean and more than ``ratio`` times the mean; the deviation
    counts as at least the square root of the mean, the chance variation of a
    count, and at least 1. Any other day with a negative report (a downward
    correction the cleaning would drop) is a ``sign_flip``, even if other
    reports outweigh it. Only flagged days are returned.
    """
    daily = place_daily_changes(feed)
    w = Window.partitionBy(*PLACE).orderBy(F.unix_date(S.UPDATED)).rangeBetween(-baseline_days, -1)
    pos = F.greatest(F.col("change"), F.lit(0))
    stats = daily.select(
        "*",
        F.count("change").over(w).alias("history"),
        F.avg(pos).over(w).alias("baseline_mean"),
        F.stddev_pop(pos).over(w).alias("baseline_std"),
    )
    mean = F.coalesce("baseline_mean", F.lit(0.0))
    std = F.greatest(F.coalesce("baseline_std", F.lit(0.0)), F.sqrt(mean), F.lit(1.0))
    score = (F.col("change") - mean) / std
    dump = (F.col("history") >= min_history) & (score > z) & (F.col("change") > F.lit(ratio) * mean)
    kind = F.when(dump, F.lit("backlog_dump")).when(F.col("lowest") < 0, F.lit("sign_flip"))
    return (
        stats.withColumn("score", score)
        .withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .select(*PLACE, S.UPDATED, "change", "lowest", "reports", "history", "baseline_mean", "baseline_std", "score", "kind")
    )


def latest_reports(feed: DataFrame) -> DataFrame:
    """One report per (exact place, date): the latest load, then the highest id.

    Restated reports carry other values under a new id and a later load;
    the latest one is taken as the place's statement for the date.
    """
    latest = F.max(
        F.struct(
            F.col(S.LOAD_TIME).alias("lt"),
            F.col(S.ID).alias("id"),
            F.col("confirmed").alias("confirmed"),
            F.col(S.CONFIRMED_CHANGE).alias("confirmed_change"),
            F.col("deaths").alias("deaths"),
            F.col(S.DEATHS_CHANGE).alias("deaths_change"),
        )
    )
    rows = feed.where(
        F.col(S.UPDATED).isNotNull() & F.col(S.COUNTRY).isNotNull() & (F.col(S.COUNTRY) != S.WORLD_TOTAL_MARKER)
    )
    return rows.groupBy(*PLACE, S.UPDATED).agg(latest.alias("r")).select(*PLACE, S.UPDATED, "r.*").drop("lt")


def cumulative_gaps(feed: DataFrame) -> DataFrame:
    """Dates where a place's running totals disagree with its daily changes.

    A reported running total should be the last known total before it plus
    all changes since: gap = total - (previous total + changes). For each of
    confirmed and deaths, ``_since`` is the date of that previous total.
    Rows where either gap is not 0 are returned. Without a total, an earlier
    one, or a change in between, the gap is NULL and not flagged.
    """
    w = Window.partitionBy(*PLACE).orderBy(S.UPDATED)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    series = latest_reports(feed)
    totals = ("confirmed", "deaths")
    for name in totals:
        change = F.col(f"{name}_change")
        summed = F.struct(
            F.col(S.UPDATED).alias("date"),
            F.col(name).cast("bigint").alias("total"),
            F.sum(F.coalesce(change, F.lit(0))).over(upto).alias("changes"),
            F.count(F.when(change.isNull(), 1)).over(upto).alias("unknown"),
        )
        series = series.withColumn(f"_{name}", summed)
    out = series.select(
        "*", *(F.last(F.when(F.col(name).isNotNull(), F.col(f"_{name}")), ignorenulls=True).over(before).alias(f"_{name}_known") for name in totals)
    )
    columns = []
    for name in totals:
        now, known = F.col(f"_{name}"), F.col(f"_{name}_known")
        changes = F.when(now["unknown"] == known["unknown"], now["changes"] - known["changes"])
        columns += [
            F.col(name),
            known["date"].alias(f"{name}_since"),
            known["total"].alias(f"previous_{name}"),
            changes.alias(f"{name}_changes"),
            (now["total"] - known["total"] - changes).alias(f"{name}_gap"),
        ]
    return out.select(*PLACE, S.UPDATED, *columns).where("confirmed_gap <> 0 or deaths_gap <> 0")
