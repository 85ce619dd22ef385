"""Feed and serving-table quality checks.

Each check is one aggregation (or a filter) over the whole table, so it
costs one scan and at most one shuffle. Checks that group by place also
group by date, which spreads a large country over many keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow import schema as S
from caseflow.functions.dates import utc_day
from caseflow.functions.names import variant_key
from caseflow.functions.places import clean_report, fill_coordinates, is_part_row, is_world_row, region_label


def feed_duplicates(feed: DataFrame) -> DataFrame:
    """Ids that occur more than once; rows with one id are verbatim copies.

    ``extra_confirmed`` is what the copies add to the rollups.
    """
    return (
        feed.groupBy(S.ID)
        .agg(
            F.count("*").alias("copies"),
            F.first(S.UPDATED, ignorenulls=True).alias(S.UPDATED),
            F.first(S.COUNTRY, ignorenulls=True).alias(S.COUNTRY),
            F.first(S.CONFIRMED_CHANGE, ignorenulls=True).alias("_cc"),
        )
        .where(F.col("copies") > 1)
        .select(
            S.ID,
            "copies",
            S.UPDATED,
            S.COUNTRY,
            ((F.col("copies") - 1) * F.col("_cc")).cast("bigint").alias("extra_confirmed"),
        )
    )


def restated_reports(feed: DataFrame) -> DataFrame:
    """(date, exact place) groups reported under more than one feed id."""
    return (
        feed.where(F.col(S.UPDATED).isNotNull())
        .groupBy(S.UPDATED, *S.PLACE_LEVELS)
        .agg(
            F.count_distinct(S.ID).alias("ids"),
            F.min(S.CONFIRMED_CHANGE).alias("min_confirmed_change"),
            F.max(S.CONFIRMED_CHANGE).alias("max_confirmed_change"),
            F.max(S.LOAD_TIME).alias("last_load"),
        )
        .where(F.col("ids") > 1)
    )


def late_arrivals(feed: DataFrame, lookback_days: int = 3) -> DataFrame:
    """Clean rows that arrived after every scheduled run's lookback had passed.

    A row loaded on UTC day L is first seen by the run at 00:00 of L+1,
    which recomputes dates from L+1-lookback; older dates miss the row.
    """
    load_day = utc_day(S.LOAD_TIME)
    first_recomputed = F.date_sub(F.date_add(load_day, 1), lookback_days)
    rows = feed.where(clean_report() & F.col(S.LOAD_TIME).isNotNull()).withColumn("_lag", F.datediff(load_day, F.col(S.UPDATED)))
    return (
        rows.where(F.col(S.UPDATED) < first_recomputed)
        .groupBy(S.UPDATED)
        .agg(
            F.count("*").alias("late_rows"),
            F.sum(S.CONFIRMED_CHANGE).cast("bigint").alias("late_confirmed"),
            F.sum(S.DEATHS_CHANGE).cast("bigint").alias("late_death"),
            F.max("_lag").cast("int").alias("max_lag_days"),
        )
    )


def moved_coordinates(feed: DataFrame) -> DataFrame:
    """Labels reported under more than one coordinate pair."""
    return (
        feed.where(clean_report())
        .withColumns(fill_coordinates())
        .withColumn("region", region_label())
        .groupBy("region")
        .agg(F.count_distinct(S.LATITUDE, S.LONGITUDE).alias("pairs"), F.count("*").alias("rows"))
        .where(F.col("pairs") > 1)
    )


def label_collisions(feed: DataFrame) -> DataFrame:
    """Labels built from more than one (admin 1, admin 2) arrangement."""
    pairs = (
        feed.where(clean_report())
        .withColumn("region", region_label())
        .groupBy("region", S.ADMIN1, S.ADMIN2)
        .agg(F.count("*").alias("n"))
    )
    return (
        pairs.groupBy("region")
        .agg(F.count("*").alias("arrangements"), F.sum("n").cast("bigint").alias("rows"))
        .where(F.col("arrangements") > 1)
    )


def name_variants(feed: DataFrame) -> DataFrame:
    """Place names per level that differ only by case, outer white space or
    Unicode composition, with the row count of each raw variant.

    The normalisation runs on the distinct names only.
    """
    levels = [("country", S.COUNTRY), ("admin1", S.ADMIN1), ("admin2", S.ADMIN2)]
    stacked = feed.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("level"), F.col(col).alias("variant")) for name, col in levels])
        ).alias("v")
    ).select("v.level", "v.variant")
    counts = stacked.where(F.col("variant").isNotNull()).groupBy("level", "variant").agg(F.count("*").alias("rows"))
    keyed = counts.withColumn("normalized", variant_key(F.col("variant")))
    # A group holds the raw spellings of one name, so the window stays small.
    per_name = Window.partitionBy("level", "normalized")
    return (
        keyed.withColumn("_variants", F.count("*").over(per_name))
        .where(F.col("_variants") > 1)
        .select("level", "normalized", "variant", "rows")
    )


def world_vs_parts(feed: DataFrame) -> DataFrame:
    """Per date: world-total rows and their confirmed sum against the sum of place rows."""
    world = is_world_row()
    part = is_part_row()
    return (
        feed.where(F.col(S.UPDATED).isNotNull() & (world | part))
        .groupBy(S.UPDATED)
        .agg(
            F.count(F.when(world, 1)).cast("bigint").alias("world_rows"),
            F.sum(F.when(world, F.col(S.CONFIRMED_CHANGE))).cast("bigint").alias("world_confirmed"),
            F.coalesce(F.sum(F.when(part, F.col(S.CONFIRMED_CHANGE))), F.lit(0)).cast("bigint").alias("parts_confirmed"),
        )
    )


def column_profile(feed: DataFrame) -> DataFrame:
    """Rows, NULLs, NaNs and exact distinct values of every column.

    Counts come from one aggregation over the table. Each column's distinct
    values are counted in its own branch that scans only that column (so
    all branches together read the table once) and de-duplicates map-side
    on the column's own type, where NaN and -0.0 fold as Spark's grouping
    folds them. The branches run as one job.
    """
    fields = feed.schema.fields
    aggs = [F.count("*").alias("_rows")]
    for f in fields:
        c = F.col(f.name)
        is_float = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        aggs.append(F.count(c).alias(f"{f.name}__filled"))
        aggs.append((F.count(F.when(F.isnan(c), 1)) if is_float else F.lit(0)).alias(f"{f.name}__nans"))
    counts = feed.agg(*aggs).select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_pos"),
                        F.lit(f.name).alias("column"),
                        F.col("_rows").cast("bigint").alias("rows"),
                        (F.col("_rows") - F.col(f"{f.name}__filled")).cast("bigint").alias("nulls"),
                        F.col(f"{f.name}__nans").cast("bigint").alias("nans"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        ).alias("p")
    ).select("p.*")

    distinct = None
    for f in fields:
        branch = (
            feed.select(f.name)
            .where(F.col(f.name).isNotNull())
            .distinct()
            .agg(F.count("*").cast("bigint").alias("distinct_values"))
            .select(F.lit(f.name).alias("column"), "distinct_values")
        )
        distinct = branch if distinct is None else distinct.unionByName(branch)
    return (
        counts.join(distinct, "column")
        .orderBy("_pos")
        .select("column", "rows", "nulls", "nans", "distinct_values")
    )


def schema_mismatches(actual: T.StructType, expected: T.StructType = S.FEED_SCHEMA) -> list[str]:
    """Differences between a snapshot's columns and the expected feed schema."""
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in expected.fields}
    problems = [f"missing column {n}" for n in want if n not in have]
    problems += [f"unexpected column {n}" for n in have if n not in want]
    problems += [
        f"column {n} is {have[n].simpleString()}, expected {want[n].simpleString()}"
        for n in want
        if n in have and have[n] != want[n]
    ]
    return problems


def future_dated(feed: DataFrame, as_of: dt.date) -> DataFrame:
    """Rows dated after ``as_of``, with how many days ahead they are."""
    return feed.where(F.col(S.UPDATED) > F.lit(as_of)).select(
        S.ID,
        S.UPDATED,
        S.COUNTRY,
        S.LOAD_TIME,
        F.datediff(F.col(S.UPDATED), F.lit(as_of)).cast("int").alias("days_ahead"),
    )


def serving_duplicates(regional: DataFrame) -> DataFrame:
    """Sets of identical regional loads, with the first id and the extra count."""
    keys = [S.UPDATED, "region", S.LATITUDE, S.LONGITUDE, "death", "confirmed"]
    return (
        regional.groupBy(*keys)
        .agg(F.count("*").alias("copies"), F.min(S.ID).alias("first_id"))
        .where(F.col("copies") > 1)
        .withColumn("extra_confirmed", ((F.col("copies") - 1) * F.col("confirmed")).cast("bigint"))
    )


def tables_consistency(regional: DataFrame, by_country: DataFrame) -> DataFrame:
    """Per date, the two serving tables' totals side by side."""
    r = regional.groupBy(S.UPDATED).agg(
        F.sum("confirmed").cast("bigint").alias("regional_confirmed"),
        F.sum("death").cast("bigint").alias("regional_death"),
    )
    c = by_country.groupBy(S.UPDATED).agg(
        F.sum("confirmed").cast("bigint").alias("country_confirmed"),
        F.sum("death").cast("bigint").alias("country_death"),
    )
    cols = ["regional_confirmed", "regional_death", "country_confirmed", "country_death"]
    j = r.join(c, S.UPDATED, "full_outer").fillna(0, subset=cols)
    return j.select(
        S.UPDATED,
        *cols,
        ((F.col("regional_confirmed") == F.col("country_confirmed")) & (F.col("regional_death") == F.col("country_death"))).alias("same"),
    )


def serving_vs_fresh(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per date, stored regional rows against a freshly computed rollup."""
    s = stored.groupBy(S.UPDATED).agg(
        F.count("*").alias("stored_rows"),
        F.sum("confirmed").cast("bigint").alias("stored_confirmed"),
        F.sum("death").cast("bigint").alias("stored_death"),
    )
    f = fresh.groupBy(S.UPDATED).agg(
        F.count("*").alias("fresh_rows"),
        F.sum("confirmed").cast("bigint").alias("fresh_confirmed"),
        F.sum("death").cast("bigint").alias("fresh_death"),
    )
    cols = ["stored_rows", "stored_confirmed", "stored_death", "fresh_rows", "fresh_confirmed", "fresh_death"]
    j = s.join(f, S.UPDATED, "full_outer").fillna(0, subset=cols)
    same = (
        (F.col("stored_rows") == F.col("fresh_rows"))
        & (F.col("stored_confirmed") == F.col("fresh_confirmed"))
        & (F.col("stored_death") == F.col("fresh_death"))
    )
    return j.select(S.UPDATED, *[F.col(c).cast("bigint") for c in cols], same.alias("same"))


def rejections_by_reason(feed: DataFrame, start: dt.date | None = None) -> DataFrame:
    """Per date and cleaning rule: how many rows the rule drops and their changes."""
    from caseflow.operators.cleaning import quarantine

    return (
        quarantine(feed, start)
        .groupBy(S.UPDATED, "reason")
        .agg(
            F.count("*").cast("bigint").alias("rows"),
            F.sum(S.CONFIRMED_CHANGE).cast("bigint").alias("confirmed_change"),
            F.sum(S.DEATHS_CHANGE).cast("bigint").alias("deaths_change"),
        )
    )


def reporting_gaps(feed: DataFrame, as_of: dt.date) -> DataFrame:
    """Per exact place: first and last reported date up to ``as_of`` and the dates missing between them.

    Later dates are typing errors and would count as years without a report.
    """
    return (
        feed.where(clean_report() & (F.col(S.UPDATED) <= F.lit(as_of)))
        .groupBy(*S.PLACE_LEVELS)
        .agg(
            F.min(S.UPDATED).alias("first_date"),
            F.max(S.UPDATED).alias("last_date"),
            F.count_distinct(S.UPDATED).cast("bigint").alias("reported_days"),
        )
        .withColumn(
            "missing_days",
            (F.datediff("last_date", "first_date") + 1 - F.col("reported_days")).cast("bigint"),
        )
    )


def country_staleness(feed: DataFrame, as_of: dt.date, recent_days: int = 7) -> DataFrame:
    """Per country: its latest report date up to ``as_of``, latest load, days
    without a report, and how many clean reports the last ``recent_days`` hold.

    Future-dated rows are left out, so a typo years ahead does not hide a
    country that went silent.
    """
    recent_start = as_of - dt.timedelta(days=recent_days - 1)
    rows = feed.where(clean_report() & (F.col(S.UPDATED) <= F.lit(as_of)))
    return (
        rows.groupBy(F.col(S.COUNTRY).alias("country"))
        .agg(
            F.max(S.UPDATED).alias("last_report"),
            F.max(S.LOAD_TIME).alias("last_load"),
            F.count(F.when(F.col(S.UPDATED) >= F.lit(recent_start), 1)).cast("bigint").alias("recent_reports"),
        )
        .select(
            "country",
            "last_report",
            "last_load",
            F.datediff(F.lit(as_of), F.col("last_report")).cast("int").alias("days_silent"),
            "recent_reports",
        )
    )


def reporting_lag(feed: DataFrame, lookback_days: int = 3, accuracy: int = 10_000) -> DataFrame:
    """Per exact place: how many days after the report date its rows load.

    ``median_lag_days`` is approximate (rank error at most 1/``accuracy`` of
    the place's rows, merged map-side); ``max_lag_days`` and ``missed_share``
    (the share of rows loaded too late for the refresh lookback) are exact.
    """
    lag = F.datediff(utc_day(S.LOAD_TIME), F.col(S.UPDATED))
    rows = feed.where(clean_report() & F.col(S.LOAD_TIME).isNotNull()).withColumn("_lag", lag)
    return rows.groupBy(*S.PLACE_LEVELS).agg(
        F.count("*").cast("bigint").alias("rows"),
        F.percentile_approx("_lag", 0.5, accuracy).cast("int").alias("median_lag_days"),
        F.max("_lag").cast("int").alias("max_lag_days"),
        F.avg((F.col("_lag") >= lookback_days).cast("double")).alias("missed_share"),
    )
