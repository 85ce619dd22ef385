"""Dashboard reports over the serving tables (or over unsaved rollups).

Each report takes a DataFrame, so it runs the same on a Parquet store, a
JDBC table or a rollup computed on the fly. Ranked lists are ``ORDER BY ...
LIMIT`` (planned as a top-k, never a full sort) with a total order so the
answer is fixed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow import schema as S
from caseflow.functions.bands import severity_band
from caseflow.functions.names import accent_fold, fold_accents_key
from caseflow.operators.cleaning import filter_country, filter_time_range


def _collated(df: DataFrame, col: str, collation: str | None) -> DataFrame:
    """Compare ``col`` under a collation (e.g. ``UTF8_LCASE``, ``UNICODE_CI_AI``)
    instead of byte by byte, as a case-insensitive serving database would."""
    if collation is None:
        return df
    return df.withColumn(col, F.collate(F.col(col), collation))


def map_points(
    regional: DataFrame,
    metric: str,
    start: dt.date | None,
    end: dt.date | None,
    collation: str | None = None,
) -> DataFrame:
    """Total ``metric`` per exact label and coordinate pair over a date range.

    ``time`` is the group's earliest date. Duplicate loads count each time;
    zero totals are kept. Returns ``time, metric, latitude, longitude, region``.
    """
    return (
        _collated(regional.transform(filter_time_range, start, end), "region", collation)
        .groupBy("region", S.LATITUDE, S.LONGITUDE)
        .agg(F.min(S.UPDATED).alias("time"), F.sum(metric).cast("bigint").alias("metric"))
        .select(
            "time",
            "metric",
            F.col(S.LATITUDE).cast("double").alias(S.LATITUDE),
            F.col(S.LONGITUDE).cast("double").alias(S.LONGITUDE),
            "region",
        )
    )


def severity_bands(points: DataFrame, cuts: Sequence[int], hide_zero: bool = True) -> DataFrame:
    """Add ``band`` (0-4) to map points; zero totals are dropped first."""
    if hide_zero:
        points = points.where(F.col("metric") != 0)
    return points.withColumn("band", severity_band("metric", cuts))


def top_regions(
    regional: DataFrame,
    metric: str,
    start: dt.date | None,
    end: dt.date | None,
    k: int = 10,
    collation: str | None = None,
) -> DataFrame:
    """The ``k`` labels with the largest ``metric`` total over a range.

    All coordinates of a label add up, and countries rank against their own
    subdivisions. Ties are broken by label in binary order.
    """
    rows = _collated(regional.transform(filter_time_range, start, end), "region", collation)
    return top_labels(rows, metric, k)


def top_labels(rows: DataFrame, metric: str, k: int = 10, label: str = "region") -> DataFrame:
    """Sum ``metric`` per label and keep the ``k`` largest (ties by label)."""
    return (
        rows.groupBy(label)
        .agg(F.sum(metric).cast("bigint").alias("metric"))
        .orderBy(F.desc("metric"), F.asc(label))
        .limit(k)
    )


def country_trend(
    by_country: DataFrame,
    country: str,
    metric: str,
    start: dt.date | None,
    end: dt.date | None,
    collation: str | None = None,
) -> DataFrame:
    """One country's stored daily ``metric`` as ``(time, metric)``.

    No aggregation and no gap filling: a date loaded twice gives two rows.
    """
    return (
        _collated(by_country.transform(filter_time_range, start, end), "country", collation)
        .transform(filter_country, country)
        .select(F.col(S.UPDATED).alias("time"), F.col(metric).cast("bigint").alias("metric"))
        .orderBy("time")
    )


def _matching_names(rows: DataFrame, country: str, col: str) -> DataFrame:
    target = accent_fold(country)
    names = rows.select(col).distinct()
    # Marked nondeterministic so the optimizer cannot copy this predicate
    # through the join onto every row: the folding runs on distinct names only.
    folded = fold_accents_key.asNondeterministic()(F.col(col))
    return names.where(folded == F.lit(target))


def country_trend_any_case(
    by_country: DataFrame,
    country: str,
    metric: str,
    start: dt.date | None,
    end: dt.date | None,
) -> DataFrame:
    """Country trend matching names as a case- and accent-insensitive database
    does: trailing spaces, case and accents are ignored.

    The folding runs on the distinct names in range only, then the rows are
    joined back on the matching names.
    """
    rows = by_country.transform(filter_time_range, start, end)
    names = _matching_names(rows, country, "country")
    return (
        rows.join(names, "country", "left_semi")
        .select(F.col(S.UPDATED).alias("time"), F.col(metric).cast("bigint").alias("metric"))
        .orderBy("time")
    )


def country_list(by_country: DataFrame, collation: str | None = None) -> DataFrame:
    """Distinct countries over all dates, ascending (binary order unless a
    collation is given)."""
    return _collated(by_country.select("country"), "country", collation).distinct().orderBy("country")


def country_list_any_case(by_country: DataFrame) -> DataFrame:
    """One selector entry per group of names a case- and accent-insensitive
    database treats as equal: the smallest raw name and the number of variants."""
    names = by_country.select("country").distinct()
    return (
        names.withColumn("_key", fold_accents_key(F.col("country")))
        .groupBy("_key")
        .agg(F.min("country").alias("country"), F.count("*").cast("bigint").alias("variants"))
        .select("country", "variants")
        .orderBy("country")
    )


def latest_snapshot(df: DataFrame, col: str = S.UPDATED) -> DataFrame:
    """Rows whose date is the table's latest.

    The latest date is a scalar subquery, so on a date-partitioned store the
    filter prunes every other partition.
    """
    latest = df.select(F.max(col)).scalar()
    return df.where(F.col(col) == latest)


def region_centroids(regional: DataFrame) -> DataFrame:
    """Mean stored coordinates per exact label, as double."""
    return regional.groupBy("region").agg(
        F.avg(F.col(S.LATITUDE).cast("double")).alias(S.LATITUDE),
        F.avg(F.col(S.LONGITUDE).cast("double")).alias(S.LONGITUDE),
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered 1..k.

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so a group with many rows sends at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
