"""Coordinates for places reported without usable ones.

Cleaning fills a missing coordinate with 0, which puts the place at 0, 0
on the map. Here a place's missing or zero coordinates are filled instead
from, in order: the place's own most reported valid pair, the mean of the
other places under the same first-level subdivision, the mean of the
places of the same country. Every step is an aggregation and an equi-join
on place keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow import schema as S
from caseflow.functions.places import region_label

PLACE = [S.COUNTRY, S.ADMIN1, S.ADMIN2]


def usable_coordinates(lat: str = S.LATITUDE, lon: str = S.LONGITUDE) -> Column:
    """Both coordinates present, not NaN, not both 0, and on the globe."""
    la, lo = F.col(lat), F.col(lon)
    return (
        la.isNotNull()
        & lo.isNotNull()
        & ~F.isnan(la)
        & ~F.isnan(lo)
        & ~((la == 0) & (lo == 0))
        & la.between(-90, 90)
        & lo.between(-180, 180)
    )


def impute_coordinates(feed: DataFrame) -> DataFrame:
    """One row per place that has reports without usable coordinates.

    Returns the place levels, its label, how many reports lacked usable
    coordinates, the filled ``latitude`` and ``longitude`` and the
    ``method`` that supplied them (``place``, ``admin1``, ``country`` or
    ``none`` when nothing nearby is known).
    """
    rows = feed.where(
        F.col(S.COUNTRY).isNotNull() & (F.col(S.COUNTRY) != S.WORLD_TOTAL_MARKER)
    ).withColumn("_ok", usable_coordinates())

    missing = rows.where(~F.col("_ok")).groupBy(*PLACE).agg(F.count("*").alias("missing_reports"))

    pair_counts = rows.where(F.col("_ok")).groupBy(*PLACE, S.LATITUDE, S.LONGITUDE).agg(F.count("*").alias("_n"))
    # Most reported pair per place; ties go to the larger coordinates, so the choice is fixed.
    own = pair_counts.groupBy(*PLACE).agg(
        F.max(F.struct("_n", S.LATITUDE, S.LONGITUDE)).alias("_best")
    ).select(*PLACE, F.col("_best.latitude").alias("own_lat"), F.col("_best.longitude").alias("own_lon"))

    # One point per place for the neighbour means, so busy places do not dominate.
    points = own
    admin1 = points.where(F.col(S.ADMIN1).isNotNull()).groupBy(S.COUNTRY, S.ADMIN1).agg(
        F.avg("own_lat").alias("a1_lat"), F.avg("own_lon").alias("a1_lon")
    )
    country = points.groupBy(S.COUNTRY).agg(F.avg("own_lat").alias("c_lat"), F.avg("own_lon").alias("c_lon"))

    keyed = [missing[c].eqNullSafe(own[c]) for c in PLACE]
    j = missing.join(own, keyed, "left").select(missing["*"], "own_lat", "own_lon")
    j = j.join(admin1, [S.COUNTRY, S.ADMIN1], "left").join(country, [S.COUNTRY], "left")
    method = (
        F.when(F.col("own_lat").isNotNull(), F.lit("place"))
        .when(F.col("a1_lat").isNotNull(), F.lit("admin1"))
        .when(F.col("c_lat").isNotNull(), F.lit("country"))
        .otherwise(F.lit("none"))
    )
    return j.select(
        *PLACE,
        region_label().alias("region"),
        F.col("missing_reports").cast("bigint").alias("missing_reports"),
        F.coalesce("own_lat", "a1_lat", "c_lat").alias(S.LATITUDE),
        F.coalesce("own_lon", "a1_lon", "c_lon").alias(S.LONGITUDE),
        method.alias("method"),
    )
