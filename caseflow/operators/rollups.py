"""Daily rollups of the cleaned feed and the serving tables' contracts.

Both rollups are plain GROUP BYs with map-side partial aggregation, so the
shuffle carries one row per key and map task however skewed the countries
are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow import schema as S
from caseflow.functions.places import region_label

REGIONAL_KEYS = (S.UPDATED, S.COUNTRY, S.ADMIN1, S.ADMIN2, S.LATITUDE, S.LONGITUDE)


def rollup_regional(clean: DataFrame) -> DataFrame:
    """Sum both changes per date, exact place levels and coordinates, then label.

    The label is built after grouping, so ``(X, NULL)`` and ``(NULL, X)``
    stay two rows under one label, and a place whose coordinates moved
    splits into several rows. Returns ``updated, country_region,
    admin_region_1, admin_region_2, region, latitude, longitude, death,
    confirmed`` with bigint sums.
    """
    return (
        clean.groupBy(*REGIONAL_KEYS)
        .agg(
            F.sum(S.DEATHS_CHANGE).cast("bigint").alias("death"),
            F.sum(S.CONFIRMED_CHANGE).cast("bigint").alias("confirmed"),
        )
        .select(
            S.UPDATED,
            S.COUNTRY,
            S.ADMIN1,
            S.ADMIN2,
            region_label().alias("region"),
            S.LATITUDE,
            S.LONGITUDE,
            "death",
            "confirmed",
        )
    )


def rollup_country(clean: DataFrame) -> DataFrame:
    """Sum both changes per date and exact country.

    There is no level filter: when a feed carries a country-level row and
    its subdivisions, all of them add up into the country's total.
    """
    return clean.groupBy(S.UPDATED, S.COUNTRY).agg(
        F.sum(S.DEATHS_CHANGE).cast("bigint").alias("death"),
        F.sum(S.CONFIRMED_CHANGE).cast("bigint").alias("confirmed"),
    ).withColumnRenamed(S.COUNTRY, "country")


def _clamp(col: str) -> Column:
    # least() skips a null and would turn a missing count into the maximum.
    return F.when(F.col(col).isNotNull(), F.least(F.col(col), F.lit(S.INT32_MAX))).cast("int").alias(col)


def to_regional_serving(rollup: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stored form of the place rollup: label cut to 128 characters, counts
    clamped to the 32-bit range and coordinates as float."""
    return rollup.select(
        S.UPDATED,
        F.substring("region", 1, S.REGION_MAX_CHARS).alias("region"),
        F.col(S.LATITUDE).cast("float").alias(S.LATITUDE),
        F.col(S.LONGITUDE).cast("float").alias(S.LONGITUDE),
        _clamp("death"),
        _clamp("confirmed"),
        *keep,
    )


def to_country_serving(rollup: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stored form of the country rollup: name cut to 32 characters, counts clamped."""
    return rollup.select(
        S.UPDATED,
        F.substring("country", 1, S.COUNTRY_MAX_CHARS).alias("country"),
        _clamp("death"),
        _clamp("confirmed"),
        *keep,
    )


def _violations(rules: list[tuple[str, Column]]) -> Column:
    return F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in rules])


def _regional_rules() -> list[tuple[str, Column]]:
    lim = S.COORDINATE_LIMIT
    return [
        ("too_long:region", F.char_length("region") > S.REGION_MAX_CHARS),
        ("overflow:death", F.col("death") > S.INT32_MAX),
        ("overflow:confirmed", F.col("confirmed") > S.INT32_MAX),
        ("range:latitude", (F.col(S.LATITUDE) < -lim) | (F.col(S.LATITUDE) > lim)),
        ("range:longitude", (F.col(S.LONGITUDE) < -lim) | (F.col(S.LONGITUDE) > lim)),
    ]


def _country_rules() -> list[tuple[str, Column]]:
    return [
        ("too_long:country", F.char_length("country") > S.COUNTRY_MAX_CHARS),
        ("overflow:death", F.col("death") > S.INT32_MAX),
        ("overflow:confirmed", F.col("confirmed") > S.INT32_MAX),
    ]


def regional_violations(rollup: DataFrame) -> DataFrame:
    """Place rollup rows the regional serving table cannot hold as they are.

    Rules, in order: label longer than 128 characters (code points),
    death or confirmed above the 32-bit limit, coordinates outside
    float(10,6). Returns the breaking rows with ``violations``.
    """
    return (
        rollup.select(S.UPDATED, "region", S.LATITUDE, S.LONGITUDE, "death", "confirmed")
        .withColumn("violations", _violations(_regional_rules()))
        .where(F.col("violations") != "")
    )


def country_violations(rollup: DataFrame) -> DataFrame:
    """Country rollup rows the country serving table cannot hold as they are."""
    return (
        rollup.select(S.UPDATED, "country", "death", "confirmed")
        .withColumn("violations", _violations(_country_rules()))
        .where(F.col("violations") != "")
    )


def conform_serving_schema(rollup: DataFrame, table: str = "regional") -> DataFrame:
    """Every rollup row in the serving table's stored form, with ``violations``:
    the rules the row broke before it was cut and clamped ('' when none).

    The serving tables take no nulls, so each missing value is a violation
    too (``null:<column>``). Coordinates are rounded to the six decimals that the table keeps.
    """
    if table == "regional":
        rules, stored, schema = _regional_rules(), to_regional_serving, S.REGIONAL_SERVING_SCHEMA
        rollup = rollup.withColumns({c: F.round(c, 6) for c in (S.LATITUDE, S.LONGITUDE)})
    elif table == "country":
        rules, stored, schema = _country_rules(), to_country_serving, S.COUNTRY_SERVING_SCHEMA
    else:
        raise ValueError(f"unknown serving table {table!r}")
    missing = [(f"null:{c}", F.col(c).isNull()) for c in schema.fieldNames() if c != S.ID]
    return stored(rollup.withColumn("violations", _violations([*missing, *rules])), keep=("violations",))
