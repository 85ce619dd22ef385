"""Cleaning of the raw feed into the daily table's rows.

The order matters and follows the daily job: date range, world-total rows,
sign check on both changes, then the numeric fill. Because the sign check
runs before the fill, a NULL change drops its row instead of becoming 0.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow import schema as S
from caseflow.functions.places import clean_report


def filter_since(df: DataFrame, start: dt.date | None, col: str = S.UPDATED) -> DataFrame:
    """Keep rows dated on or after ``start``, with no upper bound. NULL dates go."""
    if start is None:
        return df.where(F.col(col).isNotNull())
    return df.where(F.col(col) >= F.lit(start))


def filter_lookback(df: DataFrame, as_of: dt.date, days: int = 3, col: str = S.UPDATED) -> DataFrame:
    """The scheduled refresh window: ``as_of - days`` onward (four dates up to ``as_of``)."""
    return filter_since(df, as_of - dt.timedelta(days=days), col)


def filter_on_date(df: DataFrame, day: dt.date | None, col: str = S.UPDATED) -> DataFrame:
    """Keep one date; ``None`` keeps every row."""
    return df if day is None else df.where(F.col(col) == F.lit(day))


def filter_time_range(
    df: DataFrame,
    start: dt.date | None,
    end: dt.date | None,
    col: str = S.UPDATED,
) -> DataFrame:
    """Keep ``start <= col <= end``; a missing bound is open."""
    cond = F.col(col).isNotNull()
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end))
    return df.where(cond)


def dashboard_range(as_of: dt.date, start: dt.date | None = None, end: dt.date | None = None, days: int = 7):
    """Default dashboard range: the ``days`` dates ending at ``as_of``, inclusive."""
    end = as_of if end is None else end
    start = end - dt.timedelta(days=days - 1) if start is None else start
    return start, end


def drop_summary_rows(df: DataFrame, marker: str = S.WORLD_TOTAL_MARKER, col: str = S.COUNTRY) -> DataFrame:
    """Remove world-total rows and rows without a country (exact comparison)."""
    return df.where(F.col(col).isNotNull() & (F.col(col) != F.lit(marker)))


def keep_nonnegative(df: DataFrame, cols: Sequence[str] = (S.CONFIRMED_CHANGE, S.DEATHS_CHANGE)) -> DataFrame:
    """Keep a row only if every column in ``cols`` is present and >= 0."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & (F.col(c) >= 0)
    return df.where(cond)


def fill_numeric_nulls(df: DataFrame, value: int = 0) -> DataFrame:
    """Fill NULL (and NaN in floating columns) with ``value`` in every numeric column."""
    return df.na.fill(value)


def clean_feed(df: DataFrame, start: dt.date | None = None) -> DataFrame:
    """The daily table's rows: every feed column, cleaned, from ``start`` on."""
    return (
        df.transform(filter_since, start)
        .transform(drop_summary_rows)
        .transform(keep_nonnegative)
        .transform(fill_numeric_nulls)
    )


def clean_parts(df: DataFrame) -> DataFrame:
    """Dated rows that pass the cleaning rules, before any fill."""
    return df.where(clean_report())


def rejection_reason(start: dt.date | None) -> Column:
    """The first cleaning rule a feed row fails, or NULL for a clean row."""
    c = F.col(S.COUNTRY)
    cc, dc = F.col(S.CONFIRMED_CHANGE), F.col(S.DEATHS_CHANGE)
    reason = F.when(F.col(S.UPDATED).isNull(), F.lit("no_date"))
    if start is not None:
        reason = reason.when(F.col(S.UPDATED) < F.lit(start), F.lit("before_start"))
    return (
        reason.when(c.isNull(), F.lit("no_country"))
        .when(c == F.lit(S.WORLD_TOTAL_MARKER), F.lit("total_row"))
        .when(cc.isNull() | dc.isNull(), F.lit("null_change"))
        .when((cc < 0) | (dc < 0), F.lit("negative_change"))
    )


def quarantine(df: DataFrame, start: dt.date | None = None) -> DataFrame:
    """Every feed row the cleaning drops, with all its columns and a ``reason``."""
    return df.withColumn("reason", rejection_reason(start)).where(F.col("reason").isNotNull())


def sort_rows(df: DataFrame, keys: Sequence[str] = S.DAILY_SORT_KEYS) -> DataFrame:
    """Ascending sort, NULLs first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def preview(df: DataFrame, n: int = 100, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (arbitrary rows without one)."""
    if order_by:
        df = df.orderBy(*[F.col(k).asc_nulls_first() for k in order_by])
    return df.limit(n)


def project_serving_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select, order and rename columns: ``{"country_region": "country", ...}``."""
    return df.select([F.col(old).alias(new) for old, new in mapping.items()])


def filter_country(df: DataFrame, country: str, col: str = "country", collation: str | None = None) -> DataFrame:
    """Keep one country. Exact by default; a collation such as ``UNICODE_CI_AI`` relaxes it."""
    if collation is None:
        return df.where(F.col(col) == F.lit(country))
    return df.where(F.collate(F.col(col), collation) == F.lit(country))
