"""Serving tables kept as Parquet stores partitioned by month.

A serving table (place-level or country-level rollup) is small next to the
feed, so it is stored in one folder per calendar month (``month=YYYY-MM-01``)
rather than one per date: a month holds a few large files instead of thirty
tiny ones, and a date filter still skips whole months (the readers add the
month bound) and row groups by their ``updated`` statistics.

Every write becomes visible as a whole, as a new version of the store
(:func:`caseflow.sinks.partitions.replace_partitions`): a refresh from date
``start`` rewrites the months from ``start``'s month on, keeping the rows of
that month dated before ``start``. Rows before ``start`` keep their ids and
content; a write that fails leaves the store unchanged.
New rows get fresh ids above the store's largest id.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow import schema as S
from caseflow.sinks import fs, versions
from caseflow.sinks.partitions import append_partitions, replace_partitions

MONTH = "month"


def month_of(col: str = S.UPDATED):
    return F.trunc(F.col(col), "month")


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, month_of())


def _first_of_month(day: dt.date) -> dt.date:
    return day.replace(day=1)


def seed_store(df: DataFrame, path: str) -> None:
    """Write an existing serving table into a new store folder."""
    if versions.current(df.sparkSession, path, MONTH).folders:
        raise FileExistsError(f"{path} already holds a serving table")
    append_partitions(_with_month(df), path, key=MONTH, sort_keys=(MONTH, S.UPDATED), fixed_tasks=False)


def read_store(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Read a store back with the columns and types of ``schema``, optionally
    for a date range (whole months outside it are not read)."""
    first = None if start is None else _first_of_month(start)
    last = None if end is None else _first_of_month(end)

    def wanted(value: str) -> bool:
        month = fs.date_value(value)
        return month is None or (first is None or month >= first) and (last is None or month <= last)

    df = _typed(versions.read(spark, path, MONTH, wanted, schema), schema)
    if start is not None:
        df = df.where(F.col(S.UPDATED) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(S.UPDATED) <= F.lit(end))
    return df


def next_id(spark: SparkSession, path: str) -> int:
    """One more than the largest id in the store (1 for an empty store)."""
    ids = T.StructType([T.StructField(S.ID, T.LongType())])
    top = versions.read(spark, path, MONTH, schema=ids).agg(F.max(S.ID)).first()[0]
    return 1 if top is None else int(top) + 1


def with_fresh_ids(df: DataFrame, first_id: int) -> DataFrame:
    """Give each row a unique id >= ``first_id`` without a global sort.

    Ids are unique across partitions but not dense; a serving table only
    needs them unique.
    """
    return df.withColumn(S.ID, F.lit(first_id) + F.monotonically_increasing_id())


def _typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def replace_range(
    spark: SparkSession,
    path: str,
    new_rows: DataFrame,
    start: dt.date,
    schema: T.StructType,
) -> dict[str, list[str]]:
    """Delete every stored row dated >= ``start`` and insert ``new_rows`` in its place."""
    rows = _typed(with_fresh_ids(new_rows.where(F.col(S.UPDATED) >= F.lit(start)), next_id(spark, path)), schema)
    first_month = _first_of_month(start)
    kept = read_store(spark, path, schema, start=first_month).where(F.col(S.UPDATED) < F.lit(start))
    content = _with_month(kept.unionByName(rows))
    return replace_partitions(
        content, path, key=MONTH, since=first_month, sort_keys=(MONTH, S.UPDATED), fixed_tasks=False
    )


def replace_dates(
    spark: SparkSession, path: str, new_rows: DataFrame, days: Iterable[dt.date], schema: T.StructType
) -> dict[str, list[str]]:
    """Put ``new_rows`` in place of every stored row of the given dates. Rows of other dates keep their ids."""
    days = sorted(set(days))
    if not days:
        return {"replaced": [], "removed": []}
    months = {_first_of_month(day) for day in days}
    in_days = F.col(S.UPDATED).isin(days)
    rows = _typed(with_fresh_ids(new_rows.where(in_days), next_id(spark, path)), schema)
    stored = versions.read(spark, path, MONTH, lambda value: fs.date_value(value) in months, schema)
    content = _with_month(_typed(stored, schema).where(~in_days).unionByName(rows))
    return replace_partitions(content, path, key=MONTH, values=months, sort_keys=(MONTH, S.UPDATED), fixed_tasks=False)


def append_rows(spark: SparkSession, path: str, new_rows: DataFrame, schema: T.StructType) -> None:
    """Append ``new_rows`` under fresh ids, deleting nothing."""
    rows = _typed(with_fresh_ids(new_rows, next_id(spark, path)), schema)
    append_partitions(_with_month(rows), path, key=MONTH, sort_keys=(MONTH, S.UPDATED), fixed_tasks=False)


def rewrite_months(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    months: Iterable[dt.date],
    schema: T.StructType,
) -> dict[str, list[str]]:
    """Replace the given month partitions with ``rows`` (ids kept as given)."""
    content = _with_month(_typed(rows, schema))
    return replace_partitions(
        content, path, key=MONTH, values=list(months), sort_keys=(MONTH, S.UPDATED), fixed_tasks=False
    )
