"""Date-partitioned Parquet tables: appends and replacement of partitions.

A refresh recomputes a range of dates. Spark's dynamic overwrite replaces
the partitions that receive rows but leaves a partition that no longer has
any rows in place, and its folders change one by one. Here the new partitions are
written completely and then published together as a new version of the table
(:mod:`caseflow.sinks.versions`); a failure at any point leaves it as it was.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow import schema as S
from caseflow.sinks import fs, versions


#: A partition with more rows is written by several tasks, and there is at least one task for so many rows. That bounds what a task has to sort.
ROWS_PER_TASK = 1 << 20


def write_tasks(df: DataFrame) -> int:
    """Number of writer tasks: the session's shuffle partition count.

    Given explicitly, so adaptive execution does not merge the writers of a
    small input into one task that then opens every partition's file in turn.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _dealt(df: DataFrame, by: str, sort_keys: Sequence[str]) -> DataFrame:
    """Bring the rows of each ``by`` value together in one task, or in several if there are more than ROWS_PER_TASK.

    Counting reads one column and the filters' columns, where a range shuffle would read all of them to sample its input.
    """
    rows = {row[0]: row[1] for row in df.groupBy(by).agg(F.count("*")).collect()}
    tasks = max(write_tasks(df), -(-sum(rows.values()) // ROWS_PER_TASK))
    large = [value for value, n in rows.items() if n > ROWS_PER_TASK and value is not None]
    others = [key for key in sort_keys if key != by]
    if not large or not others:
        return df.repartition(tasks, by)
    pieces = -(-max(rows[value] for value in large) // ROWS_PER_TASK)
    return df.repartition(tasks, by, F.when(F.col(by).isin(large), F.pmod(F.xxhash64(*others), F.lit(pieces))))


def _ordered(df: DataFrame, by: str, sort_keys: Sequence[str] | None, fixed_tasks: bool) -> DataFrame:
    if not sort_keys:
        return df
    placed = _dealt(df, by, sort_keys) if fixed_tasks else df.repartitionByRange(*sort_keys)
    return placed.sortWithinPartitions(*sort_keys)


def write_partitioned(
    df: DataFrame,
    path: str,
    by: str = S.UPDATED,
    max_records: int = S.MAX_ROWS_PER_FILE,
    sort_keys: Sequence[str] | None = S.DAILY_SORT_KEYS,
    mode: str = "append",
    private: bool = False,
    fixed_tasks: bool = True,
) -> None:
    """Write ``df`` under ``path/<by>=<value>/`` with at most ``max_records`` rows per file.

    For plain folders. A table that has versions does not see files put beside
    them; :func:`append_partitions` adds to one.

    ``private`` marks a folder no reader sees yet (staging, a new store):
    its task outputs are committed straight into place, saving a second
    rename of every file at job commit. ``fixed_tasks`` writes with
    :func:`write_tasks` writers or more, for tables with many partitions such as one
    per date; without it adaptive execution sizes the writers by data volume,
    which suits small tables with few partitions.
    """
    writer = _ordered(df, by, sort_keys, fixed_tasks).write.mode(mode).option("maxRecordsPerFile", max_records)
    if private:
        writer = writer.option("mapreduce.fileoutputcommitter.algorithm.version", "2")
    writer.partitionBy(by).parquet(path)


def append_partitions(
    df: DataFrame,
    root: str,
    key: str = S.UPDATED,
    max_records: int = S.MAX_ROWS_PER_FILE,
    sort_keys: Sequence[str] | None = S.DAILY_SORT_KEYS,
    fixed_tasks: bool = True,
) -> list[str]:
    """Add the rows of ``df`` to the table, all at once, and return the partition values they went to."""
    spark, root = df.sparkSession, root.rstrip("/")
    before = versions.current(spark, root, key)

    def store(folder: str) -> None:
        write_partitioned(df, folder, key, max_records, sort_keys, "errorifexists", private=True, fixed_tasks=fixed_tasks)

    return versions.write(spark, root, key, store, before, kept=before.folders)


def replace_partitions(
    df: DataFrame,
    root: str,
    key: str = S.UPDATED,
    since: dt.date | None = None,
    values: Iterable[dt.date] | None = None,
    max_records: int = S.MAX_ROWS_PER_FILE,
    sort_keys: Sequence[str] | None = S.DAILY_SORT_KEYS,
    fixed_tasks: bool = True,
) -> dict[str, list[str]]:
    """Make the partitions in scope hold exactly the rows of ``df``.

    The scope is every date partition with value >= ``since``, or the
    partitions with the given ``values`` (dates or other keys), or the
    whole table when neither is given. Rows of ``df``
    outside the scope are not written. Partitions in scope that get no rows
    are no longer part of the table; partitions outside it are left untouched. Returns the
    replaced and removed partition values.
    """
    spark, root = df.sparkSession, root.rstrip("/")
    before = versions.current(spark, root, key)
    scope_values = None if values is None else sorted(set(values))
    scope_names = None if scope_values is None else {str(v) for v in scope_values}
    data = df
    if since is not None:
        data = data.where(F.col(key) >= F.lit(since))
    if scope_values is not None:
        data = data.where(F.col(key).isin([F.lit(v) for v in scope_values]))

    def in_scope(value: str) -> bool:
        if scope_names is not None:
            return value in scope_names
        if since is None:
            return True
        d = fs.date_value(value)
        return d is not None and d >= since

    def store(folder: str) -> None:
        write_partitioned(data, folder, key, max_records, sort_keys, "errorifexists", private=True, fixed_tasks=fixed_tasks)

    kept = [f for f in before.folders if not in_scope(versions.value_of(f))]
    written = versions.write(spark, root, key, store, before, kept)
    removed = {versions.value_of(f) for f in before.folders} - {versions.value_of(f) for f in kept} - set(written)
    return {"replaced": written, "removed": sorted(removed)}


def replace_partitions_since(
    df: DataFrame,
    root: str,
    start: dt.date,
    key: str = S.UPDATED,
    max_records: int = S.MAX_ROWS_PER_FILE,
    sort_keys: Sequence[str] | None = S.DAILY_SORT_KEYS,
) -> dict[str, list[str]]:
    """Replace every date partition from ``start`` on with the rows of ``df``;
    older partitions stay as they are."""
    return replace_partitions(df, root, key=key, since=start, max_records=max_records, sort_keys=sort_keys)
