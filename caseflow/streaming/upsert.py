"""Keyed upserts of micro-batch results into a partitioned Parquet store.

A streaming aggregation in ``update`` mode emits, per micro-batch, the
groups whose totals changed, each with its full current value from the
state store. Writing such a batch is an upsert: in each partition the batch
touches, rows with the batch's keys are replaced and all others kept. The
partitions are rebuilt and published together, so a batch replayed after
a restart writes the same content again (idempotent), and nothing is added
twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators.graphs import cut_lineage
from caseflow.sinks import versions
from caseflow.sinks.partitions import replace_partitions


def upsert(batch: DataFrame, store: str, keys: Sequence[str], partition_col: str) -> None:
    """Insert or replace ``batch`` rows in ``store`` by ``keys``.

    ``partition_col`` is one of the batch's columns and decides the store
    folder a row lives in (a month, or a hash bucket of the key); coarse
    folders keep the number of files per batch small.
    """
    spark = batch.sparkSession
    # The batch is read several times below. A cached one would be worked out anew where a plan
    # refers to it twice, and with it the stream's whole state.
    batch = cut_lineage(batch)
    touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
    if not touched:
        return
    names = {str(v) for v in touched}
    current = versions.read(spark, store, partition_col, names.__contains__, batch.schema).select(*batch.columns)
    kept = current.join(batch.select(*keys), [current[k].eqNullSafe(batch[k]) for k in keys], "left_anti")
    rows = kept.unionByName(batch)
    # A range shuffle on the folder key writes about one file per folder.
    replace_partitions(rows, store, key=partition_col, values=touched, sort_keys=(partition_col,), fixed_tasks=False)


def key_bucket(keys: Sequence[str], buckets: int = 64):
    """A stable folder bucket for rows whose key is not a date."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")
