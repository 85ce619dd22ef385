"""Approximate summaries of the feed with bounded memory per group.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-
Khanna summaries, both merged map-side, so a country with a third of the
feed costs a sketch, not a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow import schema as S
from caseflow.functions.places import clean_report, region_label


def distinct_places(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct labels per country (relative error about ``rsd``)."""
    return (
        feed.where(clean_report())
        .groupBy(F.col(S.COUNTRY).alias("country"))
        .agg(F.approx_count_distinct(region_label(), rsd).cast("double").alias("places"))
    )


def change_quantiles(feed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact row count and approximate median and 95th percentile of the daily
    new cases per country. The rank error is at most 1/``accuracy`` of the rows."""
    q = F.percentile_approx(S.CONFIRMED_CHANGE, [0.5, 0.95], accuracy)
    return (
        feed.where(clean_report())
        .groupBy(F.col(S.COUNTRY).alias("country"))
        .agg(F.count("*").cast("bigint").alias("rows"), q.alias("_q"))
        .select("country", "rows", F.col("_q")[0].cast("double").alias("median"), F.col("_q")[1].cast("double").alias("p95"))
    )


def top_labels_by_total(feed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` labels with the largest confirmed total over all dates.

    The per-label totals are exact: a hash aggregation with map-side
    partial sums keeps one running sum per label and spills when it must,
    and the top-k is taken without a global sort. Exact totals meet any
    error bound an estimate would.
    """
    return (
        feed.where(clean_report())
        .groupBy(region_label().alias("region"))
        .agg(F.sum(S.CONFIRMED_CHANGE).alias("_total"))
        .orderBy(F.desc("_total"), F.asc("region"))
        .limit(k)
        .select("region", F.col("_total").cast("double").alias("metric"))
    )
