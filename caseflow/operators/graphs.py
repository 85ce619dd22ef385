"""Connected components of a graph that never leaves the executors."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.session import new_work_dir, shared_root

#: Spark's setting to remove a query's shuffle files once the query has ended.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries planned inside leave no shuffle files on the executors' disks. What they wrote must be read instead."""
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write df to the shared checkpoint folder and go on from the files, which outlive any executor."""
    shared_root(df.sparkSession)
    with freed_shuffles(df.sparkSession):
        # The setting counts when a query is planned; selecting all columns plans df anew.
        return df.select("*").checkpoint()


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Like ``cut_lineage``, as a Parquet table, which takes less room than a checkpoint and is read by column."""
    path = new_work_dir(df.sparkSession, purpose)
    with freed_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node of its component.

    Returns ``(node, root)``, one row per node that has an edge to another.
    Self-loops, repeated and reversed edges are fine; an edge with a null end
    is ignored. Large-star and small-star steps alternate until only
    stars are left; each needs one shuffled aggregation and one join, and joins leave
    a node with very many edges to Spark's splitting of skewed partitions.
    """
    now = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _only_stars(now):
        now = cut_lineage(_small_star(_large_star(now)))
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node either hangs on one other or has nodes hanging on it."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(edges.select("b", F.lit(0)))
    mixed = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least")).where("up > 1 or (up = 1 and least = 0)")
    return mixed.isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them. Edges run from larger to smaller."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()
