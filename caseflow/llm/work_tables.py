"""Intermediate tables in the shared folder, where they outlive any executor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators.graphs import freed_shuffles
from caseflow.session import new_work_dir
from caseflow.sinks import fs


def unused_name(df: DataFrame, name: str) -> str:
    """A name for a passing column that no column of df has, in whatever case."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


class WorkTables:
    """Intermediate Parquet tables of one run in the shared folder. Those that nothing reads any more can go before it ends."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark, self._root = spark, new_work_dir(spark, purpose)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        with freed_shuffles(self._spark):
            df.write.option("compression", "zstd").parquet(f"{self._root}/{name}")
        return self._spark.read.schema(df.schema).parquet(f"{self._root}/{name}")

    def drop(self, *names: str) -> None:
        for name in names:
            fs.delete(self._spark, f"{self._root}/{name}")
