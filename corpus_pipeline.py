"""From raw documents to a training mix, in five stages.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that
``run`` writes as Parquet and hands to the next. All columns of the documents stay, whatever
their names, and an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import decontaminate, exact_dedup, jaccard_join, language_mix, mixing
from caseflow.session import new_work_dir
from caseflow.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents go that have no letters, null texts among them, or whose words are mostly in no language of the corpus."""
    return language_mix.identify(docs, language_mix.fit(docs)).where("accepted").select(*docs.columns)


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of equal texts, letter case aside, the row with the largest doc_id stays; null and empty texts are equal."""
    return exact_dedup.drop_exact_copies(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of texts connected by similarity, the row with the largest doc_id stays. Rows without a word all stay."""
    return jaccard_join.drop_near_copies(docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents go that contain an item, or a passage of one, of the ``benchmark`` table. Null texts contain none."""
    found = decontaminate.find_items(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select(*docs.columns)


def sample_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the balanced sample takes, with ``copies``, how often it takes them. Texts without words are never taken."""
    return mixing.mix(docs).where("copies > 0")


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_of_equal_texts),
    ("near_dedup", keep_one_of_similar_texts),
    ("decontaminate", drop_test_items),
    ("mix", sample_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return what the last one keeps."""
    folder = new_work_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
