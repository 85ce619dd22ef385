"""Drop exact copies of texts; only rows that may have a copy are shuffled.

The first pass marks Bloom filter slots that more than one row hits. The
second lets every row with an unmarked slot pass straight through, as no other
row can have its text, and compares the rest by SHA-256.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.llm import bloom
from caseflow.operators.graphs import cut_lineage
from caseflow.sources.tables import read_table

def normalised(text: Column) -> Column:
    """The text with A-Z in lower case; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # In a text of ASCII characters alone, lower() does the same and is faster.
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def flag_possible_copies(rows: DataFrame, digests: DataFrame) -> DataFrame:
    """Add ``maybe`` to ``rows(digest, ...)``: false only where no other row of ``digests(digest)`` has the same one."""
    slots = bloom.slots_for(digests.count())
    often = bloom.key_slots(digests, "digest", slots).groupBy("slot").count().where("count > 1")
    return bloom.test(rows, "digest", bloom.bitmaps(often), slots, "maybe")


def copy_groups(docs: DataFrame) -> DataFrame:
    """For each row of ``docs(doc_id, text)``, which row of its equal texts stays.

    Returns ``(doc_id, keep_id, group_size, kept, text_sha256)``, one row per
    input row. The row with the largest doc_id stays; a null id loses to any
    other, and of rows that repeat id and text one stays. Null and empty texts
    are equal. Other columns are ignored; an empty table gives an empty result.
    """
    digests = cut_lineage(docs.select("doc_id", F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest")))
    rows = flag_possible_copies(digests, digests)
    alone = rows.where("not maybe").select("doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"))
    counted = rows.where("maybe").groupBy("digest", "doc_id").agg(F.count("*").alias("times"))
    groups = counted.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.sum("times").alias("group_size"))
    again = (
        counted.join(groups, "digest")
        .withColumn("nth", F.explode(F.sequence(F.lit(1).cast("long"), "times")))
        .select("doc_id", "digest", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"))
    )
    return alone.union(again).select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text another row with a larger doc_id has; ties keep one row.

    All columns stay, and rows that the filter clears are never shuffled.
    """
    digest = F.unhex(F.sha2(normalised(F.col("text")), 256))
    digests = cut_lineage(docs.select(digest.alias("digest")))
    renamed = docs.select(F.struct(*docs.columns).alias("row"), digest.alias("digest"))
    rows = flag_possible_copies(renamed, digests)
    latest = Window.partitionBy("digest").orderBy(F.desc_nulls_last("row.doc_id"))
    first = rows.where("maybe").withColumn("nth", F.row_number().over(latest)).where("nth = 1")
    return rows.where("not maybe").select("row.*").union(first.select("row.*"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are copies of another, and which one of each group stays."""
    return copy_groups(read_table(spark, tables_dir, "documents"))


#: What document_copies returns, for tables without rows that repeat id and text.
DOCUMENT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       coalesce(doc_id = max(doc_id) OVER same, false) AS kept,
       sha256(t) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t FROM documents)
WINDOW same AS (PARTITION BY t)
"""
