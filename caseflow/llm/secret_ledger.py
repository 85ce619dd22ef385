"""Find secrets in every version of every file, scanning each text once per rule.

A ledger of Parquet files records which texts, known by their SHA-256, each
version of each rule has seen and what it found. A run scans only the pairs of
text and rule version that the ledger lacks, adds them, and reports the
findings at every path that holds the text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import bloom
from caseflow.operators.graphs import cut_lineage
from caseflow.session import new_work_dir
from caseflow.sinks import fs
from caseflow.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Leftmost matches of ``pattern`` count where ``group`` has at least ``least`` characters.

    Change ``version`` with anything else, so that known texts are scanned again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: Assigned credentials, access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

_SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def rule_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of the rule's matches in code points, from the lengths of the matches and of the text between them."""
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    parts = F.arrays_zip(whole.alias("match"), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("value"), F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(whole)).alias("before"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        found = F.when(F.length(part["value"]) >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    none = F.array().cast(_SPANS)
    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(none)


def scan(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``spans``, all findings of the rules, to ``versions(path, text)``.

    Reads and extends the Parquet table in the folder ``ledger``, which need
    not exist yet. A null text counts as empty; rows that repeat path and text
    each get the findings. Returns ``(path, blob, spans)`` with spans in order of
    start and then of the rules; ends are exclusive.
    """
    spark = versions.sparkSession
    rows = versions.select("path", F.coalesce("text", F.lit("")).alias("text"))
    keyed = rows.withColumn("blob", F.unhex(F.sha2("text", 256)))
    wanted = F.array(*(F.lit(r.key) for r in rules))
    blobs = keyed.groupBy("blob").agg(F.min("path").alias("path"))
    if fs.has_files(spark, ledger, suffix=".parquet"):
        seen = spark.read.parquet(ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn("todo", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>")))).where(F.size("todo") > 0)
    else:
        blobs = blobs.withColumn("todo", wanted)
    # One path per unseen text brings the text. Known texts are stopped before the shuffle, all of them where
    # nothing is new; the small side is hashed, so texts are not sorted.
    one = cut_lineage(blobs.select("blob", F.col("path").alias("first_path"), "todo")).hint("shuffle_hash")
    texts = bloom.join_few(keyed, one, "blob").where(F.col("path").eqNullSafe(F.col("first_path")))
    found = F.concat(*(F.when(F.array_contains("todo", r.key), rule_spans(F.col("text"), r, k)).otherwise(F.array().cast(_SPANS)) for k, r in enumerate(rules)))
    texts.select("blob", F.col("todo").alias("rules"), found.alias("spans")).write.mode("append").parquet(ledger)

    kinds = [r.kind for r in rules]
    hit = spark.read.parquet(ledger).where(F.size("spans") > 0).select("blob", F.explode("rules").alias("rule"), "spans")
    current = hit.where(F.col("rule").isin([r.key for r in rules])).select("blob", "rule", F.explode("spans").alias("span")).where(F.col("span.kind") == F.substring_index("rule", "@", 1))
    rank = F.array_position(F.array(*map(F.lit, kinds)), F.col("span.kind")).cast("int")
    ordered = current.select("blob", F.struct("span.start", rank.alias("rank"), "span.kind", "span.end").alias("span")).distinct()
    findings = ordered.groupBy("blob").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    return keyed.select("path", "blob").join(findings, "blob", "left").select("path", "blob", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kinds(kinds: list[str]) -> Callable[[Column], Column]:
    return lambda span: span["kind"].isin(kinds)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the base findings, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("path"), "text")
    found = scan(docs, new_work_dir(spark, "secret-ledger"))
    base = [r.kind for r in BASE_RULES]
    counts = [F.size(F.filter("spans", _of_kinds([k]))).cast("long").alias(f"n_{k}") for k in base]
    digest = F.sha2(listed(F.filter("spans", _of_kinds(base))), 256)
    return found.select(F.col("path").alias("doc_id"), *counts, digest.alias("base_sha256"), listed(F.col("spans")).alias("spans"))
