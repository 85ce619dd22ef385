"""How far the vocabulary of each source strays from the rest of its language.

Every partition folds its documents into hash stripes: for each term, the number
of documents that have it and its count in each source. Full stripes are handed to
Spark, which merges them by term. Each merged stripe holds all that is known of a
term, so blocks of stripes yield their share of every divergence at once.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseflow.operators.graphs import stored
from caseflow.sources.tables import read_table

#: A term counts if at least so many documents of its language have it.
LEAST_DOCUMENTS = 3
#: Terms reported for each source.
TOP_TERMS = 200
#: Shares are whole numbers of this many parts.
SCALE_DIGITS = 9
#: Entries that the stripes of a task hold before they are handed on.
HELD_ENTRIES = 400_000
#: Bytes of a text that are split into terms at once.
PIECE_BYTES = 4 << 20
#: Terms whose shares one task compares at a time.
BLOCK_TERMS = 20_000
#: Cells of a table of shares (terms by sources) that are in memory together.
CELLS = 1 << 21

#: Letters and characters beyond ASCII make terms, A-Z in lower case; all else parts them.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))

_STRIPE = "lang string, term string, source string, n long"


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in lists of bounded size."""
    text = text.translate(_TERM_BYTES)
    begin = 0
    while begin < len(text):
        end = text.find(b" ", begin + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[begin:end].split()
        begin = end


def _stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes as rows: a term's count in a source, and with a null source its number of documents.

    The empty term, which no text has, counts the documents of each source.
    """
    documents: dict[str, Counter] = defaultdict(Counter)
    counts: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def handed_on() -> Iterator[pa.RecordBatch]:
        for lang, source, held in [*((k, None, v) for k, v in documents.items()), *((*k, v) for k, v in counts.items())]:
            n = len(held)
            columns = [pa.array([lang] * n, pa.string()), pa.array(list(held), pa.binary()).cast(pa.string()), pa.array([source] * n, pa.string()), pa.array(list(held.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "term", "source", "n"])
        documents.clear()
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(k).to_pylist() for k in ("lang", "source")), batch.column("text").cast(pa.binary())):
            own = {b""}
            counts[lang, source][b""] += 1
            for terms in _pieces(text.as_py()):
                counts[lang, source].update(terms)
                own.update(terms)
            documents[lang].update(own)
            if len(own) > 1000 or len(documents[lang]) > HELD_ENTRIES // 100:
                if sum(map(len, documents.values())) + sum(map(len, counts.values())) > HELD_ENTRIES:
                    yield from handed_on()
    yield from handed_on()


def shares(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * counts / total), exact for counts up to the total and totals up to 9 * 10**15."""
    share, rest = np.zeros_like(counts), counts
    for _ in range(SCALE_DIGITS // 3):
        rest = rest * 1000
        share = share * 1000 + rest // total
        rest = rest % total
    return share + 1


def _divergences(keys: tuple[pa.Scalar, ...], stripes: pa.Table, sources: pa.Table) -> pa.Table:
    """What a block of terms adds to each pair of sources of a language, and its most telling terms."""
    lang, names = keys[0].as_py(), sources["source"].combine_chunks()
    kept, size = sources["kept"][0].as_py(), len(names)
    totals = sources["total"].to_numpy() + kept
    everywhere = int(sources["total"].to_numpy().sum()) + kept
    stripes = stripes.take(pc.sort_indices(stripes["term"].cast(pa.binary())))
    terms, lists = stripes["term"].combine_chunks(), stripes["counts"].combine_chunks()
    found = lists.flatten()
    place = pc.index_in(found.field("source"), value_set=names).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(terms)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    n = found.field("n").to_numpy(zero_copy_only=False)
    between = np.zeros((size, size), np.int64)
    best: list[list[tuple[int, int]]] = [[] for _ in range(size)]
    step = max(CELLS // size, 1)
    for begin in range(0, len(terms), step):
        low, high = np.searchsorted(row, (begin, begin + step))
        count = np.zeros((size, min(step, len(terms) - begin)), np.int64)
        count[place[low:high], row[low:high] - begin] = n[low:high]
        share = shares(count + 1, totals[:, None])
        usual = shares(count.sum(axis=0) + 1, np.int64(everywhere))
        for k in range(size):
            between[k] += ((share[k] - share) ** 2 // share).sum(axis=1)
            telling = np.flatnonzero((count[k] > 0) & (share[k] > usual))
            value = (share[k] - usual)[telling] ** 2 // usual[telling]
            # Terms are in order, and a stable sort leaves ties in it.
            first = np.argsort(-value, kind="stable")[:TOP_TERMS]
            best[k] += zip(value[first].tolist(), (telling[first] + begin).tolist())
    one, other = np.nonzero(~np.eye(size, dtype=bool))
    leading = [(k, *x) for k in range(size) for x in sorted(best[k], key=lambda x: (-x[0], x[1]))[:TOP_TERMS]]
    of, value, term = np.array(leading, np.int64).reshape(-1, 3).T
    return pa.table(
        {
            "lang": pa.array([lang] * (len(one) + len(of)), pa.string()),
            "source": pa.concat_arrays([names.take(pa.array(one)), names.take(pa.array(of))]),
            "part": pa.array(["pair"] * len(one) + ["term"] * len(of), pa.string()),
            "item": pa.concat_arrays([names.take(pa.array(other)), terms.take(pa.array(term))]),
            "value": pa.array(np.concatenate([between[one, other], value])),
        }
    )


def source_divergences(docs: DataFrame) -> DataFrame:
    """For each language and source of ``docs(text, lang, source)``, the distance to every other source and the terms that set it apart.

    Returns ``(lang, source, part, item, value, rank)``. In part ``pair``, item is
    another source of the language and value their divergence over all terms
    that enough documents have; in part ``term``, it is one of the source's
    terms that are commoner there than in the language as a whole. A larger
    value comes first, and of equal ones the smaller item.

    Null text, lang and source count as empty strings; a source without terms
    still gets its pairs, and a language with one source has none. Repeated rows count
    each time. Other columns are ignored; an empty table gives an empty result.
    Work grows with terms times sources squared, as the pairs themselves do.
    """
    rows = docs.select(*(F.coalesce(F.col(k).cast("string"), F.lit("")).alias(k) for k in ("text", "lang", "source")))
    # All rows of a term go to one partition, where they are added up without another shuffle.
    merged = rows.mapInArrow(_stripes, _STRIPE).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"))
    of_source = F.when(F.col("source").isNotNull(), F.struct("source", "n"))
    whole = merged.groupBy("lang", "term").agg(F.max(F.when(F.col("source").isNull(), F.col("n"))).alias("documents"), F.collect_list(of_source).alias("counts"))
    stripes = stored(whole.where((F.col("documents") >= LEAST_DOCUMENTS) | (F.col("term") == "")).drop("documents"), "term-stripes")

    real = F.when(F.col("term") != "", F.col("count.n"))
    sources = stripes.select("lang", "term", F.explode("counts").alias("count")).groupBy("lang", F.col("count.source").alias("source")).agg(F.coalesce(F.sum(real), F.lit(0)).alias("total"))
    kept = stripes.groupBy("lang").agg(F.count(F.when(F.col("term") != "", 1)).alias("kept"))
    blocks = math.ceil(stripes.count() / BLOCK_TERMS)
    each_block = F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))).alias("block")
    sources = sources.join(kept, "lang").select(F.col("lang").alias("of"), "source", "total", "kept", each_block)
    terms = stripes.where("term <> ''").withColumn("block", F.pmod(F.xxhash64("term"), F.lit(max(blocks, 1))).cast("int"))
    found = terms.groupBy("lang", "block").cogroup(sources.groupBy("of", "block")).applyInArrow(_divergences, "lang string, source string, part string, item string, value long")
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")).withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))


def document_source_divergences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sources of the ``documents`` table differ most in their words, and by which words."""
    return source_divergences(read_table(spark, tables_dir, "documents"))
