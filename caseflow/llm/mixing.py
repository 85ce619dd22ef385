"""Sample a corpus so that its sources, languages and topics get target shares of the tokens.

Iterative proportional fitting scales the token weights of each combination
of source, language and topic until all three marginals fit their targets.
The weights then set how often each document is taken.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import features
from caseflow.operators.graphs import cut_lineage, freed_shuffles, stored
from caseflow.llm.work_tables import WorkTables, unused_name
from caseflow.sources.tables import read_table

MARGINALS = ("source", "lang", "topic")
#: Texts fall into this many topics at most, by the words that occur together in them.
TOPICS = 8
#: Buckets that words are hashed to.
BUCKETS = 1 << 15
#: Small clusters found first, and steps to find them. Similar ones are then joined, so that a frequent subject stays one topic.
CLUSTERS, STEPS = 64, 8
#: Clusters whose mean texts are this similar are one topic, even if that leaves fewer than TOPICS.
SAME = 0.5
#: Texts, and share of all texts, that a language needs to get word weights of its own. The share bounds the number of such languages.
OWN_WEIGHTS, OWN_SHARE = 20, 0.002
#: Vectors are added up in whole numbers of this fraction, so that their order makes no difference.
UNITS = 1 << 20
#: Tasks hand their sums on in pieces of so many numbers.
PIECE = 1024
#: Clusters that are scaled at once.
COLUMNS = 8
#: Default targets are the present shares to this power: below 1, small groups gain.
TEMPERATURE = 0.7
#: Tokens that the sample should hold, as a share of the corpus.
SAMPLE = 0.5
#: Fitting ends when no marginal is off its target by more than this share, or after so many sweeps.
CLOSE, SWEEPS = 0.001, 25
#: Weights of up to this many combinations are broadcast; more are joined by a shuffle.
MOST_BROADCAST = 100_000


@dataclass(frozen=True)
class Topics:
    """``weights[langs[lang]]`` says how telling each word is in a language, row 0 in any other; ``centres`` (buckets, topics) are mean texts of length 1."""

    langs: dict[str, int]
    weights: np.ndarray
    centres: np.ndarray


def _bags(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different words of all texts: text, bucket and damped count of each; and the number of words per text."""
    found = features.words(encoded)
    count = found.last - found.first
    text = np.repeat(np.arange(len(encoded)), count)
    key = text * BUCKETS + (found.hashes % np.uint64(BUCKETS)).astype(np.int64)
    # Short integers are sorted in less than half the time.
    key, times = np.unique(key.astype(np.min_scalar_type(len(encoded) * BUCKETS)), return_counts=True)
    key = key.astype(np.int64)
    return key // BUCKETS, key % BUCKETS, (1 + np.log(times)).astype(np.float32), count


def _topic(text: np.ndarray, bucket: np.ndarray, value: np.ndarray, centres: np.ndarray, texts: int) -> np.ndarray:
    """The most similar centre of each text, -1 without any in common; words come grouped by text."""
    if not centres.size or not len(text):
        return np.full(texts, -1)
    near, first = np.zeros((texts, centres.shape[1])), np.flatnonzero(np.diff(text, prepend=-1))
    for k, column in enumerate(np.ascontiguousarray(centres.T)):
        near[text[first], k] = np.add.reduceat(value * column.take(bucket), first, dtype=float)
    return np.where(near.max(axis=1) > 0, near.argmax(axis=1), -1)


def _unit(centres: np.ndarray) -> np.ndarray:
    """Columns of length 1. A few are worked out at a time, so that no second table of full precision is held."""
    out = np.empty(centres.shape, np.float32)
    for k in range(0, centres.shape[1], COLUMNS):
        part = centres[:, k : k + COLUMNS].astype(float)
        out[:, k : k + COLUMNS] = part / np.maximum(np.linalg.norm(part, axis=0), 1e-12)
    return out


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers in little room: their bytes in order of place, so that the upper ones, mostly 0, lie together."""
    return zlib.compress(np.ascontiguousarray(numbers, np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _numbers(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(packed), np.uint8).reshape(8, -1).T).view(np.int64)[:, 0]


def _joined(sums: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Add up clusters that are the same, then those that lose least by it, until TOPICS are left.

    The loss grows with the texts of both, so that a few odd texts do not
    hold a topic while large subjects are joined.
    """
    sums, sizes = sums[:, sizes > 0], sizes[sizes > 0].astype(float)
    while sums.shape[1] > 1:
        unit = _unit(sums)
        apart = 1 - unit.T @ unit
        np.fill_diagonal(apart, np.inf)
        if apart.min() > 1 - SAME:
            if sums.shape[1] <= TOPICS:
                break
            apart = apart / (1 / sizes[:, None] + 1 / sizes)
        a, b = np.unravel_index(apart.argmin(), apart.shape)
        sums[:, a] += sums[:, b]
        sizes[a] += sizes[b]
        sums, sizes = np.delete(sums, b, axis=1), np.delete(sizes, b)
    return sums


def _counted(texts: pd.Series) -> pd.DataFrame:
    """Number of words of each text, and the buckets and damped counts of the different ones."""
    out = {"tokens": [], "buckets": [], "counts": []}
    for _, _, encoded in features.chunks(texts.tolist()):
        text, bucket, value, count = _bags(encoded)
        cut = np.searchsorted(text, np.arange(len(encoded) + 1)).tolist()
        out["tokens"].extend(count.tolist())
        for name, data in (("buckets", bucket.astype(np.uint16)), ("counts", value)):
            size, packed = data.itemsize, data.tobytes()
            out[name].extend(packed[i * size : j * size] for i, j in zip(cut, cut[1:]))
    return pd.DataFrame(out)


def _with_words(docs: DataFrame, name: str) -> DataFrame:
    """Add a struct ``name`` of ``lang``, ``tokens``, ``buckets`` and ``counts`` to ``docs(text, lang)``."""
    found = unused_name(docs, "counted")
    words = F.struct(F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"), *(F.col(found)[x].alias(x) for x in ("tokens", "buckets", "counts")))
    return docs.withColumn(found, F.pandas_udf(_counted, "tokens long, buckets binary, counts binary")("text")).withColumn(name, words).drop(found)


def _topic_draw() -> Column:
    return F.xxhash64("doc_id", "text", F.lit("topics"))


def _unpacked(rows: pd.DataFrame, langs: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where each text of ``_with_words`` begins; and the weights' row, bucket and damped count of every word."""
    size = rows["buckets"].str.len().to_numpy(np.int64) // 2
    lang = np.repeat(rows["lang"].map(langs).fillna(0).to_numpy(np.int64), size)
    bucket = np.frombuffer(b"".join(rows["buckets"]), np.uint16).astype(np.int64)
    return np.cumsum(size) - size, lang, bucket, np.frombuffer(b"".join(rows["counts"]), np.float32)


def _vectors(rows: pd.DataFrame, langs: dict[str, int], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """TF-IDF vectors of length 1: where each text begins, buckets and values."""
    first, lang, bucket, value = _unpacked(rows, langs)
    value = value * weights[lang, bucket]
    length = np.maximum(np.sqrt(np.add.reduceat(value**2, first)), 1e-12)
    return first, bucket, value / np.repeat(length, np.diff(first, append=len(bucket)))


def _tallied(rows: DataFrame, size: int, tally: Callable[[pd.DataFrame, np.ndarray], None]) -> np.ndarray:
    """An array of ``size`` whole numbers to which ``tally`` has added all rows: one array per task, then their sum."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(-(-size // PIECE) * PIECE, np.int64)
        for batch in batches:
            if len(batch):
                tally(batch, total)
        pieces = total.reshape(-1, PIECE)
        filled = np.flatnonzero(pieces.any(axis=1))
        yield pd.DataFrame({"piece": filled, "total": [pieces[k].tobytes() for k in filled]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, total in zip(batch["piece"], batch["total"]):
                held[piece] = held.get(piece, 0) + np.frombuffer(total, np.int64)
        yield pd.DataFrame({"piece": list(held), "total": [_packed(x) for x in held.values()]})

    schema = "piece int, total binary"
    # Each task hands on a whole array, so there are no more tasks than can run at once.
    rows = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    with freed_shuffles(rows.sparkSession):
        found = rows.mapInPandas(count, schema).repartition("piece").mapInPandas(add, schema).collect()
    out = np.zeros((-(-size // PIECE), PIECE), np.int64)
    for piece, total in found:
        out[piece] = _numbers(total)
    return out.reshape(-1)[:size]


def _word_weights(bags: DataFrame) -> tuple[dict[str, int], np.ndarray]:
    """How telling each word is, by how few texts have it: of all texts, and of those in each language with word weights of its own."""
    often = bags.groupBy("lang").agg(F.count("*").alias("texts"))
    texts = often.agg(F.sum("texts")).first()[0]
    own = {row["lang"]: row["texts"] for row in often.where(F.col("texts") >= max(OWN_WEIGHTS, OWN_SHARE * texts)).collect()}
    langs = {lang: k for k, lang in enumerate(sorted(own), 1)}

    def tally(rows: pd.DataFrame, total: np.ndarray) -> None:
        _, lang, bucket, _ = _unpacked(rows, langs)
        np.add.at(total, lang * BUCKETS + bucket, 1)

    having = _tallied(bags, (len(langs) + 1) * BUCKETS, tally).reshape(-1, BUCKETS)
    having[0] = having.sum(axis=0)
    whole = np.array([texts, *(own[lang] for lang in langs)])
    return langs, -np.log((having + 1) / (whole[:, None] + 1)).astype(np.float32)


def _regrouped(bags: DataFrame, langs: dict[str, int], weights: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Give every text to the most similar cluster of ``sums``; returns the new summed texts (buckets, clusters), in UNITS, and the clusters' sizes."""
    clusters = sums.shape[1]
    held = bags.sparkSession.sparkContext.broadcast((langs, weights, _unit(sums)))

    def tally(rows: pd.DataFrame, total: np.ndarray) -> None:
        langs, weights, centres = held.value
        first, bucket, value = _vectors(rows, langs, weights)
        end = np.append(first[1:], len(bucket))
        nearest = np.array([(value[i:j] @ centres.take(bucket[i:j], axis=0)).argmax() for i, j in zip(first.tolist(), end.tolist())])
        np.add.at(total, bucket * clusters + np.repeat(nearest, end - first), np.rint(value * UNITS).astype(np.int64))
        # The numbers of texts follow the vectors.
        np.add.at(total, BUCKETS * clusters + nearest, 1)

    total = _tallied(bags, (BUCKETS + 1) * clusters, tally)
    held.destroy()
    return total[: BUCKETS * clusters].reshape(BUCKETS, clusters), total[BUCKETS * clusters :]


def learn_topics(docs: DataFrame) -> Topics:
    """Cluster all texts of ``docs(doc_id, text, lang)`` by TF-IDF vectors.

    Words are weighed by how few texts of the same language have them; else
    the topics would be the languages. Every text counts in the word weights and in each
    step of the clustering. What the driver holds is bounded by BUCKETS and CLUSTERS, whatever the size of the corpus.
    """
    work = WorkTables(docs.sparkSession, "topics")
    worded = _with_words(docs.select("doc_id", "text", "lang"), "words")
    topics = _learned(work.store(worded.select(_topic_draw().alias("draw"), "words.*"), "words"))
    work.drop("words")
    return topics


def _learned(words: DataFrame) -> Topics:
    """``learn_topics`` from a stored table of the fields of ``_with_words`` and of ``draw``, a hash of id and text."""
    bags = words.where("tokens > 0").select("draw", "lang", "buckets", "counts")
    # In the order of a hash, the first texts are a random choice to begin with.
    begin = bags.orderBy("draw").limit(CLUSTERS).toPandas()
    if begin.empty:
        return Topics({}, np.ones((1, BUCKETS), np.float32), np.zeros((BUCKETS, 0), np.float32))
    bags = bags.drop("draw")
    langs, weights = _word_weights(bags)
    first, bucket, value = _vectors(begin, langs, weights)
    sums = np.zeros((BUCKETS, len(begin)))
    sums[bucket, np.repeat(np.arange(len(begin)), np.diff(first, append=len(bucket)))] = value
    for _ in range(STEPS):
        sums, sizes = _regrouped(bags, langs, weights, sums)
    return Topics(langs, weights, _unit(_joined(sums / UNITS, sizes)))


def _nearest(spark: SparkSession, topics: Topics, words: str) -> Column:
    """The topic of a text from its column of ``_with_words``."""
    held = spark.sparkContext.broadcast(topics)

    @F.pandas_udf("int")
    def nearest(lang: pd.Series, buckets: pd.Series, counts: pd.Series) -> pd.Series:
        model, rows = held.value, pd.DataFrame({"lang": lang, "buckets": buckets, "counts": counts})
        first, row, bucket, value = _unpacked(rows, model.langs)
        text = np.repeat(np.arange(len(rows)), np.diff(first, append=len(bucket)))
        return pd.Series(_topic(text, bucket, value * model.weights[row, bucket], model.centres, len(rows)))

    return nearest(*(F.col(words)[x] for x in ("lang", "buckets", "counts")))


def with_topics(docs: DataFrame, topics: Topics) -> DataFrame:
    """Add ``tokens`` and ``topic``, the most similar one of ``topics``, to ``docs(text, lang)``.

    Topics are numbers from 0; a text without words, or without a word of any topic, has topic -1.
    """
    words = unused_name(docs, "words")
    return _with_words(docs, words).select("*", f"{words}.tokens", _nearest(docs.sparkSession, topics, words).alias("topic")).drop(words)


def _small(table: DataFrame) -> DataFrame:
    """Mark a checkpointed table for broadcast if it is small enough."""
    return F.broadcast(table) if table.count() <= MOST_BROADCAST else table


def tempered(cells: DataFrame, name: str, temperature: float = TEMPERATURE) -> DataFrame:
    """Targets ``(value, share)`` for one marginal: its present shares to a power, scaled to sum to 1."""
    now = cells.groupBy(F.col(name).alias("value")).agg(F.pow(F.sum("tokens").cast("double"), F.lit(temperature)).alias("part")).where("part > 0")
    return now.crossJoin(now.agg(F.sum("part").alias("whole"))).select("value", (F.col("part") / F.col("whole")).alias("share"))


def _rake_few(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """``rake`` in memory, without a job per sweep."""
    schema, goals = cells.schema, {name: f"_goal_{name}" for name in targets}
    for name, goal in goals.items():
        cells = cells.join(targets[name].select(F.col("value").alias(name), F.col("share").alias(goal)), name, "left")
    table = cells.toPandas()
    tokens, weight = table["tokens"].astype(float), table["weight"]
    whole = tokens.sum()
    for _ in range(SWEEPS):
        worst = 0.0
        for name, goal in goals.items():
            now = (tokens * weight).groupby(table[name], dropna=False).transform("sum")
            by = (table[goal] * whole / now.where(now > 0)).fillna(0.0)
            weight = weight * by
            worst = max(worst, (by - 1).abs()[weight > 0].max() if (weight > 0).any() else 0.0)
        if worst <= CLOSE:
            break
    total = (tokens * weight).sum()
    table["weight"] = weight * (whole / total if total else 1.0)
    return cells.sparkSession.createDataFrame(table[schema.names], schema)


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Add ``weight`` to ``cells(..., tokens)`` so that weighted tokens meet every marginal of ``targets``.

    targets maps a column of cells to ``(value, share)``. Shares of values
    without tokens cannot be met and go to the others; values without a target
    get weight 0. The weighted tokens sum to the tokens. Where targets
    contradict each other, fitting stops after SWEEPS rounds at a compromise.
    """
    cells = cut_lineage(cells.where("tokens > 0").withColumn("weight", F.lit(1.0)))
    if cells.count() <= MOST_BROADCAST:
        return _rake_few(cells, targets)
    whole = cells.agg(F.sum("tokens")).first()[0] or 0
    fixed = {name: cut_lineage(table.select(F.col("value").alias(name), (F.col("share") * whole).alias("_goal"))) for name, table in targets.items()}
    for _ in range(SWEEPS):
        off = F.lit(0.0)
        for name, goals in fixed.items():
            now = cells.groupBy(name).agg(F.sum(F.col("tokens") * F.col("weight")).alias("_now")).join(goals, name, "left").withColumnRenamed(name, "_value")
            # A null value has no target, but its cells stay, with weight 0.
            cells = cells.join(now, F.col(name).eqNullSafe(F.col("_value"))).withColumn("_by", F.coalesce(F.try_divide("_goal", "_now"), F.lit(0.0)))
            cells = cells.withColumns({"weight": F.col("weight") * F.col("_by"), f"_off_{name}": F.abs(F.col("_by") - 1)}).drop("_now", "_goal", "_by", "_value")
            off = F.greatest(off, F.when(F.col("weight") > 0, F.col(f"_off_{name}")).otherwise(0.0))
        cells = cut_lineage(cells.withColumn("_off", off).drop(*(f"_off_{name}" for name in fixed)))
        worst, total = cells.agg(F.max("_off"), F.sum(F.col("tokens") * F.col("weight"))).first()
        cells = cells.drop("_off")
        if worst is None or worst <= CLOSE:
            break
    return cells.withColumn("weight", F.col("weight") * F.lit(whole / total if whole and total else 1.0))


def mix(docs: DataFrame, targets: dict[str, DataFrame] | None = None, sample: float = SAMPLE, seed: int = 0, keep_text: bool = True) -> DataFrame:
    """Add ``topic``, ``tokens``, ``weight`` and ``copies`` to ``docs(doc_id, text, source, lang)``.

    copies says how often the sample takes a document: on average its weight
    times ``sample``, the fraction decided by a hash of id, text and seed, so
    that a rerun agrees. Without ``targets`` each marginal gets its tempered
    shares. A null source or language is a value of its own. Texts without
    words are never taken. Existing columns of the added names are replaced.
    The documents are stored once with the words found in them, from which all
    further steps read; without ``keep_text``, neither that table nor the result has the texts.
    """
    added = ["tokens", "topic", "weight", "copies"]
    docs = docs.drop(*added)
    words, draws = unused_name(docs, "words"), unused_name(docs, "draws")
    worded = _with_words(docs, words).withColumn(draws, F.struct(_topic_draw().alias("topic"), F.xxhash64("doc_id", "text", F.lit(seed)).alias("copies")))
    held = stored(worded if keep_text else worded.drop("text"), "mixed-words")
    topics = _learned(held.select(F.col(draws)["topic"].alias("draw"), f"{words}.*"))
    rows = held.select("*", f"{words}.tokens", _nearest(docs.sparkSession, topics, words).alias("topic")).drop(words)
    names = {name: unused_name(rows, f"{name}_value") for name in MARGINALS}
    keys = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(key) for name, key in names.items()]
    cells = cut_lineage(rows.groupBy(*keys).agg(F.sum("tokens").alias("tokens")))
    goals = {key: targets[name] if targets else tempered(cells, key) for name, key in names.items()}
    weights = _small(cut_lineage(rake(cells, goals).drop("tokens")))
    known = rows.select("*", *keys).join(weights, [*names.values()], "left").drop(*names.values())
    chance = F.coalesce("weight", F.lit(0.0)) * sample
    draw = F.pmod(F.col(draws)["copies"], F.lit(1 << 40)) / (1 << 40)
    return known.withColumns({"weight": F.coalesce("weight", F.lit(0.0)), "copies": F.floor(chance + draw).cast("int")}).drop(draws)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document goes into a balanced sample of the corpus, and why."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    return mix(docs, keep_text=False)
