"""Score texts for insults and threats with a weighted pattern grammar.

Words become symbols: insults by a learned list of word stems, the other
classes by short lists below. A chain of small transducers then rewrites the
symbols of each clause: an insult near "you" is aimed, one after "not" is
denied, one after "said" is reported, a violent verb after "will" is a threat.
Every pattern that is left counts with the reliability measured on labelled
texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.work_tables import unused_name
from caseflow.sources.tables import read_table

#: The model is fitted on at most about this many labelled documents.
FIT_DOCUMENTS = 30_000
#: Stems in the learned list at most, the best supported ones.
MOST_STEMS = 20_000
#: Lengths of the word beginnings that are tried as stems.
STEM_LENGTHS = range(4, 9)
TOXIC_FROM = 0.3

OTHER, INSULT, HARM, TARGET, INTENT, DENIAL, REPORT = "other insult harm target intent denial report".split()
AIMED, THREAT, DENIED, REPORTED = "aimed threat denied reported".split()

#: Function words that give a word near them its role, in English, German, French and Spanish.
ROLES = {
    TARGET: "you your yourself u they them he she him her these those du dich dir ihr euch sie tu te toi vous il elle ils ellos tú ti usted ustedes él ella",
    INTENT: "will gonna going shall should must want let werde werden soll muss vais va vont dois voy vas debe quiero",
    DENIAL: "not no never isnt arent wasnt dont nobody without nicht kein keine nie niemals pas jamais sans aucun nunca ningún sin",
    REPORT: "said says say wrote writes called calls claims claimed quote quoted reported sagte schrieb nannte dit écrit appelé dijo escribió llamó",
    HARM: "kill hurt shoot stab beat burn hang strangle murder attack töten schlagen erschießen tuer frapper brûler matar golpear quemar",
}
_ROLE_OF = {word: role for role, listed in ROLES.items() for word in listed.split()}

#: How reliable each pattern is taken to be before labelled texts are seen, worth a few of them.
PRIOR = {INSULT: 0.7, AIMED: 0.9, THREAT: 0.9, DENIED: 0.2, REPORTED: 0.3}
PRIOR_TEXTS = 4
#: The score of a text in which no pattern matches.
BACKGROUND = 0.01

_token = re.compile(r"[^\W\d_]+|[.!?;:\n]")
_SYMBOLS = (OTHER, INSULT, HARM, TARGET, INTENT, DENIAL, REPORT, AIMED, THREAT, DENIED, REPORTED)


@dataclass(frozen=True)
class Transducer:
    """Reads and writes one symbol per step: ``arcs[state, symbol] = (next state, written symbol)``, from state 0."""

    arcs: dict[tuple[int, str], tuple[int, str]]

    def __call__(self, symbols: Iterable[str]) -> list[str]:
        state, out = 0, []
        for symbol in symbols:
            state, written = self.arcs[state, symbol]
            out.append(written)
        return out

    def then(self, other: Transducer) -> Transducer:
        """One transducer that writes what ``other`` writes on reading the output of this one."""
        number, todo, arcs = {(0, 0): 0}, [(0, 0)], {}
        while todo:
            here = todo.pop()
            for symbol in _SYMBOLS:
                left, between = self.arcs[here[0], symbol]
                right, written = other.arcs[here[1], between]
                if (left, right) not in number:
                    number[left, right] = len(number)
                    todo.append((left, right))
                arcs[number[here], symbol] = (number[left, right], written)
        return Transducer(arcs)


def near(trigger: str, rewrites: dict[str, str], reach: int) -> Transducer:
    """Apply the rewrites to symbols up to ``reach`` steps after the trigger."""
    arcs = {}
    for left in range(reach + 1):
        for symbol in _SYMBOLS:
            written = rewrites.get(symbol, symbol) if left else symbol
            arcs[left, symbol] = (reach if symbol == trigger else max(left - 1, 0), written)
    return Transducer(arcs)


def grammar() -> Transducer:
    """Threats and aimed insults first; a denial or a report before them takes precedence."""
    return (
        near(INTENT, {HARM: THREAT}, 3)
        .then(near(TARGET, {INSULT: AIMED}, 4))
        .then(near(DENIAL, {INSULT: DENIED, AIMED: DENIED, THREAT: DENIED}, 3))
        .then(near(REPORT, {INSULT: REPORTED, AIMED: REPORTED, THREAT: REPORTED}, 6))
    )


@dataclass(frozen=True)
class Model:
    """``stems`` maps word beginnings, and whole words followed by ``$``, to how surely they are insults."""

    stems: dict[str, float]
    reliability: dict[str, float]


class Matcher:
    """Finds the patterns of the grammar in whole texts."""

    def __init__(self, stems: dict[str, float]):
        self.stems = stems
        self.heads = {s.rstrip("$")[: STEM_LENGTHS[0]] for s in stems} | {w[: STEM_LENGTHS[0]] for w in ROLES[HARM].split()}
        self.grammar = grammar()

    def insult(self, word: str) -> float:
        """How surely the word is an insult, by its best stem."""
        return max([self.stems.get(word + "$", 0.0), *(self.stems.get(word[:n], 0.0) for n in STEM_LENGTHS if n <= len(word))])

    def patterns(self, text: str | None) -> list[tuple[str, float]]:
        """Every matched pattern with the certainty of its word, clause by clause."""
        tokens, heads, first = _token.findall((text or "").lower()), self.heads, STEM_LENGTHS[0]
        found, done = [], 0
        for at in [i for i, t in enumerate(tokens) if t[:first] in heads]:
            if at < done:
                continue
            begin = next((i + 1 for i in range(at, done - 1, -1) if not tokens[i].isalpha()), done)
            done = next((i for i in range(at, len(tokens)) if not tokens[i].isalpha()), len(tokens))
            sure = [self.insult(t) for t in tokens[begin:done]]
            symbols = [INSULT if s else _ROLE_OF.get(t, OTHER) for s, t in zip(sure, tokens[begin:done])]
            found += [(p, s or 1.0) for p, s in zip(self.grammar(symbols), sure) if p in PRIOR]
        return found


def learn_stems(labelled: DataFrame) -> dict[str, float]:
    """Stems that mark toxic texts of ``labelled(text, toxic)``, with the share of their uses that do.

    A use counts once for each different word before it, so that near copies of
    one text weigh little more than the text. A stem needs more toxic uses than chance
    would give any stem, and few others.
    """
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    pairs = labelled.select("toxic", F.explode(F.zip_with(words, F.concat(F.array(F.lit("")), words), lambda w, before: F.struct(w.alias("word"), F.xxhash64(before).alias("before")))).alias("p"))
    uses = pairs.where("length(p.word) > 2").groupBy("p.word", "p.before").agg(F.max("toxic").alias("bad"), F.min("toxic").alias("all_bad"))
    by_word = uses.groupBy("word").agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("all_bad")).alias("good"))
    stems = F.array(F.concat("word", F.lit("$")), *(F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in STEM_LENGTHS))
    table = by_word.select(F.explode(F.array_compact(stems)).alias("stem"), "bad", "good").groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    base, texts = labelled.agg(F.avg("toxic"), F.count("*")).first()
    if not base or base == 1:
        return {}
    least = max(4, math.ceil(math.log(1000 * texts) / -math.log(base)))
    chosen = table.where((F.col("bad") >= least) & (F.col("good") <= 0.05 * F.col("bad")))
    rows = chosen.orderBy(F.desc("bad"), "stem").limit(MOST_STEMS).collect()
    return {r["stem"]: r["bad"] / (r["bad"] + r["good"] + 1) for r in rows}


def fit(docs: DataFrame, labels: DataFrame, most: int = FIT_DOCUMENTS) -> Model:
    """Learn stems and reliabilities from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    Takes all labels or an even share of about ``most``, chosen by a hash of
    the id; that bounds what is broadcast. Equal texts with equal labels count
    as one. Null labels and texts are left out.
    """
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = min(1.0, most / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1 << 20)) < share * (1 << 20))
    labelled = docs.where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "toxic").distinct().persist()
    stems = learn_stems(labelled)
    held = docs.sparkSession.sparkContext.broadcast(stems)

    def seen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(held.value)
        for batch in batches:
            rows = [(p, int(y)) for text, y in zip(batch["text"], batch["toxic"]) for p in {p for p, _ in matcher.patterns(text)}]
            yield pd.DataFrame(rows, columns=["pattern", "toxic"])

    counts = {r["pattern"]: r for r in labelled.mapInPandas(seen, "pattern string, toxic int").groupBy("pattern").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).collect()}
    labelled.unpersist()
    reliability = {p: (prior * PRIOR_TEXTS + (counts[p]["bad"] if p in counts else 0)) / (PRIOR_TEXTS + (counts[p]["n"] if p in counts else 0)) for p, prior in PRIOR.items()}
    return Model(stems, reliability)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``patterns``, the matched patterns in reading order, to ``docs``, which has a column ``text``.

    The score is the chance that at least one matched pattern is toxic, if
    they err independently. Null and empty texts get the background score.
    Existing columns of these names are replaced.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, patterns array<string>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(held.value.stems)
        reliable = held.value.reliability
        for texts in batches:
            found = [matcher.patterns(t) for t in texts]
            clean = [math.prod((1 - reliable[p] * sure for p, sure in f), start=1 - BACKGROUND) for f in found]
            yield pd.DataFrame({"score": [1 - c for c in clean], "patterns": [[p for p, _ in f] for f in found]})

    docs = docs.drop("score", "patterns")
    held_in = unused_name(docs, "judged")
    return docs.withColumn(held_in, judge("text")).select("*", f"{held_in}.score", f"{held_in}.patterns").drop(held_in)


def held_out(doc_id: Column) -> Column:
    """One document in four is kept from fitting, to measure accuracy on; a null id is too."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(True))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id")))
    found = score(docs, fit(docs, labels))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "patterns")
