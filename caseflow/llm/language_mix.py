"""Which languages a text mixes, and in what proportions.

Every word is drawn from one of the languages. A language gives a word a
likelihood from its character n-grams; expectation-maximisation finds the
proportions under which the text's words are most likely, and a penalty per
language decides how many languages the text needs. One more source of words,
with the same likelihood for every n-gram, takes up what is in no language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import features
from caseflow.llm.work_tables import unused_name
from caseflow.sources.tables import read_table

#: Characters (bytes of UTF-8) of an n-gram, and buckets that n-grams are hashed to.
GRAM, BUCKETS = 4, 1 << 16
#: The model is fitted on about this many labelled documents: all of small languages, equally many of each large one.
FIT_DOCUMENTS = 40_000
ROUNDS = 8
#: A text's set of languages grows until so many more do not describe it better.
PATIENCE = 2
UNKNOWN = "und"

_EDGE = np.uint8(32)


def _grams(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams of letters, grouped by word; grams per word; words per text.

    A word is framed by blanks, so that its beginning and end count. Digits
    and signs separate words.
    """
    data = np.frombuffer(b" " + b" ".join(encoded) + b"   ", np.uint8)
    letter = _LETTER[data]
    code = np.where(letter, data, _EDGE).astype(np.uint32)
    gram = np.zeros(len(code) - GRAM + 1, np.uint32)
    for k in range(GRAM):
        gram = gram * np.uint32(0x01000193) ^ code[k : k + len(gram)]
    edges = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    start, end = edges[0::2], edges[1::2]
    text_end = np.cumsum([len(x) + 1 for x in encoded])
    # Letters next to a digit belong to codes; they count only where a text has no other word.
    word = ~(_DIGIT[data[start - 1]] | _DIGIT[data[end]])
    owner = np.searchsorted(text_end, start, side="right")
    word |= (np.bincount(owner, word, len(encoded)) == 0)[owner]
    start, end = start[word], end[word]
    per_word = np.maximum(end - start + 2 - GRAM + 1, 1)
    at = np.repeat(start - 1, per_word) + features.ramp(per_word)
    last = np.searchsorted(start, text_end)
    gram = gram[at] * np.uint32(0x85EBCA6B)
    return (gram >> np.uint32(16)).astype(np.int64) % BUCKETS, per_word, np.diff(last, prepend=0)


_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_LETTER = np.zeros(256, bool)
for _first, _last in ((65, 90), (97, 122), (128, 255)):
    _LETTER[_first : _last + 1] = True


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            seen = total.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for _, _, encoded in features.chunks(texts.tolist()):
                seen += np.bincount(_grams(encoded)[0], minlength=BUCKETS)
    for lang, seen in total.items():
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"lang": lang, "bucket": used, "n": seen[used]})


def _lettered(text: Column) -> Column:
    """The text with blanks for signs beyond ASCII; null if no letter of any script is in it."""
    return F.when(text.rlike(r"\p{L}"), F.regexp_replace(text, r"[^\p{L}\p{M}\x00-\x7F]+", " "))


def _most_of_each(counts: list[int], most: int) -> float:
    """How many documents each language may have so that all together have ``most``, if small ones keep all."""
    left = float(most)
    for k, n in enumerate(sorted(counts)):
        if n * (len(counts) - k) > left:
            return left / (len(counts) - k)
        left -= n
    return float("inf")


def fit(labelled: DataFrame, most: int = FIT_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """Languages and a table (buckets, languages + 1) of log likelihoods; the last column is for no language.

    Learns from ``labelled(text, lang)`` rows with a lang and a letter in the text, all of them or
    about ``most``, chosen by a hash of the text. Only large languages are
    thinned out, so that a rare one is learned in a corpus of any size. The table
    takes 64 thousand numbers per language, whatever the size of the corpus.
    """
    labelled = labelled.select(_lettered(F.col("text")).alias("text"), "lang").where("text is not null and lang is not null")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    each = _most_of_each(list(sizes.values()), most)
    shares = labelled.sparkSession.createDataFrame([(lang, min(1.0, each / n)) for lang, n in sizes.items()], "lang string, _share double")
    chosen = labelled.select("text", "lang").join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("text", F.lit("fit")), F.lit(1 << 20)) < F.col("_share") * (1 << 20)).drop("_share")
    counts = chosen.mapInPandas(_count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counts["lang"].unique())
    seen = np.full((BUCKETS, len(langs) + 1), 0.0)
    seen[counts["bucket"], np.searchsorted(langs, counts["lang"]) if langs else []] = counts["n"]
    smoothed = seen + 0.05
    smoothed[:, -1] = 1
    return langs, np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32)


def _expect(like: np.ndarray, words: np.ndarray, begin: np.ndarray, share: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions (languages, texts) after some rounds, and the log likelihood of each text before the last update."""
    for _ in range(rounds):
        joint = like * np.repeat(share, words, axis=1)
        total = np.maximum(joint.sum(axis=0), np.float32(1e-30))
        joint /= total
        share = np.add.reduceat(joint, begin, axis=1) / words.astype(np.float32)
    return share, np.add.reduceat(np.log(total), begin)


def proportions(encoded: list[bytes], table: np.ndarray) -> np.ndarray:
    """A table (texts, languages + 1) of proportions; all zero for a text without a letter."""
    buckets, per_word, words = _grams(encoded)
    out = np.zeros((len(encoded), table.shape[1]), np.float32)
    full = np.flatnonzero(words)
    if not len(full):
        return out
    words = words[full]
    begin, first_gram = np.cumsum(words) - words, np.cumsum(per_word) - per_word
    # The mean over a word's n-grams, times their number but no more than four: they overlap.
    log_like = np.stack([np.add.reduceat(column[buckets], first_gram) for column in np.ascontiguousarray(table.T)])
    log_like *= (np.minimum(per_word, 4) / per_word).astype(np.float32)
    like = np.exp(log_like - log_like.max(axis=0))
    even = np.full((len(like), len(words)), 1 / len(like), np.float32)
    all_shares, _ = _expect(like, words, begin, even, ROUNDS)
    rank = np.argsort(np.argsort(-all_shares, axis=0), axis=0)
    best, best_cost, best_size = all_shares.copy(), np.full(len(words), np.inf), np.ones(len(words), int)
    open_texts = np.arange(len(words))
    for size in range(1, len(like) + 1):
        going = size - best_size[open_texts] <= PATIENCE
        if not going.all():
            like, open_texts = like[:, np.repeat(going, words[open_texts])], open_texts[going]
        if not len(open_texts):
            break
        n = words[open_texts]
        chosen = np.where(rank[:, open_texts] < size, np.maximum(all_shares[:, open_texts], 0.01), 0).astype(np.float32)
        share, fits = _expect(like, n, np.cumsum(n) - n, chosen / chosen.sum(axis=0), 1 if size == 1 else ROUNDS // 2)
        cost = size * np.log(n + 1) - 2 * fits
        better = cost < best_cost[open_texts]
        improved = open_texts[better]
        best[:, improved], best_cost[improved], best_size[improved] = share[:, better], cost[better], size
    out[full] = best.T
    return out


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``languages`` and ``accepted`` to ``docs``, which has a column ``text``.

    languages maps each language found to its proportion of words; lang_pred
    is the largest and score its proportion. A text that is null or has no
    letter gets ``und``, score 0 and no languages. accepted is false for these
    and where most words are in no known language. Existing columns of the
    added names are replaced.
    """
    langs, table = model
    held = docs.sparkSession.sparkContext.broadcast(table)
    added = "lang_pred string, score double, languages map<string,double>, accepted boolean"

    @F.pandas_udf(added)
    def guess(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for _, _, encoded in features.chunks(texts.tolist()):
            for share in proportions(encoded, held.value).astype(float):
                known = share[:-1]
                top = int(known.argmax()) if len(known) else 0
                if share.sum() == 0 or not len(known):
                    rows.append((UNKNOWN, 0.0, {}, False))
                else:
                    rows.append((langs[top], min(known[top], 1.0), {langs[k]: known[k] for k in np.flatnonzero(known > 0.005)}, bool(share[-1] <= 0.5)))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "languages", "accepted"])

    names = ["lang_pred", "score", "languages", "accepted"]
    docs = docs.drop(*names)
    held_in = unused_name(docs, "guess")
    found = docs.withColumn(held_in, guess(_lettered(F.col("text"))))
    return found.select("*", *(F.col(held_in)[n].alias(n) for n in names)).drop(held_in)


def held_out(doc_id: Column) -> Column:
    """One document in five is kept from fitting, to measure accuracy on; a null id is too."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0, F.lit(True))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document, learned from those that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "languages")
