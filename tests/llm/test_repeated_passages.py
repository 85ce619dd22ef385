"""Cutting repeated passages against a plain scan of every 50-byte string, on made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from caseflow.llm import repeated_passages


def plain_cut(texts):
    """For texts in order of doc_id, what stays of each and the spans taken out."""
    seen, out = set(), []
    for text in texts:
        data = (text or "").encode()
        strings = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, bool)
        for i, string in enumerate(strings):
            if string in seen:
                gone[i : i + 50] = True
        seen.update(strings)
        edges = np.flatnonzero(np.diff(gone[:-1].astype(int), prepend=0, append=0)).tolist()
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((kept, list(zip(edges[::2], edges[1::2]))))
    return out


def made_up_texts():
    rng = random.Random(12)
    prose = lambda n: " ".join("".join(rng.choices("abcdeé語", k=rng.randint(2, 7))) for _ in range(n))
    common, other = prose(30), prose(12)
    texts = [prose(rng.randint(0, 60)) + common[rng.randrange(40) :][: rng.randint(20, 140)] + prose(9) for _ in range(40)]
    texts += [common + other, other + common, common * 3, texts[0], texts[0][:-1], texts[1][1:], "", None, "a" * 49, "a" * 50, "a" * 300, "ab" * 200 + "a" * 60]
    return texts + [prose(5) + "=" * 70 + prose(5) for _ in range(4)] + [prose(3000) + common, prose(3000)[:7] + texts[2]]


def test_passages_of_earlier_documents_go(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = sorted(repeated_passages.cut_repeated_passages(docs).collect(), key=lambda r: r["doc_id"])
    assert [(bytes(r["kept"]), [tuple(s) for s in r["removed"]]) for r in found] == plain_cut(texts)


def test_rows_without_id_stay_whole_and_columns_stay(spark):
    same = "x" * 30 + "y" * 30
    rows = [(None, same, 1), (1, same, 2), (1, same, 2), (2, same, 3), (3, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy int")
    found = repeated_passages.cut_repeated_passages(docs)
    assert found.columns == ["doc_id", "text", "copy", "kept", "removed"]
    assert sorted((r["copy"], len(r["kept"])) for r in found.collect()) == [(1, 60), (2, 60), (2, 60), (3, 0), (4, 0)]
    assert repeated_passages.cut_repeated_passages(docs.limit(0)).count() == 0


@pytest.mark.parametrize("chunk", [1, 64, 1000])
def test_every_passage_is_in_one_run_however_texts_are_cut(monkeypatch, chunk):
    monkeypatch.setattr(repeated_passages, "CHUNK_BYTES", chunk)
    texts = ["", "short", "p" * 120, "".join(random.Random(1).choices("abc", k=700)), "", "q" * 50]
    found = [
        (int(text), int(place) + i)
        for runs in repeated_passages._runs(pa.array(texts))
        for text, place, begin, last in zip(runs.text, runs.place, runs.begin, runs.last)
        for i in range(last - begin + 1)
    ]
    assert sorted(found) == [(k, i) for k, text in enumerate(texts) for i in range(len(text) - 49)]


def test_report_of_a_table(spark, workdir):
    texts = made_up_texts()[:20] + [None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    got = {r["doc_id"]: r for r in repeated_passages.document_repeated_passages(spark, workdir).collect()}
    for i, (kept, spans) in enumerate(plain_cut(texts)):
        assert (got[i]["n_bytes"] - got[i]["n_removed"], got[i]["n_spans"]) == (len(kept), len(spans))
        assert got[i]["n_bytes"] == len((texts[i] or "").encode())
