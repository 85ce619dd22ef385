"""Every stage of the corpus pipeline on made-up documents with odd rows."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, row string, node string, key string, maybe string"


def made_up(seed, size):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(3, 8))) for _ in range(80)]
    return " ".join(rng.choices(words, k=size))


def documents():
    texts = [" ".join([made_up(7, 40 + i), made_up(7, 30)]) + f" number {i}" for i in range(12)]
    item = made_up(8, 60)
    near = made_up(9, 300)
    texts += [near, near.replace(" ", "  "), near + " changed", texts[0].upper(), item, f"{texts[3]} {item}", made_up(7, 20_000)]
    rows = [(i, text, "en", "web") for i, text in enumerate(texts)]
    rows += [rows[5], (100, None, None, None), (101, "", "en", None), (None, made_up(7, 90), None, "web"), (102, "12 34 ...", "en", "web")]
    return [(*row, "a", "b", "c", "d") for row in rows], item


def test_each_stage_keeps_columns_and_takes_odd_rows(spark, workdir):
    rows, item = documents()
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    docs = spark.createDataFrame(rows, COLUMNS)
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, workdir)
        assert found.columns[: len(docs.columns)] == docs.columns, name
        got = [tuple(r)[: len(docs.columns)] for r in found.collect()]
        assert set(got) <= set(rows), name
        kept[name] = sorted((r[0] is not None, r[0] or 0) for r in got)
    ids = {name: [i for known, i in found if known] for name, found in kept.items()}
    assert not {100, 101, 102} & set(ids["language_id"]) and set(range(12)) <= set(ids["language_id"])
    # Texts 0 and 15 are equal but for case, row 5 is there twice, and null counts as empty.
    assert ids["exact_dedup"] == [*range(1, 19), 101, 102] and len(kept["exact_dedup"]) == 21
    assert not {12, 13} & set(ids["near_dedup"]) and {14, 100, 101, 102} <= set(ids["near_dedup"])
    assert not {16, 17} & set(ids["decontaminate"]) and {*range(16), 18, 100, 101, 102} <= set(ids["decontaminate"])
    assert not {100, 101} & set(ids["mix"])


def test_stages_take_an_empty_table(spark, workdir):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    docs = spark.createDataFrame([], COLUMNS)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, workdir).count() == 0, name
