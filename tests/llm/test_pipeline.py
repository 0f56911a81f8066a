"""The corpus pipeline over small tables made up for the test."""

import random

import pytest

import corpus_pipeline

FIELDS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(f"{rng.choice('abcdefgh')}{rng.randint(0, 999)}" for _ in range(n))


def written(spark, folder, docs, items):
    rows = [(k, t, "en", None, None if t is None else len(t)) for k, t in docs]
    spark.createDataFrame(rows, FIELDS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_takes_effect(spark, scratch):
    passage = "\n".join(prose(seed, 8) for seed in (91, 92, 93))
    changed = prose(1).split(" ")
    changed[40] = "other"
    docs = [(1, prose(1)), (2, prose(1)), (3, " ".join(changed)), (4, prose(4)), (4, prose(4)), (5, None), (6, ""), (7, "spam and eggs " * 40),
            (8, f"{prose(8)}\n{passage}"), (9, f"{passage}\n{prose(9)}"), (10, f"{prose(10)} {prose(77, 12)}"), (11, prose(11)), (None, prose(12)),
            (None, f"{prose(13)} {prose(77, 12)}"), (14, f"{passage}\nonly three words")]
    out = corpus_pipeline.run(spark, written(spark, scratch, docs, [(1, prose(77, 12)), (2, None)])).collect()
    left = {r.doc_id: r for r in out}
    assert len(out) == len(left) and set(left) == {1, 4, 8, 9, 11, None}
    assert left[9].text == prose(9) and left[9].n_chars == len(prose(9)) and left[8].text == f"{prose(8)}\n{passage}"
    assert all(len(r.tokens) > 0 for r in out)


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_nothing_to_keep(spark, scratch, docs):
    assert corpus_pipeline.run(spark, written(spark, scratch, docs, [])).count() == 0
