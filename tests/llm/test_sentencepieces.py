"""Merge rounds against the sentencepiece library, on texts made up for the test."""

import random

import numpy as np
import pytest
import sentencepiece

from salesflow.llm import sentencepieces


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=sentencepieces.read_model())


ODD = [None, "", " ", "  a  b\n\tc ", "▁", "▁▁ x▁", "\x00a\x00", "日本語テキスト" * 50, "é́\U0001F600x", "a" * 5001, " " * 777, "<s></s><unk><0x41>", "\r\n\r\n", "  　"]


def test_ids_and_texts_equal_the_library(spark, library):
    rng = random.Random(3)
    texts = ODD + ["".join(rng.choices("abcdeinrst .▁\nhoé", k=rng.randint(1, 60))) for _ in range(3000)]
    texts += ["".join(rng.choices("abA01=+/xyzthe日本", k=rng.randint(1, 3000))) for _ in range(30)] + texts[:20]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "before string, tokens string").repartition(3)
    model = sentencepieces.read_model()
    got = sentencepieces.decode(sentencepieces.encode(docs, model, "before"), model).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = library.encode(r.before or "")
        assert r.tokens == ids and r.text == library.decode(ids)
    assert sentencepieces.encode(docs.limit(0), model, "before").count() == 0


def test_bytes_that_are_no_text(library):
    pieces = sentencepieces.PieceModel(sentencepieces.read_model())
    rng = random.Random(4)
    for _ in range(2000):
        ids = [rng.choice((0, rng.randrange(3, 259), rng.randrange(259, 32000))) for _ in range(rng.randint(0, 8))]
        assert pieces.decode(np.array(ids, np.int64)) == library.decode(ids)


def test_other_models_are_refused():
    from sentencepiece import sentencepiece_model_pb2
    model = sentencepiece_model_pb2.ModelProto.FromString(sentencepieces.read_model())
    model.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError):
        sentencepieces.PieceModel(model.SerializeToString())
