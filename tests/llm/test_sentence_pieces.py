"""Tokens against the model's own encoder. All texts are made up."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from lotwise.llm.sentence_pieces import PieceModel, WordTokens, decode_tokens, default_model, encode_texts

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public tokenizer files")
SCHEMA = "doc_id long, text string, unit string, tokens string"


def odd_texts():
    rng = random.Random(5)
    yield from ["", None, " ", "a", "  two  spaces ", "line\none\r\n\ttabs", "x" * 3000, " " * 50 + "x", "-" * 70 + "=" * 65,
                "ﬁ 　 é é 漢字かな 🙂🙂", "1234.50 §§ ²."]
    yield from [" " * n + "x" for n in range(2, 40)]
    model = PieceModel(default_model())
    pieces = [p.replace("▁", " ") for p in model.pieces]
    yield from ["".join(rng.choices(pieces, k=60)) for _ in range(150)]
    yield from ["".join(rng.choices("aeinrst ", k=300)) for _ in range(50)]


def test_tokens_equal_the_models_own(spark):
    texts = [*odd_texts()]
    rows = [(None if i % 7 == 0 else i // 2, t, "clash", "clash") for i, t in enumerate(texts)] + [(1, texts[4], "", "")] * 3
    model = PieceModel(default_model())
    got = (encode_texts(spark.createDataFrame(rows, SCHEMA), model)
           .withColumn("decoded", decode_tokens(F.col("tokens"), model)).collect())
    own = sentencepiece.SentencePieceProcessor(model_file=default_model())
    assert len(got) == len(rows) and sorted(r.text or "" for r in got) == sorted(t or "" for _, t, *_ in rows)
    for r in got:
        assert r.tokens == own.encode(r.text or ""), r.text
        assert r.decoded == (r.text or "")


def test_long_words_take_linear_time():
    rng = random.Random(6)
    model = PieceModel(default_model())
    words, own = WordTokens(model), model.encoder()
    for word in ("=" * 300_000, "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEF0123456789+/", k=300_000)), "漢字かな" * 50_000):
        assert words.encode(word).tolist() == own.encode("▁" + word)


def test_new_words_are_folded_together(monkeypatch):
    rng = random.Random(7)
    texts = [" ".join("".join(rng.choices("aeinrstéß漢🙂", k=rng.randint(1, 12))) for _ in range(50)) for _ in range(100)]
    model, alone = PieceModel(default_model()), []
    path = WordTokens.path
    monkeypatch.setattr(WordTokens, "path", lambda self, word: alone.append(word) or path(self, word))
    got = WordTokens(model).encode_batch(pa.array([None, *texts, ""]))
    own = sentencepiece.SentencePieceProcessor(model_file=default_model())
    assert got.to_pylist() == [[], *own.encode(texts), []]
    assert len(alone) < 10


def test_pieces_made_of_later_ones(tmp_path):
    rng = random.Random(8)
    with open(default_model(), "rb") as file:
        content = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    merged = [p for p in content.pieces if p.type == p.NORMAL and len(p.piece) > 1]
    for piece, score in zip(merged, rng.sample([p.score for p in merged], len(merged))):
        piece.score = score
    (tmp_path / "mixed.model").write_bytes(content.SerializeToString())
    model = PieceModel(str(tmp_path / "mixed.model"))
    texts = [" ".join("".join(rng.choices("aeinrst", k=rng.randint(1, 9))) for _ in range(20)) for _ in range(20)]
    own = sentencepiece.SentencePieceProcessor(model_file=str(tmp_path / "mixed.model"))
    assert model.tables.late.any()
    assert WordTokens(model).encode_batch(pa.array(texts)).to_pylist() == own.encode(texts)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert encode_texts(docs, PieceModel(default_model())).count() == 0
