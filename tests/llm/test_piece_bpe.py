"""Token ids equal those of the sentencepiece library, and decoding gives its decoded text."""

from __future__ import annotations

import os
import random
from itertools import chain

import pytest
from sentencepiece import SentencePieceProcessor

from wardwatch.llm.piece_bpe import SPACE, Encoder, Pieces, decode, encode

TEXTS = [
    None, "", " ", "   ", "Hello  world, it's 2024!\n\n  It'll do.", "aaaaaaaaaaaaa aaa", "naïve café — 漢字かな 🙂🙂‍", "\t\n \r\n x",
    "<s>one</s> <unk> <0x41>", "word " * 3000, "x" * 50001, "Ünïcödé١٢٣ ½ ²", "same", "same", "\x00\x01 a b c", "▁ ▁a▁", " " * 40 + "end",
]


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_round_trip(spark, path):
    pieces, library = Pieces(path), SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "n long, text string, ids string")
    rows = decode(encode(docs, pieces, path), pieces).collect()
    assert sorted(row.n for row in rows) == list(range(len(TEXTS)))
    for row in rows:
        assert list(row.ids) == library.encode(TEXTS[row.n] or "")
        assert row.text == library.decode(list(row.ids))


def test_random_texts(path):
    pieces, library, rng = Pieces(path), SentencePieceProcessor(model_file=path), random.Random(5)
    encoder, parts = Encoder(pieces), [*pieces.ids, " ", "  ", "\n", "🙂", "ж", "-", "1", "é"]
    for n in range(3000):
        text = "".join(rng.choices(parts[-200:] if n % 2 else parts, k=rng.randint(1, 12))).replace(SPACE, rng.choice(["", " "]))
        assert list(chain.from_iterable(encoder.encode(text))) == library.encode(text)


def test_whole_texts_equal_words(path):
    """Stepping back works across words too, so a vocabulary whose pieces span words needs no cuts."""
    pieces = Pieces(path)
    encoder, text = Encoder(pieces), f"{SPACE}the{SPACE}cat,{SPACE}aaaa{SPACE * 20}b"
    assert encoder.tokens(text) == [t for w in pieces.words.findall(text) for t in encoder.tokens(w)] == pieces.merge(text)


def test_empty_table(spark, path):
    pieces = Pieces(path)
    assert decode(encode(spark.createDataFrame([], "text string"), pieces, path), pieces).count() == 0
