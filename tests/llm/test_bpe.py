"""Token ids equal those of the tokenizers library, and decoding gives the text back."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from wardwatch.llm.bpe import Vocabulary, decode, encode

TEXTS = [
    None, "", " ", "Hello  world, it's 2024!\n\n  It'll do.", "aaaaaaaaaaaaa aaa", "naïve café — 漢字かな 🙂🙂‍", "\t\n \r\n x",
    "one<|endoftext|>two <|endoftext|><|endoftext|>", "word " * 3000, "x" * 5001, "Ünïcödé١٢٣ ½ ²", "same", "same", "\x00\x01 a b c",
]


def test_ids_and_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary, library = Vocabulary(path), Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "n long, text string, ids string")
    rows = decode(encode(docs, vocabulary, path), vocabulary).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.n] or ""
        assert list(row.ids) == library.encode(text, add_special_tokens=False).ids
        assert row.text == text


def test_empty_table(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = Vocabulary(path)
    assert decode(encode(spark.createDataFrame([], "text string"), vocabulary, path), vocabulary).count() == 0


@pytest.fixture(scope="module", autouse=True)
def needs_vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
