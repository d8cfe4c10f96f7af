"""Word probabilities equal the sum over all segmentations, and languages of new texts are found."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from wardwatch.llm.bpe import Vocabulary
from wardwatch.llm.flat import BYTE_CODES, Texts, run_hashes
from wardwatch.llm.language_id import LONGEST_PIECE, _words, fit, identify, train

SYLLABLES = {"xx": ["ka", "ro", "mi", "tu", "ne"], "yy": ["schl", "ung", "ä", "eit", "ve"]}


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _made_up(language: str, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4))) for _ in range(30))


@pytest.fixture(scope="module")
def model(vocabulary):
    rng = random.Random(1)
    languages = ["xx", "yy"] * 40
    return fit([_made_up(x, rng) for x in languages], languages, vocabulary)


def test_word_scores_sum_all_segmentations(model):
    def chance(word: bytes) -> np.ndarray:
        if not word:
            return np.ones(2)
        total = np.zeros(2)
        for n in range(1, min(LONGEST_PIECE, len(word)) + 1):
            key = run_hashes(BYTE_CODES[np.frombuffer(word[:n], np.uint8)], np.zeros(1, int), np.full(1, n))[0]
            at = np.searchsorted(model.pieces, key)
            if at < len(model.pieces) and model.pieces[at] == key:
                total += model.chances[at] * chance(word[n:])
        return total

    texts = Texts(pa.array(["Karo, veäung!"]))
    got = model.word_scores(texts, *_words(texts)[:2])
    assert np.allclose(got, [np.log(chance(w)) for w in (b" karo", " veäung".encode())], atol=1e-3)


def test_new_texts_and_odd_rows(spark, model):
    rng = random.Random(2)
    texts = [(x, _made_up(x, rng)) for x in ["xx", "yy"] * 30] + [("und", t) for t in (None, "", "12 — 3 …!")] + [("yy", "ä" * 20001)]
    docs = spark.createDataFrame([(i, t, w, 9) for i, (w, t) in enumerate(texts)], "doc_id long, text string, want string, score int")
    rows = identify(docs, model).collect()
    assert len(rows) == len(texts) and all(r.lang_pred == r.want and 0 <= r.score <= 1 for r in rows)
    assert identify(docs.limit(0), model).count() == 0


def test_train_needs_languages(spark, vocabulary):
    with pytest.raises(ValueError, match="no text"):
        train(spark.createDataFrame([(1, "a", None)], "doc_id long, text string, lang string"), vocabulary)
