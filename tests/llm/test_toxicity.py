"""Toxic spans and scores: exact marginals on short chains, held-out accuracy, and odd rows."""

from __future__ import annotations

import itertools
import random

import numpy as np

from wardwatch.llm import toxicity
from wardwatch.llm.toxicity import fit, tag


def _made_up_texts(n: int, seed: int) -> tuple[list[str], list[int]]:
    """Texts made up for the test: random words, with mild insults in every fourth text."""
    rng = random.Random(seed)
    texts, labels = [], []
    for i in range(n):
        words = ["".join(rng.choices("abdeimnorst", k=rng.randint(2, 8))) for _ in range(rng.randint(5, 60))]
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(["nitwit", "Dimwit,", "blockhead"])
        texts.append(" ".join(words) + ".")
        labels.append(int(i % 4 == 0))
    return texts, labels


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    unary, moves = rng.normal(size=5), rng.normal(size=(2, 2))
    left, right = toxicity._forward_backward(unary, moves, np.ones(5, int))
    total = np.zeros(6)
    for states in itertools.product((0, 1), repeat=5):
        weight = np.exp(sum(u * s for u, s in zip(unary, states)) + sum(moves[a, b] for a, b in itertools.pairwise(states)))
        total += weight * np.array([*states, 1])
    assert np.allclose(toxicity._sigmoid(left + right), total[:5] / total[5])


def test_held_out_scores_and_offsets(spark):
    model = fit(*_made_up_texts(400, 1))
    texts, labels = _made_up_texts(200, 2)
    odd = [None, "", "  ", "x" * 30000, "é " * 9000, "Öl — du nitwit!"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate([*texts, *odd])], "doc_id long, text string, toxicity string")
    rows = {r.doc_id: r for r in tag(docs, model).collect()}
    assert len(rows) == 206
    assert sum((rows[i].toxicity >= 0.7) == bool(y) for i, y in enumerate(labels)) >= 196
    assert rows[200].toxicity == rows[201].toxicity < 0.5
    assert [odd[5][s.start : s.end] for s in rows[205].toxic_spans] == ["nitwit"]


def test_no_toxic_labels_and_no_rows(spark):
    model = fit(["a b", None, ""], [0, 0, 0])
    assert tag(spark.createDataFrame([], "text string"), model).count() == 0
    assert tag(spark.createDataFrame([("a b",)], "text string"), model).first().toxicity < 0.5
