"""Planted benchmark items are found, also with words changed, and other documents are left alone."""

from __future__ import annotations

import itertools
import random

from wardwatch.llm.decontamination import _in_order, _places, find_leaks, run_sums

import numpy as np


def test_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(50):
        a, b = ([rng.randrange(4) for _ in range(rng.randint(1, 8))] for _ in range(2))
        parts = {c for n in range(len(b) + 1) for c in itertools.combinations(b, n)}
        want = max(n for n in range(len(a) + 1) for c in itertools.combinations(a, n) if c in parts)
        for least in (0, 0.6):
            found = _in_order(_places(np.array(a)), len(a), list(b), least)
            assert found == want or (found == 0 and want < least * len(a))


def test_finds_planted_items(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abdeimnorst", k=rng.randint(2, 7)))
    text = lambda n: [word() for _ in range(n)]
    items = {i: text(rng.randint(14, 50)) for i in range(30)}
    docs, want = {}, set()
    for i in range(300):
        words = text(rng.randint(0, 200))
        if i % 6 == 0:
            item = rng.randrange(30)
            passage = [word() if rng.random() < 0.1 else w.upper() for w in items[item][:-4]] + items[item][-4:]
            at = rng.randint(0, len(words))
            words[at:at] = passage
            want.add((i, item))
        docs[i] = " ".join(words)
    docs |= {300: None, 301: "", 302: "12 34"}
    benchmark = spark.createDataFrame([(i, " ".join(w) + "?") for i, w in items.items()] + [(90, None), (91, ""), (92, "7 + 5")], "item_id long, text string")
    found = find_leaks(spark.createDataFrame([(i, t, 0) for i, t in docs.items()], "doc_id long, text string, item_id int"), benchmark).collect()
    found = {(r.doc_id, r.item_id) for r in found}
    assert found <= want and len(found) >= 0.95 * len(want)


def test_finds_an_item_that_a_third_of_the_documents_contain(spark):
    rng = random.Random(6)
    text = lambda n: ["".join(rng.choices("abdeimnorst", k=rng.randint(3, 7))) for _ in range(n)]
    items = [text(25) for _ in range(10)]
    docs = [(i, " ".join(text(40) + (items[0] if i % 3 == 0 else []) + text(40))) for i in range(300)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, 0) for i in range(0, 300, 3)}


def test_empty_tables(spark):
    docs, benchmark = (spark.createDataFrame([(1, "a b c d")], f"{i} long, text string") for i in ("doc_id", "item_id"))
    assert find_leaks(docs.limit(0), benchmark).count() == 0
    assert find_leaks(docs, benchmark.limit(0)).count() == 0
    assert find_leaks(docs, benchmark).count() == 1


def test_run_sums():
    """Sums over runs of every length around the sizes of pieces, and of pieces of pieces."""
    rng = np.random.default_rng(1)
    values = rng.integers(0, 9, (50, 3)).astype(float)
    sizes = np.array([1, 15, 16, 17, 255, 256, 257, 1, 4100])
    at, start = rng.integers(0, 50, sizes.sum()), np.cumsum(sizes) - sizes
    plain = [values[at[a : a + n]].sum(axis=0) for a, n in zip(start, sizes, strict=True)]
    assert run_sums(values, at, start).tolist() == np.array(plain).tolist()
    assert run_sums(values, at[:0], start[:0]).shape == (0, 3)
