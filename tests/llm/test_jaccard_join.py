"""Groups of near copies equal those of a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from wardwatch.llm import jaccard_join
from wardwatch.llm.components import components
from wardwatch.llm.jaccard_join import link_groups, near_copies


def plain_groups(sets: dict[int, frozenset], share: int = 85) -> dict[int, int]:
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= share * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    return group


def shingles(text: str | None, size: int = 4) -> frozenset:
    fold = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", fold)
    return frozenset(tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, bool(words))))


@pytest.mark.parametrize("part, size, share", [(500, 4, 85), (6, 4, 85), (6, 5, 80)])
def test_equals_all_pairs(spark, part, size, share, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PART", part)
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdé", k=rng.randint(1, 6)))
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "One", 4: "one", 5: "one two", 6: "a b c d", 7: "a b c  D"}
    passage = [word() for _ in range(30)]
    for i in range(8, 230):
        if i % 3 and i > 20:
            words = (texts[rng.randrange(8, i)] or "").split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = word()
        else:
            words = [word() for _ in range(rng.randint(5, 120))] + passage * (i % 2)
        texts[i] = " ".join(words)
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()] + [(None, "a b", 1)], "doc_id long, text string, size int").repartition(4)
    sets = {i: shingles(t, size) for i, t in texts.items()}
    want, got = plain_groups(sets, share), near_copies(docs, size, share).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), want[i]) for i, s in sets.items()}


def test_links_the_parts_of_a_block_that_its_first_document_left(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PART", 6)
    article = [f"w{i}" for i in range(120)]
    texts = {0: " ".join([*article, *(f"x{i}" for i in range(600))])}  # quotes the article, but is no near copy of it
    texts |= {i: " ".join([*article, f"y{i}"]) for i in range(1, 61)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    assert {r.doc_id: r.component_id for r in near_copies(docs).collect()} == {0: 0} | {i: 1 for i in range(1, 61)}


def test_tree_join_equals_all_pairs():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 2**63, rng.integers(1, 300)).astype(np.uint64)) for _ in range(60)]
    sets += [np.unique(np.append(s[: int(len(s) * rng.uniform(0.8, 1))], np.uint64(i))) for i, s in enumerate(sets)]
    want = plain_groups({i: frozenset(s.tolist()) for i, s in enumerate(sets)})
    assert link_groups(sets).tolist() == [want[i] for i in range(len(sets))]


def test_components_of_a_path_and_of_no_edges(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 60)] + [(100, 100), (None, 3), (70, 90), (90, 80)], "a long, b long")
    assert {tuple(r) for r in components(edges).collect()} == {(i, 0) for i in range(1, 61)} | {(80, 70), (90, 70)}
    assert components(edges.limit(0)).count() == 0


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
