"""Links between vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from wardwatch.llm import embedding_links
from wardwatch.llm.embedding_links import link_vectors


@pytest.mark.parametrize("part", [1000, 40])
def test_recall_against_all_pairs(spark, part, monkeypatch):
    monkeypatch.setattr(embedding_links, "PART", part)
    rng = np.random.default_rng(7)
    base = rng.normal(size=(500, 32))
    rows = np.concatenate([base, base[:200] + rng.normal(size=(200, 32)) * 0.2, np.repeat(base[:1], 60, axis=0), base[1:2] * 1e-30])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, [None] + [1.0] * 31, [1.0]]
    data = [(i, v) for i, v in enumerate([*rows.tolist(), *odd])]
    got = {r.vec_id: r for r in link_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(data)
    counts = np.array([got[i].n_links for i in range(len(rows))])
    assert (counts <= near.sum(axis=1)).all() and counts.sum() >= 0.9 * near.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(rows), len(data)))
    assert all(near[i].any() for i in range(len(rows)) if got[i].component_id != i)
    assert got[700].component_id == 0 and not got[700].kept


def test_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vectors_link_within_each_length(spark):
    rows = [[1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [2.0, 0.0, 0.0], [1.0, 0.0], [3.0, 0.01], [5.0], [7.0]]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = sorted(map(tuple, link_vectors(table).collect()))
    assert [r[1:3] for r in got] == [(1, 0), (0, 1), (1, 0), (1, 3), (1, 3), (1, 5), (1, 5)]
