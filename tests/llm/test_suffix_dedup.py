"""Removed bytes equal those of a plain scan that remembers every string."""

from __future__ import annotations

import random

import numpy as np

from wardwatch.llm import suffix_dedup
from wardwatch.llm.suffix_dedup import WINDOW, parted, remove_repeated_bytes, transform


def plain_scan(texts: dict[int, str | None]) -> dict[int, tuple[bytes, int, int, int]]:
    seen, result = set(), {}
    for doc, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - WINDOW + 1):
            string = data[i : i + WINDOW]
            if string in seen:
                gone[i : i + WINDOW] = b"\1" * WINDOW
            seen.add(string)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        result[doc] = bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), spans
    return result


def test_common_prefixes_of_a_transform():
    rng = np.random.default_rng(2)
    for n, letters, least in ((5, 2, 8), (300, 2, 12), (400, 3, 20), (300, 1, 40)):
        symbols = np.append(rng.integers(1, letters + 1, n), 0).astype(np.int16)
        symbols[n // 2 : n // 2 + n // 4] = symbols[: n // 4]
        order, last, seeds = transform(symbols, least)
        rotations = [tuple(np.roll(symbols, -i)[:least]) for i in order]
        assert rotations == sorted(rotations)
        assert parted(last, seeds, least).tolist() == [i == 0 or rotations[i] != rotations[i - 1] for i in range(n + 1)]


def test_equals_plain_scan(spark, monkeypatch):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdé", k=rng.randint(1, 6)))
    line = lambda n: " ".join(word() for _ in range(n))
    passages = [line(rng.randint(15, 90)) for _ in range(12)]
    texts = {0: None, 1: "", 2: "x" * 99, 3: "x" * 100, 4: "x" * 700, 5: "ab" * 300, 6: "é" * 80, 7: passages[0][:100]}
    for i in range(8, 200):
        texts[i] = "".join(line(rng.randint(0, 30)) + rng.choice(passages)[rng.randint(0, 40) :] for _ in range(rng.randint(1, 4)))
        if i % 5 == 0:
            texts[i] = texts[rng.randrange(i)]
    rows = [(i, t, "extra") for i, t in texts.items()]
    rng.shuffle(rows)
    rows += rows[:3] + [(None, "x" * 300, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, marks string").repartition(5)
    want, got = plain_scan(texts), remove_repeated_bytes(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) == (want[r.doc_id] if r.doc_id is not None else (b"x" * 300, 300, 0, 0)), r.doc_id


def test_groups_keep_routes_whole(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(suffix_dedup, "TRANSFORM_BYTES", 10)
    route = np.sort(np.random.default_rng(1).integers(0, 40, 200))
    rows = pa.record_batch([pa.array(route), pa.array([b"abc", None] * 100, pa.binary())], names=["route", "bytes"])
    groups = [g["route"].to_pylist() for g in suffix_dedup._groups(iter([rows.slice(i, 7) for i in range(0, 200, 7)]))]
    assert sum(groups, []) == route.tolist() and len(groups) > 5
    assert all(a[-1] != b[0] for a, b in zip(groups, groups[1:]))


def test_empty_table(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
