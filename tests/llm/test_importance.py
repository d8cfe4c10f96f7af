"""Weights, scores and ranks equal those of a plain version that counts in dictionaries."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from wardwatch.llm.importance import PIVOTS, draw, weigh

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub(rb"[A-Z]+", lambda m: m.group().lower(), (text or "").encode()))
    return len(words), [crc32(b" ".join(words[i : i + n])) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain(docs, target, least):
    corpus, wanted = (Counter(f for text in texts for f in features(text)[1]) for texts in ([d[1] for d in docs], target))
    s, t = sum(corpus.values()), sum(wanted.values())
    rows = []
    for doc_id, text in docs:
        words, found = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[f] + 1) * (s + 10_000) / ((corpus[f] + 1) * (t + 10_000)))) for f in found)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words))
    fit = sorted((r for r in rows if r[4] >= least), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    return rows, fit


def test_equals_a_plain_version(spark):
    rng = random.Random(2)
    text = lambda: "".join(rng.choice(["Ab", "c", "é", "9", "x" * 40]) + rng.choice([" ", " ", "-", ". ", "_", ""]) for _ in range(rng.randint(0, 90)))
    docs = [(i, text()) for i in range(3 * PIVOTS**2)] + [(9001, None), (9002, ""), (9003, "?! -"), (9004, "long" * 30_000), (None, text() + "a b " * 20)]
    target = [text() for _ in range(20)] + [None, ""]
    docs_df = spark.createDataFrame([(*d, 7, "old") for d in docs], "doc_id long, text string, rank int, weight string")
    found = draw(weigh(docs_df, spark.createDataFrame([(t,) for t in target], "text string")), share=7).collect()
    rows, fit = plain(docs, target, 20)
    assert sorted(map(str, rows)) == sorted(str((r.doc_id, r.n_features, r.weight, r.score, r.n_words)) for r in found)
    drawn = sorted((r for r in found if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, 7 * len(fit) // 100 + 1))
    assert [(r.doc_id, r.score) for r in drawn] == [(r[0], r[3]) for r in fit[: len(drawn)]]


def test_equal_keys(spark):
    """All rows with one id have one score; only as many as wanted are drawn."""
    docs = spark.createDataFrame([(1, "a " * 30)] * 50 + [(2, "b " * 30)] * 50, "doc_id long, text string")
    ranks = [r["rank"] for r in draw(weigh(docs, docs), share=60).collect()]
    assert sorted(r for r in ranks if r) == list(range(1, 61)) and ranks.count(None) == 40


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    assert draw(weigh(docs.limit(0), docs)).count() == 0
    assert [(r.weight, r["rank"]) for r in draw(weigh(docs, docs.limit(0)), share=100).collect()][0][1] == 1
