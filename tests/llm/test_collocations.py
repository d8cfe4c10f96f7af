"""Phrases, counts and scores equal those of a plain version that counts all phrases in dictionaries."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from wardwatch.llm import collocations as module
from wardwatch.llm.collocations import collocations


def plain(docs, longest, least, top):
    counts, totals = {}, Counter()
    for lang, text in docs:
        lang = lang or "und"
        found = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            found.update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    rows = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= least and len(p) > 1}
        inner = Counter()
        for p, a in frequent.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inner[p[i : i + n]] = max(inner[p[i : i + n]], a)
        scored = []
        for p, a in frequent.items():
            if inner[p] < a:
                score, k = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        rows += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


def texts(rng, n):
    words = ["a", "B", "b", "É", "é", "new", "york", "city", "of", "the", "漢字", "x-y", "()"]
    sets = ["new york city", "The city of", "a b a b a", "of the new York City hall"]
    pick = lambda: rng.choice(sets) if rng.random() < 0.2 else rng.choice(words)
    return ["".join(pick() + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\n"]) for _ in range(rng.randint(0, 60))) for _ in range(n)]


def test_equals_a_plain_version(spark):
    rng = random.Random(3)
    docs = [(rng.choice(["en", "en", "en", "de", None, "und"]), t) for t in texts(rng, 400)]
    docs += [("en", None), ("fr", ""), (None, " ,. "), ("de", "w" * 100_000), ("en", "so so " * 20_000)]
    rows = spark.createDataFrame([(i, *d, 1) for i, d in enumerate(docs)], "doc_id long, lang string, text string, n int").repartition(5)
    for least, top in ((7, 50), (30, 1000)):
        found = sorted(tuple(r) for r in collocations(rows, least=least, top=top).collect())
        assert found == plain(docs, 5, least, top) and found


def test_words_that_name_languages(spark):
    """The word "de" in an English text is not the word "en" in a German one."""
    docs = [(lang, f"{word} {word} x {word} de en") for lang in ("en", "de", "fr") for word in ("en", "de", "fr") for _ in range(3)]
    found = sorted(tuple(r) for r in collocations(spark.createDataFrame(docs, "lang string, text string"), least=2).collect())
    assert found == plain(docs, 5, 2, 2000) and found


def test_small_buffers(monkeypatch):
    """Stripes merged and sent in many parts hold the same counts."""
    docs = pa.table({"lang": ["en", "de"] * 40, "text": texts(random.Random(5), 80)}).to_batches(max_chunksize=3)
    bits = np.full(module.FILTER_BITS // 64, 2**64 - 1, np.uint64)

    def counted():
        found = Counter()
        for length in (2, 3, 4):
            for stripe in (r for b in module._stripes(iter(docs), length, bits, common) for r in b.to_pylist()):
                for word, n in zip(stripe["next"], stripe["n"], strict=True):
                    found[stripe["prefix"], word] += n
        return found

    common = np.zeros(0, np.uint64)
    whole = counted()
    common = np.array([prefix for prefix, _ in whole][:20], np.int64).view(np.uint64)
    assert counted() == whole
    monkeypatch.setattr(module, "HELD_ENTRIES", 40)
    assert counted() == whole and sum(whole.values()) > 1000


def test_full_filter(spark, monkeypatch):
    """A filter that lets everything through changes nothing."""
    rng = random.Random(4)
    docs = [("en", t) for t in texts(rng, 150)]
    monkeypatch.setattr(module, "bloom_filter", lambda phrases: np.full(module.FILTER_BITS // 64, 2**64 - 1, np.uint64))
    found = sorted(tuple(r) for r in collocations(spark.createDataFrame(docs, "lang string, text string"), longest=4, least=5).collect())
    assert found == plain(docs, 4, 5, 2000)


def test_products_beyond_64_bits(spark, monkeypatch):
    big = 3_000_000_000_000
    phrases = spark.createDataFrame([("en", ["a"], 2 * big), ("en", ["b"], 3 * big), ("en", ["a", "b"], big)], "lang string, words array<string>, n long")
    totals = spark.createDataFrame([("en", 7 * big)], "lang string, total long")
    monkeypatch.setattr(module, "frequent_phrases", lambda *_: (phrases, totals))
    assert [r.score for r in collocations(None).collect()] == [7000 // 6]


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
