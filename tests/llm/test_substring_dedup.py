"""Removed word runs equal those of a plain scan that remembers every window."""

from __future__ import annotations

import random
import re

from wardwatch.llm import flat
from wardwatch.llm.substring_dedup import COVER, PERIOD, WINDOW, remove_repeats


def plain_scan(texts: dict[int, str | None]) -> dict[int, tuple[str, int, int]]:
    seen, result = set(), {}
    for doc, text in sorted(texts.items()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - WINDOW + 1):
            window = tuple(words[i : i + WINDOW])
            if window in seen:
                gone[i : i + WINDOW] = [True] * WINDOW
            seen.add(window)
        result[doc] = " ".join(w for w, g in zip(words, gone) if not g), len(words), sum(gone)
    return result


def test_cover_brings_every_pair_together():
    assert all(any((i + s) % PERIOD in COVER and (j + s) % PERIOD in COVER for s in range(PERIOD)) for i in range(PERIOD) for j in range(PERIOD))


def test_equals_plain_scan(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcé", k=rng.randint(1, 5)))
    passages = [[word() for _ in range(rng.randint(15, 60))] for _ in range(12)]
    texts = {0: None, 1: "", 2: " \n\t", 3: "one", 4: "la " * 500, 5: "la " * 21, 6: " ".join(passages[0][:20]), 7: "\x85a b " * 30}
    for i in range(8, 160):
        parts = [[word() for _ in range(rng.randint(0, 50))] + rng.choice(passages)[rng.randint(0, 8) :] for _ in range(rng.randint(1, 4))]
        texts[i] = rng.choice([" ", "\n", "  "]).join(w for p in parts for w in p)
        if i % 5 == 0:
            texts[i] = texts[rng.randrange(8, i)] if i > 8 else texts[i]
    rows = [(i, t, "extra") for i, t in texts.items()]
    rng.shuffle(rows)
    rows += rows[:3] + [(None, "la " * 40, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, marks string").repartition(5)
    for r in remove_repeats(docs.where("doc_id > 7"), layout=True).join(docs, "doc_id").collect():
        assert r.n_removed or r.kept_text == r.text
    want, got = plain_scan(texts), remove_repeats(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.kept_text, r.n_words, r.n_removed) == (want[r.doc_id] if r.doc_id is not None else (" ".join(["la"] * 40), 40, 0)), r.doc_id


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_small_slices(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(flat, "SLICE_BYTES", 10)
    batch = pa.record_batch([pa.array(["a b", None, "", "cc dd ee ff gg", "h"])], names=["text"])
    parts = [len(p) for p, _ in flat.slices(iter([batch, batch.slice(0, 0)]))]
    assert sum(parts) == 5 and len(parts) > 1
