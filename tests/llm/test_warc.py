"""Archives give back what was written, and merged runs are in global order."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from wardwatch.llm.warc import capture_histories, merge_runs, read_archives, url_key, write_archives


@pytest.mark.parametrize("n", [0, 1, 2, 3, 7, 16])
def test_loser_tree_equals_sorting(n):
    rng = random.Random(n)
    runs = [sorted(((0, rng.choice("abc"), rng.choice([None, "1", "2"]), rng.randrange(99)) for _ in range(rng.randrange(9))), key=lambda r: (r[1], r[2] or "", r[3])) for _ in range(n)]
    key = lambda r: (r[1], r[2] or "", r[3])
    assert [key(r) for r in merge_runs(runs)] == sorted(key(r) for run in runs for r in run)


def test_url_keys():
    assert url_key("HTTP://www.Example.com/a?b=1#c") == "com,example)/a?b=1"
    assert url_key(None) == "" and url_key("http://[bad") == "http://[bad"


def test_round_trip(spark, tmp_path):
    payloads = [None, "", "a\r\n\r\nWARC/1.1\r\n", "é" * 40000, "same", "same", "same", "x\n", "\r\n\r\n"]
    rows = [(i, None if i == 3 else f"http://h{i % 3}.example.com/a b\n{i % 4}", f"2026-03-0{1 + i % 2} 00:00:00", p, 1) for i, p in enumerate(payloads)]
    captures = spark.createDataFrame(rows, "capture_id long, url string, captured_at string, payload string, size int").withColumn("captured_at", F.col("captured_at").cast("timestamp"))
    write_archives(captures.repartition(3), str(tmp_path / "w"))
    found = capture_histories(read_archives(spark, str(tmp_path / "w"))).collect()
    assert [r.capture_id for r in found] == [r.capture_id for r in sorted(found, key=lambda r: (r.url_key, r.captured_at, r.capture_id))]
    assert len(found) == len(payloads)
    for r in found:
        raw = (payloads[r.capture_id] or "").encode()
        holder = max(i for i, p in enumerate(payloads) if (p or "").encode() == raw)
        assert (r.payload_bytes, r.payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if holder == r.capture_id else ("revisit", holder))


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], "capture_id long, url string, captured_at timestamp, payload string"), str(tmp_path / "w"))
    assert capture_histories(read_archives(spark, str(tmp_path / "w"))).count() == 0
