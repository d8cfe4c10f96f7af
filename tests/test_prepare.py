"""Parsing, validation, forward fill and imputation on small built rows, including odd ones."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import functions as F

from wardwatch.config import VITALS
from wardwatch.operators import prepare

GOOD = ["80", "97", "37", "120", "85", "80", "18", "10", "1.5"]


def _requests(spark, rows):
    cols = "id bigint, user_id bigint, patient_uid string, ward string, ts timestamp, received_at timestamp, " + \
        ", ".join(f"{v} string" for v in VITALS)
    import datetime as dt

    t = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([(i, 1, uid, ward, t, t, *vals) for i, uid, ward, vals in rows], cols)


def test_validation_kinds(spark):
    rows = [
        (1, "NB-1", None, [" 19.9 "] + GOOD[1:]),
        (2, "NB-2", None, ["nan"] + GOOD[1:]),
        (3, "NB-3", None, ["abc"] + GOOD[1:]),
        (4, "NB-4", None, ["２０"] + GOOD[1:]),
        (5, "NB-5", None, ["300"] + GOOD[1:]),
        (6, "NB-6", None, [None] + GOOD[1:-1] + ["-inf"]),
        (7, "NB-7", None, ["1e2"] + GOOD[1:]),
        (8, "NB-8", None, ["98,6", "", "NaN"] + GOOD[3:]),
    ]
    out = {r.id: r.errors for r in prepare.validate_vitals(_requests(spark, rows)).collect()}
    assert out[1] == ["hr:out_of_range"]
    assert out[2] == ["hr:missing"]
    assert out[3] == ["hr:not_numeric"]
    assert out[4] == [] and out[5] == [] and out[7] == []
    assert out[6] == ["hr:missing", "lactate:out_of_range"]
    assert out[8] == ["hr:not_numeric", "o2sat:missing", "temp:missing"]


def test_resent_requests_count_once(spark):
    rows = [(1, "NB-1", None, GOOD), (1, "NB-1", None, GOOD), (2, "NB-2", None, GOOD)]
    assert prepare.validate_vitals(_requests(spark, rows)).count() == 2


def test_parse_and_uid(spark):
    rows = [(1, "\t NB-1　", None, ["１２０"] + GOOD[1:]), (2, "   ", "icu", ["inf"] + GOOD[1:]),
            (3, None, None, GOOD), (4, "nb-é1", None, GOOD)]
    df = _requests(spark, rows)
    parsed = {r.id: r for r in prepare.parse_assessments(df).collect()}
    assert parsed[1].patient_uid == "NB-1" and parsed[1].hr == 120.0 and parsed[1].ward == "General Ward"
    assert math.isinf(parsed[2].hr) and parsed[2].ward == "icu"
    uid = {r.id: (r.uid, r.present, r.plain) for r in prepare.validate_uid(df).collect()}
    assert uid[1] == ("NB-1", True, True)
    assert uid[2] == ("", False, False)
    assert uid[3] == (None, False, False)
    assert uid[4] == ("nb-é1", True, False)


def _vitals_frame(spark, values, groups=None):
    pdf = pd.DataFrame({"row_no": range(1, len(values) + 1), "hr": values})
    pdf["g"] = groups if groups is not None else "a"
    for v in VITALS[1:]:
        pdf[v] = 1.0
    return spark.createDataFrame(pdf)


def test_impute_fixture(spark):
    df = _vitals_frame(spark, [None, 1.0, float("nan"), 4.0])
    got = [r.hr for r in prepare.impute_vitals(df).orderBy("row_no").collect()]
    assert got == [2.0, 1.0, 1.0, 4.0]
    empty = _vitals_frame(spark, [None, None]).withColumn("hr", F.lit(None).cast("double"))
    assert [r.hr for r in prepare.impute_vitals(empty).collect()] == [0.0, 0.0]


def test_forward_fill_matches_pandas_across_buckets(spark):
    import random

    rng = random.Random(7)
    values = [None if rng.random() < 0.3 else float(i) for i in range(3000)]
    groups = [f"f{i // 700}" for i in range(3000)]
    df = _vitals_frame(spark, values, groups)
    # Small buckets force the carry between buckets to do the work.
    whole = prepare.forward_fill(df, ["hr"], ("row_no",), (), bucket=F.floor(F.col("row_no") / 97))
    grouped = prepare.forward_fill(df, ["hr"], ("row_no",), ("g",), bucket=F.floor(F.col("row_no") / 97))
    pdf = pd.DataFrame({"hr": values, "g": groups})
    exp_whole = pdf["hr"].ffill().tolist()
    exp_group = pdf.groupby("g")["hr"].ffill().tolist()

    def as_list(d):
        return [r.hr for r in d.orderBy("row_no").collect()]

    def same(a, b):
        return all((x is None and (y is None or y != y)) or x == y for x, y in zip(a, b))

    assert same(as_list(whole), exp_whole)
    assert same(as_list(grouped), exp_group)


def test_running_sum_and_ranks_across_buckets(spark):
    import random

    from wardwatch.operators.sequence import bucketed_row_number, running_sum

    rng = random.Random(11)
    rows = [(i, f"k{i % 3}", rng.randint(0, 2)) for i in range(2000)]
    df = spark.createDataFrame(rows, "pos bigint, key string, v int")
    # Buckets of 37 positions force the offsets between buckets to do the work.
    got = running_sum(df, ["key"], ["pos"], "v", bucket=F.floor(F.col("pos") / 37), out="s")
    ranked = bucketed_row_number(df, ["key"], [F.col("pos").asc()], [F.floor(F.col("pos") / 37)], out="r")
    pdf = pd.DataFrame(rows, columns=["pos", "key", "v"])
    expected_sum = dict(zip(pdf["pos"], pdf.groupby("key")["v"].cumsum()))
    expected_rank = dict(zip(pdf["pos"], pdf.groupby("key").cumcount() + 1))
    assert {r.pos: r.s for r in got.collect()} == expected_sum
    assert {r.pos: r.r for r in ranked.collect()} == expected_rank


def test_one_long_file_is_filled_by_several_tasks(spark):
    rows = spark.range(200_000).select(F.col("id").alias("row_no"), F.when(F.col("id") % 70_000 == 0, F.col("id").cast("double")).alias("hr"))
    # Such narrow rows would otherwise be brought together again.
    together = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(together, "false")
    try:
        filled = prepare.forward_fill(rows, ["hr"]).withColumn("task", F.spark_partition_id())
        found = filled.agg(F.countDistinct("task"), F.count_if(F.col("hr") == F.floor(F.col("row_no") / 70_000) * 70_000)).first()
    finally:
        spark.conf.set(together, "true")
    assert found[0] > 1 and found[1] == 200_000
