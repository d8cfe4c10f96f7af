"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("accounts", "patients", "risk_scores", "vital_logs", "assessments", "training_vitals",
          "acknowledgements", "transcripts", "outbreak_alerts", "staff_roster")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i]) for i in idx) for row in rel.fetchall())


def assert_same(spark_df, con, sql, columns=None, show=5):
    columns = columns or spark_df.columns
    a = rows_of_spark(spark_df, columns)
    b = rows_of_sql(con, sql, columns)
    extra, missing = a - b, b - a
    msg = (f"{sum(extra.values())} rows only in Spark, {sum(missing.values())} only in SQL; "
           f"e.g. spark {list(extra)[:show]} sql {list(missing)[:show]}")
    assert not extra and not missing, msg
