"""Connected components of a large graph, and tables that cut a job's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.session import fresh_dir


def stored(rows: DataFrame, kind: str) -> DataFrame:
    """Write rows to a new folder in the cluster's shared one and read them from there.

    Later steps then neither compute them again nor depend on the executors that did.
    """
    path = fresh_dir(rows.sparkSession, kind)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (``a``, ``b``) but the smallest of a component: ``node`` and that ``root``.

    Large-star and small-star steps take turns: each links a node's neighbours to the smallest of them, until every
    component is a star. Rounds grow with the logarithm of the longest path. Edges with a null and loops are ignored;
    joins on busy nodes can be split by adaptive execution.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before = stored(edges, "edges"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        others = edges.join(least, "a").where("b > least").select("b", "least")
        edges = stored(least.union(others).toDF("a", "b").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.toDF("node", "root")
        before = now
