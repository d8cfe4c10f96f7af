"""Near-duplicate vectors, found with a pivot-permutation index.

Pivots are vectors picked from the table by hash. Each vector is described by its nearest pivots in order; the inverted
list of a pivot holds the vectors that name it. Two vectors are compared if they share enough pivots, in the list of the
first one they share, so every pair counts once. Cosines are computed from double-precision values. A pair whose nearest
pivots differ is missed; tests measure how rare that is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.components import components, stored
from wardwatch.llm.jaccard_join import _groups

#: How many pivots describe a vector, and how many of them two vectors must share to be compared.
NEAREST, SHARED = 8, 2
#: Pivots grow with the square root of the number of vectors, which keeps lists and the search for pivots in balance.
PIVOTS_PER_ROOT, MOST_PIVOTS = 2, 1 << 15
#: Longer lists are dealt out in parts of about this size, which are compared two by two.
PART = 1000


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    matrix = flat.reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)  # keeps squares of huge or tiny components in range
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _describe(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, first: int) -> Iterator[pa.RecordBatch]:
    """A row for each vector and pivot it names. Pivots are numbered from ``first``."""
    n = min(NEAREST, len(pivots))
    for batch in batches:
        for at in range(0, len(batch), 2000):
            part = batch.slice(at, 2000)
            near = _matrix(part["vector"]) @ pivots.T
            named = np.argpartition(-near, n - 1, axis=1)[:, :n]
            named = np.take_along_axis(named, np.argsort(-np.take_along_axis(near, named, axis=1), axis=1, kind="stable"), axis=1)
            named = named + first
            rows = np.repeat(np.arange(len(part)), n)
            lists = pa.ListArray.from_arrays(np.arange(0, len(part) * n + 1, n, dtype=np.int32), pa.array(named.ravel().astype(np.int32)))
            yield pa.record_batch(
                [pa.array(named.ravel().astype(np.int32)), part["vec_id"].take(pa.array(rows)), part["vector"].take(pa.array(rows)), lists.take(pa.array(rows))],
                names=["pivot", "vec_id", "vector", "named"],
            )


def _compare(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """For each two parts of a list: how many links each vector has, and another vector of its group."""
    for (pivot, a, b), group in _groups(batches, ["pivot", "a", "b"]):
        group = group.combine_chunks()
        ids, part = group["vec_id"].to_numpy(), group["part"].to_numpy()
        vectors = _matrix(group["vector"].combine_chunks())
        named = group["named"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        left, right = np.flatnonzero(part == a), np.flatnonzero(part == b)
        needed = min(SHARED, named.shape[1])
        for at in range(0, len(left), 250):
            some = left[at : at + 250]
            x, y = np.nonzero(vectors[some] @ vectors[right].T >= least)
            x, y = some[x], right[y]
            x, y = (x[x < y], y[x < y]) if a == b else (x, y)
            keep = np.zeros(len(x), bool)
            for i in range(0, len(x), 50_000):
                same = named[x[i : i + 50_000], :, None] == named[y[i : i + 50_000], None, :]
                first = np.where(same.any(axis=2), named[x[i : i + 50_000]], np.iinfo(np.int32).max).min(axis=1)
                keep[i : i + 50_000] = (same.sum(axis=(1, 2)) >= needed) & (first == pivot)
            x, y = x[keep], y[keep]
            links += np.bincount(x, minlength=len(ids)) + np.bincount(y, minlength=len(ids))
            while len(x):  # labels sink to the least one of all that these links connect
                low = np.minimum(label[x], label[y])
                apart = label[x] != label[y]
                if not apart.any():
                    break
                for ends in (label[x], label[y]):
                    np.minimum.at(label, ends[apart], low[apart])
                label = label[label]
        while (label != label[label]).any():
            label = label[label]
        found = links > 0
        yield pa.record_batch([pa.array(ids[found]), pa.array(ids[label[found]]), pa.array(links[found])], names=["a", "b", "n"])


def link_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors`` (``vec_id``, ``embedding``).

    Vectors link if their cosine is at least ``least``. Those that are null, zero, or hold a null or non-finite component,
    link with none; nor do vectors of different lengths, each of which has pivots of its own. Ids must be distinct. Other columns are left out.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where(finite & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull())
    lengths = sound.groupBy(F.size("vector").alias("size")).count().orderBy("size").collect()
    kind = vectors.schema["vector"].dataType.simpleString()
    lists, first = [], 0
    for length, total in lengths:
        same = sound.where(F.size("vector") == length)
        wanted = min(MOST_PIVOTS, max(16, int(PIVOTS_PER_ROOT * total**0.5)))
        picked = same.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) * total < 1_000_000 * wanted) if total > 1000 else same.limit(wanted)
        pivots = picked.select("vector").toArrow()["vector"].combine_chunks()
        if len(pivots):
            lists.append(same.mapInArrow(partial(_describe, pivots=_matrix(pivots), first=first), f"pivot int, vec_id long, vector {kind}, named array<int>"))
            first += len(pivots)
    if not lists:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    listed = reduce(DataFrame.union, lists)
    listed = stored(listed, "pivot-lists")
    parts = listed.groupBy("pivot").agg(F.ceil(F.count("*") / PART).cast("long").alias("parts"))
    rows = listed.join(F.broadcast(parts), "pivot").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    rows = rows.withColumn("other", other).withColumns({"a": F.least("part", "other"), "b": F.greatest("part", "other")})
    rows = rows.drop("parts", "other").repartition("pivot", "a", "b").sortWithinPartitions("pivot", "a", "b")
    links = stored(rows.mapInArrow(partial(_compare, least=least), "a long, b long, n long"), "vector-links")
    counts = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    result = vectors.select("vec_id").join(counts, "vec_id", "left").join(components(links.select("a", "b")).withColumnRenamed("node", "vec_id"), "vec_id", "left")
    component = F.coalesce("root", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Which embeddings are near duplicates, as groups of which the one with the smallest id is kept."""
    return link_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
