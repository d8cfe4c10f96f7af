"""Groups of documents whose word shingles overlap, joined with signature trees.

Two documents link when their sets of shingles have a Jaccard similarity of at least ``share`` percent. No link is lost:

1. Each document names the smallest hashes of its set, so many that two linked documents have several in common. One
   whose named hashes mostly occur nowhere else has no partner; this settles nearly all documents at once.
2. The others form blocks: a hash's documents belong to the block of the smallest among them. A document leaves blocks
   with which it shares too few hashes for a link.
3. Within a block, documents are the leaves of a tree whose nodes hold the OR of the bitmaps below them and the range of
   sizes. A traversal of two trees at once drops pairs of nodes whose largest possible overlap is too small. What is left
   is compared exactly, unless both documents are in one group already.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardwatch.llm.components import components, stored
from wardwatch.llm.flat import mix, run_hashes, slices

#: Words of a shingle and the least similarity in percent, unless a caller names others.
SHINGLE, SHARE = 4, 85
#: The part of a set, in percent, by which its named hashes exceed what one common hash needs.
SPARE = 15
#: Larger blocks are dealt out in parts of about this size.
PART = 500
_FAN = 8


def _part_of(n, percent: int):
    """``percent`` of n, rounded up; for numbers and columns."""
    return (n * percent + 99) // 100 if isinstance(n, int | np.ndarray) else F.floor((n * percent + 99) / 100)


def _sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Each row's distinct shingle hashes, sorted. Fewer than ``shingle`` words make one shingle, none make none."""
    for part, texts in slices(batches):
        words, first = texts.words(lower=True)
        start = np.arange(len(words))
        hashes = run_hashes(words, start, np.minimum(start + shingle, np.repeat(first[1:], np.diff(first))))
        counts = np.maximum(np.diff(first) - shingle + 1, np.diff(first) > 0)
        yield part, [np.unique(hashes[a : a + n]) for a, n in zip(first[:-1], counts, strict=True)]


_ROWS = "route long, doc_id long, size long, block long"
_PAIRS = "doc_id long, size long, block long, shared long"


def _columns(schema: str, *values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(np.asarray(v).astype(np.int64, copy=False)) for v in values], names=[f.split()[0] for f in schema.split(", ")])


def _named(batches: Iterator[pa.RecordBatch], shingle: int, share: int) -> Iterator[pa.RecordBatch]:
    """A row for each document with its size and a smaller document of the same task with an equal set, or itself; and,
    with a negative size, a row for each hash that a document without such a twin names."""
    for part, sets in _sets(batches, shingle):
        docs = part["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64)
        sizes = np.array([len(s) for s in sets])
        twins: dict[bytes, int] = {}
        for doc, s in sorted(zip(docs.tolist(), sets, strict=True), key=lambda x: x[0]):
            if len(s):
                twins.setdefault(s.tobytes(), doc)
        twin = np.array([twins.get(s.tobytes(), d) for d, s in zip(docs.tolist(), sets, strict=True)], np.int64)
        yield _columns(_ROWS, mix(docs).view(np.int64), docs, sizes, twin)
        named = np.where(twin == docs, sizes - _part_of(sizes, share) + _part_of(sizes, SPARE), 0)
        hashes = np.concatenate([s[:n] for s, n in zip(sets, named, strict=True)])
        yield _columns(_ROWS, hashes.view(np.int64), np.repeat(docs, named), -np.repeat(sizes, named), np.zeros(len(hashes)))


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document and block, how many of the hashes named here they share; rows for documents pass through."""
    rows = pa.Table.from_batches(batches, pa.schema([(f.split()[0], pa.int64()) for f in _ROWS.split(", ")]))
    route, docs, size, block = (c.to_numpy() for c in rows.columns)
    whole = size >= 0
    yield _columns(_PAIRS, docs[whole], size[whole], block[whole], np.zeros(whole.sum()))
    route, docs, size = route[~whole], docs[~whole], -size[~whole]
    order = np.lexsort((docs, route))
    route, docs, size = route[order], docs[order], size[order]
    heads = np.flatnonzero(np.diff(route, prepend=~route[:1]) != 0)
    counts = np.diff(heads, append=len(route))
    block, common = np.repeat(docs[heads], counts), np.repeat(docs[heads] != docs[heads + counts - 1] if len(heads) else counts, counts).astype(bool)
    docs, size, block = docs[common], size[common], block[common]
    order = np.lexsort((block, docs))
    docs, size, block = docs[order], size[order], block[order]
    heads = np.flatnonzero((np.diff(docs, prepend=~docs[:1]) != 0) | (np.diff(block, prepend=~block[:1]) != 0))
    yield _columns(_PAIRS, docs[heads], size[heads], block[heads], np.diff(heads, append=len(docs)))


def _members(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """The sets of documents that belong to blocks, as bytes."""
    for part, sets in _sets(batches, shingle):
        yield pa.record_batch([part["doc_id"], part["places"], pa.array([s.tobytes() for s in sets], pa.binary())], names=["doc_id", "places", "hashes"])


class _Tree:
    """Sets as leaves; each level above joins ``_FAN`` nodes. Levels hold bitmaps, least and greatest sizes, and the most
    elements that share their bit with another one of their set."""

    def __init__(self, sets: list[np.ndarray], width: int):
        sizes = np.array([len(s) for s in sets])
        self.order = np.lexsort(([s[0] for s in sets], sizes))  # equal beginnings side by side: near copies
        bits = np.zeros((len(sets), width), bool)
        for row, i in enumerate(self.order):
            bits[row, (sets[i] >> np.uint64(20)) % np.uint64(width)] = True
        sizes = sizes[self.order]
        self.levels = [(np.packbits(bits, axis=1).view(np.uint64), sizes, sizes, sizes - bits.sum(axis=1))]
        while len(self.levels[-1][1]) > 1:
            maps, low, high, over = self.levels[-1]
            at = np.arange(0, len(low), _FAN)
            self.levels.append((np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(over, at)))


def _candidates(x: _Tree, y: _Tree, share: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of leaves that may link, by a traversal of both trees from their roots."""
    a = b = np.zeros(1, np.int64)
    for level in range(max(len(x.levels), len(y.levels)) - 1, -1, -1):
        (ma, la, ha, oa), (mb, lb, hb, ob) = (t.levels[min(level, len(t.levels) - 1)] for t in (x, y))
        keep = (100 * ha[a] >= share * lb[b]) & (100 * hb[b] >= share * la[a])
        a, b = a[keep], b[keep]
        keep = np.empty(len(a), bool)
        for i in range(0, len(a), 20_000):
            p, q = a[i : i + 20_000], b[i : i + 20_000]
            most = np.bitwise_count(ma[p] & mb[q]).sum(axis=1, dtype=np.int64) + np.minimum(oa[p], ob[q])
            keep[i : i + 20_000] = (100 + share) * most >= share * (la[p] + lb[q])
        a, b = a[keep], b[keep]
        if level:
            fans = [_FAN if level < len(t.levels) else 1 for t in (x, y)]
            a = np.repeat(a * fans[0], fans[0] * fans[1]) + np.tile(np.repeat(np.arange(fans[0]), fans[1]), len(a))
            b = np.repeat(b * fans[1], fans[0] * fans[1]) + np.tile(np.tile(np.arange(fans[1]), fans[0]), len(b))
            inside = (a < len(x.levels[min(level, len(x.levels)) - 1][1])) & (b < len(y.levels[min(level, len(y.levels)) - 1][1]))
            if x is y:
                inside &= a <= b
            a, b = a[inside], b[inside]
    return x.order[a], y.order[b]


def _linked(a: np.ndarray, b: np.ndarray, share: int) -> bool:
    common = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * common >= share * (len(a) + len(b) - common)


def link_groups(sets: list[np.ndarray], others: list[np.ndarray] | None = None, share: int = SHARE) -> np.ndarray:
    """A label for each set (then for each of ``others``): equal for all that links connect, the smallest index.

    With ``others``, only pairs of a set and another one are compared.
    """
    both = sets + (others or [])
    width = max(512, min(1 << 15, 1 << int(2 * np.median([len(s) for s in both])).bit_length()))
    x = _Tree(sets, width)
    a, b = _candidates(x, _Tree(others, width) if others else x, share)
    if others:
        b = b + len(sets)
    a, b = np.minimum(a, b), np.maximum(a, b)
    label = np.arange(len(both))
    while True:
        apart = label[a] != label[b]
        a, b = a[apart], b[apart]
        if not len(a):
            return label
        now = np.unique(b, return_index=True)[1]  # one pair for each later set: most copies link to the first they meet
        for i in now:
            p, q = label[a[i]], label[b[i]]
            if p != q and _linked(both[a[i]], both[b[i]], share):
                label[label == max(p, q)] = min(p, q)
        later = np.ones(len(a), bool)
        later[now] = False
        a, b = a[later], b[later]


_LINKS = "a long, b long, open boolean, block long"


def _within(batches: Iterator[pa.RecordBatch], share: int) -> Iterator[pa.RecordBatch]:
    """Links within each part of a block, the block's first document included. ``open`` marks documents outside that
    one's group if the block has more parts, as they may have links there."""
    for block, group in _groups(batches, ["block", "part"]):
        docs, sets = group["doc_id"].to_numpy(), [np.frombuffer(h, np.uint64) for h in group["hashes"].to_pylist()]
        if len(docs) > 1:
            label = link_groups(sets, share=share)
            apart = label != label[np.argmin(docs)]
            apart &= bool(group["parts"][0].as_py() > 1)
            some = apart | (label != np.arange(len(docs)))
            yield pa.record_batch([pa.array(docs[some]), pa.array(docs[label[some]]), pa.array(apart[some]), pa.array(np.full(some.sum(), block[0]))], names=["a", "b", "open", "block"])


def _across(batches: Iterator[pa.RecordBatch], share: int) -> Iterator[pa.RecordBatch]:
    """Links between open documents of a block and one of its parts."""
    for _, group in _groups(batches, ["block", "part", "turn"]):
        docs, sets = group["doc_id"].to_numpy(), [np.frombuffer(h, np.uint64) for h in group["hashes"].to_pylist()]
        asks = group["asks"].to_numpy(zero_copy_only=False)
        if asks.any() and not asks.all():
            order = np.concatenate([np.flatnonzero(asks), np.flatnonzero(~asks)])
            sets, docs = [sets[i] for i in order], docs[order]
            label = link_groups(sets[: asks.sum()], sets[asks.sum() :], share)
            yield pa.record_batch([pa.array(docs), pa.array(docs[label])], names=["a", "b"])


def _groups(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """A task's rows, group by group; they arrive sorted by the grouping columns."""
    waiting: list[pa.RecordBatch] = []
    name = lambda batch, i: tuple(batch[c][i].as_py() for c in by)
    for batch in batches:
        if not len(batch):
            continue
        changes = np.zeros(len(batch), bool)
        for c in by:
            changes[1:] |= np.diff(batch[c].to_numpy(zero_copy_only=False)) != 0
        cuts = [0, *np.flatnonzero(changes), len(batch)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            part = batch.slice(a, b - a)
            if waiting and name(waiting[0], 0) != name(part, 0):
                yield name(waiting[0], 0), pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(part)
    if waiting:
        yield name(waiting[0], 0), pa.Table.from_batches(waiting)


def near_copies(docs: DataFrame, shingle: int = SHINGLE, share: int = SHARE) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id reachable by links) for each row of ``docs``.

    Shingles have ``shingle`` words; documents link from a similarity of ``share`` percent.
    A-Z count as a-z, and words end at ASCII white space. Null and blank texts have no shingles and no links. Ids must be
    distinct; rows without one are left out, and so are other columns.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    pairs = stored(docs.mapInArrow(partial(_named, shingle=shingle, share=share), _ROWS).repartition("route").mapInArrow(_shared, _PAIRS), "shared-shingles")
    whole = pairs.where("shared = 0")

    least = _part_of(_part_of(F.col("size"), share), SPARE)  # hashes that two linked documents have in common at least
    by_doc = Window.partitionBy("doc_id")
    blocks = (
        pairs.where("shared > 0").groupBy("doc_id", "block").agg(F.max("size").alias("size"), F.sum("shared").alias("shared"))
        .withColumn("total", F.sum("shared").over(by_doc))
        .withColumn("so_far", F.sum("shared").over(by_doc.orderBy("shared", "block").rowsBetween(Window.unboundedPreceding, 0)))
        .where((F.col("total") >= least) & (2 * F.col("so_far") > least - 1)).select("doc_id", "block")
    )
    # The document that names a block may have left it, so the smallest one still there is its first.
    sizes = blocks.groupBy("block").agg(F.ceil(F.count("*") / PART).alias("parts"), F.count("*").alias("n"), F.min("doc_id").alias("first")).where("n > 1").drop("n")
    place = F.struct("block", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"), "parts")
    # The block's first document joins every part.
    place = F.when(F.col("doc_id") == F.col("first"), F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda p: F.struct("block", p.alias("part"), "parts"))).otherwise(F.array(place))
    places = blocks.join(sizes, "block").groupBy("doc_id").agg(F.flatten(F.collect_list(place)).alias("places"))
    members = docs.join(places, "doc_id").mapInArrow(partial(_members, shingle=shingle), "doc_id long, places array<struct<block:long, part:long, parts:long>>, hashes binary")
    members = stored(members.select("doc_id", F.inline("places"), "hashes"), "block-members")

    dealt = members.repartition("block", "part").sortWithinPartitions("block", "part")
    links = stored(dealt.mapInArrow(partial(_within, share=share), _LINKS), "links")
    edges = links.select("a", "b").union(whole.select("doc_id", "block"))
    if links.where("open").limit(1).count():
        members = members.where("parts > 1")
        asking = links.where("open").select(F.col("a").alias("doc_id"), "block").distinct()
        asking = members.join(asking, ["doc_id", "block"], "left_semi").withColumn("turn", F.col("part"))
        everywhere = asking.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        turns = asking.select("block", "turn").distinct()
        rows = everywhere.withColumn("asks", F.lit(True)).unionByName(members.join(turns, "block").withColumn("asks", F.lit(False)))
        rows = rows.repartition("block", "part", "turn").sortWithinPartitions("block", "part", "turn")
        edges = edges.union(rows.mapInArrow(partial(_across, share=share), "a long, b long"))
    roots = components(edges)
    result = whole.join(roots, whole.doc_id == roots.node, "left")
    return result.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("root", "doc_id").alias("component_id"))


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are near copies of each other, by shingles of four words, as groups named by their smallest id."""
    return near_copies(spark.read.parquet(f"{tables}/documents.parquet"))
