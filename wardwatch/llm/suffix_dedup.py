"""Removal of byte strings that already stand earlier in the corpus, found in Burrows-Wheeler transforms.

Every string of ``WINDOW`` bytes goes when it also starts earlier: in a document with a smaller id, or further up in the
same one. One suffix array of a whole corpus has no place in a cluster's tasks, so equal strings are brought together
first. A string's anchor is the run of ``ANCHOR`` bytes in it with the least hash; strings whose anchor occurs once are
unique. The others travel in fragments, routed by the bytes that all strings of a fragment have in common, so equal strings
always meet in one task.

There, fragments are sorted into a Burrows-Wheeler transform. Backward extension, breadth first, turns the intervals of
all strings of one length into those of the next length, and so finds the suffixes whose common prefix with their
neighbour has 1, 2, 3, ... bytes. It stops at ``WINDOW``: suffixes not parted by then start with equal strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.flat import BYTE_CODES, Texts, binaries, gather, mix, run_hashes, slices
from wardwatch.llm.repeats import PLACES, SETTLED, VOTES, WHOLE, by_hash, doc_ids, later, places, repeated_anchors, votes_of_anchors

WINDOW = 100
ANCHOR = 32
#: Strings whose anchor lies up to so many bytes further in share a fragment; more, shorter parts spread common lines better.
PART = 35
#: The search for common prefixes starts with all strings of so many bytes, which sorting has told apart by then.
SEED = 8
#: Fragments of so many bytes share a transform, or those of one route if they are more.
TRANSFORM_BYTES = 300_000
_FRAGMENTS = "route long, doc_id long, at int, n int, bytes binary"
_RUNS = "doc_id long, at int, n int"


def _order(high: np.ndarray, low: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort places by two numbers below ``2 ** bits``: the places in order, and where a new pair of numbers begins."""
    keys, size = high << bits | low, max(1, int(len(high) - 1).bit_length())
    if 2 * bits + size < 64:  # a plain sort of keys with their places is much faster than an indirect one
        keys = np.sort(keys << size | np.arange(len(high)))
        order, keys = keys & ((1 << size) - 1), keys >> size
    else:
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
    return order, np.diff(keys, prepend=-1) != 0


def transform(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the rotations of ``symbols`` (0 to 256) sorted by at least ``depth`` symbols, the symbol before each, and
    where a new string of ``SEED`` symbols begins."""
    n = len(symbols)
    pairs = symbols.astype(np.int64) << 9 | np.roll(symbols, -1)
    order, new = _order(pairs, np.roll(pairs, -2), 18)
    seeds, length, bits = new, 4, max(1, n.bit_length())
    while length < max(depth, SEED) and not new.all():
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        order, new = _order(rank, np.roll(rank, -length), bits)
        length *= 2
        if length == SEED:
            seeds = new
    return order, symbols[order - 1], seeds


def parted(last: np.ndarray, known: np.ndarray, least: int) -> np.ndarray:
    """Which rows of a transform share fewer than ``least`` symbols with the row before.

    ``last`` is the transform, ``known`` marks the rows that begin a new string of ``SEED`` symbols.
    """
    n = len(last)
    source = np.argsort(last, kind="stable").astype(np.int32)
    target = np.empty(n, np.int32)  # the row of the suffix that is one symbol longer
    target[source] = np.arange(n, dtype=np.int32)
    same = last[source[1:]] == last[source[:-1]]
    before, after = np.full(n, -1, np.int32), np.full(n, n, np.int32)  # the neighbouring rows with the same symbol
    before[source[1:][same]] = source[:-1][same]
    after[source[:-1][same]] = source[1:][same]
    found = known.copy()
    start = np.flatnonzero(found).astype(np.int32)
    size = np.diff(start, append=np.int32(n))
    for _ in range(SEED, least):
        ends = np.cumsum(size, dtype=np.int32)
        rows = np.arange(ends[-1], dtype=np.int32) + np.repeat(start - (ends - size), size)
        first = np.sort(target[rows[before[rows] < np.repeat(start, size)]])
        end = np.sort(target[rows[after[rows] >= np.repeat(start + size, size)]]) + 1
        new = ~found[first]
        start, size = first[new], (end - first)[new]
        if not len(start):
            break
        found[start] = True
    return found


def _least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` hashes the place of the least one, the first of equals."""
    low = np.uint64(0xFFFFFFFF)
    least, span = hashes & ~low | np.arange(len(hashes), dtype=np.uint64), 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return (least & low).astype(np.int64)


def _windows(texts: Texts, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, anchor and text of every string of ``WINDOW`` bytes in the chosen ``rows``."""
    none = np.zeros(0, np.int64)
    if len(texts.data) < WINDOW or not len(rows):
        return none, none, none
    place = np.arange(len(texts.data) - ANCHOR + 1)
    anchor = _least_places(run_hashes(BYTE_CODES[texts.data], place, place + ANCHOR), WINDOW - ANCHOR + 1)
    counts = np.maximum(np.diff(texts.offsets)[rows] - WINDOW + 1, 0)
    start = gather(place, texts.offsets[rows], counts)
    return start, anchor[start], np.repeat(rows, counts)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in slices(batches):
        docs = doc_ids(part)
        long = np.flatnonzero(np.diff(texts.offsets) >= WINDOW)
        if not len(long):
            continue
        codes, none = BYTE_CODES[texts.data], np.zeros(len(long), np.int64)
        whole = run_hashes(codes, texts.offsets[long], texts.offsets[long + 1])
        copy = later(whole, docs[long], none)
        yield places(whole, docs[long], none, WHOLE + np.where(copy, SETTLED, VOTES))
        _, anchor, row = _windows(texts, long[~copy])
        new = np.diff(anchor, prepend=-1) != 0
        anchor, row = anchor[new], row[new]
        yield votes_of_anchors(run_hashes(codes, anchor, anchor + ANCHOR), docs[row], anchor - texts.offsets[row])


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings with a repeated anchor, neighbours together. Bytes are null where a task has settled that all ``n`` strings
    from ``at`` on repeat earlier ones."""
    kind = pa.binary()
    for part, texts in slices(batch.filter(batch["marks"].is_valid()) for batch in batches):
        marks, docs = part["marks"], doc_ids(part)
        row = np.repeat(np.arange(len(docs)), marks.value_lengths().to_numpy())
        at = marks.flatten().to_numpy()
        copies = np.zeros(len(docs), bool)
        copies[row[at < 0]] = True
        marked = np.zeros(len(texts.data) + 1, bool)
        marked[texts.offsets[row[at >= 0]] + at[at >= 0]] = True

        start, anchor, row = _windows(texts, np.flatnonzero(~copies))
        start, anchor, row = (x[marked[anchor]] for x in (start, anchor, row))
        shift = (anchor - start) // PART
        head = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(shift, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
        n = np.diff(head, append=len(start))
        start, anchor, row, shift = (x[head] for x in (start, anchor, row, shift))
        codes = BYTE_CODES[texts.data]
        core = anchor - shift * PART  # the last place where a string of this part can start
        route = run_hashes(codes, core, core + WINDOW - PART + 1)
        size = n + WINDOW - 1
        copy = later(run_hashes(codes, start, start + size), docs[row], start - texts.offsets[row])
        joined = copy[1:] & copy[:-1] & (start[1:] == start[:-1] + n[:-1]) & (row[1:] == row[:-1])
        head = np.flatnonzero(np.append(True, ~joined)[: len(start)])  # settled neighbours make one row
        n = np.add.reduceat(n, head) if len(head) else n
        start, row, route, size, copy = (x[head] for x in (start, row, route, size, copy))
        sizes = np.where(copy, 0, size)
        whole = np.flatnonzero(copies)
        sent = binaries(gather(texts.data, start, sizes), sizes, kind)
        columns = [
            np.concatenate([np.where(copy, mix(route + mix(start)), route), mix(docs[whole])]).view(np.int64),
            np.concatenate([docs[row], docs[whole]]),
            np.concatenate([start - texts.offsets[row], 0 * whole]).astype(np.int32),
            np.concatenate([n, np.diff(texts.offsets)[whole] - WINDOW + 1]).astype(np.int32),
        ]
        sent = pa.concat_arrays([sent, pa.nulls(len(whole), kind)])
        settled = pa.array(np.concatenate([copy, np.ones(len(whole), bool)]))
        sent = pc.if_else(settled, pa.scalar(None, kind), sent)
        yield pa.record_batch([*map(pa.array, columns), sent], names=["route", "doc_id", "at", "n", "bytes"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by route, in tables of about ``TRANSFORM_BYTES`` that never part a route."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        route = batch["route"].to_numpy()
        ends = np.append(np.flatnonzero(np.diff(route)) + 1, len(route))
        total = np.cumsum(pc.fill_null(pc.binary_length(batch["bytes"]), 0).to_numpy(), dtype=np.int64)
        if held and len(route) and held[-1]["route"][-1].as_py() != route[0] and size >= TRANSFORM_BYTES:
            yield pa.Table.from_batches(held)
            held, size = [], 0
        done = sent = 0
        for end in ends[:-1]:
            if size + total[end - 1] - sent >= TRANSFORM_BYTES:
                yield pa.Table.from_batches([*held, batch.slice(done, end - done)])
                held, size, done, sent = [], 0, end, total[end - 1]
        if done < len(route):
            held.append(batch.slice(done))
            size += total[-1] - sent
    if held:
        yield pa.Table.from_batches(held)


def _runs(docs: np.ndarray, at: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(docs), pa.array(at.astype(np.int32)), pa.array(n.astype(np.int32))], names=["doc_id", "at", "n"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of strings that start earlier, too."""
    for rows in _groups(batches):
        settled = rows["bytes"].is_null()
        done = rows.filter(settled)
        yield _runs(*(done[c].to_numpy() for c in ("doc_id", "at", "n")))
        rows = rows.filter(pc.invert(settled))
        route = rows["route"].to_numpy()
        new = np.diff(route, prepend=~route[:1], append=~route[-1:]) != 0
        rows = rows.filter(pa.array(~(new[:-1] & new[1:]))).combine_chunks()  # a fragment alone on its route is unique
        if not len(rows):
            continue
        docs, at, n = (rows[c].to_numpy().astype(np.int64) for c in ("doc_id", "at", "n"))
        texts = Texts(rows["bytes"].chunk(0))
        first = texts.offsets[:-1] + np.arange(len(rows))  # a 0 ends each fragment
        symbols = np.zeros(len(texts.data) + len(rows), np.int16)
        symbols[np.arange(len(texts.data)) + np.repeat(np.arange(len(rows)), np.diff(texts.offsets))] = texts.data.astype(np.int16) + 1

        order, last, seeds = transform(symbols, WINDOW)
        string = np.empty(len(symbols), np.int64)
        string[order] = np.cumsum(parted(last, seeds, WINDOW))
        row = np.repeat(np.arange(len(rows)), n)
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        again = np.flatnonzero(later(string[first[row] + place], docs[row], at[row] + place))
        row, place = row[again], place[again]
        head = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1))
        yield _runs(docs[row[head]], (at[row] + place)[head], np.diff(head, append=len(row)))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in slices(batches):
        cuts = part["cuts"]
        row = np.repeat(np.arange(len(part)), cuts.value_lengths().fill_null(0).to_numpy())
        at, n = (cuts.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
        edge = np.zeros(len(texts.data) + 1, np.int64)
        np.add.at(edge, texts.offsets[row] + at, 1)
        np.add.at(edge, texts.offsets[row] + at + n + WINDOW - 1, -1)
        gone = np.cumsum(edge)[:-1] > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        heads = texts.offsets[:-1][np.diff(texts.offsets) > 0]
        begins[heads] = gone[heads]
        removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[texts.offsets]) for x in (gone, begins))
        size = np.diff(texts.offsets)
        kept = binaries(texts.data[~gone], size - removed, pa.binary())
        yield pa.record_batch([part["doc_id"], kept, *map(pa.array, (size, removed, spans))], names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): the bytes ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans``.

    Texts are compared as UTF-8 bytes, and a cut can part a character, so ``kept`` is binary. ``n_spans`` counts the runs
    removed. A null text is empty. Rows with the same id count as one document, and rows without an id keep all their
    bytes. Other columns are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    anchors = docs.where(F.col("doc_id").isNotNull()).mapInArrow(_anchors, PLACES)
    # Both joins are left joins, so that the texts are shuffled once and used twice.
    marked = docs.join(by_hash(anchors, repeated_anchors, "marks"), "doc_id", "left")
    fragments = marked.mapInArrow(_fragments, _FRAGMENTS).repartition("route").sortWithinPartitions("route")
    cuts = fragments.mapInArrow(_repeated, _RUNS).groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("cuts"))
    return docs.join(cuts, "doc_id", "left").mapInArrow(_cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def repeated_bytes_removed(spark: SparkSession, tables: str) -> DataFrame:
    """How many bytes of each document repeat earlier text, and a digest of what is left."""
    kept = remove_repeated_bytes(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
