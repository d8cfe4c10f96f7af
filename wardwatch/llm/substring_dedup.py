"""Removal of word runs that already stand earlier in the corpus, found with difference-cover anchors.

A window of ``WINDOW`` words goes when the same words also start earlier: in a document with a smaller id, or further up
in the same one. Only places whose word number modulo ``PERIOD`` is in ``COVER`` are hashed. Every two numbers have a
common shift below ``PERIOD`` that brings both into the cover, so equal windows always share an equal anchor at the same
offset. Windows around anchors that occur once need no further look; the others are compared as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardwatch.llm.flat import Texts, binaries, gather, mix, run_hashes, slices
from wardwatch.llm.repeats import (
    PLACES, SETTLED, VOTES, WHOLE, by_hash, doc_ids, found_places, later, places, read_places, repeated_anchors, votes_of_anchors,
)

WINDOW = 20
PERIOD, COVER = 13, (0, 1, 3, 9)
#: The longest anchor that lies within a window after any shift.
ANCHOR = WINDOW - PERIOD + 1


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, texts in slices(batches):
        words, first = texts.words()
        docs, sizes = doc_ids(part), np.diff(first)
        long = np.flatnonzero(sizes >= WINDOW)
        if not len(long):
            continue
        whole, none = run_hashes(words, first[long], first[long + 1]), np.zeros(len(long), np.int64)
        copy = later(whole, docs[long], none)
        yield places(whole, docs[long], none, WHOLE + np.where(copy, SETTLED, VOTES))
        long = long[~copy]
        row = np.repeat(long, sizes[long])
        start = gather(np.arange(len(words)), first[long], sizes[long])
        at = start - first[row]
        fits = np.isin(at % PERIOD, COVER) & (at + ANCHOR <= sizes[row])
        row, start, at = row[fits], start[fits], at[fits]
        keys = run_hashes(words, start, start + ANCHOR)
        yield votes_of_anchors(keys, docs[row], at)


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Votes of all windows with a repeated anchor. ``marks`` are places of these; -1 marks a copy, which is settled."""
    for part, texts in slices(batch.filter(batch["marks"].is_valid()) for batch in batches):
        words, first = texts.words()
        marks, docs = part["marks"], doc_ids(part)
        row = np.repeat(np.arange(len(docs)), marks.value_lengths().to_numpy())
        at = marks.flatten().to_numpy()
        copies = np.zeros(len(docs), bool)
        copies[row[at < 0]] = True
        copy = docs[copies]
        yield places(mix(copy), copy, np.full(len(copy), -1), np.full(len(copy), SETTLED))
        row, at = row[~copies[row]], at[~copies[row]]
        edge = np.zeros(len(words) + 1, np.int64)  # +1 where windows with the anchor begin to start, -1 after the last
        np.add.at(edge, first[row] + np.maximum(0, at - PERIOD + 1), 1)
        np.add.at(edge, first[row] + at + 1, -1)
        start = np.flatnonzero(np.cumsum(edge)[:-1] > 0)
        row = np.searchsorted(first, start, side="right") - 1
        start, row = (x[start + WINDOW <= first[row + 1]] for x in (start, row))
        keys, docs, at = run_hashes(words, start, start + WINDOW), docs[row], start - first[row]
        yield places(keys, docs, at, np.where(later(keys, docs, at), SETTLED, VOTES))


def _repeated_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, docs, at, flags = read_places(batches)
    found, votes = flags & SETTLED > 0, np.flatnonzero(flags & VOTES)
    found[votes[later(keys[votes], docs[votes], at[votes])]] = True
    yield found_places(docs[found], at[found])


def _kept(texts: Texts, cuts: pa.ListArray, layout: bool) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts without the cut windows; numbers of words and of removed ones. With ``layout``, words keep the white space
    after them, and else one space joins them."""
    starts, ends, first = texts.split()
    sizes = np.diff(first)
    row = np.repeat(np.arange(len(sizes)), cuts.value_lengths().fill_null(0).to_numpy())
    at = cuts.flatten().to_numpy()
    edge = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edge, first[row] + np.maximum(at, 0), 1)
    np.add.at(edge, np.where(at < 0, first[row + 1], first[row] + at + WINDOW), -1)
    stays = np.cumsum(edge)[:-1] == 0
    left = np.concatenate([[0], np.cumsum(stays)])[first]
    if layout:
        full = np.diff(first) > 0
        until = np.append(starts[1:], len(texts.data))
        until[first[1:][full] - 1] = texts.offsets[1:][full]
        starts[first[:-1][full]] = texts.offsets[:-1][full]
        data = gather(texts.data, starts[stays], (until - starts)[stays])
        bounds = np.concatenate([[0], np.cumsum((until - starts)[stays])])[left]
        return binaries(data, np.diff(bounds), pa.string()), sizes, sizes - np.diff(left)
    lengths = (ends - starts)[stays] + 1
    data = gather(np.append(texts.data, np.uint8(32)), starts[stays], lengths)
    stops = np.cumsum(lengths)
    data[stops - 1] = 32
    solid = np.ones(len(data), bool)
    full = np.diff(left) > 0
    solid[stops[left[1:][full] - 1] - 1] = False  # no space after a text's last word
    bounds = np.concatenate([[0], stops])[left]
    return binaries(data[solid], np.diff(bounds) - full, pa.string()), sizes, sizes - np.diff(left)


def _cut(batches: Iterator[pa.RecordBatch], layout: bool) -> Iterator[pa.RecordBatch]:
    for part, texts in slices(batches):
        text, n_words, n_removed = _kept(texts, part["cuts"], layout)
        rest = part.drop_columns(["text", "cuts"])
        yield pa.record_batch([*rest.columns, text, pa.array(n_words), pa.array(n_removed)], names=[*rest.schema.names, "kept_text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, layout: bool = False, carry: str | None = None) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``): ``kept_text``, ``n_words`` and ``n_removed``.

    Kept words are joined by one space, or keep the white space after them with ``layout``.

    Words end at ASCII white space and are compared as they are. A null text has no words. Rows with the same id count
    as one document, and rows without an id keep all their words. Other columns are left out, but for ``carry``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *([carry] if carry else []))
    fields = StructType([f for f in docs.schema if f.name != "text"]).add("kept_text", "string").add("n_words", "long").add("n_removed", "long")
    anchors = docs.where(F.col("doc_id").isNotNull()).mapInArrow(_anchors, PLACES)
    # Both joins are left joins, so that the texts are shuffled once and used twice.
    marked = docs.join(by_hash(anchors, repeated_anchors, "marks"), "doc_id", "left")
    cuts = by_hash(marked.mapInArrow(_windows, PLACES), _repeated_windows, "cuts")
    return docs.join(cuts, "doc_id", "left").mapInArrow(partial(_cut, layout=layout), fields)


def repeated_text_removed(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document repeat earlier text, and a digest of what is left."""
    kept = remove_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
