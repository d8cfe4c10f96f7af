"""What the searches for repeated text share: votes of hashed places, and the task that compares equal hashes.

Tasks first settle what repeats within their own texts and send one vote for each hash, so a passage that very many
documents share gives a row per task and not per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.flat import mix

#: A row's flags: its hash takes part in the comparison; it is settled already; it stands for a whole document.
VOTES, SETTLED, WHOLE = 1, 2, 4
PLACES = "route long, doc_id long, place long"


def doc_ids(part: pa.RecordBatch) -> np.ndarray:
    return part["doc_id"].to_numpy(zero_copy_only=False).astype(np.int64)


def places(keys: np.ndarray, docs: np.ndarray, at: np.ndarray, flags: np.ndarray) -> pa.RecordBatch:
    """Rows that go to a task by hash if they vote, and anywhere if not."""
    route = np.where(flags & VOTES, keys, mix(keys + mix(docs * 31 + at)))
    return pa.record_batch([pa.array(route.view(np.int64)), pa.array(docs), pa.array(at * 8 + flags)], names=["route", "doc_id", "place"])


def later(keys: np.ndarray, docs: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which entries have an equal key at an earlier place."""
    order = np.lexsort((at, docs, keys))
    k, d, a = keys[order], docs[order], at[order]
    head = np.maximum.accumulate(np.where(np.diff(k, prepend=~k[:1]) != 0, np.arange(len(k)), 0))
    found = np.empty(len(k), bool)
    found[order] = (d != d[head]) | (a != a[head])
    return found


def votes_of_anchors(keys: np.ndarray, docs: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """One vote for each hash; places of a hash that a task has more than once are settled."""
    _, sender, group, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    flags = np.where(count[group] > 1, SETTLED, 0)
    flags[sender] |= VOTES
    return places(keys, docs, at, flags)


def read_places(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    rows = pa.Table.from_batches(batches, pa.schema([("route", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int64())]))
    route, docs, place = (rows[c].to_numpy() for c in rows.column_names)
    return route, docs, place >> 3, place & 7


def found_places(docs: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(docs), pa.array(at.astype(np.int32))], names=["doc_id", "at"])


def repeated_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of anchors that occur more than once; -1 for a document that equals an earlier one."""
    keys, docs, at, flags = read_places(batches)
    found = flags & SETTLED > 0
    for kind in (0, WHOLE):
        votes = np.flatnonzero(flags & (VOTES | WHOLE) == VOTES | kind)
        if kind:
            found[votes[later(keys[votes], docs[votes], at[votes])]] = True
        else:
            _, group, count = np.unique(keys[votes], return_inverse=True, return_counts=True)
            found[votes[count[group] > 1]] = True
    yield found_places(docs[found], np.where(flags[found] & WHOLE, -1, at[found]))


def by_hash(rows: DataFrame, find: Callable, name: str) -> DataFrame:
    """Bring equal hashes together, keep the places that ``find`` picks, and list them by document."""
    found = rows.repartition("route").mapInArrow(find, "doc_id long, at int")
    return found.groupBy("doc_id").agg(F.collect_list("at").alias(name))
