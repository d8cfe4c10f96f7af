"""Documents that contain benchmark items, also reworded ones, found by latent semantic retrieval.

Passages of all documents are TF-IDF vectors over the benchmark's words. A randomised decomposition of them, summed over
the cluster in one pass, gives a space of few dimensions in which reworded text stays close. Passages near an item there
are candidates; they count when the item's words occur in order (longest common subsequence) and its end, where a
question's answer stands, is among them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.flat import Texts, slices
from wardwatch.llm.toxicity import NOT_LETTERS

#: Passages are two neighbouring blocks of so many words; each block but the outer ones lies in two passages.
BLOCK = 16
DIMENSIONS = 64
#: Words that more than this part of the documents have are common and weigh a tenth, but for items of which they make up
#: more than the second part.
COMMON, MOSTLY = 0.05, 0.6
#: Least cosine of a candidate; least part of an item's words in order, with and without its end.
NEAR, WITH_END, WITHOUT_END = 0.3, 0.6, 0.8
#: The benchmark travels with every task, so a larger one is searched for in parts.
MOST_ITEM_BYTES = 50_000_000
#: Items compared with a task's passages at once, and pairs of both whose words are counted at once.
ITEMS, PAIRS = 2048, 50_000
#: Words set one of so many bits, which bound how many words a text shares with an item.
SIGNS = 1024


def signatures(words: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """The bits of each row's words."""
    bits, spot = np.zeros((rows, SIGNS // 64), np.uint64), words & np.uint64(SIGNS - 1)
    np.bitwise_or.at(bits, (row, (spot >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (spot & np.uint64(63)))
    return bits


@dataclass
class Space:
    """The benchmark's items and words. ``vectors`` has each word's weighted coordinates, and a row of zeros at the end."""

    ids: list[int]
    words: list[np.ndarray]
    vocabulary: np.ndarray
    vectors: np.ndarray
    items: np.ndarray | None = None

    def __post_init__(self):
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.signs = signatures(np.concatenate(self.words) if self.words else self.vocabulary[:0], np.repeat(np.arange(len(self.sizes)), self.sizes), len(self.sizes))
        #: Words of an item beyond those that its bits tell apart.
        self.spare = self.sizes - np.bitwise_count(self.signs).sum(axis=1)

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Each hash's row in the vocabulary; its length for other words."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at, len(self.vocabulary))


def _counts(batches: Iterator[pa.RecordBatch], space: Space) -> Iterator[pa.RecordBatch]:
    """In how many documents each word of the vocabulary occurs; the last number is for other words."""
    n = len(space.vocabulary) + 1
    total = np.zeros(n, np.int64)
    for part, texts in slices(batches):
        words, first = texts.words(lower=True, ends_word=NOT_LETTERS)
        row = np.repeat(np.arange(len(part)), np.diff(first))
        total += np.bincount(np.unique(row * n + space.look_up(words)) % n, minlength=n)
    yield pa.record_batch([pa.array(np.arange(n)), pa.array(total)], names=["word", "n"])


def _blocks(texts: Texts) -> tuple[np.ndarray, ...]:
    """The texts' words; each text's first word; each block's first word and text."""
    words, first = texts.words(lower=True, ends_word=NOT_LETTERS)
    counts = -(-np.diff(first) // BLOCK)
    row = np.repeat(np.arange(len(counts)), counts)
    start = first[row] + BLOCK * (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts))
    return words, first, start, row


def run_sums(values: np.ndarray, at: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The sum of ``values[at]`` over each run of ``at``, none of them empty. Runs are cut into pieces, which are summed side
    by side, and the pieces' sums are added up in the same way."""
    sizes = np.diff(start, append=len(at))
    pieces = -(-sizes // BLOCK)
    first = np.cumsum(pieces) - pieces
    head = np.repeat(start - BLOCK * first, pieces) + BLOCK * np.arange(pieces.sum())
    left = np.repeat(start + sizes, pieces) - head
    sums = values[at[head]]
    for i in range(1, min(BLOCK, left.max(initial=0))):
        more = np.flatnonzero(left > i)
        if len(more) == len(head):
            sums += values[at[head + i]]
        else:
            sums[more] += values[at[head[more] + i]]
    return sums if len(head) == len(start) else run_sums(sums, np.arange(len(head)), first)


def _passages(rows: np.ndarray, vectors: np.ndarray, start: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Each passage's vector: that of its first block and of the next one of the same text."""
    sums = run_sums(vectors, rows, start)
    sums[:-1] += np.where((text[1:] == text[:-1])[:, None], sums[1:], 0)
    return sums


def _sketch(batches: Iterator[pa.RecordBatch], spaces: list[Space], weights: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """For each space, the passages' Gram matrix times a random one. ``vectors`` holds the random matrix, weighted."""
    totals = [np.zeros((len(space.vocabulary) + 1, DIMENSIONS), np.float32) for space in spaces]
    for _, texts in slices(batches):
        words, _, start, text = _blocks(texts)
        block = np.repeat(np.arange(len(start)), np.diff(start, append=len(words)))
        for space, total in zip(spaces, totals, strict=True):
            rows = space.look_up(words)
            near = _passages(rows, space.vectors, start, text)
            near[1:] += np.where((text[1:] == text[:-1])[:, None], near[:-1], 0)
            known = np.flatnonzero(rows < len(space.vocabulary))
            short = np.min_scalar_type(len(space.vocabulary))  # numpy sorts short numbers by their digits, many times as fast
            order = known[np.argsort(rows[known].astype(short), kind="stable")]
            heads = np.flatnonzero(np.diff(rows[order], prepend=-1))
            total[rows[order[heads]]] += run_sums(near, block[order], heads)
    for i, (total, weight) in enumerate(zip(totals, weights, strict=True)):
        columns = (total[:-1] * weight[:-1, None]).astype(float).T
        n = columns.shape[1]
        yield pa.record_batch([pa.array(np.full(n, i)), pa.array(np.arange(n)), *map(pa.array, columns)], names=["space", "word", *(f"c{i}" for i in range(DIMENSIONS))])


def _places(item: np.ndarray) -> dict[int, int]:
    """Where each word stands in an item, as the bits of a number."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    return places


def _in_order(places: dict[int, int], size: int, text: list[int], least: float) -> int:
    """Length of the longest common subsequence of a text and an item of ``size`` words, all of these at once as bits; 0
    where so few words are the item's that the length is below ``least`` of its size."""
    hits = [places[word] for word in text if word in places]
    if len(hits) / max(size, 1) < least:
        return 0
    full = free = (1 << size) - 1
    for places_of_word in hits:
        if hit := free & places_of_word:
            free = ((free + hit) | (free - hit)) & full
    return size - free.bit_count()


def _near_items(near: np.ndarray, signs: np.ndarray, text: np.ndarray, space: Space) -> Iterator[tuple[int, int]]:
    """Blocks and items that are close in the space, where enough of the item's words may stand around the block: as far to
    both sides as the item is long."""
    reaches = -(-space.sizes // BLOCK)
    around, item_signs = signs.copy(), np.ascontiguousarray(space.signs.T)
    needed = np.ceil(WITH_END * space.sizes - space.spare).astype(np.int64)
    for reach in range(int(reaches.max(initial=0)) + 1):
        before, after = (np.flatnonzero(text[step:] == text[: max(len(text) - step, 0)]) for step in (reach, reach + 1))
        around[before + reach] |= signs[before]
        around[after] |= signs[after + reach + 1]
        group = np.flatnonzero(reaches == reach)
        if not len(group):
            continue
        columns = list(zip(np.ascontiguousarray(around.T), item_signs, strict=True))
        for a in range(0, len(group), ITEMS):
            chosen = group[a : a + ITEMS]
            blocks, items = np.nonzero(near @ space.items[chosen].T >= NEAR)
            for b in range(0, len(blocks), PAIRS):
                block, item = blocks[b : b + PAIRS], chosen[items[b : b + PAIRS]]
                shared = np.zeros(len(block), np.int16)
                for of_block, of_item in columns:
                    shared += np.bitwise_count(of_block.take(block) & of_item.take(item))
                enough = shared >= needed.take(item)
                yield from zip(block[enough].tolist(), item[enough].tolist(), strict=True)


def _leaks(texts: Texts, spaces: list[Space], places: list[list[dict[int, int]]]) -> dict[tuple[int, int, int], tuple[float, float, int]]:
    """For each text and item (of a space) that it contains: the part of the item's words in order, the cosine, and where."""
    words, first, start, text = _blocks(texts)
    signs = signatures(words, np.repeat(np.arange(len(start)), np.diff(start, append=len(words))), len(start))
    best: dict[tuple[int, int, int], tuple[float, float, int]] = {}
    # Many pairs are compared one by one, which is faster with lists.
    listed, firsts, starts, rows = words.tolist(), first.tolist(), start.tolist(), text.tolist()
    for number, space in enumerate(spaces):
        sizes = space.sizes.tolist()
        near = _passages(space.look_up(words), space.vectors, start, text)
        near /= np.maximum(np.linalg.norm(near, axis=1, keepdims=True), 1e-12)
        for block, item in _near_items(near, signs, text, space):
            size, row = sizes[item], rows[block]
            a = max(firsts[row], starts[block] - size)
            region = listed[a : min(firsts[row + 1], starts[block] + 2 * BLOCK + size)]
            found = _in_order(places[number][item], size, region, WITH_END) / size
            if found >= WITH_END:
                end = space.words[item][-max(1, size // 4) :]
                if found >= WITHOUT_END or _in_order(_places(end), len(end), region, 0) >= 0.75 * len(end):
                    new = (found, float(near[block] @ space.items[item]), a - firsts[row])
                    best[row, number, item] = max(best.get((row, number, item), new), new)
    return best


def _search(batches: Iterator[pa.RecordBatch], spaces: list[Space]) -> Iterator[pa.RecordBatch]:
    places = [[_places(item) for item in space.words] for space in spaces]
    for part, texts in slices(batches):
        best = _leaks(texts, spaces, places)
        rows, items = pa.array([row for row, _, _ in best], pa.int64()), pa.array([spaces[i].ids[item] for _, i, item in best], pa.int64())
        yield pa.record_batch(
            [part["doc_id"].take(rows), items, *(pa.array([v[i] for v in best.values()], t) for i, t in enumerate((pa.float64(), pa.float64(), pa.int64())))],
            names=["doc_id", "item_id", "words_in_order", "cosine", "near_word"],
        )


def _clean(batches: Iterator[pa.RecordBatch], spaces: list[Space]) -> Iterator[pa.RecordBatch]:
    places = [[_places(item) for item in space.words] for space in spaces]
    for part, texts in slices(batches):
        clean = np.ones(len(part), bool)
        clean[[row for row, _, _ in _leaks(texts, spaces, places)]] = False
        yield part.filter(pa.array(clean))


def _parts(benchmark: DataFrame) -> list[DataFrame]:
    """The benchmark's items, in parts of about ``MOST_ITEM_BYTES``."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text IS NOT NULL")
    n = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // MOST_ITEM_BYTES + 1
    return [items.where(F.pmod(F.xxhash64("text"), F.lit(n)) == i) for i in range(n)]


def _spaces(docs: DataFrame, benchmark: DataFrame) -> list[Space]:
    """The spaces in which passages of ``docs`` and items are compared: one for most items, and one for those that mainly
    consist of words which are common in ``docs``. Many copies of an item make all its words common."""
    items = benchmark.collect()
    words, first = Texts(pa.array([r.text for r in items], pa.string())).words(lower=True, ends_word=NOT_LETTERS)
    kept = [(r.item_id, words[a:b]) for r, a, b in zip(items, first[:-1], first[1:], strict=True) if b > a]
    every = Space([], [], np.unique(words), np.zeros((0, DIMENSIONS)))
    counts = np.zeros(len(every.vocabulary) + 1)
    for word, count in docs.mapInArrow(partial(_counts, space=every), "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        counts[word] = count
    total = max(docs.count(), 1)
    common = counts > max(COMMON * total, 10)
    plain = [common[every.look_up(item)].mean() > MOSTLY for _, item in kept]
    spaces, weights = [], []
    for group in (False, True):
        chosen = [item for item, is_plain in zip(kept, plain, strict=True) if is_plain == group]
        if chosen:
            vocabulary = np.unique(np.concatenate([item for _, item in chosen]))
            at = every.look_up(vocabulary)
            weight = (np.log((total + 1) / (counts[at] + 1)) + 1) * np.where(common[at] & (not group), 0.1, 1)
            weights.append(np.append(weight, 0).astype(np.float32))
            spaces.append(Space([i for i, _ in chosen], [w for _, w in chosen], vocabulary, every.vectors))
    if spaces:
        _fit(docs, spaces, weights)
    return spaces


def _fit(docs: DataFrame, spaces: list[Space], weights: list[np.ndarray]) -> None:
    """Give each word and item its place among the passages' main directions."""
    random = [np.random.default_rng(0).normal(size=(len(weight), DIMENSIONS)).astype(np.float32) for weight in weights]
    for space, start, weight in zip(spaces, random, weights, strict=True):
        space.vectors = start * weight[:, None]
    names = [f"c{i}" for i in range(DIMENSIONS)]
    sums = docs.mapInArrow(partial(_sketch, spaces=spaces, weights=weights), ", ".join(["space long, word long", *(f"{c} double" for c in names)]))
    sketches = [np.zeros((len(weight), DIMENSIONS)) for weight in weights]
    for i, word, *row in sums.groupBy("space", "word").agg(*(F.sum(c) for c in names)).collect():
        sketches[i][word] = row
    for space, start, weight, sketch in zip(spaces, random, weights, sketches, strict=True):
        # The leading singular vectors of the passages lie in the sketch's column space (Nystroem's form for Gram matrices).
        core = start.T @ sketch
        value, vector = np.linalg.eigh((core + core.T) / 2)
        held = value > 1e-6 * max(value.max(), 1e-12)
        basis, _, _ = np.linalg.svd(sketch @ (vector[:, held] / np.sqrt(value[held])), full_matrices=False)
        space.vectors = np.ascontiguousarray(basis * weight[:, None], np.float32)
        vectors = np.stack([space.vectors[space.look_up(w)].sum(axis=0) for w in space.words])
        space.items = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, with the part of the item's words found in order.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``. Items without a letter are left
    out, and null or empty texts contain none. Case and punctuation do not matter.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, words_in_order double, cosine double, near_word long"
    found = (docs.mapInArrow(partial(_search, spaces=_spaces(docs, part)), schema) for part in _parts(benchmark))
    return reduce(DataFrame.union, found, docs.sparkSession.createDataFrame([], schema))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text contains no benchmark item, with all their columns; ids do not matter."""
    rows = docs
    for part in _parts(benchmark):
        rows = rows.mapInArrow(partial(_clean, spaces=_spaces(docs.select("text"), part)), docs.schema)
    return rows


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents contain which benchmark items, to keep the benchmark out of training data."""
    return find_leaks(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
