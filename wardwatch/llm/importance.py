"""Draw the documents that read most like a target text collection, by importance resampling.

Runs of one to three words fall into buckets by their hash. A bucket is worth the logarithm of how much more often the
target uses it than the corpus does; a document's weight adds up its runs. Weights plus Gumbel noise, drawn from the
document's id, turn "take the highest" into sampling without replacement in proportion to the weights. The least score
that is drawn is found by a distributed quickselect, so only the drawn documents are ever sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.components import stored
from wardwatch.llm.flat import slices

BUCKETS = 10_000
#: Part of the documents with enough words to be drawn, in percent, and the words that are enough.
SHARE, LEAST_WORDS = 5, 20
#: How many random keys each round of the selection compares all remaining rows with.
PIVOTS = 32
#: Makes capitals A-Z small and every other ASCII sign but letters and digits a space.
WORD_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _shift_tables() -> np.ndarray:
    """For each power of two, what that many zero bytes make of each byte of a CRC-32 register."""
    one = np.array([crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)
    bytes_in = np.arange(256, dtype=np.uint32)
    tables = [np.stack([one, bytes_in, bytes_in << np.uint32(8), bytes_in << np.uint32(16)])]
    for _ in range(31):
        tables.append(_shifted(tables[-1], tables[-1]))
    return np.stack(tables)


def _shifted(table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    """Registers after the number of zero bytes that ``table`` stands for."""
    low = np.uint32(255)
    return table[0][registers & low] ^ table[1][registers >> np.uint32(8) & low] ^ table[2][registers >> np.uint32(16) & low] ^ table[3][registers >> np.uint32(24)]


#: Longer texts than 4 GB are not joined, so 32 powers do.
SHIFTS = _shift_tables()


def append(registers: np.ndarray, crcs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The CRC-32 of joined texts, from that of the first parts and that and the size of the second ones."""
    registers = registers.copy()
    for bit in range(int(sizes.max(initial=0)).bit_length()):
        rows = np.flatnonzero(sizes >> bit & 1)
        registers[rows] = _shifted(SHIFTS[bit], registers[rows])
    return registers ^ crcs


def runs(texts: list[bytes | None]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Each text's number of words and, for runs of one, two and three words, their buckets and texts."""
    split = [text.translate(WORD_BYTES).split() if text else [] for text in texts]
    counts = np.array([len(words) for words in split], np.int64)
    words = [word for words in split for word in words]
    text = np.repeat(np.arange(len(split)), counts)
    crcs = np.fromiter(map(crc32, words), np.uint32, len(words))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    space = np.full(len(words), crc32(b" "), np.uint32)
    spaced, found = append(space, crcs, sizes), [(crcs % BUCKETS, text)]
    for n in (1, 2):
        crcs = append(crcs[:-1], spaced[n:], sizes[n:] + 1)
        inside = text[n:] == text[: len(text) - n]
        found.append((crcs[inside] % BUCKETS, text[n:][inside]))
    return counts, found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for part, _ in slices(batches):
        for buckets, _ in runs(part["text"].cast(pa.binary()).to_pylist())[1]:
            total += np.bincount(buckets, minlength=BUCKETS)
    yield pa.record_batch([pa.array(np.arange(BUCKETS)), pa.array(total)], names=["bucket", "n"])


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in docs.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a run in each bucket adds to a document's weight, in thousandths."""
    corpus, target = corpus.tolist(), target.tolist()
    all_corpus, all_target = sum(corpus) + BUCKETS, sum(target) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus, target, strict=True)])


def _weigh(batches: Iterator[pa.RecordBatch], gain: np.ndarray) -> Iterator[pa.RecordBatch]:
    for part, _ in slices(batches):
        words, found = runs(part["text"].cast(pa.binary()).to_pylist())
        features, weight = np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
        for buckets, text in found:
            ends = np.searchsorted(text, np.arange(len(part) + 1))
            features += np.diff(ends)
            weight += np.diff(np.concatenate([[0], np.cumsum(gain[buckets])])[ends])
        kept = [c for c in part.schema.names if c != "text"]
        yield pa.record_batch([*(part[c] for c in kept), *map(pa.array, (words, features, weight))], names=[*kept, "n_words", "n_features", "weight"])


def weigh(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Replace ``text`` by ``n_words``, ``n_features`` (its runs of words) and ``weight``.

    The weight says how much more the text resembles those of ``target`` than those of ``docs``. A null or empty text has no
    words and weight 0. Other columns pass through; earlier ones with the new names are replaced.
    """
    docs = docs.drop("n_words", "n_features", "weight")
    gain = gains(bucket_counts(docs), bucket_counts(target))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    return docs.mapInArrow(partial(_weigh, gain=gain), ", ".join([*fields, "n_words long, n_features long, weight long"]))


def _key(score: Column, doc_id: Column) -> Column:
    """Sorts higher scores first and smaller ids first among equals; rows without an id come before others."""
    return F.struct((-score).cast("long").alias("score"), doc_id.cast("long").alias("doc_id"))


def last_drawn(rows: DataFrame, k: int) -> tuple[int, int | None] | None:
    """Score and id of the k-th row by ``key``; None if k is 0.

    Each round takes random keys from the rows still in question, counts for each of them how many rows come before it and
    how many equal it, and goes on between the two neighbouring keys that hold the k-th row.
    """
    after = upto = None
    lit = lambda pivot: _key(F.lit(pivot[0]), F.lit(pivot[1]))
    gone = turn = 0
    while k:
        turn += 1
        left = rows
        if after:
            left = left.where(F.col("key") > lit(after))
        if upto:
            left = left.where(F.col("key") < lit(upto))
        picked = left.orderBy(F.xxhash64("key", F.lit(turn))).limit(PIVOTS).select(-F.col("key.score"), "key.doc_id").collect()
        pivots = sorted({(r[0], r[1]) for r in picked}, key=lambda p: (-p[0], p[1] is not None, p[1] or 0))
        counts = left.agg(*(F.count_if(test) for p in pivots for test in (F.col("key") < lit(p), F.col("key") == lit(p)))).first()
        passed = 0
        for pivot, before, equal in zip(pivots, counts[::2], counts[1::2], strict=True):
            if gone + before >= k:
                upto = pivot
                break
            if gone + before + equal >= k:
                return pivot
            after, passed = pivot, before + equal
        gone += passed
    return None


def draw(rows: DataFrame, share: int = SHARE, least_words: int = LEAST_WORDS, seed: int = 42) -> DataFrame:
    """Draw ``share`` percent of the rows with at least ``least_words`` words, in proportion to their weights.

    ``rows`` has ``doc_id``, ``n_words`` and ``weight``. All rows return, with ``score`` and with ``rank``, which counts the
    drawn ones from the highest score and is null for others. Of rows with equal scores, the smaller id goes first; rows
    with the same id, or without one, have the same noise, and only as many of them are drawn as still fit.
    """
    uniform = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((uniform.cast("double") + 0.5) / 4294967296)))
    rows = stored(rows.drop("score", "rank").withColumn("score", F.col("weight") + noise), "importance")
    fit = F.coalesce(F.col("n_words") >= least_words, F.lit(False))
    keys = rows.where(fit).select(_key(F.col("score"), F.col("doc_id")).alias("key"))
    k = share * keys.count() // 100
    last = last_drawn(keys, k)
    if last is None:
        return rows.withColumn("rank", F.lit(None).cast("long"))
    key = _key(F.col("score"), F.col("doc_id"))
    drawn = fit & (key <= _key(F.lit(last[0]), F.lit(last[1])))
    # Ids count the rows within each sorted part; the sizes of the parts before give the rest.
    winners = stored(rows.where(drawn).orderBy(key).withColumn("place", F.monotonically_increasing_id()), "drawn")
    part, before, sizes = F.shiftright("place", 33), 0, []
    for number, size in sorted(winners.groupBy(part.alias("part")).count().collect()):
        sizes.append((number, before))
        before += size
    offsets = F.broadcast(rows.sparkSession.createDataFrame(sizes, "part long, before long"))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    ranked = winners.withColumn("part", part).join(offsets, "part").withColumn("rank", F.when(rank <= k, rank))
    return ranked.select(*rows.columns, "rank").unionByName(rows.where(~drawn).withColumn("rank", F.lit(None).cast("long")))


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents to train on so that the model sees text like that of the benchmark: a twentieth, ranked."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    rows = draw(weigh(docs, spark.read.parquet(f"{tables}/benchmark.parquet")))
    return rows.select("doc_id", "n_features", "weight", "score", "rank")
