"""Find set phrases: runs of words that stand together far more often than their parts would by chance.

Phrases are counted in stripes: each prefix has a counter of the words that follow it. Tasks merge their own stripes before
they send them, and stripes of one prefix are added up word by word. The merged stripes hold everything that follows: how
often a phrase occurs (as an entry, and as the prefix of longer ones) and which longer phrase always contains it.

A phrase is only frequent if its parts are. So words are counted first, then pairs of frequent words, then longer phrases
made of two frequent ones that are one word shorter. What is frequent travels to the tasks as a Bloom filter of fixed size: a full one lets more phrases
through to be counted, but never drops one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardwatch.llm.components import stored
from wardwatch.llm.flat import BYTE_CODES, LOWER, SPACES, Texts, mix, run_hashes, slices

#: These signs, line feeds and carriage returns among them, end a piece; phrases do not cross them.
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
ENDS = BREAKS | SPACES
SPLIT = bytes(32 if ENDS[b] else int(LOWER[b]) for b in range(256))
#: Words of a phrase, how often it must occur, and how many phrases each language lists.
LONGEST, LEAST, TOP = 5, 100, 2000
#: Bits of the filter. A task sends its stripes once it holds this many different words, or entries of stripes.
FILTER_BITS, HELD_WORDS, HELD_ENTRIES = 1 << 26, 400_000, 3_000_000
STRIPES = "prefix long, part tinyint, next array<long>, n array<int>"
#: Prefixes that make up more than a so manieth part of all words, and so at most that many of each length, have a stripe for
#: each of ``PARTS`` parts of the words that may follow. This spreads the counter of a very common word over several tasks.
COMMON, PARTS = 1000, 64


def word_codes(words: np.ndarray, langs: pa.Array, row: np.ndarray) -> np.ndarray:
    """Tell apart equal words of different languages."""
    names = Texts(langs)
    # Without the inner mix, "de" as an English word and "en" as a German one would be the same.
    return mix(words ^ mix(run_hashes(BYTE_CODES[names.data], names.offsets[:-1], names.offsets[1:]))[row])


def phrase_codes(prefix: np.ndarray, following: np.ndarray) -> np.ndarray:
    """A phrase's code, from its prefix's and its last word's."""
    return mix(mix(prefix) + following)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a task's words occur, by language; a null word stands for all words."""
    found: dict[str, Counter[bytes]] = defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, counts in found.items():
            words = pa.array([*counts, None], pa.binary()).cast(pa.string())
            yield pa.record_batch([pa.array([lang] * len(words)), words, pa.array([*counts.values(), counts.total()])], names=["lang", "word", "n"])
        found.clear()

    for part, _ in slices(batches):
        for lang, text in zip(part["lang"].to_pylist(), part["text"].cast(pa.binary()).to_pylist(), strict=True):
            if text:
                found[lang].update(text.translate(SPLIT).split())
        if sum(map(len, found.values())) > HELD_WORDS:
            yield from rows()
    yield from rows()


def _add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = Texts(batch["word"])
        codes = word_codes(run_hashes(BYTE_CODES[words.data], words.offsets[:-1], words.offsets[1:]), batch["lang"], np.arange(len(batch)))
        yield pa.record_batch([*batch.columns, pa.array(codes.view(np.int64))], names=[*batch.schema.names, "code"])


def _bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spots = _spots(batch["code"].to_numpy().view(np.uint64)).ravel()
        spots.sort()
        slots = spots >> np.uint64(6)
        heads = np.flatnonzero(np.diff(slots, prepend=~slots[:1]))
        bits = np.bitwise_or.reduceat(np.uint64(1) << (spots & np.uint64(63)), heads) if len(heads) else spots
        yield pa.record_batch([pa.array(slots[heads].view(np.int64)), pa.array(bits.view(np.int64))], names=["slot", "bits"])


def _spots(codes: np.ndarray) -> np.ndarray:
    """The two bits of the filter that stand for each code."""
    codes = mix(codes)
    return np.stack([codes, codes >> np.uint64(32)]) & np.uint64(FILTER_BITS - 1)


def bloom_filter(phrases: DataFrame) -> np.ndarray:
    found = phrases.select("code").mapInArrow(_bits, "slot long, bits long").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def _held(bits: np.ndarray, codes: np.ndarray) -> np.ndarray:
    one, two = _spots(codes)
    return (bits[one >> np.uint64(6)] >> (one & np.uint64(63)) & bits[two >> np.uint64(6)] >> (two & np.uint64(63)) & np.uint64(1)).astype(bool)


def _merged(entries: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Add up equal entries; returns their codes, prefixes, following words and counts, by code."""
    prefix, following, n = (np.concatenate(x) for x in zip(*entries, strict=True))
    codes = phrase_codes(prefix, following)
    order = np.argsort(codes)
    codes = codes[order]
    heads = np.flatnonzero(np.diff(codes, prepend=~codes[:1]))
    sums = np.add.reduceat(n[order], heads) if len(heads) else n
    return codes[heads], prefix[order[heads]], following[order[heads]], sums


def _stripes(batches: Iterator[pa.RecordBatch], length: int, bits: np.ndarray, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's stripes of phrases of ``length`` words whose first and last ``length - 1`` words are in the filter; those of
    ``common`` prefixes in parts."""
    entries: list[tuple[np.ndarray, ...]] = []

    def rows() -> pa.RecordBatch:
        _, prefix, following, n = _merged(entries)
        entries.clear()
        part = np.where(np.isin(prefix, common), following % np.uint64(PARTS), 0).astype(np.int8)
        order = np.lexsort((part, prefix))
        prefix, part, following, n = prefix[order], part[order], following[order], n[order]
        heads = np.flatnonzero((np.diff(part, prepend=-1) != 0) | (np.diff(prefix, prepend=~prefix[:1]) != 0))
        cuts = np.append(heads, len(prefix)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(cuts, pa.array(x)) for x in (following.view(np.int64), n.astype(np.int32))]
        return pa.record_batch([pa.array(prefix[heads].view(np.int64)), pa.array(part[heads]), *lists], names=["prefix", "part", "next", "n"])

    for part, texts in slices(batches):
        starts, ends, first = texts.split(ENDS)
        row = np.repeat(np.arange(len(part)), np.diff(first))
        words = word_codes(run_hashes(BYTE_CODES[LOWER[texts.data]], starts, ends), part["lang"], row)
        breaks = np.cumsum(BREAKS[texts.data], dtype=np.int32)
        joined = (row[1:] == row[:-1]) & (breaks[starts[1:]] == breaks[ends[:-1] - 1])
        phrase, whole = words, np.ones(len(words), bool)
        for n in range(1, length - 1):
            phrase, whole = phrase_codes(phrase[:-1], words[n:]), whole[:-1] & joined[n - 1 :]
        known = whole & _held(bits, phrase)
        known = known[:-1] & known[1:] & joined[length - 2 :]
        entries.append((phrase[:-1][known], words[length - 1 :][known], np.ones(np.count_nonzero(known), np.int64)))
        if sum(len(e[0]) for e in entries) > HELD_ENTRIES:
            entries[:] = [_merged(entries)[1:]]
            if len(entries[0][0]) > HELD_ENTRIES // 2:
                yield rows()
    if entries:
        yield rows()


def _frequent(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Merge the stripes that a task received, and keep the entries of frequent phrases."""
    entries: list[tuple[np.ndarray, ...]] = []
    size = 0
    for batch in batches:
        sizes = batch["next"].value_lengths().to_numpy()
        prefix = np.repeat(batch["prefix"].to_numpy().view(np.uint64), sizes)
        entries.append((prefix, batch["next"].flatten().to_numpy().view(np.uint64), batch["n"].flatten().to_numpy().astype(np.int64)))
        size += len(prefix)
        if size > HELD_ENTRIES:
            entries[:] = [_merged(entries)[1:]]
            size = len(entries[0][0]) // 2  # merge again only once as many new entries have come
    if entries:
        codes, prefix, following, n = _merged(entries)
        kept = n >= least
        yield pa.record_batch([*(pa.array(x[kept].view(np.int64)) for x in (codes, prefix, following)), pa.array(n[kept])], names=["code", "prefix", "next", "n"])


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Every phrase that occurs ``least`` times: ``lang``, ``words`` and ``n``; and each language's number of words.

    Frequent phrases are at most a ``least``-th as many as words, so what follows works on small tables.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = docs.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counts = counts.where((F.col("n") >= least) | F.col("word").isNull())
    counts = stored(counts.mapInArrow(_add_codes, "lang string, word string, n long, code long"), "words")
    words, phrases = counts.where("word IS NOT NULL"), []
    total = counts.where("word IS NULL").agg(F.sum("n")).first()[0] or 0
    for length in range(2, longest + 1):
        shorter = phrases[-1] if phrases else words
        common = shorter.where(F.col("n") > total / COMMON).select("code").toArrow()["code"].to_numpy().view(np.uint64)
        stripes = docs.mapInArrow(partial(_stripes, length=length, bits=bloom_filter(shorter), common=common), STRIPES)
        merged = stripes.repartition("prefix", "part").mapInArrow(partial(_frequent, least=least), "code long, prefix long, next long, n long")
        phrases.append(stored(merged, "phrases"))
    phrases = reduce(DataFrame.union, phrases)
    steps = stored(phrases.join(words.select(F.col("code").alias("next"), "word"), "next").drop("next"), "phrases")
    level = words.select("lang", F.array("word").alias("words"), "n", "code")
    levels = level
    for _ in range(longest - 1):
        before = level.select("lang", "words", F.col("code").alias("prefix"))
        level = stored(steps.join(before, "prefix").select("lang", F.concat("words", F.array("word")).alias("words"), "n", "code"), "phrases")
        levels = levels.union(level)
    return levels.drop("code"), counts.where("word IS NULL").select("lang", F.col("n").alias("total"))


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language in ``docs`` (``lang``, ``text``), best first.

    A phrase's score compares how often it occurs, ``a``, with what its parts ``l`` and ``r`` would give by chance among
    the language's ``n`` words, in thousandths; the cut that explains it best counts. Phrases that only occur inside one
    longer phrase are left out. Case A-Z does not matter. Rows without ``lang`` are listed as ``und``; null and empty texts
    have no words; repeated rows count each time; other columns are ignored.
    """
    phrases, totals = frequent_phrases(docs, longest, least)
    text = lambda words: F.array_join(words, " ")
    counts = phrases.select("lang", text("words").alias("phrase"), "n")
    long = phrases.where(F.size("words") > 1)
    size = F.size("words")
    # A phrase always inside one that is longer by several words is also always inside one that is longer by one.
    inner = F.explode(F.array(text(F.slice("words", F.lit(1), size - 1)), text(F.slice("words", F.lit(2), size - 1))))
    covered = long.select("lang", "n", inner.alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("n"))
    long = long.withColumn("phrase", text("words")).join(covered, ["lang", "phrase", "n"], "left_anti")
    cuts = long.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", text(F.slice("words", F.lit(1), F.col("k"))).alias("left"), text(F.slice("words", F.col("k") + 1, size)).alias("right")
    )
    part = lambda side, n: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
    # Decimals of 38 digits hold these products exactly.
    exact = lambda name: f"CAST({name} AS DECIMAL(19, 0))"
    score = F.expr(f"(1000 * {exact('a')} * {exact('total')}) DIV ({exact('l')} * {exact('r')})")
    best = cuts.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """Each language's set phrases in the stored documents, to spot boilerplate and terms worth keeping whole."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet"))
