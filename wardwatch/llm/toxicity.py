"""Toxic span tagging with a linear-chain conditional random field over words.

Documents carry one label each, so training first labels words: a word of a toxic document is toxic when it, or how it
begins, is frequent in toxic documents and all but absent from clean ones. The field has two states; forward-backward
gives every word's marginal probability of being toxic. Words above one half give the offending offsets, and a
logistic function of the marginals' maximum and sum gives the document's score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.flat import BYTE_CODES, LOWER, Texts, run_hashes, slices

#: Feature weights: a fixed table, so the model's size does not depend on the data.
BUCKETS = 1 << 18
#: A word's features are the whole word and its first bytes, as insults take many endings.
BEGINNINGS = (4, 5, 6)
#: Words are runs of letters: every ASCII character but A-Z and a-z ends one.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: These bytes end a sentence, and with it a chain; so does this many words.
STOPS = np.isin(np.arange(256), [*b".!?\n"])
LONGEST_CHAIN = 200


@dataclass
class Chains:
    """Words of some texts as chains. ``features``: a column per feature; ``order`` sorts words by place in their
    chain, longer chains first, and ``sizes[t]`` of them have place t."""

    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    features: np.ndarray
    order: np.ndarray
    sizes: np.ndarray


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each word's start, end and features, each text's first word, and the words that begin a chain."""
    starts, ends, first = texts.split(NOT_LETTERS)
    codes = BYTE_CODES[LOWER[texts.data]]
    cuts = [ends, *(np.minimum(ends, starts + n) for n in BEGINNINGS)]
    features = np.stack([run_hashes(codes, starts, c) + np.uint64(i) for i, c in enumerate(cuts)], axis=1)
    n = len(starts)
    begins = np.zeros(n, bool)
    begins[first[:-1][first[:-1] < n]] = True
    if n:
        stops = np.concatenate([[0], np.cumsum(STOPS[texts.data])])
        begins[1:] |= stops[starts[1:]] > stops[ends[:-1]]
        place = np.arange(n) - np.maximum.accumulate(np.where(begins, np.arange(n), 0))
        begins |= place % LONGEST_CHAIN == 0
    return starts, ends, features, first, np.flatnonzero(begins)


def _chains(parts: Iterable[Texts]) -> Chains:
    """Chains of texts that come in parts; only the words' facts of all parts are held together, not the texts'."""
    found = [_words(texts) for texts in parts]
    at = np.cumsum([0, *(len(starts) for starts, *_ in found)])
    starts, ends, features = (np.concatenate([part[i] for part in found]) for i in range(3))
    first = np.concatenate([*(part[3][:-1] + a for part, a in zip(found, at, strict=False)), at[-1:]])
    heads = np.concatenate([part[4] + a for part, a in zip(found, at, strict=False)])
    n = len(starts)
    lengths = np.diff(heads, append=n)
    longest = np.argsort(-lengths, kind="stable")
    sizes = len(heads) - np.searchsorted(np.sort(lengths), np.arange(1, lengths.max(initial=0) + 1))
    order = np.concatenate([heads[longest[:k]] + t for t, k in enumerate(sizes)]) if n else heads
    return Chains(starts, ends, first, features, order.astype(np.int64), sizes)


def _log_odds(x: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Log odds of the next state being toxic, from those of this one."""
    return np.logaddexp(moves[0, 1], x + moves[1, 1]) - np.logaddexp(moves[0, 0], x + moves[1, 0])


def _forward_backward(unary: np.ndarray, moves: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds from the left (own word included) and from the right; words ordered as in ``Chains.order``."""
    left, right = unary.copy(), np.zeros_like(unary)
    at = np.concatenate([[0], np.cumsum(sizes)])
    for t in range(1, len(sizes)):
        n = sizes[t]
        left[at[t] : at[t] + n] += _log_odds(left[at[t - 1] : at[t - 1] + n], moves)
    for t in range(len(sizes) - 1, 0, -1):
        n = sizes[t]
        right[at[t - 1] : at[t - 1] + n] = _log_odds(unary[at[t] : at[t] + n] + right[at[t] : at[t] + n], moves.T)
    return left, right


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float
    moves: np.ndarray
    document: np.ndarray

    def marginals(self, chains: Chains) -> np.ndarray:
        """Each word's probability of being toxic."""
        unary = self.weights[chains.features[chains.order] % BUCKETS].sum(axis=1) + self.bias
        left, right = _forward_backward(unary, self.moves, chains.sizes)
        result = np.empty(len(unary))
        result[chains.order] = _sigmoid(left + right)
        return result

    def scores(self, facts: np.ndarray) -> np.ndarray:
        return _sigmoid(facts @ self.document)


def _facts(marginals: np.ndarray, first: np.ndarray) -> np.ndarray:
    """What a document's score rests on: one, its largest marginal, and the logarithm of one more than their sum."""
    total = np.concatenate([[0], np.cumsum(np.where(marginals >= 0.5, marginals, 0))])
    largest = np.zeros(len(first) - 1)
    full = np.diff(first) > 0
    if full.any():
        largest[full] = np.maximum.reduceat(marginals, first[:-1][full])
    return np.stack([np.ones(len(largest)), largest, np.log1p(np.diff(total[first]))], axis=1)


def _descend(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Adam: steps along a gradient, scaled by its recent size."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return x


def _word_labels(chains: Chains, toxic: np.ndarray, share: float = 0.01, purity: float = 0.97) -> np.ndarray:
    """Label words of toxic documents with a feature that is rare in clean documents and frequent in toxic ones,
    also after different words (at least ``share`` of the toxic documents). Copies repeat the same neighbours, so
    their other words do not pass."""
    document = np.repeat(np.arange(len(toxic)), np.diff(chains.texts))
    found = np.zeros(len(document), bool)
    before = np.unique(np.roll(chains.features[:, 0], 1), return_inverse=True)[1]
    needed = max(3, share * toxic.sum())
    for feature in chains.features.T:
        keys, place = np.unique(feature, return_inverse=True)
        pairs = np.unique(place * len(toxic) + document)
        key, bad = pairs // len(toxic), toxic[pairs % len(toxic)]
        n_bad, n_all = np.bincount(key[bad], minlength=len(keys)), np.bincount(key, minlength=len(keys))
        contexts = np.unique((place * len(before) + before)[toxic[document]]) // max(1, len(before))
        wide = np.bincount(contexts, minlength=len(keys)) >= needed
        found |= (wide & (n_bad >= needed) & (n_bad >= purity * n_all))[place]
    return found & toxic[document]


def fit(texts: list[str | None], toxic: list[int], steps: int = 40) -> ToxicityModel:
    """Train on labelled texts; copies among them count once. Without toxic texts, every score is near 0."""
    rows = dict(zip(texts, toxic, strict=True))
    bad = np.array(list(rows.values()), bool)
    column = pa.record_batch([pa.array(list(rows), pa.string())], names=["text"])
    chains = _chains([texts for _, texts in slices([column])] or [Texts(column["text"])])
    labels = _word_labels(chains, bad)[chains.order]
    buckets = [(feature[chains.order] % BUCKETS).astype(np.int32) for feature in chains.features.T]
    at = np.concatenate([[0], np.cumsum(chains.sizes)]).astype(np.int64)
    later = np.concatenate([np.arange(a, a + n) for a, n in zip(at[1:], chains.sizes[1:], strict=False)] or [at[:0]])
    earlier = later - np.repeat(chains.sizes[:-1], chains.sizes[1:])
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[earlier].astype(int), labels[later].astype(int)), 1)
    scale = 1 / max(1, labels.sum())

    def gradient(x: np.ndarray) -> np.ndarray:
        moves = x[BUCKETS + 1 :].reshape(2, 2)
        unary = sum(x[b] for b in buckets) + x[BUCKETS]
        left, right = _forward_backward(unary, moves, chains.sizes)
        over = _sigmoid(left + right) - labels
        out = sum(np.bincount(b, over, BUCKETS) for b in buckets) * scale
        ahead = unary[later] + right[later]
        joint = np.stack([np.full(len(later), moves[0, 0]), moves[0, 1] + ahead, left[earlier] + moves[1, 0], left[earlier] + moves[1, 1] + ahead])
        joint -= joint.max(axis=0, initial=-np.inf)
        np.exp(joint, out=joint)
        joint /= joint.sum(axis=0)
        expected = joint.sum(axis=1)
        return np.concatenate([out, [over.sum() * scale], (expected - seen.ravel()) * scale]) + 1e-4 * x

    start = np.zeros(BUCKETS + 5)
    start[BUCKETS] = -4
    x = _descend(gradient, start, steps, 0.3)
    model = ToxicityModel(x[:BUCKETS].astype(np.float32), float(x[BUCKETS]), x[BUCKETS + 1 :].reshape(2, 2), np.zeros(3))
    facts, start = _facts(model.marginals(chains), chains.texts), np.array([-3.0, 3, 1])
    model.document = _descend(lambda d: facts.T @ (_sigmoid(facts @ d) - bad) / max(1, len(bad)) + 1e-3 * (d - start), start, 400, 0.1)
    return model


def _tag(batches: Iterator[pa.RecordBatch], text: str, model: ToxicityModel, spans: bool) -> Iterator[pa.RecordBatch]:
    for part, texts in slices(batches, text):
        chains = _chains([texts])
        marginals = model.marginals(chains)
        columns = [*part.columns, pa.array(model.scores(_facts(marginals, chains.texts)))]
        if spans:
            hits = np.flatnonzero(marginals >= 0.5)
            letters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])  # characters before each byte
            row = np.searchsorted(chains.texts, hits, side="right") - 1
            begin = letters[texts.offsets[row]]
            found = pa.StructArray.from_arrays([
                pa.array((letters[chains.starts[hits]] - begin).astype(np.int32)),
                pa.array((letters[chains.ends[hits]] - begin).astype(np.int32)), pa.array(marginals[hits]),
            ], ["start", "end", "score"])
            columns.append(pa.ListArray.from_arrays(np.searchsorted(hits, chains.texts).astype(np.int32), found))
        yield pa.record_batch(columns, names=[*part.schema.names, "toxicity", *["toxic_spans"] * spans])


def tag(docs: DataFrame, model: ToxicityModel, text: str = "text", spans: bool = True) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and, if asked for, ``toxic_spans``: character offsets and marginals of toxic words.

    Null and empty texts get the score of a text without toxic words. Columns with the added names are replaced.
    """
    docs = docs.drop("toxicity", "toxic_spans")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    more = ", toxic_spans array<struct<start:int, end:int, score:double>>" * spans
    return docs.mapInArrow(partial(_tag, text=text, model=model, spans=spans), f"{fields}, toxicity double{more}")


def train(docs: DataFrame, labels: DataFrame, each: int = 700) -> ToxicityModel:
    """Fit the model on at most ``each`` toxic and twice as many clean documents, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null in either are ignored.
    """
    picked = None
    for value, most in ((1, each), (0, 2 * each)):
        some = labels.where(F.col("toxic") == value).select("doc_id", "toxic").dropna().distinct()
        some = some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        picked = some if picked is None else picked.union(some)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "toxic").collect()
    rows.sort(key=lambda r: r.doc_id)
    return fit([r.text for r in rows], [r.toxic for r in rows])


def document_toxicity(spark: SparkSession, tables: str, threshold: float = 0.7) -> DataFrame:
    """Score every document for toxicity with a model that has not seen a third of the labels.

    ``held_out`` marks that third, on which the scores can be judged.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(docs, spark.read.parquet(f"{tables}/labels.parquet").where(~held_out))
    return tag(docs, model, spans=False).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"),
    )
