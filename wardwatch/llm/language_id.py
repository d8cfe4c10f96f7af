"""Language of a text by unigram models over a fixed vocabulary of pieces.

A word can be cut into pieces in many ways; its probability in a language is the sum over all of them, found with the
forward algorithm. The pieces' probabilities are learned per language by expectation maximisation, which weighs every way
of cutting a word by its probability. Words are lower-cased runs of letters with a space in front.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.bpe import Vocabulary
from wardwatch.llm.flat import BYTE_CODES, LOWER, Texts, gather, run_hashes, slices
from wardwatch.llm.toxicity import NOT_LETTERS

#: Longer pieces of the vocabulary are not used; words are cut at ``LONGEST_WORD`` bytes, the rest being further words.
LONGEST_PIECE, LONGEST_WORD = 8, 32
#: Scores of words that a worker remembers; others are computed again.
SLOTS = 1 << 19


@dataclass
class _Lattice:
    """All ways to cut some words: a piece leads from one node to a later one. Edges are sorted by the place in the word
    where they end; ``steps`` has where the edges of each place begin. Each word's nodes follow one another."""

    first: np.ndarray
    last: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    steps: np.ndarray


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: np.ndarray  # sorted hashes
    chances: np.ndarray  # of each piece (row) in each language
    known: dict[str, np.ndarray] = field(default_factory=dict)

    def lattice(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> _Lattice:
        bytes_ = gather(np.concatenate([[np.uint8(32)], LOWER[data]]), starts, sizes + 1)  # one byte more in front
        first = np.cumsum(sizes + 1) - sizes - 1
        bytes_[first] = 32
        codes, place = BYTE_CODES[bytes_], np.arange(len(bytes_)) - np.repeat(first, sizes + 1)
        left = np.repeat(sizes + 1, sizes + 1) - place
        found = []
        for n in range(1, LONGEST_PIECE + 1):
            at = np.flatnonzero(left >= n)
            hashes = run_hashes(codes, at, at + n)
            row = np.minimum(np.searchsorted(self.pieces, hashes), len(self.pieces) - 1)
            hit = self.pieces[row] == hashes
            found.append((at[hit], np.full(hit.sum(), n), row[hit]))
        source, length, piece = (np.concatenate(x) for x in zip(*found, strict=True))
        word = np.repeat(np.arange(len(sizes)), sizes + 1)[source]
        end = place[source] + length
        order = np.lexsort((word, end))
        # Nodes stand between bytes, one more than bytes in each word.
        return _Lattice(first + np.arange(len(sizes)), first + np.arange(len(sizes)) + sizes + 1, (source + word)[order], (source + word + length)[order],
                        piece[order], np.searchsorted(end[order], np.arange(1, sizes.max(initial=0) + 3)))

    def forward(self, lattice: _Lattice, chances: np.ndarray) -> np.ndarray:
        """The summed probability of all ways from a word's start to each node."""
        reached = np.zeros((lattice.last[-1] + 1 if len(lattice.last) else 0, chances.shape[1]))
        reached[lattice.first] = 1
        for a, b in zip(lattice.steps[:-1], lattice.steps[1:], strict=True):
            if b > a:
                target = lattice.target[a:b]
                heads = np.flatnonzero(np.diff(target, prepend=-1))
                reached[target[heads]] = np.add.reduceat(reached[lattice.source[a:b]] * chances[lattice.piece[a:b]], heads)
        return reached

    def word_scores(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Logarithm of each word's probability in each language."""
        if not self.known:
            self.known = {"hashes": np.zeros(SLOTS, np.uint64), "scores": np.zeros((SLOTS, len(self.languages)), np.float32)}
        hashes = run_hashes(BYTE_CODES[LOWER[texts.data]], starts, ends)
        slots = (hashes >> np.uint64(40)) % np.uint64(SLOTS)
        scores = self.known["scores"][slots]
        new = np.flatnonzero(self.known["hashes"][slots] != hashes)
        if len(new):
            _, one, group = np.unique(hashes[new], return_index=True, return_inverse=True)
            lattice = self.lattice(texts.data, starts[new[one]], (ends - starts)[new[one]])
            fresh = np.log(np.maximum(self.forward(lattice, self.chances)[lattice.last], 1e-300)).astype(np.float32)
            scores[new] = fresh[group]
            at, last = np.unique(slots[new[one]], return_index=True)
            self.known["hashes"][at], self.known["scores"][at] = hashes[new[one[last]]], fresh[last]
        return scores


def _words(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end, long ones cut, and each text's first one."""
    starts, ends, first = texts.split(NOT_LETTERS)
    parts = -(-(ends - starts) // LONGEST_WORD)
    before = np.concatenate([[0], np.cumsum(parts)])
    cut = np.repeat(starts, parts) + LONGEST_WORD * (np.arange(before[-1]) - np.repeat(before[:-1], parts))
    return cut, np.minimum(cut + LONGEST_WORD, np.repeat(ends, parts)), before[first]


def fit(texts: list[str], languages: list[str], vocabulary: Vocabulary, rounds: int = 5) -> LanguageModel:
    """Learn each language's piece probabilities from texts and their languages."""
    names = sorted(set(languages))
    use = np.flatnonzero((vocabulary.token_sizes > 0) & (vocabulary.token_sizes <= LONGEST_PIECE))
    starts = vocabulary.token_starts[use]
    pieces = np.unique(run_hashes(BYTE_CODES[vocabulary.token_bytes], starts, starts + vocabulary.token_sizes[use]))
    model = LanguageModel(names, pieces, np.full((len(pieces), len(names)), 1 / len(pieces)))
    data = Texts(pa.array(texts, pa.string()))
    starts, ends, first = _words(data)
    language = np.repeat(np.array([names.index(x) for x in languages], np.int64), np.diff(first))
    _, one, word = np.unique(run_hashes(BYTE_CODES[LOWER[data.data]], starts, ends), return_index=True, return_inverse=True)
    seen = np.bincount(word * len(names) + language, minlength=len(one) * len(names)).reshape(-1, len(names))
    lattice = model.lattice(data.data, starts[one], (ends - starts)[one])
    for _ in range(rounds if len(one) else 0):
        ahead = model.forward(lattice, model.chances)
        behind = np.zeros_like(ahead)
        behind[lattice.last] = seen / np.maximum(ahead[lattice.last], 1e-300)
        for a, b in reversed(list(zip(lattice.steps[:-1], lattice.steps[1:], strict=True))):
            np.add.at(behind, lattice.source[a:b], behind[lattice.target[a:b]] * model.chances[lattice.piece[a:b]])
        used = ahead[lattice.source] * behind[lattice.target] * model.chances[lattice.piece]
        counts = np.stack([np.bincount(lattice.piece, u, len(pieces)) for u in used.T], axis=1) + 0.05
        model.chances = counts / counts.sum(axis=0)
    return model


def _identify(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for part, texts in slices(batches):
        starts, ends, first = _words(texts)
        total = np.concatenate([np.zeros((1, len(model.languages))), np.cumsum(model.word_scores(texts, starts, ends), axis=0, dtype=float)])
        scores = np.diff(total[first], axis=0)
        best = scores.argmax(axis=1)
        chance = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        names: list[str] = [model.languages[i] for i in best]
        plain = np.concatenate([[0], np.cumsum((texts.data < 128) & ~NOT_LETTERS[texts.data])])[texts.offsets]
        for i in np.flatnonzero(np.diff(plain) == 0):  # no a-z: other alphabets have letters, signs are none
            if not any(map(str.isalpha, part["text"][int(i)].as_py() or "")):
                names[i], chance[i] = "und", 0
        yield pa.record_batch([*part.columns, pa.array(names, pa.string()), pa.array(chance)], names=[*part.schema.names, "lang_pred", "score"])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its probability if all languages are equally frequent.

    A text that is null or has no letter gets ``und`` and 0. Columns with the added names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(partial(_identify, model=model), f"{fields}, lang_pred string, score double")


def train(docs: DataFrame, vocabulary: Vocabulary, each: int = 250) -> LanguageModel:
    """Fit the model on about ``each`` texts of every language in ``lang``, picked by a hash of ``doc_id``."""
    named = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    counts = named.groupBy("lang").count()
    some = named.join(F.broadcast(counts), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("count") < each * 1_000_000)
    rows = sorted(some.select("doc_id", "text", "lang").collect())
    if not rows:
        raise ValueError("no text with a language to learn from")
    return fit([r.text for r in rows], [r.lang for r in rows], vocabulary)


def document_languages(spark: SparkSession, tables: str, vocabulary_path: str | None = None) -> DataFrame:
    """Predict every document's language with a model that has not seen a quarter of them (``held_out``)."""
    vocabulary = Vocabulary(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.where(~held_out), vocabulary)
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
