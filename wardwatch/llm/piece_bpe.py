"""SentencePiece BPE: texts to token ids and back, without replaying every merge of a text.

A text's encoding is the one way to cut it into tokens in which each pair of neighbours, merged anew on its own, gives
these two tokens again. So an encoder can take the longest token at each place, which an Aho-Corasick automaton finds for
all places at once, check it against the token before, and step back where nothing fits; places from which no way led on
are marked and not tried again, which keeps the time in proportion to the text. Ids equal those of the ``sentencepiece``
library without begin and end ids.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm import bpe
from wardwatch.llm.flat import slices

#: The sign that stands for a space in pieces.
SPACE = "▁"
#: Runs of letters and of other signs, with the spaces before them; and neighbours that these runs part.
WORDS = regex.compile(rf"{SPACE}*(?:[\p{{L}}\p{{M}}]+|[^\p{{L}}\p{{M}}{SPACE}]+)|{SPACE}+")
APART = regex.compile(rf"[\p{{L}}\p{{M}}][^\p{{L}}\p{{M}}]|[^\p{{L}}\p{{M}}{SPACE}][\p{{L}}\p{{M}}]|[^{SPACE}]{SPACE}")
#: A worker forgets the words it has encoded beyond this many, and keeps none longer than this many characters. This bounds
#: its memory; results do not change.
KEPT_WORDS, KEPT_LENGTH = 500_000, 64


class Pieces:
    """The pieces of a SentencePiece model file of the kind BPE with byte fallback.

    Models that also rewrite characters, or hold pieces defined by hand, are refused. ``token_sizes``, ``token_starts``
    and ``token_bytes`` hold each id's text.
    """

    def __init__(self, path: str):
        from sentencepiece import sentencepiece_model_pb2 as schema

        model = schema.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kinds, rules = schema.ModelProto.SentencePiece, model.normalizer_spec
        if model.trainer_spec.model_type != schema.TrainerSpec.BPE or not model.trainer_spec.byte_fallback:
            raise ValueError(f"{path} is no BPE model with byte fallback")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not (rules.add_dummy_prefix and rules.escape_whitespaces):
            raise ValueError(f"{path} changes texts before it encodes them")
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces):
            raise ValueError(f"{path} has pieces defined by hand")
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        scores = sorted({-p.score for p in model.pieces if p.type == kinds.NORMAL})
        order = {score: i for i, score in enumerate(scores)}
        self.ranks = {p.piece: order[-p.score] for p in model.pieces if p.type == kinds.NORMAL}
        self.bytes = [i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE]
        texts = [p.piece.replace(SPACE, " ").encode() if p.type == kinds.NORMAL else b"" for p in model.pieces]
        texts[model.trainer_spec.unk_id] = model.trainer_spec.unk_surface.encode()
        for byte, i in enumerate(self.bytes):
            texts[i] = bytes([byte])
        self.token_sizes = np.array([len(t) for t in texts], np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(texts), np.uint8)
        # Merging joins no two signs that stand side by side in no piece, so texts can be cut between them.
        self.words = WORDS if not any(APART.search(p) for p in self.ids) else regex.compile("(?s:.+)")

    def merge(self, text: str) -> list[str]:
        """Cut a short text into tokens by its merges, the best-scored first and of equals the leftmost."""
        rank, none = self.ranks.get, len(self.ranks)
        symbols = list(text)
        ranks = [rank(a + b, none) for a, b in zip(symbols, symbols[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank(symbols[i - 1] + symbols[i], none)
            if i < len(ranks):
                ranks[i] = rank(symbols[i] + symbols[i + 1], none)
        return symbols


class Encoder:
    """Encodes words, and remembers those it has met."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.known: dict[str, tuple[int, ...]] = {}
        # Some pieces never come out of merging, as their own parts merge otherwise.
        tokens = [p for p in pieces.ids if pieces.merge(p) == [p]]
        found = set(tokens)
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 1, -1) if p[:n] in found), p[0]) for p in tokens if len(p) > 1}
        self.fit = lru_cache(KEPT_WORDS)(lambda a, b: pieces.merge(a + b) == [a, b])
        # Read backwards, a text's matches end where tokens start.
        self.automaton = ahocorasick.Automaton()
        for token in tokens:
            self.automaton.add_word(token[::-1], token)
        self.automaton.make_automaton()

    def tokens(self, text: str) -> list[str]:
        """The tokens of a text; characters without a piece stand for themselves."""
        size = len(text)
        # Of the matches that end at one place the automaton gives the longest first, so that one is written last.
        longest = dict(reversed(list(self.automaton.iter(text[::-1]))))
        failed = bytearray(size // 8 + 1)
        tokens: list[str] = []
        at, before, token = 0, "", longest.get(size - 1, text[0])
        while True:
            end = at + len(token)
            if not failed[end >> 3] >> (end & 7) & 1 and (not before or self.fit(before, token)):
                tokens.append(token)
                if end == size:
                    return tokens
                at, before, token = end, token, longest.get(size - 1 - end, text[end])
            elif len(token) > 1:
                token = self.shorter[token]
            else:
                failed[at >> 3] |= 1 << (at & 7)
                token = tokens.pop()
                at -= len(token)
                before = tokens[-1] if tokens else ""

    def word(self, word: str) -> tuple[int, ...]:
        tokens, ids = self.tokens(word), self.pieces.ids
        try:
            found = tuple([ids[t] for t in tokens])
        except KeyError:  # characters without a piece are spelled in bytes
            found = tuple(i for t in tokens for i in ([ids[t]] if t in ids else [self.pieces.bytes[b] for b in t.encode()]))
        if len(word) <= KEPT_LENGTH:
            if len(self.known) >= KEPT_WORDS:
                self.known.clear()
            self.known[word] = found
        return found

    def encode(self, text: str | None) -> list[tuple[int, ...]]:
        """The ids of a text, word by word; none for a null or empty text."""
        words = self.pieces.words.findall(SPACE + text.replace(" ", SPACE)) if text else []
        known = self.known.get
        return [known(w) or self.word(w) for w in words]


_encoders: dict[str, Encoder] = {}


def _encode(batches: Iterator[pa.RecordBatch], text: str, name: str, pieces: Pieces) -> Iterator[pa.RecordBatch]:
    if name not in _encoders:
        _encoders[name] = Encoder(pieces)
    for part, _ in slices(batches, text):
        words = [_encoders[name].encode(t) for t in part[text].to_pylist()]
        offsets = np.cumsum([0, *(sum(map(len, w)) for w in words)]).astype(np.int32)
        ids = np.frombuffer(array("i", chain.from_iterable(chain.from_iterable(words))), np.int32)
        kept = [c for c in part.schema.names if c != text]
        yield pa.record_batch([*(part[c] for c in kept), pa.ListArray.from_arrays(offsets, pa.array(ids))], names=[*kept, "ids"])


def encode(docs: DataFrame, pieces: Pieces, name: str, text: str = "text") -> DataFrame:
    """Replace the column ``text`` by ``ids``, the text's token ids; null and empty texts have none.

    ``name`` tells models apart. Other columns pass through, but for an earlier ``ids``, which is replaced.
    """
    docs = docs.drop("ids") if text != "ids" else docs
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text]
    return docs.mapInArrow(partial(_encode, text=text, name=name, pieces=pieces), ", ".join([*fields, "ids array<int>"]))


def decode(tokens: DataFrame, pieces: Pieces, text: str = "text") -> DataFrame:
    """Add the column ``text`` that each row's ``ids`` spell, without the space that encoding puts in front; an earlier one
    is replaced. ``ids`` must not be null."""
    return bpe.decode(tokens, pieces, text).withColumn(text, F.when(F.startswith(text, F.lit(" ")), F.expr(f"substring(`{text}`, 2)")).otherwise(F.col(text)))


def piece_digests(spark: SparkSession, tables: str, model_path: str | None = None) -> DataFrame:
    """Encode every document and decode it again: number of tokens and SHA-256 of ids and decoded text.

    The digests let a later run, or another tokenizer, be compared without storing the tokens.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = Pieces(path)
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs, pieces, path), pieces).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
