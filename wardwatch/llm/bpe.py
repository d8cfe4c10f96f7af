"""Byte-level BPE: texts to token ids and back, with the merges of many words done together.

A text is cut into pieces by the vocabulary's split pattern. The symbols of all new pieces lie in one flat array; each
round finds every piece's lowest-ranked neighbouring pair by binary search over the sorted pair keys and merges it
everywhere at once. Ids equal those of the ``tokenizers`` library without added special tokens; the string of a special
token inside a text becomes its id, as there.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.llm.flat import SLICE_BYTES, binaries, cut, gather, slices

#: The split pattern of byte-level vocabularies: English endings, letters, digits, other signs, white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A worker forgets the pieces it has encoded beyond this many, which bounds its memory; results do not change.
KEPT_PIECES = 150_000
_NONE = np.iinfo(np.int64).max


def _byte_signs() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Merge ranks and token bytes of a byte-level BPE file in the JSON form of the ``tokenizers`` library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids, signs = spec["model"]["vocab"], _byte_signs()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = 1 + max([*ids.values(), *self.specials.values()])
        keys = np.array([ids[a] * self.size + ids[b] for a, b in merges], np.int64)
        self.order = np.argsort(keys)  # the rank of each sorted key
        self.keys = keys[self.order]
        self.merged = np.array([ids[a + b] for a, b in merges], np.int32)
        self.first = np.zeros(256, np.int32)
        for sign, byte in signs.items():
            self.first[byte] = ids[sign]
        tokens = [b""] * self.size
        for token, i in ids.items():
            tokens[i] = bytes(signs[c] for c in token) if all(c in signs for c in token) else token.encode()
        for token, i in self.specials.items():
            tokens[i] = token.encode()
        self.token_sizes = np.array([len(t) for t in tokens], np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, and how many each piece has."""
        raw = [p.encode() for p in pieces]
        symbols = self.first[np.frombuffer(b"".join(raw), np.uint8)]
        piece = np.repeat(np.arange(len(raw)), [len(r) for r in raw])
        sizes = np.ones(len(raw), np.int64)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            rank = np.full(len(symbols), _NONE)
            pair = symbols[:-1].astype(np.int64) * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            known = (self.keys[at] == pair) & (piece[:-1] == piece[1:])
            rank[:-1][known] = self.order[at[known]]
            starts = np.flatnonzero(np.diff(piece, prepend=-1))
            lengths = np.diff(starts, append=len(piece))
            lowest = np.minimum.reduceat(rank, starts)
            over = np.repeat(lowest == _NONE, lengths)
            done.append((piece[over], symbols[over]))
            hit = (rank == np.repeat(lowest, lengths)) & ~over
            places = np.flatnonzero(hit)
            # Of overlapping equal pairs (three equal symbols), the leftmost merge: every second one of a run.
            run = np.flatnonzero(np.diff(places, prepend=-2) != 1)
            odd = (np.arange(len(places)) - np.repeat(run, np.diff(run, append=len(places)))) % 2
            places = places[odd == 0]
            symbols[places] = self.merged[rank[places]]
            stays = ~over
            stays[places + 1] = False
            symbols, piece = symbols[stays], piece[stays]
        if not done:
            return np.zeros(0, np.int32), np.zeros(len(raw), np.int64)
        piece, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        sizes = np.bincount(piece, minlength=len(raw))
        return symbols[np.argsort(piece, kind="stable")], sizes


class _Encoder:
    """Encodes texts and remembers the ids of the pieces it has met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.specials)) + ")") if vocabulary.specials else None
        self.forget()

    def forget(self) -> None:
        names = list(self.vocabulary.specials)
        self.rows = {name: i for i, name in enumerate(names)}
        self.ids = np.array([self.vocabulary.specials[n] for n in names], np.int32)
        self.sizes = np.ones(len(names), np.int64)
        self.starts = np.arange(len(names))

    def pieces(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return PIECES.findall(text)
        parts = self.special.split(text)  # every second part is a special token
        return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else PIECES.findall(part))]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        pieces, counts = [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            found = self.pieces(text) if text else []
            counts[i] = len(found)
            pieces += found
        if len(self.rows) > KEPT_PIECES:
            self.forget()
        new = list(set(pieces).difference(self.rows))
        if new:
            ids, sizes = self.vocabulary.encode_pieces(new)
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        rows = np.fromiter(map(self.rows.__getitem__, pieces), np.int64, len(pieces))
        ends = np.concatenate([[0], np.cumsum(self.sizes[rows])])
        cuts = np.concatenate([[0], np.cumsum(counts)])
        return gather(self.ids, self.starts[rows], self.sizes[rows]), np.diff(ends[cuts])


_encoders: dict[str, _Encoder] = {}


def _encode(batches: Iterator[pa.RecordBatch], text: str, name: str, vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    encoder = _encoders.setdefault(name, _Encoder(vocabulary))
    for part, _ in slices(batches, text):
        ids, sizes = encoder.encode(part[text].to_pylist())
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        kept = [c for c in part.schema.names if c != text]
        yield pa.record_batch([*(part[c] for c in kept), pa.ListArray.from_arrays(offsets, pa.array(ids))], names=[*kept, "ids"])


def _decode(batches: Iterator[pa.RecordBatch], text: str, vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in cut(batch, pc.list_value_length(batch["ids"]), SLICE_BYTES // 4))
    for batch in parts:
        lists = batch["ids"]
        ids, cuts = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        sizes = vocabulary.token_sizes[ids]
        data = gather(vocabulary.token_bytes, vocabulary.token_starts[ids], sizes)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        texts = binaries(data, np.diff(ends[cuts]), pa.binary())
        try:
            texts = texts.cast(pa.string())
        except pa.ArrowInvalid:  # ids that cut a character apart, which no encoded text has
            texts = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())
        yield pa.record_batch([*batch.columns, texts], names=[*batch.schema.names, text])


def encode(docs: DataFrame, vocabulary: Vocabulary, name: str, text: str = "text") -> DataFrame:
    """Replace the column ``text`` by ``ids``, the text's token ids; null and empty texts have none.

    ``name`` tells vocabularies apart. Other columns pass through, but for an earlier ``ids``, which is replaced.
    """
    docs = docs.drop("ids") if text != "ids" else docs
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != text)
    schema = f"{fields}, ids array<int>" if fields else "ids array<int>"
    return docs.mapInArrow(partial(_encode, text=text, name=name, vocabulary=vocabulary), schema)


def decode(tokens: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add the column ``text`` made of the bytes of each row's ``ids``, special tokens included; an earlier one is
    replaced. ``ids`` must not be null."""
    tokens = tokens.drop(text)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(partial(_decode, text=text, vocabulary=vocabulary), f"{fields}, `{text}` string")


def token_digests(spark: SparkSession, tables: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode every document and decode it again: number of tokens and SHA-256 of ids and decoded text.

    The digests let a later run, or another tokenizer, be compared without storing the tokens.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = Vocabulary(path)
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs, vocabulary, path), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
