"""Byte-level byte-pair encoding and decoding, many words at a time.

The symbols of all new words lie in one flat array.  In each round a binary search over the
sorted keys of mergeable pairs gives the rank of every pair of neighbours, each word merges
its lowest-ranked pair wherever it occurs, and the array closes up; words that have nothing
left to merge leave it.  A worker keeps the ids of words it has seen.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import byte_letters, gather, text_slices

CACHED_WORDS = 200_000
SLICE_BYTES = 2 << 20      # every word of a slice is a Python string for a while
NO_RANK = np.iinfo(np.int64).max
# Words of byte-level vocabularies; a text splits where white space begins without changing them.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACED = regex.compile(r"\s*\S+|\s+")


class ByteBpe:
    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        vocab, letters = model["vocab"], byte_letters()
        if spec.get("normalizer") or (spec.get("pre_tokenizer") or {}).get("type") != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("not a plain byte-level tokenizer")
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.size = max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.byte_ids = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.byte_ids[b] = vocab[letter]
        self.texts = [b""] * self.size
        for token, i in vocab.items():
            self.texts[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for token, i in self.special.items():
            self.texts[i] = token.encode()
        self.special_at = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.pool, self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words in a row, number of ids of each word)."""
        n = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), n)
        done_word, done_symbol = [], []
        # rank[i]: of symbols i and i + 1, none at the end of a word
        rank = np.full(len(symbols), NO_RANK)
        if len(self.keys) and len(symbols) > 1:
            rank[:-1] = np.where(word[:-1] == word[1:], self._rank(symbols[:-1], symbols[1:]), NO_RANK)
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            size = np.diff(np.append(first, len(word)))
            lowest = np.minimum.reduceat(rank, first)
            over = np.repeat(lowest == NO_RANK, size)
            if over.any():
                done_word.append(word[over])
                done_symbol.append(symbols[over])
                symbols, word, rank = symbols[~over], word[~over], rank[~over]
                size, lowest = size[lowest != NO_RANK], lowest[lowest != NO_RANK]
                if not len(symbols):
                    break
            hit = rank == np.repeat(lowest, size)
            # In a run such as a a a a, every other pair merges.
            at = np.flatnonzero(hit)
            run = np.concatenate([[0], np.cumsum(np.diff(at) != 1)])
            place = np.arange(len(at)) - np.flatnonzero(np.concatenate([[True], np.diff(at) != 1]))[run]
            at = at[place % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            position = np.cumsum(keep) - 1
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            touched = np.zeros(len(word), bool)
            touched[position[at]] = touched[np.maximum(position[at] - 1, 0)] = True
            changed = np.flatnonzero(touched)
            inside = changed[changed + 1 < len(word)]
            inside = inside[word[inside] == word[inside + 1]]
            rank[changed] = NO_RANK
            rank[inside] = self._rank(symbols[inside], symbols[inside + 1])
        if not done_word:
            return np.zeros(0, np.uint32), n
        word, symbols = np.concatenate(done_word), np.concatenate(done_symbol)
        order = np.argsort(word, kind="stable")
        return symbols[order].astype(np.uint32), np.bincount(word, minlength=len(words))

    def _learn(self, chunks: list[str]) -> None:
        """Chunks are texts without white space inside; each may hold several words."""
        words: dict[str, int] = {}
        content = []
        for chunk in chunks:
            letters = chunk[1:] if chunk[0] == " " else chunk
            parts = (chunk,) if letters.isalpha() else SPLIT.findall(chunk)
            content.append([words.setdefault(w, len(words)) for w in parts])
        ids, n = self.merge([w.encode() for w in words])
        starts = np.cumsum(n) - n
        per = np.fromiter(map(len, content), np.int64, len(content))
        flat = np.fromiter((w for c in content for w in c), np.int64, int(per.sum()))
        ids = gather(ids, starts[flat], n[flat])
        ends = np.concatenate([[0], np.cumsum(n[flat])])[np.concatenate([[0], np.cumsum(per)])]
        self.slots.update(zip(chunks, range(len(self.slots), len(self.slots) + len(chunks))))
        self.starts = np.concatenate([self.starts, len(self.pool) + ends[:-1]])
        self.lengths = np.concatenate([self.lengths, np.diff(ends)])
        self.pool = np.concatenate([self.pool, ids])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, number of ids of each text)."""
        if len(self.slots) > CACHED_WORDS:
            self._forget()
        chunks: list[str] = []
        ends = np.zeros(len(texts) + 1, np.int64)
        special: list[tuple[int, int]] = []       # (chunk, id)
        for i, text in enumerate(texts):
            parts = self.special_at.split(text) if self.special_at else [text]
            for k, part in enumerate(parts):
                if k % 2:
                    special.append((len(chunks), self.special[part]))
                    chunks.append("")
                else:
                    chunks.extend(SPACED.findall(part))
            ends[i + 1] = len(chunks)
        coded = pa.array(chunks, pa.large_string()).dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        self._learn([c for c in distinct if c and c not in self.slots])
        slot = np.fromiter((self.slots.get(c, 0) for c in distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        starts, n, pool = self.starts[slot], self.lengths[slot], self.pool
        if special:
            at, ids = np.array(special).T
            starts[at], n[at] = len(pool) + np.arange(len(ids)), 1
            pool = np.concatenate([pool, ids.astype(np.uint32)])
        return gather(pool, starts, n), np.diff(np.concatenate([[0], np.cumsum(n)])[ends])

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")


_models: dict[int, ByteBpe] = {}


def _model(tokenizer_json: str) -> ByteBpe:
    """This worker's model, kept from task to task."""
    key = hash(tokenizer_json)
    if key not in _models:
        _models.clear()
        _models[key] = ByteBpe(tokenizer_json)
    return _models[key]


def bpe_encode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id`` and ``tokens``, the ids of the whole text as little-endian unsigned 32-bit
    integers.  Null texts count as empty and have no ids; other columns are ignored."""
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(spec.value)
        for batch in batches:
            for first, texts in text_slices(batch.column(1), SLICE_BYTES):
                ids, n = model.encode(texts.to_pylist())
                cuts = np.concatenate([[0], 4 * np.cumsum(n)]).astype(np.int32)
                tokens = pa.BinaryArray.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(cuts), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(n)), tokens], ["doc_id", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, tokens binary")


def bpe_decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ``tokens``, special tokens included."""
    spec = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)
    columns = encoded.columns

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(spec.value)
        for batch in batches:
            texts = [model.decode(np.frombuffer(t, "<u4")) for t in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*columns, "decoded"])

    return encoded.mapInArrow(decode, ", ".join(f"`{n}` {t}" for n, t in encoded.dtypes) + ", decoded string")
