"""Turning texts into token ids inside Spark tasks.

``WordEncoder`` gives the ids the ``tokenizers`` library gives for a whole text, but calls
the library once per distinct word and worker: most words of a corpus repeat, and a byte-pair
merge costs far more than a lookup.  It applies to tokenizers that drop white space, where a
text's ids are its words' ids in a row; for any other tokenizer whole texts are encoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20      # text encoded at once, which bounds a task's working memory
CACHED_WORDS = 600_000     # distinct words whose ids a worker keeps


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) parts of a text column of about ``slice_bytes`` each; null texts
    become empty.  A longer text is a part of its own."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + slice_bytes, "right")))
        yield first, texts.slice(first, last - first)
        first = last


def gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``flat[start : start + length]`` one after the other."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return flat[:0]
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1])]


# A word of Latin letters with at most one comma or full stop.  Where a tokenizer keeps such
# letters together, in lower case, its merges can run on them at once.
_PLAIN = re.compile("([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([.,]?)")
_LATIN = "".join(chr(c) for c in range(65, 256) if _PLAIN.fullmatch(chr(c)))


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies: itself if it
    is printable in Latin-1, else the next free one from U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class WordEncoder:
    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = self._ids("a \n b.") == self._ids("a") + self._ids("b.")
        letters = {b: c for c, b in byte_letters().items()}
        self.lower = {ord(c): "".join(letters[b] for b in c.lower().encode()) for c in _LATIN}
        self.tails = {t: tuple(self._ids(t)) for t in ("", ".", ",")}
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.plain = bool(normal and split) and [x for x, _ in split.pre_tokenize_str(normal.normalize_str(_LATIN + ".,"))] == [_LATIN.translate(self.lower), ".,"]
        self._forget()

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.pool, self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        ids: list[Sequence[int]] = [()] * len(words)
        other, merged = [], {}
        for i, word in enumerate(words):
            m = _PLAIN.fullmatch(word) if self.plain else None
            if not m:
                other.append(i)
                continue
            letters = m[1].lower() if word.isascii() else m[1].translate(self.lower)
            if letters not in merged:
                merged[letters] = tuple([t.id for t in self.tokenizer.model.tokenize(letters)])
            ids[i] = merged[letters] + self.tails[m[2]]
        for at in range(0, len(other), 50_000):
            part = other[at:at + 50_000]
            for i, e in zip(part, self.tokenizer.encode_batch_fast([words[i] for i in part], add_special_tokens=False)):
                ids[i] = e.ids
        n = np.fromiter(map(len, ids), np.int64, len(ids))
        self.slots.update(zip(words, range(len(self.slots), len(self.slots) + len(words))))
        self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(n) - n])
        self.lengths = np.concatenate([self.lengths, n])
        self.pool = np.concatenate([self.pool, np.fromiter(chain.from_iterable(ids), np.uint32, int(n.sum()))])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, number of ids of each text)."""
        if not self.by_word:
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            n = np.fromiter(map(len, ids), np.int64, len(ids))
            return np.fromiter(chain.from_iterable(ids), np.uint32, int(n.sum())), n
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.slots) > CACHED_WORDS:
            self._forget()
        self._learn([w for w in distinct if w not in self.slots])
        slot = np.fromiter(map(self.slots.__getitem__, distinct), np.int64, len(distinct))
        slot = slot[coded.indices.to_numpy()]
        n = self.lengths[slot]
        ends = np.concatenate([[0], np.cumsum(n)])
        offsets = words.offsets.to_numpy() - words.offsets[0].as_py()
        return gather(self.pool, self.starts[slot], n), np.diff(ends[offsets])


_encoders: dict[int, WordEncoder] = {}


def encoder(tokenizer_json: str) -> WordEncoder:
    """This worker's encoder for a tokenizer, kept from task to task."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def encoded(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """(keys, ids, ends) for parts of (key, text) batches: every text's ids followed by
    ``end_id``, all in a row, and where each text ends."""
    enc = encoder(tokenizer_json)
    for batch in batches:
        for first, texts in text_slices(batch.column(1)):
            ids, n = enc.encode(texts)
            ends = np.cumsum(n)
            yield batch.column(0).slice(first, len(texts)), np.insert(ids, ends, end_id), ends + np.arange(1, len(n) + 1)


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()
