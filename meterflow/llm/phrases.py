"""Phrases whose words come together more often than chance would have it, by language.

Every word opens a window of up to five words; only these longest windows are counted.  ROLLUP
over the window's words then adds them up for all their beginnings, so one count gives how often
each phrase of one to five words occurs.

Most windows are rare.  Two passes before therefore count pairs and triples of neighbours, and a
window ends before one that is too rare to lie in any phrase that is looked for: no wanted
count changes, and what is counted shrinks to windows of common parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import materialize
from .hot_keys import look_up
from .words import separators, words

WINDOW = 5
NAMES = [f"w{i}" for i in range(1, WINDOW + 1)]
WORDS = separators(b"\t", b",;:!?\n\v\f\r")      # a full stop ends a piece and stands for all other ends
WORDS_AT_ONCE = 1 << 20
KNOWN_WORDS = 1 << 20           # words whose numbers a task remembers
KEY_BITS = 40                   # of a hash that pairs and triples are counted by
LEAST_BITS, MOST_BITS = 20, 28  # a map of common parts has 2**20 to 2**28 bits, 32 MB at most
BITS_PER_PHRASE = 16
PART_BITS = 1 << 15             # in one part of the map, as Spark's bitmap functions make it
MIX = np.uint64(0x9E3779B97F4A7C15)     # an odd number whose products spread over all bits
SALTS = 256
EXACT = "decimal(17,0)"         # counts; 1000 times a product of two fits into 38 digits


class _Numbers(dict):
    """Numbers of words in the order in which they turn up; 0 is the end of a piece."""

    def __init__(self):
        super().__init__({b".": 0})
        self.names, self.hashes = [b""], [0]

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self.names)
        self.names.append(word)
        self.hashes.append(xxhash.xxh64_intdigest(word))
        return n


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, _Numbers]]:
    """Whole texts of a language as numbers of words, a million words or one long text at a time, cut
    into parts.  All but the last ``WINDOW - 1`` numbers of a part open a window."""
    numbers, held, size = _Numbers(), {}, 0

    def parts() -> Iterator[tuple[str, np.ndarray, _Numbers]]:
        for lang, texts in held.items():
            run = np.concatenate([*texts, np.zeros(WINDOW - 1, np.int32)])
            for i in range(0, len(run) - WINDOW + 1, WORDS_AT_ONCE):
                yield lang, run[i:i + WORDS_AT_ONCE + WINDOW - 1], numbers

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            for part in words(text.as_py(), WORDS, stops=True):
                held.setdefault(lang, []).append(np.fromiter(map(numbers.__getitem__, part), np.int32, len(part)))
                size += len(part)
            if lang in held:
                held[lang].append(np.zeros(1, np.int32))
            if size >= WORDS_AT_ONCE:
                yield from parts()
                held, size = {}, 0
                numbers = numbers if len(numbers) < KNOWN_WORDS else _Numbers()
    yield from parts()


class _Common:
    """Which short phrases are common enough to be part of one that is looked for: for each size a
    map of bits, in which a phrase has the place that its hash says."""

    def __init__(self, maps: dict[int, np.ndarray]):
        self.maps = maps

    def inside(self, lang: str, run: np.ndarray, numbers: _Numbers, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For phrases of 1 to ``size`` words from each place: whether they lie in one piece with all
        their known parts common, and their hashes."""
        hashes = np.array(numbers.hashes, np.uint64)[run]
        fits, key = run > 0, hashes + np.uint64(xxhash.xxh64_intdigest(lang))
        yield fits, key
        for k in range(2, size + 1):
            key = key[:-1] * MIX + hashes[k - 1:]
            key = (key ^ key >> np.uint64(32)) * MIX
            fits = fits[:-1] & fits[1:]
            if k in self.maps:
                held = self.maps[k]
                place = (key >> np.uint64(64 - int(len(held) * 8 - 1).bit_length())).astype(np.int64)
                fits = fits & (held[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
            yield fits, key


def _count_short(common: Broadcast, size: int) -> Callable:
    """Hashes of the phrases of ``size`` words whose shorter parts are common."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, run, numbers in _runs(batches):
            *_, (fits, key) = common.value.inside(lang, run, numbers, size)
            opens = len(run) - WINDOW + 1
            keys, n = np.unique(key[:opens][fits[:opens]] >> np.uint64(64 - KEY_BITS), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])
    return count


def _common_parts(texts: DataFrame, least: int, folder: str) -> Broadcast:
    """The maps of pairs and of triples found ``least`` times or more; by chance they also hold
    some others, which does no harm."""
    context, common = texts.sparkSession.sparkContext, _Common({})
    for size in (2, 3):
        keys = texts.mapInArrow(_count_short(context.broadcast(common), size), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
        keys = materialize(keys.filter(F.col("n") >= least).select("key"), f"{folder}/common-{size}")
        bits = min(max(LEAST_BITS, (keys.count() * BITS_PER_PHRASE).bit_length()), MOST_BITS)
        place = F.shiftrightunsigned("key", KEY_BITS - bits) + 1
        parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        found = np.zeros((1 << bits) // 8, np.uint8)
        for part, held in parts.collect():        # at most 32 MB
            at = (part - 1) * PART_BITS // 8
            found[at:at + PART_BITS // 8] = np.frombuffer(held, np.uint8)
        common = _Common({**common.maps, size: found})
    return context.broadcast(common)


def _count_windows(common: Broadcast) -> Callable:
    """Each part's distinct windows, padded with empty words, and how often it has them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, run, numbers in _runs(batches):
            opens = len(run) - WINDOW + 1
            columns = [np.where(fits[:opens], run[k:k + opens], 0) for k, (fits, _) in enumerate(common.value.inside(lang, run, numbers, WINDOW))]
            found = pa.table([c[columns[0] > 0] for c in columns], NAMES).group_by(NAMES, use_threads=False).aggregate([([], "count_all")]).combine_chunks()
            names = pa.array(numbers.names, pa.binary()).cast(pa.string())
            for batch in found.to_batches():
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(batch)), *(names.take(batch.column(c)) for c in NAMES), batch.column("count_all")], ["lang", *NAMES, "n"])
    return count


def count_phrases(docs: DataFrame, least: int, folder: str) -> DataFrame:
    """``lang, phrase, size, n``: how often each phrase of one to five words occurs, if ``least``
    times or more, and as the phrase of size 0 all words of the language.  See ``mine_phrases``."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    windows = texts.mapInArrow(_count_windows(_common_parts(texts, least, folder)), f"lang string, {', '.join(f'{c} string' for c in NAMES)}, n long")
    windows = windows.groupBy("lang", *NAMES).agg(F.sum("n").alias("n"))
    sums = windows.rollup("lang", *NAMES).agg(F.sum("n").alias("n"), F.grouping_id().alias("left_out"))
    sums = sums.withColumn("size", WINDOW - F.bit_count("left_out")).filter((F.col("size") >= 0) & ((F.col("size") == 0) | (F.col("n") >= least)))
    whole = F.coalesce(F.get(F.array(*NAMES), F.col("size") - 1) != "", F.lit(True))      # the rest are paddings
    return materialize(sums.filter(whole).select("lang", F.concat_ws(" ", *NAMES).alias("phrase"), "size", "n"), f"{folder}/phrases")


def mine_phrases(docs: DataFrame, best: int, folder: str, least: int = 100) -> DataFrame:
    """The ``best`` phrases of two to five words for each ``lang`` of ``docs`` (``lang``, ``text``;
    other columns are ignored): ``lang, rank, phrase, a, l, r, n, score``.

    Words are what spaces and tabs separate within pieces of text between ``.,;:!?`` and line
    ends; A-Z are lower-cased, and no phrase crosses pieces.  A phrase that occurs ``a`` times
    among ``n`` words, its parts before and after a cut ``l`` and ``r`` times, scores
    1000 * a * n / (l * r), rounded down, at its lowest-scoring cut (the first of equal ones).
    Phrases found less than ``least`` times are left out, and so are those that never occur
    outside one longer phrase.  Equal scores are ranked by ``a``, then by the phrase.

    Null texts are empty and a null language is ``und``; repeated rows count each.  Counts are
    exact for up to 10**17 words of a language.  Steps are written under ``folder``."""
    counts = count_phrases(docs, least, folder)
    found = counts.filter("size >= 2")
    words_of = F.split("phrase", " ", -1)
    part = lambda start, length: F.array_join(F.slice(words_of, start, length), " ")

    # Phrases inside a longer one that is as frequent.
    places = F.expr("flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> struct(i, k))))")
    inner = found.filter("size >= 3").select("lang", "phrase", "n", F.explode(places).alias("x")).select("lang", part(F.col("x.i"), F.col("x.k")).alias("phrase"), "n")
    longest = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    found = found.join(longest, ["lang", "phrase"], "left").filter("longer is null or longer < n").drop("longer")

    cuts = found.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", F.col("phrase").alias("whole"), F.col("n").alias("a"), "k", part(F.lit(1), F.col("k")).alias("phrase"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    known = counts.filter("size >= 1").select("lang", "phrase", "n")
    cuts = look_up(materialize(cuts, f"{folder}/cuts"), counts.filter("size = 0").select("lang", "n"), ["lang"])
    cuts = look_up(cuts, known.withColumnRenamed("n", "l"), ["lang", "phrase"]).drop("phrase").withColumnRenamed("rest", "phrase")
    cuts = look_up(materialize(cuts, f"{folder}/first-parts"), known.withColumnRenamed("n", "r"), ["lang", "phrase"])
    score = F.expr(f"cast(1000 as decimal(4,0)) * cast(a as {EXACT}) * cast(n as {EXACT}) div (cast(l as {EXACT}) * cast(r as {EXACT}))")
    scored = cuts.withColumn("score", score).groupBy("lang", "whole", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = scored.select("lang", F.col("whole").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    salted = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).orderBy(*order)
    ahead = scored.withColumn("rank", F.row_number().over(salted)).filter(F.col("rank") <= best)      # so that no task ranks a whole language
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
