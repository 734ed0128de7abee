"""Groups of nearly equal documents by SimHash.

Each document has a 64-bit fingerprint, the majority vote of the hashes of its word shingles.
Fingerprints that differ in at most ``max_bits`` bits are linked, and linked documents form a
group.  Pairs are found by the pigeonring principle.  With the bits cut into ``max_bits + 1``
segments in a ring, the differences of any close pair are so spread that from some segment on
every chain of l segments has at most l * max_bits / (max_bits + 1) of them: none in the first,
at most one in the first two, and so on.  So one segment is equal, and so are some halves of the
next two, which gives exact keys to bring pairs together; the longer chains then prune before
all bits are compared.

Only distinct fingerprints are compared, so copies cost nothing.  Within a key fingerprints
are not paired with each other: a search spreads from one to all that it links to and takes
them out, and returns just the links that hold the group together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import materialize
from .components import connected_components
from .hot_keys import look_up
from .words import separators, words

BITS = 64
SEED = 42
NO_ID = -2**63
VOTES_AT_ONCE = 1 << 16
SPACES = separators(b"\t\n\v\f\r")
_hash = partial(xxhash.xxh64_intdigest, seed=SEED)


def _votes(shingles: Iterable[bytes]) -> tuple[np.ndarray, int]:
    """How many of the shingles' hashes have each bit, and their number."""
    votes, n = np.zeros(BITS, np.int64), 0
    for some in batched(map(_hash, shingles), VOTES_AT_ONCE):
        votes += np.unpackbits(np.array(some, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(some)
    return votes, n


def fingerprint(text: str | None, shingle_words: int) -> int:
    """A bit is 1 where it is 1 in over half of the shingles' hashes, repeats included.  Words
    are separated by ASCII white space and A-Z count as a-z; a shorter text is one shingle, and
    one without words has fingerprint 0.  A long text is read in parts."""
    votes, n, last = np.zeros(BITS, np.int64), 0, []
    for part in words(text, SPACES):
        found = last + part
        more, number = _votes(map(b" ".join, zip(*(found[i:] for i in range(shingle_words)))))
        votes, n, last = votes + more, n + number, found[max(len(found) - shingle_words + 1, 0):]
    if not n and last:
        votes, n = _votes([b" ".join(last)])
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``text_hash`` (tells rows of a repeated id apart) and ``fp``, the fingerprint
    as a signed 64-bit integer.  Null texts have no words."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(fps.view(np.int64))], ["doc_id", "text_hash", "fp"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    return rows.mapInArrow(make, "doc_id long, text_hash long, fp long")


def _mask(low: int, high: int) -> int:
    return (1 << high) - (1 << low)


class _Ring:
    """The segments' chains for a distance, as bit masks."""

    def __init__(self, max_bits: int):
        m = max_bits + 1
        cuts = [BITS * i // m for i in range(m + 1)]
        segments = [_mask(a, b) for a, b in zip(cuts, cuts[1:])]
        self.keys, self.chains = [], []
        for i in range(m):
            chains, total = [], 0
            for length in range(1, m + 1):
                total |= segments[(i + length - 1) % m]
                chains.append((np.uint64(total), length * max_bits // m))
            following = [(i + k) % m for k in range(1, min(m, 3))]
            halves = [half for k in following for half in (_mask(cuts[k], (cuts[k] + cuts[k + 1]) // 2), _mask((cuts[k] + cuts[k + 1]) // 2, cuts[k + 1]))]
            # As many halves differ as the chain allows; but in the first segment no more than its own chain does.
            for differ in combinations(range(len(halves)), (len(following) + 1) * max_bits // m):
                if sum(k < 2 for k in differ) <= 2 * max_bits // m:
                    self.keys.append(segments[i] | sum(half for k, half in enumerate(halves) if k not in differ))
                    self.chains.append(chains)

    def close(self, slot: int, difference: np.ndarray) -> np.ndarray:
        """Which differences keep within the budget of every chain; the last has all bits."""
        at = np.arange(len(difference))
        for mask, budget in self.chains[slot]:
            at = at[np.bitwise_count(difference[at] & mask) <= budget]
        return at


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _group_links(ring: _Ring, slot: int, fps: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected among fingerprints with an equal key."""
    left = fps
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            x = reached.pop()
            near = ring.close(slot, left ^ x)
            if len(near):
                found = left[near]
                yield np.full(len(found), x), found
                reached.extend(found)
                left = np.delete(left, near)


def links(fps: DataFrame, max_bits: int) -> DataFrame:
    """``a``, ``b``: enough pairs of close fingerprints to connect all that are connected by
    pairs of at most ``max_bits`` different bits.  ``fps`` has distinct values ``fp``."""
    ring = _Ring(max_bits)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), np.int64)

        def found(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            slot, key, fp = rows[0], rows[1], rows[2].view(np.uint64)
            starts = np.flatnonzero(np.concatenate([[True], (slot[1:] != slot[:-1]) | (key[1:] != key[:-1])])) if len(slot) else np.zeros(0, int)
            size = np.diff(np.append(starts, len(slot)))
            pairs = []
            two = starts[size == 2]
            for s in np.unique(slot[two]):
                at = two[slot[two] == s]
                at = at[ring.close(s, fp[at] ^ fp[at + 1])]
                pairs.append((fp[at], fp[at + 1]))
            for i, n in zip(starts[size > 2], size[size > 2]):
                pairs.extend(_group_links(ring, slot[i], fp[i:i + n]))
            if pairs:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*pairs))
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        for batch in batches:
            rows = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            # The last key may go on in the next batch.
            last = np.flatnonzero((rows[0] != rows[0, -1]) | (rows[1] != rows[1, -1])) if rows.shape[1] else []
            cut = last[-1] + 1 if len(last) else 0
            yield from found(rows[:, :cut])
            rest = rows[:, cut:]
        yield from found(rest)

    keys = F.explode(F.array(*(F.struct(F.lit(i).cast("long").alias("slot"), F.col("fp").bitwiseAND(F.lit(_signed(k))).alias("key")) for i, k in enumerate(ring.keys))))
    rows = fps.select(keys.alias("k"), "fp").select("k.slot", "k.key", "fp")
    return rows.repartition("slot", "key").sortWithinPartitions("slot", "key").mapInArrow(search, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int, max_bits: int, folder: str) -> DataFrame:
    """For every document (``doc_id``, ``text``; other columns are ignored): ``doc_id,
    text_hash, fp``, ``root`` (the same for all documents of a group) and ``component_id``,
    the smallest id in the group.  Steps are written under ``folder``.

    Null texts count as empty, and all texts without a word are alike.  Repeated rows are
    members like any other; an id whose rows differ belongs to the group of each of them."""
    docs = materialize(fingerprints(docs, shingle_words), f"{folder}/fingerprints")
    distinct = docs.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(links(distinct.select("fp"), max_bits), f"{folder}/components")
    groups = distinct.join(roots, distinct["fp"] == roots["node"], "left").select("fp", F.coalesce("root", "fp").alias("root"), "first_id")
    groups = materialize(groups, f"{folder}/groups")
    first = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = materialize(look_up(groups.drop("first_id"), first, ["root"]), f"{folder}/members")
    return look_up(docs, groups, ["fp"]).select("doc_id", "text_hash", "fp", "root", "component_id")


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """One document of each of the ``groups`` made from ``docs``, with all its columns: the one
    with the smallest id.  Of repeated rows one stays."""
    number = lambda c: F.coalesce(F.col(c).cast("long"), F.lit(NO_ID))
    stays = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("root", number("doc_id").alias("_near_id")).agg(F.min("text_hash").alias("_near_hash"))
    rows = docs.withColumns({"_near_id": number("doc_id"), "_near_hash": F.xxhash64("text")}).join(stays.select("_near_id", "_near_hash").distinct(), ["_near_id", "_near_hash"], "left_semi")
    once = F.row_number().over(Window.partitionBy("_near_id", "_near_hash").orderBy("_near_hash"))
    return rows.withColumn("_near_copy", once).filter("_near_copy = 1").select(*docs.columns)
