"""Packing documents into training sequences of a fixed number of tokens.

Bin packing needs only the lengths, and there are at most ``capacity`` of them.  So Spark
counts the pieces of each length, the plan is made on that histogram, and every piece finds
its place by its rank among the pieces of its length.  The plan's size depends on the
capacity, never on the number of documents.

The plan first applies Martello and Toth's dominance reduction.  For the longest piece left
it looks for a set of partners that is at least as good as any other set that fits: such a
sequence is fixed for good, and the instance shrinks.  What no such set settles is packed by
best fit, longest pieces first.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import materialize
from .tokens import encoded

Pattern = tuple[int, dict[int, int]]    # (number of sequences, pieces of each length in one of them)
PIECE = "doc_id long, piece int, start long, length long, tokens binary"
GROUP_ROWS = 1_000_000


def cut_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int) -> DataFrame:
    """The token ids of every document (``doc_id``, ``text``; null text: empty) and
    ``end_id``, cut into pieces of ``capacity`` ids only where they are more: ``doc_id, piece,
    start, length, tokens`` (ids as little-endian unsigned 32-bit integers)."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids, ends in encoded(batches, tokenizer.value, end_id):
            begins = np.concatenate([[0], ends[:-1]])
            pieces = -(-(ends - begins) // capacity)
            row = np.repeat(np.arange(len(ends)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, (ends - begins)[row] - start)
            cuts = np.concatenate([[0], 4 * np.cumsum(length)]).astype(np.int32)
            tokens = pa.BinaryArray.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(cuts), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays([keys.take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), tokens],
                                             ["doc_id", "piece", "start", "length", "tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECE)


class _Lengths:
    """The pieces that are left, as counts of their lengths."""

    def __init__(self, counts: Mapping[int, int]):
        self.count = {w: n for w, n in counts.items() if n > 0}
        self.sorted = sorted(self.count)

    def take(self, w: int, n: int) -> None:
        self.count[w] -= n
        if not self.count[w]:
            del self.count[w]
            del self.sorted[bisect_left(self.sorted, w)]

    def largest(self, room: int) -> int | None:
        i = bisect_right(self.sorted, room)
        return self.sorted[i - 1] if i else None

    def smallest(self, n: int) -> int:
        """Total length of the n shortest pieces (beyond any room if there are fewer)."""
        total = 0
        for w in self.sorted:
            k = min(n, self.count[w])
            total, n = total + k * w, n - k
            if not n:
                return total
        return 1 << 62


def _dominant(left: _Lengths, room: int) -> list[int] | None:
    """Partners for a sequence with ``room`` left that dominate every other set that fits:
    each piece of the other set has a place of its own in them that is long enough."""
    a = left.largest(room)
    if a is None:
        return []
    if a == room or left.smallest(2) > room:
        return [a]        # it fills the room, or nothing fits beside any partner
    if left.smallest(3) <= room:
        return None
    # At most two partners fit.  The shorter one of any fitting pair is at most d.
    d = None
    for c in left.sorted[:bisect_right(left.sorted, room)]:
        if 2 * c <= room and left.count[c] >= 2:
            d = c
        else:
            i = bisect_right(left.sorted, c)
            if i < len(left.sorted) and c + left.sorted[i] <= room:
                d = c
    if d is None:
        return [a]
    left.take(a, 1)
    b = left.largest(room - a)
    left.count[a] = left.count.get(a, 0) + 1
    if left.count[a] == 1:
        insort(left.sorted, a)
    return [a, b] if b is not None and b >= d else None


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Sequences that hold all pieces, from the number of pieces of each length."""
    if any(w < 1 or w > capacity for w in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    left, plan = _Lengths(counts), []
    for w in sorted(left.count, reverse=True):
        while w in left.count:
            n = left.count[w]
            left.take(w, 1)
            partners = _dominant(left, capacity - w)
            left.count[w] = n
            if n == 1:
                insort(left.sorted, w)
            if partners is None:      # left for best fit
                break
            content: dict[int, int] = {}
            for x in (w, *partners):
                content[x] = content.get(x, 0) + 1
            times = min(left.count[x] // k for x, k in content.items())
            for x, k in content.items():
                left.take(x, k * times)
            plan.append((times, content))
    return plan + _best_fit([(w, left.count[w]) for w in reversed(left.sorted)], capacity)


def _best_fit(pieces: list[tuple[int, int]], capacity: int) -> list[Pattern]:
    """Best fit over (length, count) in descending order of length; open sequences with the
    same room are handled together."""
    rooms: list[int] = []
    by_room: dict[int, list[tuple[int, dict[int, int]]]] = {}

    def put(room: int, n: int, content: dict[int, int]) -> None:
        if n:
            if room not in by_room:
                insort(rooms, room)
            by_room.setdefault(room, []).append((n, content))

    for w, n in pieces:
        while n:
            i = bisect_left(rooms, w)
            if i < len(rooms):
                room = rooms[i]
                bins, content = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room], rooms[i]
            else:
                room, bins, content = capacity, -(-n // (capacity // w)), {}
            each = room // w
            full = min(bins, n // each)
            put(room - each * w, full, {**content, w: content.get(w, 0) + each})
            n -= full * each
            bins -= full
            if n and bins:            # fewer than fill one more
                put(room - n * w, 1, {**content, w: content.get(w, 0) + n})
                n, bins = 0, bins - 1
            put(room, bins, content)
    return [x for same in by_room.values() for x in same]


def pack(pieces: DataFrame, capacity: int, folder: str) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``:
    every sequence is filled from 0 without a gap and never beyond ``capacity``.  Other
    columns pass through; pieces are written under ``folder`` first, so that they are made
    once.  No pieces give no sequences."""
    keys = ["doc_id", "piece"]
    pieces = materialize(pieces, f"{folder}/pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}    # capacity rows at most
    plan = plan_sequences(counts, capacity)

    # Slots of a length: runs of equal sequences, each with `each` pieces of that length.
    slots: dict[str, list[int]] = {k: [] for k in ("length", "first", "sequence", "offset", "each")}
    taken: dict[int, int] = {}
    sequence = 0
    for times, content in plan:
        offset = 0
        for w, each in content.items():
            for k, v in zip(slots, (w, taken.get(w, 0), sequence, offset, each)):
                slots[k].append(v)
            taken[w] = taken.get(w, 0) + times * each
            offset += w * each
        sequence += times
    table = pd.DataFrame(slots, dtype="int64").sort_values(["length", "first"])
    by_length = {w: tuple(x[c].to_numpy() for c in ("first", "sequence", "offset", "each")) for w, x in table.groupby("length")}
    shared = pieces.sparkSession.sparkContext.broadcast(by_length)

    # Rank among the pieces of a length, by parts: a length may hold most of the rows.
    parts = max(256, max(counts.values(), default=0) // GROUP_ROWS)
    part = F.pmod(F.xxhash64(*keys), F.lit(parts))
    ranked = pieces.withColumn("_part", part).withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_part").orderBy(*keys)) - 1)
    sizes = pieces.groupBy("length", part.alias("_part")).count()
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    ranked = ranked.join(sizes, ["length", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_before"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((2, len(length)), np.int64)
        w, r = length.to_numpy(), rank.to_numpy()
        order = np.argsort(w, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(w[order])) + 1) if len(w) else []:
            first, sequence, offset, each = shared.value[w[rows[0]]]
            i = np.searchsorted(first, r[rows], "right") - 1
            k = r[rows] - first[i]
            out[0, rows], out[1, rows] = sequence[i] + k // each[i], offset[i] + k % each[i] * w[rows[0]]
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    placed = ranked.withColumn("_at", place("length", "_rank"))
    return placed.select(*pieces.columns, "_at.sequence_id", "_at.offset")
