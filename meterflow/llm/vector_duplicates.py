"""Groups of nearly parallel vectors, by product quantisation.

Vectors are scaled to length 1, where a cosine is a distance.  A coarse index assigns each to the
nearest of some centres, its list, and keeps what is left as codes: the nearest code word for
each part of the vector.  A vector is then compared with the codes of a list by adding up one
table entry per part, and only those that may be close enough are checked by their exact cosine.

Nothing close is missed.  Two close vectors in different lists lie on both sides of the plane
halfway between the centres, so one of them is at most half their distance from it and looks
into the other's list; and the distance to a vector differs from the one to its codes by at
most the error of the codes, which is kept.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import materialize
from .components import connected_components
from .hot_keys import look_up

SAMPLE = 16_384         # vectors that the index is fitted on
PER_LIST = 256          # vectors wanted in a list, while the sample allows so many lists
MOST_LISTS = 1024
PARTS, CODES = 8, 256
STEPS = 6
BLOCK = 2048            # vectors of a list that one task holds
QUERIES = 256           # vectors compared with a block at once
ROUNDING = 1e-6         # more than all distances are off by


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, row by row."""
    return np.maximum((x * x).sum(1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(1), 0)


def _centres(x: np.ndarray, n: int) -> np.ndarray:
    """Centres of up to ``n`` clusters of ``x``, by k-means from evenly spread rows."""
    centres = x[np.linspace(0, len(x) - 1, min(n, len(x))).astype(int)].copy()
    for _ in range(STEPS):
        near = _distances(x, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        size = np.bincount(near, minlength=len(centres))
        centres[size > 0] = sums[size > 0] / size[size > 0, None]
    return np.unique(centres, axis=0)


class Index:
    """Centres of the lists and code words for what is left of a vector."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.centres = _centres(sample, lists)
        self.cuts = np.linspace(0, sample.shape[1], min(PARTS, sample.shape[1]) + 1).astype(int)
        rest = sample - self.centres[_distances(sample, self.centres).argmin(1)]
        self.words = [_centres(rest[:, a:b], CODES) for a, b in self.parts()]
        self.apart = np.sqrt(_distances(self.centres, self.centres))

    def parts(self) -> Iterator[tuple[int, int]]:
        return zip(self.cuts, self.cuts[1:])

    def encode(self, x: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of vectors in their lists, and how far the codes are from them."""
        rest = x - self.centres[home]
        away = [_distances(rest[:, a:b], w) for (a, b), w in zip(self.parts(), self.words)]
        return np.stack([d.argmin(1) for d in away], 1).astype(np.uint8), np.sqrt(sum(d.min(1) for d in away))

    def tables(self, x: np.ndarray, at: int) -> list[np.ndarray]:
        """For each part, the squared distance of each vector to each code word in list ``at``."""
        rest = x - self.centres[at]
        return [_distances(rest[:, a:b], w) for (a, b), w in zip(self.parts(), self.words)]

    def visits(self, x: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """The home list of each vector, and which other lists it looks into for vectors within
        ``radius``."""
        away = _distances(x, self.centres)
        home = away.argmin(1)
        near = away - away[np.arange(len(x)), home][:, None] <= (radius + ROUNDING) * self.apart[home]
        near[np.arange(len(x)), home] = False
        return home, near


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _lists_of(index: Broadcast, radius: float) -> Callable:
    """A row for the home of each vector and one for each list that it visits."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                home, near = index.value.visits(_rows(batch.column("vector")), radius)
                row, at = np.nonzero(near)
                row, at = np.concatenate([np.arange(len(home)), row]), np.concatenate([home, at])
                yield pa.RecordBatch.from_arrays([batch.column("node").take(pa.array(row)), pa.array(home[row]), pa.array(at)], ["node", "home", "list"])
    return assign


class _Block:
    """Vectors of one list that others are compared with, and the links found so far."""

    def __init__(self, index: Index, at: int, radius: float, nodes: np.ndarray, vectors: np.ndarray, copies: np.ndarray, home: np.ndarray):
        self.index, self.at, self.radius, self.nodes, self.vectors, self.copies = index, at, radius, nodes, vectors, copies
        self.visits = index.visits(vectors, radius)[1]
        self.codes, self.error = index.encode(vectors, np.full(len(vectors), at))
        self.links = np.zeros(len(nodes), np.int64)
        self.group = np.arange(len(nodes))      # the first row known to be connected with each

    def compare(self, nodes: np.ndarray, vectors: np.ndarray, copies: np.ndarray, home: np.ndarray, least: float, own: int | None = None):
        """Links of some vectors with the block: (nodes, their numbers of links) and the links that
        connect what is newly connected.  ``own`` is the place of the vectors if they are rows of
        the block, which then only meet the rows before them."""
        away = sum(table[:, code] for table, code in zip(self.index.tables(vectors, self.at), self.codes.T))
        may = np.sqrt(away) <= self.radius + self.error + ROUNDING
        # Where both of a pair look into each other's list, only the list with the higher number counts.
        may &= ~(self.visits[:, home].T & (home > self.at)[:, None])
        if own is not None:
            may &= np.arange(len(self.nodes)) < own + np.arange(len(nodes))[:, None]
        q, r = np.flatnonzero(may.any(1)), np.flatnonzero(may.any(0))
        close = may[np.ix_(q, r)] & (vectors[q] @ self.vectors[r].T >= least)
        self.links[r] += copies[q] @ close
        found, edges = close @ self.copies[r], []
        for i in np.flatnonzero(found):
            groups = self.group[r[close[i]]]
            if own is not None:
                groups = np.append(groups, self.group[own + q[i]])
            first = groups.min()
            others = np.unique(groups[groups != first])
            if len(others):
                edges.extend((self.nodes[o], self.nodes[first]) for o in others)
                self.group[np.isin(self.group, others)] = first
            if own is None:
                edges.append((nodes[q[i]], self.nodes[first]))
        return nodes[q], found, edges


def _compare(index: Broadcast, least: float, radius: float) -> Callable:
    """Compare the guests of each block of a list with its members, which come first."""
    def rows(nodes: np.ndarray, links: np.ndarray, edges: list) -> pa.RecordBatch:
        a, b = (np.array(x, np.int64) for x in (zip(*edges) if edges else ([], [])))
        n, held = len(a), links > 0
        none = lambda k: pa.nulls(k, pa.int64())
        columns = [pa.concat_arrays([pa.array(nodes[held]), pa.array(a)]), pa.concat_arrays([pa.array(links[held]), none(n)]), pa.concat_arrays([none(held.sum()), pa.array(b)])]
        return pa.RecordBatch.from_arrays(columns, ["node", "links", "linked"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, members, block = None, [], None

        def settle() -> Iterator[pa.RecordBatch]:
            """All members of a block are known: compare them with each other."""
            nonlocal block
            block = _Block(index.value, key[0], radius, *(np.concatenate(x) for x in zip(*members)))
            for i in range(0, len(block.nodes), QUERIES):
                part = slice(i, i + QUERIES)
                yield rows(*block.compare(block.nodes[part], block.vectors[part], block.copies[part], np.full(len(block.nodes[part]), key[0]), least, i))

        for batch in batches:
            at, number, guest = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("list", "block", "guest"))
            data = [batch.column("node").to_numpy(), _rows(batch.column("vector")), batch.column("copies").to_numpy(), batch.column("home").to_numpy()]
            new = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (number[1:] != number[:-1]) | (guest[1:] != guest[:-1])]) if len(at) else []
            for i, j in zip(new, np.append(new[1:], len(at))):
                if key != (at[i], number[i]):
                    if members and block is None:
                        yield from settle()
                    if block:
                        yield rows(block.nodes, block.links, [])
                    key, members, block = (at[i], number[i]), [], None
                if not guest[i]:
                    members.append([x[i:j] for x in data])
                elif members:
                    if block is None:
                        yield from settle()
                    for k in range(i, j, QUERIES):
                        yield rows(*block.compare(*(x[k:min(k + QUERIES, j)] for x in data), least))
        if members and block is None:
            yield from settle()
        if block:
            yield rows(block.nodes, block.links, [])
    return compare


def _links(nodes: DataFrame, least: float, folder: str) -> DataFrame:
    """``node, links, linked`` for vectors of one length: numbers of links to be added up, and pairs
    that connect all that is connected."""
    spark, n = nodes.sparkSession, nodes.count()
    sample = nodes.orderBy(F.xxhash64("node")).limit(SAMPLE).select("vector").toPandas()["vector"]
    index = spark.sparkContext.broadcast(Index(np.stack(sample), max(1, min(n // PER_LIST, MOST_LISTS))))
    radius = math.sqrt(2 - 2 * least)
    lists = nodes.mapInArrow(_lists_of(index, radius), "node long, home long, list long").withColumn("guest", F.col("home") != F.col("list"))
    lists = materialize(lists, f"{folder}/lists")
    # A large list is cut into blocks.  Its members are guests of all blocks before their own.
    sizes = lists.filter("not guest").groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    lists = lists.join(F.broadcast(sizes), "list").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    last = F.when(F.col("guest"), F.col("blocks") - 1).otherwise(F.col("own"))
    lists = lists.withColumn("block", F.explode(F.sequence(F.lit(0), last))).withColumn("guest", F.col("guest") | (F.col("block") < F.col("own")))
    rows = lists.select("node", "home", "list", "block", "guest").join(nodes, "node")
    rows = rows.repartition("list", "block").sortWithinPartitions("list", "block", "guest")
    return rows.mapInArrow(_compare(index, least, radius), "node long, links long, linked long")


def link_vectors(vectors: DataFrame, column: str, least: float, folder: str) -> DataFrame:
    """``vec_id, n_links`` (other vectors with a cosine of ``least`` or more), ``component_id`` (the
    smallest ``vec_id`` that links lead to, itself included) and ``kept`` (whether it is that one)
    for every row of ``vectors``; other columns are ignored.

    Vectors that are null, empty or zero, or hold a null, NaN or infinite component, link with
    nothing; nor do vectors of different lengths.  Equal vectors are compared once but count
    each; a repeated ``vec_id`` is a vector like any other, and a null one is its own component
    unless it has links.

    The index is fitted on at most 16,384 vectors and holds all.  Pairs are counted where they
    are found and never listed.  Vectors of each length are linked in a run of their own, and
    steps are written under ``folder``."""
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    rows = vectors.select(F.col("vec_id").cast("long"), F.transform(column, lambda x: x.cast("double")).alias("vector"))
    # Scaled by the largest component first: squares neither vanish nor overflow.
    rows = rows.withColumn("largest", F.array_max(F.transform("vector", lambda x: F.abs(x))))
    usable = F.forall("vector", lambda x: x.isNotNull()) & (F.col("largest") > 0) & (F.col("largest") < float("inf"))
    rows = rows.withColumn("vector", F.when(usable, F.transform("vector", lambda x: x / F.col("largest"))))
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x / size)).withColumns({"h1": F.xxhash64("vector"), "h2": F.xxhash64(F.lit(1), "vector")})
    alone = F.col("vector").isNull()
    rows = materialize(rows.select("vec_id", "vector", "h1", "h2"), f"{folder}/vectors")
    same = rows.filter(~alone).groupBy("h1", "h2").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    nodes = materialize(same.withColumn("node", F.monotonically_increasing_id()), f"{folder}/nodes")

    found = [materialize(_links(nodes.filter(F.size("vector") == d).select("node", "vector", "copies"), least, f"{folder}/length-{d}"), f"{folder}/length-{d}/links")
             for d, in nodes.select(F.size("vector")).distinct().collect()]
    schema = "node long, links long, linked long"
    links = materialize(rows.sparkSession.createDataFrame([], schema), f"{folder}/no-links")
    for more in found:
        links = links.union(more)
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(links.filter("linked is not null").select(F.col("node").alias("a"), F.col("linked").alias("b")), f"{folder}/components")
    nodes = nodes.drop("vector").join(counts, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    nodes = materialize(nodes, f"{folder}/groups")
    first = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    nodes = look_up(nodes, first, ["root"]).select("h1", "h2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    linked = look_up(rows.filter(~alone).select("vec_id", "h1", "h2"), nodes, ["h1", "h2"]).select("vec_id", "n_links", "component_id")
    out = linked.union(rows.filter(alone).select("vec_id", F.lit(0).cast("long"), "vec_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
