"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import materialize
from .hot_keys import look_up


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node it knows."""
    both = edges.select("a", "b").union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return look_up(both, least, ["a"]).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = look_up(down, least, ["a"]).filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node of ``edges``
    (``a``, ``b``: 64-bit integers, a <> b, any direction, repeats allowed).

    Large-star and small-star steps alternate until nothing changes, which takes a number of
    rounds that grows with the logarithm of the graph.  Each round writes its edges under
    ``folder``, so a lost executor costs one round at most.  A node with many links is no
    burden: its smallest neighbour is found before the shuffle and sent to where its links are."""
    state, before, i = materialize(edges.select("a", "b").distinct(), f"{folder}/edges-0"), None, 0
    while True:
        now = tuple(state.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(2**31)))).first())
        if now == before:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                state.select("b", "b").distinct())
        before, i = now, i + 1
        stars = materialize(_large_star(state), f"{folder}/stars-{i}")
        state = materialize(_small_star(stars), f"{folder}/edges-{i}")
