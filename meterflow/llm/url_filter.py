"""Allowing and blocking pages by their address.

A pattern is literal text with ``*`` for any characters; ``||`` at its start means the start
of the host or of one of its labels, so ``||example.net/en/`` fits that site, its subdomains
and every page below ``/en/``.  Running every pattern on every address would cost rules times
pages.  Instead each rule is filed under its rarest whole word, as counted over all
addresses, and an address tries only the rules filed under its own words.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES_AT_ONCE = 100_000      # rules sent to every executor together
_WORD = re.compile("[0-9A-Za-z]+")


@dataclass(frozen=True)
class Rule:
    """``rank`` decides between fitting rules, then the longer pattern, then the earlier one."""
    pattern: str
    verdict: str
    rank: int = 0

    @property
    def name(self) -> str:
        return self.pattern.removeprefix("||")

    def regex(self) -> str:
        return (r"\A(?:[^/]*\.)?" if self.pattern.startswith("||") else "") + ".*".join(map(re.escape, self.name.split("*")))

    def words(self) -> list[str]:
        """Words that every fitting address holds whole: those with a sign on both sides."""
        start = 0 if self.pattern.startswith("||") else 1
        text = ("." if not start else "x") + self.name + "x"
        return [m[0] for m in _WORD.finditer(text) if text[m.start() - 1:m.start()] not in ("", "*")
                and text[m.end():m.end() + 1] not in ("", "*")]


def read_rules(path: str) -> list[Rule]:
    """Rules from a text file: a pattern on each line blocks, one after ``@@`` allows and
    outranks those that block.  Empty lines and lines from ``!`` on are comments."""
    with open(path, encoding="utf-8") as f:
        lines = [line.strip() for line in f]
    return [Rule(x.removeprefix("@@"), *(("allow", 1) if x.startswith("@@") else ("block",))) for x in lines if x and x[0] != "!"]


UNWANTED = read_rules(os.path.join(os.path.dirname(__file__), "unwanted_sites.txt"))


def split_url(pages: DataFrame) -> DataFrame:
    """Add ``host`` (after the first ``://``, A-Z lower-cased) and ``path`` (up to ``?`` or
    ``#``); both are empty where the address is null or has no ``://``."""
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract("url", parts, i), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), UPPER, LOWER), "path": part(2)})


def _rarest_words(pages: DataFrame, rules: Sequence[Rule]) -> list[str]:
    """The whole word of each rule that the fewest addresses hold; empty for a rule without one."""
    words = [r.words() for r in rules]
    known = sorted({w for ws in words for w in ws})
    if not known:
        return [""] * len(rules)
    asked = pages.sparkSession.createDataFrame(pd.DataFrame({"word": known}), "word string")
    seen = pages.select(F.explode(F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit("([0-9A-Za-z]+)"), 1))).alias("word"))
    count = {r["word"]: r["count"] for r in seen.groupBy("word").count().join(asked, "word", "left_semi").collect()}
    return [min(ws, key=lambda w: count.get(w, 0), default="") for ws in words]


def _best_rule(spark: SparkSession, rules: Sequence[Rule], filed: Sequence[str]) -> Callable[[Column], Column]:
    """A function giving the first of ``rules`` that fits an address, as name and verdict."""
    index: dict[str, list[int]] = {}
    for place, word in enumerate(filed):
        index.setdefault(word, []).append(place)      # "": tried on every address
    shared = spark.sparkContext.broadcast((index, [(r.regex(), r.name, r.verdict) for r in rules]))

    @F.pandas_udf("rule string, verdict string")
    def best(addresses: pd.Series) -> pd.DataFrame:
        index, rules = shared.value
        compiled: dict[int, re.Pattern[str]] = {}

        def fits(place: int, text: str) -> bool:
            if place not in compiled:
                compiled[place] = re.compile(rules[place][0], re.S)
            return compiled[place].search(text) is not None

        def first(text: str) -> tuple[str | None, str | None]:
            tried = sorted({p for w in {"", *_WORD.findall(text)} for p in index.get(w, ())})
            return next((rules[p][1:] for p in tried if fits(p, text)), (None, None))
        return pd.DataFrame([first(x) for x in addresses], columns=["rule", "verdict"], dtype="object")
    return best


def judge_urls(pages: DataFrame, rules: Sequence[Rule], folder: str, otherwise: str = "allow") -> DataFrame:
    """``page_id, host, path``, the best fitting ``rule`` (null if none fits) and its
    ``verdict``.  Every page gets a row; other columns are ignored.

    Executors hold ``RULES_AT_ONCE`` rules at a time.  A longer list is tried in parts, the
    best rules first; pages that a part leaves open go on to the next, through ``folder``."""
    pages = split_url(pages.select("page_id", "url")).drop("url")
    rules = sorted(rules, key=lambda r: (-r.rank, -len(r.name)))
    filed = _rarest_words(pages, rules)
    judged, left = [], pages
    for start in range(0, max(len(rules), 1), RULES_AT_ONCE):
        part = slice(start, start + RULES_AT_ONCE)
        found = left.withColumn("_best", _best_rule(pages.sparkSession, rules[part], filed[part])(F.concat("host", "path")))
        if part.stop < len(rules):
            found = materialize(found, f"{folder}/rules-{start}")
            judged.append(found.filter("_best.verdict is not null"))
            left = found.filter("_best.verdict is null").drop("_best")
        else:
            judged.append(found)
    return reduce(DataFrame.unionByName, judged).select(
        "page_id", "host", "path", F.col("_best.rule").alias("rule"), F.coalesce("_best.verdict", F.lit(otherwise)).alias("verdict"))
