"""Quality rules whose cutoffs are proven on labelled documents.

A rule rejects texts with too much of something: symbols, repeated lines, repeated passages,
overlong words.  Cutoffs are used only if labelled documents show, at the confidence asked
for, that all of them together reject few good documents: with n good ones of which k would
go, an exact binomial test must rule out a true share above the risk.  This holds in each
class of text length by itself.

The tests follow a sequence from no cutoff to ever stricter ones and end at the first that
fails.  Bad documents alone set the sequence, so the good ones test it unseen, and a wrong
proof needs the first cutoffs over the risk to pass: trying many cutoffs costs no test level.
The sequence of all rules has nearly the whole level of its class; sequences that leave out
some rules share the rest, so that with more labels a harmful rule does not stop the others.
Of the proven cutoffs those that separate the labels best are taken; with fewer than 203 good
documents in a class none can be proven.

Documents are measured and judged by DataFrame expressions alone.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text_measures import measure_texts

RISK = 0.02          # share of good documents that all rules together may reject in a class
CONFIDENCE = 0.95
LENGTH_CLASSES = (0, 200, 1000)      # fewest words of each class
ALL_RULES_LEVEL = 0.995              # share of the test level for the sequence of all rules

# What each rule measures, in hundredths of its base, and the cutoffs it may get.
RULES: dict[str, tuple[str, str, tuple[int, ...]]] = {
    "symbols": ("n_symbols", "n_words", (2, 5, 10, 20, 30, 50, 100)),
    "repeated lines": ("n_dup_lines", "n_words", (1, 2, 5, 10)),
    "repeated words": ("n_repeat_words", "n_words", (5, 10, 15)),
    "long words": ("word_chars", "n_words", (700, 800, 900, 1000, 1200, 1500)),
}


@dataclass(frozen=True)
class Cutoff:
    length_class: int
    rule: str
    cutoff: int


def base_failed() -> Column:
    """Too short to judge, or over a fifth of it repeats."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _length_class() -> Column:
    out = F.lit(0)
    for i, fewest in enumerate(LENGTH_CLASSES[1:], 1):
        out = F.when(F.col("n_words") >= fewest, i).otherwise(out)
    return out


def _over(rule: str, cutoff: int) -> Column:
    measure, base, _ = RULES[rule]
    return 100 * F.col(measure) > cutoff * F.col(base)


def chance_of_so_few(k: int, n: int, share: float) -> float:
    """Probability of at most k hits in n trials, each with chance ``share``."""
    if k >= n:
        return 1.0
    total, i = 0.0, k
    while i >= 0:
        term = math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(share) + (n - i) * math.log1p(-share))
        total += term
        if i < n * share and term < total * 1e-12:      # the rest falls off ever faster
            break
        i -= 1
    return min(total, 1.0)


def _rejected(counts: dict[tuple[int, ...], int], cutoffs: Sequence[float]) -> int:
    """Documents over any of ``cutoffs`` (one a rule), from counts by the highest cutoff of each rule that they are over."""
    return sum(n for highest, n in counts.items() if any(h >= c for h, c in zip(highest, cutoffs)))


def stricter_and_stricter(bad: dict[tuple[int, ...], int], rules: Collection[str]) -> Iterator[tuple[float, ...]]:
    """Cutoffs of all rules (infinite: unused, as those not in ``rules``), each stricter than
    those before.  The rule that rejects the most further ``bad`` documents comes first, from
    its loosest cutoff on."""
    now = [math.inf] * len(RULES)
    while True:
        found, best = _rejected(bad, now), None
        for i, (rule, (_, _, cutoffs)) in enumerate(RULES.items()):
            for c in sorted(cutoffs, reverse=True):
                if rule in rules and c < now[i] and (n := _rejected(bad, [*now[:i], c, *now[i + 1:]])) > found:
                    found, best = n, (i, c)
        if not best:
            return
        i, strictest = best
        for c in sorted(list(RULES.values())[i][2], reverse=True):
            if strictest <= c < now[i]:
                now[i] = c
                yield tuple(now)


def choose_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = RISK, confidence: float = CONFIDENCE) -> list[Cutoff]:
    """Cutoffs proven on the ``measured`` documents (``doc_id`` and their measures) that
    ``labels`` marks with ``quality`` 1 (good) or 0.  Null labels and unknown documents are
    left out; a document labelled both ways counts as bad."""
    labels = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    known = measured.join(labels, "doc_id").filter(~base_failed())
    good = F.col("quality") == 1
    highest = F.array(*(F.greatest(F.lit(0), *(F.when(_over(rule, c), c) for c in cutoffs)) for rule, (_, _, cutoffs) in RULES.items()))
    counts = known.groupBy(_length_class().alias("class"), highest.alias("highest")).agg(
        F.count_if(good).alias("good"), F.count_if(~good).alias("bad")).collect()      # at most a row per class and combination of cutoffs
    level = (1 - confidence) / len(LENGTH_CLASSES)
    some = [rules for n in range(len(RULES) - 1, 0, -1) for rules in combinations(RULES, n)]
    sequences = [(tuple(RULES), level * ALL_RULES_LEVEL), *((rules, level * (1 - ALL_RULES_LEVEL) / len(some)) for rules in some)]
    out = []
    for length_class in range(len(LENGTH_CLASSES)):
        rows = [r for r in counts if r["class"] == length_class]
        good_counts, bad = ({tuple(r["highest"]): r[q] for r in rows} for q in ("good", "bad"))
        most, best = 0, ()
        for rules, its_level in sequences:
            for cutoffs in stricter_and_stricter(bad, rules):
                wrong = _rejected(good_counts, cutoffs)
                if chance_of_so_few(wrong, sum(good_counts.values()), risk) > its_level:
                    break
                if (gain := _rejected(bad, cutoffs) - wrong) > most:
                    most, best = gain, cutoffs
        out += [Cutoff(length_class, rule, int(c)) for rule, c in zip(RULES, best) if c < math.inf]
    return out


def keeps(cutoffs: list[Cutoff]) -> Column:
    """Whether a measured document passes the base rules and the cutoffs of its length class."""
    out = ~base_failed()
    for c in cutoffs:
        out = out & ~((_length_class() == c.length_class) & _over(c.rule, c.cutoff))
    return out


def keep_good(docs: DataFrame, cutoffs: list[Cutoff]) -> DataFrame:
    """The documents (``text`` and any other columns) that pass, with their measures."""
    # A filter on a row number stays above the measures; pushed below, it would repeat them.
    rows = measure_texts(docs).withColumn("_row", F.monotonically_increasing_id())
    return rows.filter((F.col("_row") >= 0) & keeps(cutoffs)).drop("_row")
