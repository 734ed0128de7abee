"""Counts over whole texts, as DataFrame expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "[ \\t-\\r]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _covered(starts: Column) -> Column:
    """Words covered by windows that begin at the given ascending places."""
    gaps = F.transform(starts, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - p, F.lit(WINDOW))))
    return F.aggregate(gaps, F.lit(0), lambda a, b: a + b)


def measure_texts(docs: DataFrame, words: str | None = None) -> DataFrame:
    """``docs`` with ``n_words`` (runs without ASCII white space), ``word_chars`` (characters in
    them), ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that
    equal an earlier line) and ``n_repeat_words`` (words in 5-word windows found twice or more).
    A null text counts as empty.  ``words`` names a column for the words themselves.

    A window is known by a 64-bit hash.  Only texts with an equal pair are searched for where
    the windows lie, by sorting them, so a text of n words costs at most n log n steps."""
    text = F.coalesce("text", F.lit(""))
    out = docs.withColumns({
        "_words": F.filter(F.split(text, SPACE), lambda w: w != ""),
        "_lines": F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\t-\\r]")),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long")})
    out = out.withColumns({
        "n_words": F.size("_words").cast("long"), "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_hashes": F.transform("_words", lambda w: F.xxhash64(w))})
    window = lambda i: F.xxhash64(*(F.get("_hashes", i + k) for k in range(WINDOW)))
    places = F.when(F.col("n_words") >= WINDOW, F.sequence(F.lit(0), F.size("_hashes") - WINDOW)).otherwise(F.array().cast("array<int>"))
    out = out.withColumn("_windows", F.transform(places, window))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    out = out.withColumn("_sorted", F.when(repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda x, k: F.coalesce(F.get("_sorted", k + 1).h == x.h, F.lit(False)) | ((k > 0) & F.coalesce(F.get("_sorted", k - 1).h == x.h, F.lit(False)))
    out = out.withColumn("_starts", F.sort_array(F.transform(F.filter("_sorted", same), lambda x: x.i)))
    out = out.withColumn("n_repeat_words", F.coalesce(_covered(F.col("_starts")), F.lit(0)).cast("long"))
    return out.select(*docs.columns, *MEASURES, *([F.col("_words").alias(words)] if words else []))
