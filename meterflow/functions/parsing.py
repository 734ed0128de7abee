"""Lenient typing of text fields as the ingest paths read them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .timefn import col_of

INT_RE = r"^[+-]?\d+$"
NUM_RE = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# ok readings per ingest profile (lower-cased text)
RUN_TRUE = ["1", "true", "yes", "ok"]       # run bodies: true only for these
BULK_FALSE = ["false", "0", "no"]           # bulk bodies and day files: false only for these
MAPPING_TRUE = ["1", "true", "yes"]
MAPPING_FALSE = ["0", "false", "no", "inactive"]
PATCH_TRUE = ["true", "1", "yes", "on"]
PATCH_FALSE = ["false", "0", "no", "off"]


def blank_to_null(c: Column | str) -> Column:
    x = col_of(c)
    return F.when(x != "", x)


WHITESPACE = " \t\n\r\f\u000b"


def trim_ws(c: Column | str) -> Column:
    """Trim white space (blank, tab, line breaks, form feed, vertical tab) from both ends."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def lenient_int(c: Column | str) -> Column:
    x = col_of(c)
    return F.when(x.rlike(INT_RE), x.try_cast("int"))



def lenient_double(c: Column | str) -> Column:
    """Decimal number text -> double; blank, malformed, NaN or infinite -> NULL."""
    x = col_of(c)
    v = F.when(x.rlike(NUM_RE), x.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def ok_false_only_for(c: Column | str, false_words: list[str] = BULK_FALSE) -> Column:
    """True unless the lower-cased text is one of ``false_words`` (NULL counts as true)."""
    x = F.lower(col_of(c))
    return ~F.coalesce(x.isin(*false_words), F.lit(False))


def ok_true_only_for(c: Column | str, true_words: list[str] = RUN_TRUE) -> Column:
    x = F.lower(col_of(c))
    return F.coalesce(x.isin(*true_words), F.lit(False))


def split_host_port(c: Column | str) -> tuple[Column, Column]:
    """'host:port' with exactly one colon and an integer port -> (host, port), else NULLs."""
    x = col_of(c)
    valid = x.rlike(r"^[^:]*:[+-]?\d+$") & (F.size(F.split(x, ":")) == 2)
    host = F.substring_index(x, ":", 1)
    port = F.substring_index(x, ":", -1).try_cast("int")
    valid = valid & port.isNotNull() & (host != "")
    return F.when(valid, host), F.when(valid, port)


def base_name(c: Column | str) -> Column:
    """Text after the last slash."""
    return F.substring_index(col_of(c), "/", -1)
