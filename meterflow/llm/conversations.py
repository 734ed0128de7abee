"""Formatting conversations as training text, with a mask of what the model should learn."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .templates import compile_template

# Marks of the default template: start of a turn, end of its role, end of its text.
TURN, SAYS, END = "<turn>", "<says>", "</turn>"
TEMPLATE = (
    f"{{% for message in messages %}}{TURN}{{{{ message.role | escape }}}}{SAYS}"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    f"{{% else %}}{{{{ message.text | escape }}}}{{% endif %}}{END}\n{{% endfor %}}")

_MARK = re.compile("|".join(f"{re.escape(m[0])}(?={re.escape(m[1:])})" for m in (TURN, SAYS, END)))
_TURNS = re.compile(f"{TURN}(.*?){SAYS}(.*?){END}\n", re.S)


def escape(text: str | None) -> str:
    """``text`` without any of the template's marks: a backslash splits each, and backslashes
    are doubled.  ``unescape`` gives the text back."""
    return _MARK.sub(lambda m: m[0] + "\\", (text or "").replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per ``conv_id`` from rows ``conv_id, turn, role, text`` (others are ignored):
    ``formatted`` and ``spans``, the character ranges the model learns to write.

    Turns are in order of ``turn`` (nulls first); equal ones are ordered by role and text and
    all kept.  Null roles and texts are empty.  Rows without a ``conv_id`` form one
    conversation.  A conversation is one text, so it must fit into a row."""
    columns = [F.col("turn").alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))]
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("messages"))

    @F.pandas_udf("formatted string, spans array<struct<start: int, end: int>>")
    def render(messages: pd.Series) -> pd.DataFrame:
        run = compile_template(template, {"escape": escape})
        done = [run({"messages": list(m)}) for m in messages]
        return pd.DataFrame({"formatted": [t for t, _ in done], "spans": [[{"start": a, "end": b} for a, b in s] for _, s in done]})

    rows = rows.select("conv_id", F.transform("messages", lambda m: F.struct(m.role.alias("role"), m.text.alias("text"))).alias("m"))
    return rows.withColumn("r", render("m")).select("conv_id", "r.formatted", "r.spans")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """The conversations back from text made by the default template: ``turns`` (role and text
    of each) and ``learned``, all text under the mask, both unescaped."""
    @F.pandas_udf("turns array<struct<role: string, text: string>>, learned string")
    def read(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        turns = [[{"role": unescape(r), "text": unescape(t)} for r, t in _TURNS.findall(x)] for x in text]
        learned = ["".join(unescape(x[s["start"]:s["end"]]) for s in m) for x, m in zip(text, spans)]
        return pd.DataFrame({"turns": turns, "learned": learned})

    return formatted.withColumn("r", read("formatted", "spans")).select(*formatted.columns, "r.turns", "r.learned")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back, as checksums: a loss of any character, role or
    mask shows as another digest."""
    back = read_conversations(format_conversations(turns))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))
