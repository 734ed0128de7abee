"""Language identification by compression.

A text compresses best with a dictionary in its own language.  Each language has a zstandard
raw-content dictionary, cut from known texts; a text is compressed with each of them, and the
smallest result names the language.  Where the runner-up comes close, the text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLES = 64             # texts that a language's dictionary is cut from, at most
SAMPLE_CHARS = 1500      # taken from each, at a place that its hash gives
PART_BYTES = 2048        # compressed at once, so that the dictionary counts more than the text itself
MIN_MARGIN = 0.005
UNKNOWN = "und"


def learn_dictionaries(docs: DataFrame, samples: int = SAMPLES, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """A dictionary for each value of ``lang``, from a bounded sample of its texts: ``samples``
    documents, picked by the hash of ``doc_id``, and ``chars`` characters of each.  Rows whose
    text or language is null are left out; without any other there is no dictionary."""
    pick = F.xxhash64("doc_id")
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    slot = F.pmod(pick, F.lit(samples))
    chosen = known.groupBy("lang", slot.alias("slot")).agg(F.min(pick).alias("pick"))
    start = F.pmod(F.col("pick"), F.greatest(F.length("text") - chars, F.lit(1))).cast("int") + 1
    cut = known.withColumn("pick", pick).join(F.broadcast(chosen), ["lang", "pick"])     # samples x languages rows
    cut = cut.select("lang", "slot", F.substring("text", start, F.lit(chars)).alias("part")).groupBy("lang", "slot").agg(F.min("part").alias("part"))
    parts: dict[str, list[str]] = {}
    for r in sorted(cut.collect()):
        parts.setdefault(r["lang"], []).append(r["part"])
    return {lang: "\n".join(p).lower().encode() for lang, p in parts.items()}


class Identifier:
    def __init__(self, dictionaries: Mapping[str, bytes]):
        self.names = sorted(dictionaries)
        self.compressors = []
        for name in self.names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            # Matches of three bytes, since endings and short words tell languages apart.
            how = zstandard.ZstdCompressionParameters.from_level(
                5, source_size=PART_BYTES, dict_size=len(dictionaries[name]), min_match=3, strategy=zstandard.STRATEGY_GREEDY,
                write_content_size=False, write_dict_id=False)
            content.precompute_compress(compression_params=how)
            self.compressors.append(zstandard.ZstdCompressor(compression_params=how, dict_data=content))

    def identify(self, text: str | None) -> tuple[str, float]:
        """(language, margin of the smallest size over the next as a share of that one)."""
        if not text or not self.names or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        data = text.lower().encode()
        parts = [data[i:i + PART_BYTES] for i in range(0, len(data), PART_BYTES)]
        sizes = [sum(len(c.compress(p)) for p in parts) for c in self.compressors]
        best = int(np.argmin(sizes))
        others = sizes[:best] + sizes[best + 1:]
        return self.names[best], (min(others) - sizes[best]) / min(others) if others else 1.0


def identify_languages(docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_margin`` (0 to 1) and ``lang_accepted``, false where
    the margin is below ``min_margin``.  A null text or one without a letter is ``und`` with
    margin 0 and rejected.  Only ``text`` is looked at; ties go to the first name."""
    shared = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))
    names = [*docs.columns, "lang_pred", "lang_margin", "lang_accepted"]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(shared.value)
        for batch in batches:
            langs, margins = zip(*map(identifier.identify, batch.column("text").to_pylist())) if batch.num_rows else ((), ())
            accepted = [lang != UNKNOWN and m >= min_margin for lang, m in zip(langs, margins)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(margins, pa.float64()), pa.array(accepted, pa.bool_())], names)

    schema = ", ".join(f"`{n}` {t}" for n, t in docs.dtypes) + ", lang_pred string, lang_margin double, lang_accepted boolean"
    return docs.mapInArrow(identify, schema)
