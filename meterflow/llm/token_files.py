"""Token files: a corpus as flat unsigned integers that training jobs map into memory.

A shard is three flat little-endian files: ``.tok`` with the token ids of its documents in a
row (16 bits an id where the vocabulary allows it, else 32), ``.off`` with 64-bit offsets
(document i is ``tok[off[i]:off[i + 1]]``), and ``.doc`` with the 64-bit document ids.  The
shards of a corpus hold ascending document ids; a table lists them with ``base``, the number
of ids before each shard, which is a prefix sum over the shards' sizes.  No task ever sees
more than its own shard, and an attempt that is lost leaves files that no table names.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import materialize
from .tokens import encoded

NO_ID = -2**63    # stands for a null document id in .doc files
SHARD = "shard int, path string, item_bytes int, n_docs long, n_tokens long"
BLOCK_TOKENS = 1 << 20


def _open(path: str):
    """A file to read at any place: mapped into memory where it is local or mounted."""
    system, at = fs.FileSystem.from_uri(path)
    return pa.memory_map(at) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(at)


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int, folder: str, vocabulary: int = 1 << 32) -> DataFrame:
    """Encode every document (columns ``doc_id``, ``text``; others are ignored), append
    ``end_id`` and write shards under ``folder``, which all executors must reach.  Returns
    the table of shards: ``shard, path, item_bytes, n_docs, n_tokens, base``.

    Null texts count as empty.  Documents are in ascending order of id, nulls first; equal
    ids are ordered by text.  An empty corpus has no shards or only empty ones."""
    kind = np.dtype("<u2") if vocabulary <= 1 << 16 else np.dtype("<u4")
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        path = f"{folder}/tokens-{shard:06d}-{uuid.uuid4().hex}"
        system, at = fs.FileSystem.from_uri(path)
        system.create_dir(at.rpartition("/")[0], recursive=True)
        total = n_docs = 0
        with (system.open_output_stream(f"{at}.tok") as tok, system.open_output_stream(f"{at}.off") as off,
              system.open_output_stream(f"{at}.doc") as doc):
            off.write(np.zeros(1, "<i8").tobytes())
            for keys, ids, ends in encoded(batches, tokenizer.value, end_id):
                tok.write(ids.astype(kind).tobytes())
                off.write((ends + total).astype("<i8").tobytes())
                doc.write(keys.fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                total, n_docs = total + len(ids), n_docs + len(keys)
        row = {"shard": [shard], "path": [path], "item_bytes": [kind.itemsize], "n_docs": [n_docs], "n_tokens": [total]}
        yield pa.RecordBatch.from_pydict(row, pa.schema([("shard", pa.int32()), ("path", pa.string()), ("item_bytes", pa.int32()),
                                                         ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # The hash only spreads a repeated id over shards; it keeps equal texts side by side.
    rows = rows.withColumn("h", F.xxhash64("text")).repartitionByRange("doc_id", "h").sortWithinPartitions("doc_id", "h")
    shards = materialize(rows.drop("h").mapInArrow(write, SHARD), f"{folder}/shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(shards: DataFrame) -> DataFrame:
    """Every document of the listed shards: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``tokens`` (its ids as little-endian unsigned 32-bit integers)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            size, kind = row["item_bytes"], np.dtype(f"<u{row['item_bytes']}")
            with _open(row["path"] + ".tok") as tok, _open(row["path"] + ".off") as off, _open(row["path"] + ".doc") as doc:
                ends = np.frombuffer(off.read_at(8 * (row["n_docs"] + 1), 0), "<i8")
                ids = np.frombuffer(doc.read_at(8 * row["n_docs"], 0), "<i8")
                first = 0
                while first < len(ids):
                    last = max(first + 1, int(np.searchsorted(ends, ends[first] + BLOCK_TOKENS, "right")) - 1)
                    block = np.frombuffer(tok.read_at(size * int(ends[last] - ends[first]), size * int(ends[first])), kind).astype("<u4")
                    cuts = (4 * (ends[first:last + 1] - ends[first])).astype(np.int64)
                    tokens = pa.LargeBinaryArray.from_buffers(pa.large_binary(), last - first, [None, pa.py_buffer(cuts), pa.py_buffer(block)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[first:last], mask=ids[first:last] == NO_ID), pa.array(row["base"] + ends[first:last]),
                         pa.array(np.diff(ends[first:last + 1])), tokens.cast(pa.binary())], ["doc_id", "start", "n_tokens", "tokens"])
                    first = last

    tasks = shards.filter("n_docs > 0")
    return tasks.repartition(max(1, tasks.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, tokens binary")
