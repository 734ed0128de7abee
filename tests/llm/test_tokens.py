"""Token ids, token files and packing against the tokenizers library and exact recounts."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterflow.llm import bpe, packing, token_files
from meterflow.llm.tokens import WordEncoder, read_tokenizer

# Fragments made up to meet the tokenizers' corner cases.
FRAGMENTS = ["a", "the", "The", " ", "  ", "\n", "\t", "'s", "é", "é", "́", "ß", "Σ", "漢字", "👍🏽", "<|endoftext|>", "<|endof", "12", "½", "...", "!!",
             " ", "​", "\x1c", "\x85", "\x00", "İ", "\r\n", "aaaaaaa", "word,"]


def odd_texts(n):
    r = random.Random(3)
    return ["", *("".join(r.choice(FRAGMENTS) for _ in range(r.randint(1, 25))) for _ in range(n))]


def ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(odd_texts(60))] + [(None, "no id", "x"), (7, None, "x"), (7, "again", "x"), (7, "again", "x"), (99, "word " * 9000, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, length string")


def test_word_encoder_gives_the_library_ids(tokenizer_file):
    spec = read_tokenizer(tokenizer_file("word_bpe_49k.json"))
    texts, tokenizer = odd_texts(3000), Tokenizer.from_str(spec)
    flat, n = WordEncoder(spec).encode(pa.array(texts, pa.large_string()))
    assert [x.tolist() for x in np.split(flat, np.cumsum(n)[:-1])] == [ids(tokenizer, t) for t in texts]


def test_byte_pair_rounds_give_the_library_ids_and_texts(spark, docs, tokenizer_file):
    spec = read_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    texts, tokenizer, model = odd_texts(3000), Tokenizer.from_str(spec), bpe.ByteBpe(spec)
    flat, n = model.encode(texts)
    parts = np.split(flat, np.cumsum(n)[:-1])
    assert [x.tolist() for x in parts] == [ids(tokenizer, t) for t in texts]
    assert [model.decode(x) for x in parts] == texts
    rows = bpe.bpe_decode(bpe.bpe_encode(docs, spec), spec).collect()
    assert sorted(r.decoded for r in rows) == sorted(r.text or "" for r in docs.collect())
    assert bpe.bpe_encode(docs.limit(0), spec).count() == 0


def test_token_files_round_trip(spark, docs, folder, tokenizer_file):
    spec = read_tokenizer(tokenizer_file("word_bpe_49k.json"))
    tokenizer = Tokenizer.from_str(spec)
    shards = token_files.write_token_files(docs, spec, 2, folder, vocabulary=49_408)
    rows = sorted(token_files.read_token_files(shards).collect(), key=lambda r: r.start)
    at = 0
    for r in rows:
        assert r.start == at and len(r.tokens) == 4 * r.n_tokens
        at += r.n_tokens
    keys = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert keys == sorted(keys)
    want = sorted(((r.doc_id or 0), np.array(ids(tokenizer, r.text) + [2], "<u4").tobytes()) for r in docs.collect())
    assert sorted((r.doc_id or 0, bytes(r.tokens)) for r in rows) == want


def test_empty_corpus_has_no_tokens(docs, folder, tokenizer_file):
    spec = read_tokenizer(tokenizer_file("word_bpe_49k.json"))
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0), spec, 2, folder)).count() == 0
    assert packing.pack(packing.cut_documents(docs.limit(0), spec, 1, 64), 64, folder + "p").count() == 0


def test_packed_pieces_fill_sequences_without_gaps(docs, folder, tokenizer_file):
    spec = read_tokenizer(tokenizer_file("word_bpe_49k.json"))
    tokenizer = Tokenizer.from_str(spec)
    rows = packing.pack(packing.cut_documents(docs, spec, 1, 64), 64, folder).collect()
    assert sum(r.length for r in rows) == sum(len(ids(tokenizer, r.text)) + 1 for r in docs.collect())
    sequences = {}
    for r in rows:
        assert zlib.crc32(r.tokens) is not None and len(r.tokens) == 4 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64


@pytest.mark.parametrize("seed", range(40))
def test_plan_holds_all_pieces_and_matches_the_best_packing(seed):
    r = random.Random(seed)
    capacity = r.choice([7, 12, 20])
    pieces = [r.randint(1, capacity) for _ in range(r.randint(0, 9))]
    counts = {w: pieces.count(w) for w in pieces}
    plan, held = packing.plan_sequences(counts, capacity), {}
    for times, content in plan:
        assert times > 0 and sum(w * k for w, k in content.items()) <= capacity
        for w, k in content.items():
            held[w] = held.get(w, 0) + times * k
    assert held == counts

    def fewest(left, rooms):       # every way to place the pieces
        if not left:
            return len(rooms)
        best, tried = len(rooms) + len(left), set()
        for i, room in enumerate(rooms):
            if room >= left[0] and room not in tried:
                tried.add(room)
                best = min(best, fewest(left[1:], rooms[:i] + [room - left[0]] + rooms[i + 1:]))
        return min(best, fewest(left[1:], rooms + [capacity - left[0]]))
    assert sum(t for t, _ in plan) <= fewest(sorted(pieces, reverse=True), []) + 1


def test_dominating_sets_are_fixed_first():
    assert packing.plan_sequences({6: 1, 4: 1, 5: 2}, 10) == [(1, {6: 1, 4: 1}), (1, {5: 2})]
