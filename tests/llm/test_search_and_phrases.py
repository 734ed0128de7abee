"""Lexical search, groups of vectors and phrases against plain recounts of small made-up tables."""

import collections
import math
import random
import re

import numpy as np
import pytest

from meterflow.llm import lexical_search, phrases, vector_duplicates, words


def test_words_do_not_depend_on_where_a_text_is_cut(monkeypatch):
    text = "One  two.three\tfour, " * 50 + "x" * 100
    whole = [w for part in words.words(text, phrases.WORDS, stops=True) for w in part]
    monkeypatch.setattr(words, "PART", 7)
    parts = list(words.words(text, phrases.WORDS, stops=True))
    assert [w for part in parts for w in part] == whole and len(parts) > 50
    assert whole[:7] == [b"one", b"two", b".", b"three", b"four", b".", b"one"] and list(words.words(None, phrases.WORDS)) == []


def ranked(docs, items, k):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in t or ""))
    held = [(i, collections.Counter(terms(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    every, length = len(held), sum(c.total() for _, c in held)
    df = collections.Counter(t for _, c in held for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * every + 2) / (2 * df[t] + 1)))
    out = []
    for item, text in set(items):
        found = []
        for i, c in held:
            m = 10 + 90 * c.total() * every // length
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                found.append((-score, i is None, i or 0))
        out += [(item, n, None if null else i, -s) for n, (s, null, i) in enumerate(sorted(found)[:k], 1)]
    return out


@pytest.mark.parametrize("at_once", [8192, 12])
def test_best_documents_match_a_full_ranking(spark, folder, monkeypatch, at_once):
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", at_once)
    monkeypatch.setattr(lexical_search, "CELLS", 2000)
    r = random.Random(7)
    vocabulary = ["Über", "naïve", "x1", "42", "a", "B", "c", "the", "THE", "rare", "Ñu", "q"] + [f"w{i}" for i in range(90)]
    text = lambda n: " ".join(r.choices(vocabulary, weights=[9] * 9 + [1] * 93, k=n)) + r.choice(["", ".", "--é"])
    docs = [(i, text(r.choice([1, 5, 30, 200]))) for i in range(300)] + [(i, "the same text x1") for i in range(400, 430)]
    docs += [(3, "rare rare"), (500, None), (501, ""), (502, " .,- "), (None, "rare q"), (503, "rare " * 3000)]
    items = [(i, text(r.choice([2, 8, 40]))) for i in range(12)] + [(20, "the same text"), (20, "the same text"), (21, None), (22, "unknown"), (23, text(90)), (20, "rare")]
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, n int").repartition(3)
    got = lexical_search.rank_documents(frame, spark.createDataFrame(items, "item_id long, text string"), 10, folder).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, ranked(docs, items, 10))) and len(got) > 100


def test_nothing_to_search(spark, folder):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items, 3, folder).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0), 3, folder + "i").count() == 0


@pytest.mark.parametrize("block", [2048, 16])
def test_linked_vectors_match_all_pairs(spark, folder, monkeypatch, block):
    for name, value in (("BLOCK", block), ("QUERIES", 7), ("PER_LIST", 20)):
        monkeypatch.setattr(vector_duplicates, name, value)
    r = np.random.default_rng(8)
    centres = r.normal(size=(40, 16))
    rows = [c * r.uniform(0.1, 9) + r.normal(size=16) * s for c in centres for s in (0, 0, 0.1, 0.2, 0.3, 0.4)] + [centres[0]] * 50 + [centres[1] * (1 + i / 99) for i in range(40)] + list(r.normal(size=(100, 16)))
    vectors = [(i, [float(x) for x in v], 0) for i, v in enumerate(rows)]
    vectors += [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] + [1.0] * 15, 0), (904, [float("inf")] * 16, 0), (905, [], 0), (906, [2.0], 0), (907, [3.0], 0), (0, vectors[0][1], 0)]
    unit = np.stack(rows) / np.linalg.norm(rows, axis=1)[:, None]
    unit, ids = np.vstack([unit, unit[:1]]), [*range(len(rows)), 0]
    close = unit @ unit.T >= 0.95
    group = np.array(ids)
    while True:
        least = np.where(close, group[None, :], 10**6).min(1)
        if (least == group).all():
            break
        group = least
    want = [(i, int(n) - 1, int(g), i == g) for i, n, g in zip(ids, close.sum(1), group)] + [(i, 0, i, True) for i in range(900, 906)] + [(906, 1, 906, True), (907, 1, 906, False)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, links int").repartition(3)
    assert sorted(map(tuple, vector_duplicates.link_vectors(frame, "embedding", 0.95, folder).collect())) == sorted(want)
    assert vector_duplicates.link_vectors(frame.limit(0), "embedding", 0.95, folder + "e").count() == 0


def mined(docs, best, least):
    count, size = collections.Counter(), collections.Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", "".join(c.lower() if c < "\x80" else c for c in text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            size[lang] += len(found)
            count.update((lang, tuple(found[i:i + k])) for k in range(1, 6) for i in range(len(found) - k + 1))
    candidates = {x: a for x, a in count.items() if len(x[1]) > 1 and a >= least}
    inner = {(lang, p[i:i + k]) for (lang, p), a in candidates.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= count[lang, p[i:i + k]]}
    out = collections.defaultdict(list)
    for (lang, p), a in candidates.items():
        if (lang, p) not in inner:
            n = size[lang]
            score, _, l, r = min((1000 * a * n // (count[lang, p[:k]] * count[lang, p[k:]]), k, count[lang, p[:k]], count[lang, p[k:]]) for k in range(1, len(p)))
            out[lang].append((-score, -a, " ".join(p).encode(), l, r, n))
    return [(lang, i, p.decode(), -a, l, r, n, -s) for lang, found in out.items() for i, (s, a, p, l, r, n) in enumerate(sorted(found)[:best], 1)]


@pytest.mark.parametrize("at_once", [1 << 20, 50])
def test_phrases_match_a_count_of_all(spark, folder, monkeypatch, at_once):
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", at_once)
    monkeypatch.setattr(phrases, "KNOWN_WORDS", at_once)
    r = random.Random(9)
    vocabulary = ["New", "york", "of", "The", "é", "Zürich", "a-b", "\x0b", "!", ".", "\t", "no break"] + [f"w{i}" for i in range(30)]
    text = lambda: " ".join(r.choices(vocabulary, weights=[5] * 12 + [1] * 30, k=40)) + r.choice(["", " once upon a time", " once upon a time there was"])
    docs = [(r.choice(["aa", "bb", None]), text()) for _ in range(400)] + [("aa", None), ("bb", ""), ("cc", "only once"), ("aa", "go go go go go go " * 300)]
    frame = spark.createDataFrame([(lang, t, 0) for lang, t in docs], "lang string, text string, n int").repartition(3)
    got = phrases.mine_phrases(frame, 60, folder, least=5).collect()
    assert sorted(map(tuple, got)) == sorted(mined(docs, 60, 5)) and len(got) == 180
    assert phrases.mine_phrases(frame.limit(0), 60, folder + "e", least=5).count() == 0
