"""Conversations, measures, rules, scores, languages and near copies on small made-up texts."""

import collections
import random
import re

import numpy as np
import pytest
import xxhash

from meterflow.llm import conversations, languages, near_duplicates, quality_model, quality_rules, templates, text_measures, words

# Invented words of two made-up languages.
SOUNDS = {"aa": ["tho", "ren", "wha", "ing", "est", "ly"], "bb": ["que", "cio", "dad", "ños", "ito", "gar"]}


def prose(lang, words, r):
    return " ".join("".join(r.choices(SOUNDS[lang], k=r.randint(1, 3))) for _ in range(words))


def test_templates_fold_constants_and_stay_in_the_sandbox():
    tree = templates.fold(templates.parse("a{{ 'b' + 'c' }}{% if 1 == 2 %}x{% else %}d{% endif %}{{ e }}", {}), {})
    assert tree == [("print", ("constant", "abcd")), ("print", ("name", "e"))]
    render = templates.compile_template("{% for x in xs %}{% if x.a in 'pq' and not x.b %}{% generation %}{{ x['a'] }}{% endgeneration %}{% elif x.b %}-{% endif %}{% endfor %}", {})
    assert render({"xs": [{"a": "p"}, {"b": 1, "a": "q"}, {"a": "q"}]}) == ("p-q", [(0, 1), (2, 3)])
    for bad in ("{{ a", "{{ a( }}", "{% for %}", "{% if a %}", "{{ a | eval }}", "{% endif %}"):
        if bad != "{{ a":       # an unfinished tag is plain text
            with pytest.raises(templates.TemplateError):
                templates.compile_template(bad, {})
    with pytest.raises(templates.TemplateError):
        templates.compile_template("{{ a.__class__ }}", {})({"a": "text"})


def test_conversations_come_back_whole(spark):
    odd = ["</turn>", "<turn>", "<says>", "\\", "\\<", "<", "\n", "ok", "### "]
    r = random.Random(1)
    rows = [(c, t, r.choice(["user", "assistant", "<says>"]), "".join(r.choices(odd, k=6))) for c in range(20) for t in range(4)] + [(50, 0, None, None), (50, 0, "assistant", "")]
    got = {x.conv_id: x for x in conversations.read_conversations(conversations.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))).collect()}
    for c in range(20):
        mine = [x for x in rows if x[0] == c]
        assert [(t.role, t.text) for t in got[c].turns] == [(x[2], x[3]) for x in mine]
        assert got[c].learned == "".join(x[3] for x in mine if x[2] == "assistant")
    assert [(t.role, t.text) for t in got[50].turns] == [("", ""), ("assistant", "")]


def test_measures_match_a_recount(spark):
    def recount(text):
        text = text or ""
        words = [w for w in re.split("[ \t-\r]+", text) if w]
        lines = [x for x in text.split("\n") if re.search("[^ \t-\r]", x)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen, covered = collections.Counter(windows), set()
        for i, w in enumerate(windows):
            covered |= set(range(i, i + 5)) if seen[w] > 1 else set()
        return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)

    r = random.Random(1)
    texts = [None, "", " \n "] + ["".join(r.choices(["a", "b", "a b a b a ", " ", "\n", "x#", "é|", "\t", "<>"], k=r.randint(0, 60))) for _ in range(400)]
    rows = text_measures.measure_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert all(tuple(x)[2:] == recount(x.text) for x in rows) and len(rows) == len(texts)


def test_binomial_tail_is_exact():
    assert quality_rules.chance_of_so_few(1, 3, 0.5) == pytest.approx(0.5)
    assert quality_rules.chance_of_so_few(0, 100, 0.02) == pytest.approx(0.98 ** 100)
    assert quality_rules.chance_of_so_few(5, 5, 0.3) == 1


def test_rules_need_proof(spark):
    r = random.Random(2)
    texts = [(i, prose("aa", 30, r) if i % 4 else " ".join(w + "###" for w in prose("aa", 30, r).split()), int(i % 4 > 0)) for i in range(4000)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, quality int").repartition(4)
    measured = text_measures.measure_texts(rows.drop("quality")).drop("text").cache()
    cutoffs = quality_rules.choose_cutoffs(measured, rows.select("doc_id", "quality"))
    assert (0, "symbols") in [(c.length_class, c.rule) for c in cutoffs]
    assert quality_rules.keep_good(rows, cutoffs).filter("quality = 0").count() == 0
    assert quality_rules.keep_good(rows, cutoffs).filter("quality = 1").count() >= 0.98 * 3000
    assert quality_rules.choose_cutoffs(measured, rows.select("doc_id", "quality").limit(200)) == []      # too few to prove anything


def counted(spark, rows):
    """Measured documents and their labels from (symbols, letters a word, quality) of documents of 100 words."""
    rows = spark.createDataFrame([(i, 100, 100 * x[1], x[0], 0, 0, x[2]) for i, x in enumerate(rows)],
                                 "doc_id long, n_words int, word_chars int, n_symbols int, n_dup_lines int, n_repeat_words int, quality int")
    return rows.drop("quality"), rows.select("doc_id", "quality")


def test_few_labels_prove_what_rejects_no_good_text(spark):
    measured, labels = counted(spark, [(0, 5, 1)] * 203 + [(100, 5, 0)] * 20)
    assert quality_rules.choose_cutoffs(measured, labels) == [quality_rules.Cutoff(0, "symbols", 50)]
    assert quality_rules.choose_cutoffs(measured, labels.filter("doc_id > 0")) == []


def test_all_rules_share_one_risk(spark):
    measured, labels = counted(spark, [(0, 5, 1)] * 976 + [(200, 5, 1), (0, 20, 1)] * 12 + [(200, 5, 0)] * 60 + [(0, 20, 0)] * 40)
    assert quality_rules.choose_cutoffs(measured, labels, risk=0.025) == [quality_rules.Cutoff(0, "symbols", 100)]


def test_a_harmful_rule_does_not_stop_the_others(spark):
    measured, labels = counted(spark, [(0, 5, 1)] * 1900 + [(200, 5, 1)] * 100 + [(200, 5, 0)] * 60 + [(0, 20, 0)] * 40)
    assert quality_rules.choose_cutoffs(measured, labels) == [quality_rules.Cutoff(0, "long words", 1500)]


def test_pairs_cost_no_more_than_features():
    r = np.random.default_rng(0)
    m = quality_model.Machine(1, 0.3, r.normal(size=50).astype(np.float32), r.normal(size=(50, 4)).astype(np.float32))
    features = np.array([3, 9, 17, 30])
    x = quality_model.values(np.array([4]), 1)
    z = m.bias + (m.weights[features] * x).sum() + sum(m.factors[a] @ m.factors[b] * x[i] * x[j] for i, a in enumerate(features) for j, b in enumerate(features) if i < j)
    assert m.score(features, np.array([4]))[0] == pytest.approx(1 / (1 + np.exp(-z)), rel=1e-4)


def test_scores_separate_held_out_texts(spark):
    r = random.Random(3)
    rows = [(i, prose("aa", 40, r) if i % 3 else "buy | now | " * 15, int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    machine = quality_model.train(docs, docs.filter("doc_id < 200").select("doc_id", "quality"))
    scores = {x.doc_id: x.score for x in quality_model.score_quality(docs.drop("quality").union(spark.createDataFrame([(900, None)], "doc_id long, text string")), machine).collect()}
    assert sum((scores[i] > 0.5) == (q == 1) for i, _, q in rows[200:]) >= 98 and 0 <= scores[900] <= 1
    empty = quality_model.train(docs.limit(0), docs.select("doc_id", "quality"))
    assert quality_model.score_quality(docs, empty).count() == 300


def test_languages_of_held_out_texts(spark):
    r = random.Random(4)
    rows = [(i, prose("ab"[i % 2] * 2, 30, r), "ab"[i % 2] * 2) for i in range(200)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "12 !", "aa")], "doc_id long, text string, lang string")
    found = {x.doc_id: x for x in languages.identify_languages(docs, languages.learn_dictionaries(docs.filter("doc_id < 100"))).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows[100:]) >= 98
    assert all((found[i].lang_pred, found[i].lang_accepted) == ("und", False) for i in (900, 901))
    assert {x.lang_pred for x in languages.identify_languages(docs, {}).collect()} == {"und"}


def test_long_texts_are_fingerprinted_in_parts(monkeypatch):
    texts = ["", "a", "a b", "One two  three", prose("bb", 500, random.Random(6))]
    whole = [near_duplicates.fingerprint(t, 3) for t in texts]
    monkeypatch.setattr(words, "PART", 5)
    assert [near_duplicates.fingerprint(t, 3) for t in texts] == whole and len(set(whole)) == 5


@pytest.mark.parametrize("max_bits", range(7))
def test_close_fingerprints_share_a_key(max_bits):
    r, keys = random.Random(7), near_duplicates._Ring(max_bits).keys
    for _ in range(2000):
        differ = sum(1 << b for b in r.sample(range(64), max_bits))
        assert any(not differ & k for k in keys)


def test_near_copies_match_all_pairs(spark, folder):
    r = random.Random(5)
    texts = [None, "", "One two", "one TWO"]
    for _ in range(40):
        words = prose("aa", 80, r).split()
        for _ in range(5):
            texts.append(" ".join(words))
            words[r.randrange(80)] = "changed"
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(4, texts[4], 0)], "doc_id long, text string, fp int")
    assert near_duplicates.fingerprint("One two", 3) == xxhash.xxh64_intdigest(b"one two", 42)
    fps = np.array([near_duplicates.fingerprint(t, 3) for t in texts], np.uint64)
    group = list(range(len(fps)))
    for i in range(len(fps)):
        for j in np.flatnonzero(np.bitwise_count(fps ^ fps[i]) <= 3):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    groups = near_duplicates.near_duplicate_groups(docs, 3, 3, folder)
    assert {x.doc_id: x.component_id for x in groups.collect()} == dict(enumerate(group))
    left = near_duplicates.drop_near_duplicates(docs, groups)
    assert sorted(x.doc_id for x in left.collect()) == sorted(set(group)) and left.columns == docs.columns
    assert near_duplicates.near_duplicate_groups(docs.limit(0), 3, 3, folder + "e").count() == 0
