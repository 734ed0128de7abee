"""Address rules and exact vector search against every rule and every pair."""

import random

import pytest

from meterflow.llm import url_filter, vector_search
from meterflow.llm.url_filter import UNWANTED, Rule, judge_urls, read_rules


def test_the_longest_fitting_rule_decides(spark, folder):
    rules = [Rule("||net/", "block", 1), Rule("||example.net/en/", "allow", 1), Rule("||spam-", "block"), Rule("*casino*", "block")]
    pages = {"http://Example.NET/en/1?x=1": ("example.net", "/en/1", "example.net/en/", "allow"), "https://a.example.net/EN/": ("a.example.net", "/EN/", "net/", "block"),
             "http://net": ("net", "", None, "allow"), "http://x.spam-farm.org/a#b": ("x.spam-farm.org", "/a", "spam-", "block"), "net/": ("", "", None, "allow"),
             "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"), "http://a.org/mycasino7": ("a.org", "/mycasino7", "*casino*", "block"), None: ("", "", None, "allow")}
    rows = judge_urls(spark.createDataFrame(list(enumerate(pages)), "page_id long, url string"), rules, folder).collect()
    assert {r.page_id: tuple(r)[1:] for r in rows} == dict(enumerate(pages.values()))


def fits(pattern, host, path):
    """Whether the parts of a pattern follow each other in the address, from the start of a label of the host or from anywhere."""
    address = host + path
    starts = [i for i in range(len(host) + 1) if i == 0 or host[i - 1] == "."] if pattern.startswith("||") else range(len(address) + 1)
    first, *others = pattern.removeprefix("||").split("*")
    for at in (i + len(first) for i in starts if address.startswith(first, i)):
        for part in others:
            at = address.find(part, at)
            if at < 0:
                break
            at += len(part)
        else:
            return True
    return False


def test_rules_are_read_from_a_file(tmp_path):
    (tmp_path / "rules").write_text("! sites\n||ads.\n\n@@||ads.example.org/en/\n")
    assert read_rules(str(tmp_path / "rules")) == [Rule("||ads.", "block"), Rule("||ads.example.org/en/", "allow", 1)]


@pytest.mark.parametrize("size", [100_000, 5])
def test_addresses_match_every_rule_tried_on_each(spark, folder, monkeypatch, size):
    monkeypatch.setattr(url_filter, "RULES_AT_ONCE", size)
    r = random.Random(12)      # invented sites
    labels = ["ads", "ads-", "casino", "example", "net", "com", "org", "free-bets", "xxx", "en", "poker-1", "a", "track", "tracker2"]
    urls = [f"http://{'.'.join(r.choices(labels, k=r.randint(1, 4)))}{''.join('/' + x for x in r.choices(labels, k=r.randint(0, 3)))}{r.choice(['', '/', '?ads.', '#x'])}" for _ in range(600)]
    own = [Rule("||net/en/", "allow", 2), Rule("*poker*com", "block"), Rule("||example.*/a", "block", 1), Rule("xxx/", "allow"), Rule("||en.net", "block"), Rule("*", "allow", -1)]
    for rules in (UNWANTED + own, own[:1], []):
        order = sorted(range(len(rules)), key=lambda i: (-rules[i].rank, -len(rules[i].name), i))
        for x in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules, f"{folder}/{len(rules)}").collect():
            found = next((rules[i] for i in order if fits(rules[i].pattern, x.host, x.path)), None)
            assert (x.rule, x.verdict) == ((found.name, found.verdict) if found else (None, "allow")), urls[x.page_id]


def test_best_vectors_match_all_pairs(spark, folder):
    r = random.Random(6)
    rows = [(i, [r.uniform(-1, 1) for _ in range(4)]) for i in range(200)] + [(i, [0.5, 0.5, 0.5, 0.5]) for i in range(200, 260)]
    odd = [(300, None), (301, [0.1, None, 0.2, 0.1]), (302, [float("nan")] * 4), (303, [float("inf")] * 4), (304, [0.3]), (200, [0.5, 0.5, 0.5, 0.5])]
    vectors = vector_search.whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "embedding", 16).cache()
    got = vector_search.top_k(vectors, vectors.filter("vec_id % 50 = 0"), 5, folder).collect()
    whole = [(x.vec_id, x.vector) for x in vectors.collect()]
    want = []
    for q, v in sorted({(q, tuple(v)) for q, v in whole if q % 50 == 0}):
        others = list(whole)
        others.remove((q, list(v)))
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in others if len(w) == len(v))
        want += [(q, k, i, -s) for k, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert vector_search.top_k(vectors.limit(0), vectors.limit(0), 5, folder + "e").count() == 0
