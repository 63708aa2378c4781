"""Ranked search, URL verdicts and periodic runs against plain versions. All texts and URLs are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from refinery.llm import periodic_runs, ranked_search, url_filter

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, items, top):
    counts = [(k, Counter(plain_terms(t))) for k, t in docs if k is not None]
    held = [sum(c.values()) for _, c in counts if c]
    out = set()
    for item, text in items:
        scores = []
        for doc, own in counts:
            length = 50 + 50 * sum(own.values()) * len(held) // max(sum(held), 1)
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * sum(t in c for _, c in counts) + 1)))
                        * (1_000_000_000 * own[t] // (1000 * own[t] + 20 * length)) for t in set(plain_terms(text)) if t in own)
            scores.append((-score, doc))
        out |= {(item, k + 1, doc, -s) for k, (s, doc) in enumerate(sorted(scores)[:top]) if s < 0}
    return out


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_search_finds_what_scoring_every_document_finds(spark, monkeypatch):
    rng = random.Random(3)
    words = [f"W{k}" for k in range(60)] + ["Straße", "ÄB", "x_y"]
    docs = [(k, " ".join(rng.choices(words, weights=range(1, len(words) + 1), k=rng.randint(0, 60)))) for k in range(700)]
    docs += [(700, None), (701, ""), (702, "w1 " * 30_000), (703, docs[5][1]), (None, "w1 w2")]
    items = [(k, " ".join(rng.choices(words, k=12))) for k in range(8)] + [(8, None), (9, "nowhere"), (10, "w59, w59!")]
    frames = (spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as score", "2 as terms").repartition(3),
              spark.createDataFrame(items, "item_id long, text string"))
    want = plain_search(docs, items, 7)
    assert set(rows(ranked_search.search(*frames, top=7))) == want
    monkeypatch.setattr(ranked_search, "ITEM_CHARACTERS", 200)  # several rounds
    assert set(rows(ranked_search.search(*frames, top=7))) == want


def test_search_stops_before_it_has_read_all():
    n = 20_000
    owner, term = np.tile(np.arange(n), 2), np.repeat([0, 1], n)
    impact = np.where(owner < 5, 1000, 1) + (owner == 3)
    block = ranked_search.Block(np.arange(n), owner, term, impact)
    looked = []
    places = block.places
    block.places = lambda terms, docs: looked.append(len(docs)) or places(terms, docs)
    docs, scores = block.best(np.array([0, 1]), 5, 1)
    assert docs.tolist() == [3, 0, 1, 2, 4] and scores[0] == 2002 and sum(looked) < 200


def test_search_without_documents_or_items(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    item = spark.createDataFrame([(1, "a"), (1, "c")], "item_id long, text string")
    assert rows(ranked_search.search(none, item)) == [] == rows(ranked_search.search(some, item.filter("false")))
    assert [r[:3] for r in rows(ranked_search.search(some, item))] == [(1, 1, 1)]


@pytest.mark.parametrize("url, host, path", [
    ("HTTP://A.Org/X/y?q=1#z", "a.org", "/X/y"), ("a.org/x", "", ""), (None, "", ""), ("", "", ""), ("x://", "", ""),
    ("u://h?u://i/j", "h", ""), ("u://É.org\n/a\nb#c", "É.org\n", "/a\nb")])
def test_url_parts(spark, url, host, path):
    df = spark.createDataFrame([(url,)], "url string")
    assert rows(df.select(url_filter.host(df["url"]), url_filter.path(df["url"]))) == [(host, path)]


def made_up_urls(n):
    rng = random.Random(5)
    for k in range(n):
        name = "".join(rng.choices("abcdefgh", k=6))
        good = k % 2 == 0
        top = ("org" if good else "biz") if k % 4 < 2 else "net"
        yield k, f"https://{name}.{top}/{'wiki/article' if good else 'casino-bonus'}-{rng.randint(1, 999)}", good


def test_urls_beyond_the_rules_are_judged_by_how_they_are_written(spark):
    urls = list(made_up_urls(600))
    odd = [(600, None), (601, ""), (602, "no scheme"), (603, "https://x.org"), (604, "https://x.org/a/b"), (605, "https://xorg/a")]
    rules = [url_filter.Rule("org", "/", "allow"), url_filter.Rule("biz", "/", "block"), url_filter.Rule("x.org", "/a/", "block")]
    pages = spark.createDataFrame([u[:2] for u in urls] + odd, "page_id long, url string").selectExpr("*", "7 as `Rule`", "8 as `a.b`")
    found = {r["page_id"]: r for r in url_filter.judge(pages, rules).collect()}
    assert len(found) == 606 and found[0].asDict().keys() == {"page_id", "url", "a.b", "host", "path", "rule", "verdict", "score"}
    assert all((found[k]["verdict"] == "allow") == good for k, _, good in urls)
    assert {found[k]["rule"] for k, _, _ in urls} == {"org/", "biz/", None}
    assert [found[k]["rule"] for k in range(600, 606)] == [None, None, None, None, "x.org/a/", None]
    assert found[600]["score"] == found[601]["score"] == 0.5 and found[604]["verdict"] == "block"


def test_urls_without_any_example(spark):
    pages = spark.createDataFrame([(1, "https://a.net/b"), (1, "https://a.net/b"), (2, None)], "page_id long, url string")
    assert {r["score"] for r in url_filter.judge(pages).collect()} == {0.5}
    assert rows(url_filter.judge(pages.filter("false"))) == []


def plain_runs(words, least):
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for k in range(len(words) - q + 1):
            if k == len(words) - q or words[k] != words[k + q]:
                if k - start + q >= max(least, 2 * q):
                    found.setdefault((start, k - start + q), q)
                start = k + 1
    return sorted((a, n, q) for (a, n), q in found.items())


def repetitive(rng, depth):
    """Words over two letters in which longer and longer parts repeat."""
    if not depth:
        return [rng.randrange(2)]
    a, b = repetitive(rng, depth - 1), repetitive(rng, rng.randrange(depth))
    return rng.choice([a + a + b, a + b + a + b, a + b, (a * 4)[:rng.randint(1, 3 * len(a))] + b])


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_are_those_that_comparing_all_periods_finds(least):
    rng = random.Random(least)
    for n in range(11):
        for k in range(2 ** n):
            words = [k >> i & 1 for i in range(n)]
            assert periodic_runs.runs(np.array(words, np.int64), least) == plain_runs(words, least)
    for _ in range(400):
        words = repetitive(rng, 6)[:150]
        assert periodic_runs.runs(np.array(words, np.int64), least) == plain_runs(words, least), words


def test_runs_of_documents(spark):
    loop, text = "to be or not to be that is ", "one two\x0bthree\u00a0four "
    long = " ".join(f"w{k % 9973}" for k in range(250_000))
    docs = [(1, text + loop * 3 + "the end"), (2, None), (3, ""), (4, "ha " * 11), (5, "ha " * 12), (5, "ha " * 13), (6, long), (7, "ha"), (8, "ha " * 9)]
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as runs", "2 as n_runs").coalesce(1)
    got = sorted(rows(periodic_runs.summarize_runs(df)), key=lambda r: (r[0], r[3] or 0))
    empty = hashlib.sha256(b"").hexdigest()
    assert [r[:6] for r in got] == [
        (1, 1, 3, 24, 8, 3000), (2, 0, *[None] * 4), (3, 0, *[None] * 4), (4, 0, *[None] * 4), (5, 1, 0, 12, 1, 12000),
        (5, 1, 0, 13, 1, 13000), (6, 1, 0, 250_000, 9973, 25067), (7, 0, *[None] * 4), (8, 0, *[None] * 4)]
    assert got[1][6:] == got[2][6:] == (empty, empty)
    assert got[0][6:] == (hashlib.sha256(b"3,24,8\n").hexdigest(),
                          hashlib.sha256(" ".join((text + loop + "the end").replace("\x0b", " ").split(" ")).encode()).hexdigest())
    kept = {r[0]: r[1] for r in df.filter("doc_id in (2, 3, 7)").select("doc_id", periodic_runs.collapse(df["text"])["text"]).collect()}
    assert kept == {2: None, 3: "", 7: "ha"}
    assert rows(periodic_runs.summarize_runs(df.filter("false"))) == []
