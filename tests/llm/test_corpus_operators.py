"""Corpus operators on small made-up rows, against brute force, exact round trips and planted cases."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from refinery.llm import (benchmark_overlap, domain_mixing, language, near_duplicates, nearest_vectors, personal_data,
                          repeated_passages, secrets, token_files, toxicity)
from refinery.llm.components import connected_components

WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor incididunt ut labore et dolore magna".split()


def prose(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return [pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: copies, near copies, a shared passage, a repeated row, nulls, an empty and a long text."""
    base, shared = prose(1, 120), prose(2, 70)
    near = base[:60] + ["changed"] + base[61:]
    rows = [(1, " ".join(base)), (2, " ".join(base)), (3, " ".join(near)), (4, " ".join(prose(3, 30) + shared)),
            (5, " ".join(shared + prose(4, 30))), (6, ""), (7, None), (8, " ".join(prose(5, 20_000))), (9, "one"), (9, "one"),
            (10, "ONE"), (None, " ".join(base))]
    return rows


def frame(spark, rows):
    """Rows with further columns whose names clash with those the operators use."""
    return spark.createDataFrame([(i, t, "x", 1.0) for i, t in rows], "doc_id bigint, text string, bands string, score double")


def test_similarity_classes_match_brute_force(spark, texts):
    got = sorted((tuple(r) for r in near_duplicates.similarity_classes(frame(spark, texts)).collect()), key=str)
    sets = []
    for i, t in texts:
        w = (t or "").lower().split()
        sets.append((i, {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    named = [(i, s) for i, s in sets if i is not None]
    links = lambda s: sum(len(s & o) / len(s | o) >= 0.8 for _, o in named if s | o) if s else 1
    classes = {1: 1, 2: 1, 3: 1, 9: 9, 10: 9}
    assert got == sorted([(i, classes.get(i, i), links(s) - 1) for i, s in named] + [(None, None, 0)], key=str)
    assert sorted(r[0] or 0 for r in near_duplicates.one_of_each_class(frame(spark, texts)).collect()) == [0, 1, 4, 5, 6, 7, 8, 9]
    assert near_duplicates.similarity_classes(frame(spark, texts[:1])).first()[2] == 0
    assert near_duplicates.similarity_classes(frame(spark, texts).limit(0)).count() == 0


def test_texts_that_share_an_id_are_told_apart(spark):
    copied, other = " ".join(prose(30, 60)), " ".join(prose(31, 60))
    docs = frame(spark, [(1, copied), (1, other), (2, copied + " more"), (3, " ".join(prose(32, 60))), (3, ""), (3, "")])
    got = sorted(tuple(r) for r in near_duplicates.similarity_classes(docs).collect())
    assert got == [(1, 1, 0), (1, 1, 1), (2, 1, 1), (3, 3, 0), (3, 3, 0), (3, 3, 0)]
    left = near_duplicates.one_of_each_class(docs).collect()
    assert sorted((r["doc_id"], r["text"]) for r in left) == sorted([(1, copied), (1, other), (3, " ".join(prose(32, 60))), (3, "")])


def test_components(spark):
    edges = [(k, k + 1) for k in range(10, 40)] + [(5, 5), (1, 3), (3, 1), (2, 3)]
    found = {r[0]: r[1] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {k: 10 for k in range(10, 41)} | {1: 1, 2: 1, 3: 1}


def test_repeated_passages_match_brute_force(spark, texts):
    expected, starts = [], {}
    split = [(i, re.findall("[^\x20\x09-\x0D]+", t or "")) for i, t in texts]
    for i, w in split:
        for k in range(len(w) - 49):
            if i is not None:
                starts[tuple(w[k:k + 50])] = min(i, starts.get(tuple(w[k:k + 50]), i))
    for i, w in split:
        gone = set()
        for k in range(len(w) - 49):
            if i is not None and starts[tuple(w[k:k + 50])] < i:
                gone.update(range(k, k + 50))
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        expected.append((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    got = [tuple(r) for r in repeated_passages.without_repeats(frame(spark, texts)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_packing_round_trip():
    rng = np.random.default_rng(7)
    for width in (1, 3, 12, 16, 31, 60, 64):
        ids = rng.integers(0, 1 << min(width, 62), 5000, dtype=np.uint64) << np.uint64(max(0, width - 62))
        assert (token_files.unpack(token_files.pack(ids)) == ids).all()
    assert len(token_files.pack(np.zeros(6000, np.uint64))) == 100
    assert len(token_files.unpack(token_files.pack(np.zeros(0, np.uint64)))) == 0


def test_token_files_match_the_tokenizer(spark, texts):
    from tokenizers import Tokenizer

    odd = texts + [(20, "Don't<|endoftext|>stop... Größe,,\tÉté naïve 1234 \U0001F600 x"), (21, " \n "),
                   (22, "cafe\u0301 \u0130stanbul cafe\u0301, x")]
    plain, start, expected = Tokenizer.from_file(token_files.tokenizer_path()), 0, []
    for i, t in sorted(odd, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = plain.encode(t or "", add_special_tokens=False).ids + [1]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = [tuple(r) for r in token_files.tokenized(frame(spark, odd), token_files.tokenizer_path()).collect()]
    assert sorted(got, key=lambda r: r[1]) == expected


def test_toxic_passages(spark):
    # Labels and insults are made up for the test.
    rows = [(k, " ".join(prose(k, 60) + (["vilest", "wretch"] if k % 5 == 0 else [])), int(k % 5 == 0)) for k in range(400)]
    docs = frame(spark, [(k, t) for k, t, _ in rows])
    labels = spark.createDataFrame([(k, x) for k, _, x in rows if k < 300] + [(None, 1), (7, None)], "doc_id bigint, toxic int")
    scored = toxicity.score(docs, toxicity.fit(docs, labels)).filter("doc_id >= 300").collect()
    assert all((r["toxicity"] >= toxicity.THRESHOLD) == (r["doc_id"] % 5 == 0) for r in scored)
    odd = toxicity.score(frame(spark, [(1, None), (2, ""), (None, "wretch")]), toxicity.fit(docs, labels)).collect()
    assert all(0 <= r["toxicity"] <= 1 for r in odd)
    assert toxicity.fit(docs, labels.limit(0)) is None
    assert [(a, b) for a, b, _ in toxicity.segments(np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0]))] == [(0, 1), (2, 3), (4, 11)]


def test_held_out_language(spark, sf001):
    got = language.document_language(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert got.filter("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    model = language.fit(spark.createDataFrame([(1, "the one and the other", "en"), (2, None, "de")], "doc_id int, text string, lang string"))
    odd = language.predict(frame(spark, [(1, None), (2, "12 !"), (3, "the")]), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in odd] == ["und", "und", "en"]


def test_code_lengths_match_a_plain_context_tree(spark):
    taught = {"a": ["abracadabra", "the cat sat"], "b": ["barbara ann", "a bat, a rat"]}
    rows = [(k, t, lang) for k, (lang, t) in enumerate((lang, t) for lang, ts in taught.items() for t in ts)]
    model = language.fit(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    assert model.languages == ["a", "b"]

    def plain(texts: list[str], text: str) -> float:
        after = {}
        for t in texts:
            for i in range(4, len(t) + 4):
                for k in range(5):
                    follow = after.setdefault((" " * 4 + t)[i - k:i], {})
                    follow[(" " * 4 + t)[i]] = follow.get((" " * 4 + t)[i], 0) + 1
        nats, text = 0.0, " " * 4 + text
        for i in range(4, len(text)):
            for k in range(4, -1, -1):
                follow = after.get(text[i - k:i], {})
                if text[i] in follow:
                    nats -= np.log(follow[text[i]] / (sum(follow.values()) + len(follow)))
                    break
                if follow:
                    nats -= np.log(len(follow) / (sum(follow.values()) + len(follow)))
            else:
                nats += np.log(256)
        return nats

    for text in ("abracadabra", "a cat, a bat", "zzz", "x", "barbara the rat sat"):
        assert np.allclose(language.code_length(text.encode(), model), [plain(taught[x], text) for x in "ab"])


def test_language_without_texts(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "", "de"), (3, "words", None)], "doc_id int, text string, lang string")
    assert {r["lang_pred"] for r in language.predict(docs, language.fit(docs)).collect()} == {"und"}
    assert language.predict(docs.limit(0), language.fit(docs.limit(0))).count() == 0


def test_benchmark_copies(spark):
    item, other = prose(11, 40), prose(12, 40)
    edited = [w for k, w in enumerate(item) if k % 9 != 4]
    docs = frame(spark, [(1, " ".join(prose(13, 50) + item + prose(14, 50))), (2, " ".join(edited).upper()), (3, " ".join(prose(15, 200))),
                         (4, None), (5, "")])
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (None, "x"), (4, "too short")], "item_id bigint, text string")
    found = {r["doc_id"]: r["overlaps"] for r in benchmark_overlap.mark_overlaps(docs, bench).collect()}
    assert [[o["item_id"] for o in found[k]] for k in range(1, 6)] == [[1], [1], [], [], []]
    assert (found[1][0]["score"], found[1][0]["first"], found[1][0]["words"]) == (1.0, 50, 40)
    assert benchmark_overlap.mark_overlaps(docs, bench.limit(0)).filter("size(overlaps) > 0").count() == 0


@pytest.mark.parametrize("every", [5, 6])
def test_benchmark_copies_with_many_replaced_words(spark, every):
    item = prose(16, 40)
    edited = [f"other{k}" if k % every == every - 1 else w for k, w in enumerate(item)]
    docs = frame(spark, [(1, " ".join(prose(17, 50) + edited + prose(18, 50))), (2, " ".join(prose(19, 200)))])
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    found = {r["doc_id"]: r["overlaps"] for r in benchmark_overlap.mark_overlaps(docs, bench).collect()}
    assert [o["item_id"] for o in found[1]] == [1] and found[2] == []


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(5)
    points = np.concatenate([rng.normal(size=(1500, 8)), np.repeat(rng.normal(size=(1, 8)), 300, axis=0)])
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    odd = [(9001, None), (9002, [0.0] * 8), (9003, [float("nan")] * 8), (9004, [None] * 8), (9005, [1.0]), (None, [1.0] * 8), rows[0]]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    got, hits = {}, 0
    for r in nearest_vectors.nearest(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    for q in range(0, 1800, 100):
        away = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        away[q] = np.inf
        hits += len(set(np.lexsort((np.arange(1800), away))[:10].tolist()) & set(got[q]))
    assert hits / 180 >= 0.9 and got[1700] == list(range(1500, 1510))


def test_isolated_vectors_find_neighbours(spark):
    rng = np.random.default_rng(6)
    points = np.concatenate([rng.normal(size=(1500, 8)), np.full((1, 8), 900.0), np.repeat([[-700.0] * 4 + [300.0] * 4], 3, axis=0)])
    table = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id bigint, embedding array<double>")
    got = {}
    for r in nearest_vectors.nearest(table, F.col("vec_id") >= 1499).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    for q in range(1500, 1504):
        away = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        away[q] = np.inf
        assert got[q] == np.lexsort((np.arange(1504), away))[:10].tolist()
    assert len(got[1499]) == 10


def test_personal_data_patterns(spark):
    # Addresses and numbers are made up for the test.
    text = "é write a.b@c.example.org or _x@y.zz_k@l.mm, host 10.1.2.3 not 10.1.2.300, card 4111 1111 1111 1111, call +1 (555) 010-1234."
    rows = personal_data.find_personal_data(frame(spark, [(1, text), (2, None), (3, "")])).orderBy("doc_id").collect()
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in rows[0]["spans"] if s["strict"]] == [
        ("email", "a.b@c.example.org"), ("email", "_x@y.zz"), ("email", "_k@l.mm"), ("ip", "10.1.2.3"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-1234")]
    assert rows[1]["spans"] == rows[2]["spans"] == []


def test_secrets_follow_assignments(spark):
    # Credentials are made up for the test.
    text = 'cfg = "aZ9kd82jKQm1Lw"\ndb_password = cfg\ntitle = "aZ9kd82jKQm1Lz"\nAPI_KEY: abcdef12 AKIA' + "A" * 16
    rows = secrets.find_secrets(frame(spark, [(1, text), (2, None)])).orderBy("doc_id").collect()
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in rows[0]["secrets"]["spans"]] == [
        ("literal", "aZ9kd82jKQm1Lw"), ("assign", "API_KEY: abcdef12"), ("access", "AKIA" + "A" * 16)]
    assert rows[1]["secrets"]["spans"] == []


def found_literals(text: str) -> list[str]:
    return [text[a:b] for _, a, b in sorted(secrets.literal_spans(text))]


def test_secrets_without_quotes(spark):
    # Credentials are made up for the test.
    text = "db_pwd=Xk29aLq8Zt71\nurl: host;auth=9fQ/x2+Lm81Tz==\ncredential: 8fQk2LmZ71xT\nbase: v1\npwd: base\nauth = login(user9Name)\n"
    assert found_literals(text) == ["Xk29aLq8Zt71", "9fQ/x2+Lm81Tz==", "8fQk2LmZ71xT"]
    spans = secrets.find_secrets(frame(spark, [(1, text)])).first()["secrets"]["spans"]
    assert [text[s["start"]:s["end"]] for s in spans] == found_literals(text)


def test_secrets_of_any_length():
    # Credentials are made up for the test.
    key, chain = "aZ9+kd82jKQm1Lw/" * 400, "".join(f"n{k + 1} = n{k}\n" for k in range(30))
    assert found_literals(f'private_key = "{key}"') == [key]
    assert found_literals("a" * 90 + '_pwd = "aZ9kd82jKQm1Lw"') == ["aZ9kd82jKQm1Lw"]
    assert len(found_literals("pwd = " + " + ".join(f'"aZ9kd82jKQm1L{k:02}"' for k in range(20)))) == 20
    assert found_literals(f'n0 = "aZ9kd82jKQm1Lw"\n{chain}pwd = n30') == ["aZ9kd82jKQm1Lw"]


def test_mixing_meets_targets(spark):
    rows = [(k, " ".join(["the", "of"] * 10 + prose(k, 20)), "en") for k in range(300)]
    rows += [(k, " ".join(["der", "und"] * 10 + prose(k, 20)), "de") for k in range(300, 400)] + [(None, None, None), (401, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    out = domain_mixing.mixed(docs, domain_mixing.labelled_by_language(docs), {"en": 0.5, "de": 0.5, "fr": 0.0})
    n = {r[0]: r[1] for r in out.groupBy("lang").count().collect()}
    assert out.columns == docs.columns and abs(n["de"] - n["en"]) <= 5 and out.select("doc_id").distinct().count() == 402
