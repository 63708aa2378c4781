"""Personal data and secrets against plain regexes, and in long texts full of matches. All data are made up for the tests."""

from __future__ import annotations

import random
import re
import time

import pytest

from refinery.llm import personal_data, secrets


def luhn(digits):
    return sum(d if k % 2 == 0 else 2 * d - 9 * (d > 4) for k, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def only_digits(text):
    return re.sub("[^0-9]", "", text)


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", lambda v: 13 <= len(only_digits(v)) <= 19 and luhn(only_digits(v))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 9 <= len(only_digits(v)) <= 15),
}
SECRETS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24)}
WORDS = ["a@b.example", "x.y@@z.org", "10.0.0.255", "10.0.0.256", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-0199",
         "+49..", "me (at) x (dot) org", "555 010 0199", "card", "call", "é", "𝔘", "\n", "12", "-", "password: hunter22", "TOKEN='abc'", "api_key=\"Zq8-x/1\"",
         "AKIA" + "Q7" * 9, "0123456789abcdef" * 2, "secret =", "x = 'kT8vQ2mZ4pL1'", "db_password = x", "abcdef"]


def made_up_texts():
    rng = random.Random(2)
    return [(k, "".join(rng.choice(WORDS) + rng.choice(["", " ", " ", ", "]) for _ in range(rng.randint(0, 40)))) for k in range(400)] + [(400, None), (401, "")]


def test_personal_data_holds_what_plain_patterns_find(spark):
    texts = made_up_texts()
    found = personal_data.find_personal_data(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    strict = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"] if s["strict"]] for r in found}
    assert strict == {k: [(kind, m.start(), m.end()) for kind, (pattern, good) in PLAIN.items() for m in re.finditer(pattern, t or "") if good(m[0])]
                      for k, t in texts}
    for r in found:
        own = [s for s in r["spans"] if s["strict"]]
        assert not any(x["start"] < y["end"] and y["start"] < x["end"] for x in r["spans"] if not x["strict"] for y in own)
    assert any(not s["strict"] for r in found for s in r["spans"])


def test_secrets_hold_what_plain_patterns_find(spark):
    texts = made_up_texts()
    found = secrets.find_secrets(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    kinds = list(SECRETS)
    for r in found:
        want = sorted(((kind, m.start(), m.end()) for kind, (pattern, good) in SECRETS.items() for m in re.finditer(pattern, r["text"] or "") if good(m)),
                      key=lambda s: (s[1], kinds.index(s[0])))
        assert [tuple(s) for s in r["secrets"]["patterns"]] == want
        more = [s for s in r["secrets"]["spans"] if s["kind"] == secrets.LITERAL]
        assert not any(x["start"] < b and a < x["end"] for x in more for _, a, b in want)


@pytest.mark.parametrize("find, line", [
    (personal_data.find_personal_data, "{0} {0}.25; 555-0{0} a{0}@x.example 4111 1111 1111 1111 "), (secrets.find_secrets, "password=q{0}77 x{0} = 'Ab{0}Zq91xTk'\npwd{0} = x{0}\n")])
def test_a_megabyte_full_of_matches_takes_seconds(spark, find, line):
    text = "".join(line.format(k) for k in range(1_000_000 // len(line)))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    began = time.monotonic()
    assert find(docs).count() == 1 and find(docs).collect()
    assert time.monotonic() - began < 60


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.find_personal_data(none).collect() == secrets.find_secrets(none).collect() == []
