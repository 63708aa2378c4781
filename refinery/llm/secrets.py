"""Secret scan of source code, configuration and prose.

Three patterns find what secrets look like: a value assigned to a telling name,
an access key id, a long hexadecimal run. An assignment-aware lexer then reads
``name = literal`` pairs in the syntaxes of programs and configuration files,
where literals may go without quotes, follows names that are assigned from other names or joined from pieces, and
scores each literal by how sensitive its target name is and how random it looks.
That finds secrets whose own name says nothing (``x = "..."; db_password = x``).
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate
from math import log2

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.sources.landing import read_landed

#: Pattern, group that must be long enough, and its least length, by kind.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: Kind of the spans that only the lexer finds.
LITERAL = "literal"

#: How much a part of a target name tells, from 0 to 1.
SENSITIVE_NAMES = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0, "credential": 0.9, "credentials": 0.9,
    "token": 0.9, "apikey": 1.0, "privatekey": 1.0, "accesskey": 1.0, "auth": 0.7, "authorization": 0.8, "bearer": 0.8,
    "signature": 0.6, "salt": 0.6, "key": 0.5, "dsn": 0.6, "cookie": 0.6, "pin": 0.5,
}
#: Literals that stand in for a secret.
PLACEHOLDER = re.compile(r"(?i)^(?:x+|\*+|\.+|none|null|true|false|changeme|example|your[-_ ].*|<.*>|\$\{?.*\}?|%.*%)$")
#: A literal is reported from this product of name and randomness on.
LEAST_SCORE = 0.35

# Possessive repeats keep the search linear in texts of any length.
NAME = r"[A-Za-z_][A-Za-z0-9_.-]*+"
PIECE = rf"""(?:"[^"\n]*+"|'[^'\n]*+'|{NAME})"""
TARGET = re.compile(rf"""(?<![A-Za-z0-9_.-])["']?({NAME})["']?[ \t]*+(?::=|=>|[:=])[ \t]*+""")
JOINED = re.compile(rf"{PIECE}(?:[ \t]*+\+[ \t]*+{PIECE})*+")
PIECES = re.compile(PIECE)
#: A value without quotes; a second sign makes a comparison, parentheses after a name a call.
BARE = re.compile(rf"""(?![=~>]|{NAME}\([^()\n]*+[()])[^\s"'`]""")
RUN = re.compile(r"""[^\s"'`]*+""")
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every pattern match that is long enough, by start and then kind."""
    found = [(kind, m.start(), m.end()) for kind, (pattern, group, least) in PATTERNS.items()
             for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    order = list(PATTERNS)
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))


def name_weight(name: str) -> float:
    """How sensitive a target name is, by its words and pairs of neighbouring words."""
    words = [w.lower() for w in WORDS.findall(name)]
    return max((SENSITIVE_NAMES.get(w, 0.0) for w in words + [a + b for a, b in zip(words, words[1:])]), default=0.0)


def randomness(literal: str) -> float:
    """From 0 (a word, a repeated letter) to 1 (a long random key): entropy per character, number of them, mixed kinds."""
    n = len(literal)
    if n < 6 or " " in literal or PLACEHOLDER.match(literal):
        return 0.0
    entropy = -sum(c / n * log2(c / n) for c in Counter(literal).values())
    kinds = sum(any(test(c) for c in literal) for test in (str.islower, str.isupper, str.isdigit)) + (not literal.isalnum())
    return min(1.0, entropy / 4) * min(1.0, n / 12) * (0.4 + 0.2 * min(kinds, 3))


def bare_end(text: str, start: int, end: int) -> int:
    """Where a value without quotes ends: before separators, and before brackets that close something around it."""
    while end > start and (text[end - 1] in ",;" or text[end - 1] in ")]}>" and text.find("([{<"[")]}>".index(text[end - 1])], start, end) < 0):
        end -= 1
    return end


def literal_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the literals that reach a sensitive name, directly, through other names or as pieces of a whole.

    A value without quotes is a literal unless the text assigns something to a name in it.
    """
    literals: dict[str, list[tuple[int, int]]] = {}
    bare: list[tuple[str, int, int, list[str]]] = []
    sources: dict[str, set[str]] = {}
    weights: dict[str, float] = {}
    at = stop = 0
    while m := TARGET.search(text, at):
        target, at = m.group(1), m.end()
        value, names = JOINED.match(text, at), []
        for piece in PIECES.finditer(text, at, value.end()) if value else ():
            if piece.group()[0] in "\"'":
                literals.setdefault(target, []).append((piece.start() + 1, piece.end() - 1))
            else:
                names.append(piece.group())
        plain = BARE.match(text, at)
        if not value and not plain:
            continue
        weights.setdefault(target, name_weight(target))
        sources.setdefault(target, set()).update(names)
        if plain and at >= stop:
            stop = RUN.match(text, at).end()
        if plain and text[stop:stop + 1] not in ('"', "'", "`") and (not value or value.end() <= stop):
            bare.append((target, at, stop, names))
            at = stop if weights[target] else at  # the value of a name that tells nothing may hold assignments itself
        elif value:
            at = value.end()
    for name in sorted(weights, key=weights.get, reverse=True):
        raised = [name]
        while raised:
            own = raised.pop()
            for source in sources[own]:
                if weights.get(source, 1.0) < weights[own]:
                    weights[source] = weights[own]
                    raised.append(source)
    for target, start, end, names in bare:
        if weights[target] and not any(n in weights for n in names):
            literals.setdefault(target, []).append((start, bare_end(text, start, end)))
    return [(LITERAL, a, b) for n, spans in literals.items() if weights[n] for a, b in spans
            if weights[n] * randomness(text[a:b]) >= LEAST_SCORE]


def clear_of(found: list[tuple[str, int, int]], more: set[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Those of ``more`` that overlap no span of ``found``, which is ordered by start."""
    starts = [a for _, a, _ in found]
    reach = [0, *accumulate((b for _, _, b in found), max)]  # how far the first spans go
    return [x for x in more if reach[bisect_left(starts, x[2])] <= x[1]]


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets`` added: arrays of ``kind, start, end`` by pattern (``patterns``) and of all spans (``spans``).

    Offsets count characters, ends are exclusive. ``spans`` holds every pattern
    span and the lexer's literals that overlap none of them, by start. Whole
    texts are scanned; a null or empty one has no spans. A column named
    ``secrets`` is replaced.
    """
    span = "array<struct<kind: string, start: int, end: int>>"

    @F.pandas_udf(f"struct<patterns: {span}, spans: {span}>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            found = pattern_spans(text or "")
            extra = clear_of(found, set(literal_spans(text or "")))
            rows = [[dict(kind=k, start=a, end=b) for k, a, b in s]
                    for s in (found, sorted(found + extra, key=lambda s: (s[1], [*PATTERNS, LITERAL].index(s[0]))))]
            out.append(rows)
        return pd.DataFrame(out, columns=["patterns", "spans"])

    return docs.withColumn("secrets", scan("text"))


def written(spans: str) -> Column:
    """An array of spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern spans, and all spans."""
    found = find_secrets(read_landed(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.col("secrets.patterns.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(written("secrets.patterns"), 256).alias("base_sha256"),
                        written("secrets.spans").alias("spans"))
