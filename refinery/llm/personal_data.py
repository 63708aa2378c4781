"""Personal data by weak supervision, in SQL functions alone.

Strict patterns find emails, IP addresses, card numbers and phone numbers. Looser
patterns propose more spans: spelled-out emails, national phone numbers, numbers
of card length. On every span three labelers vote: the strict pattern, a
gazetteer of known beginnings and endings, and cue words before the span.
Expectation-maximisation over the vote counts estimates how reliable each labeler
is; the resulting probabilities train a naive Bayes span classifier over the
shape of spans, which decides on the proposals. Strict spans always stay.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.sources.landing import read_landed
from refinery.sources.workspace import shared_dir

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone")
#: Strict pattern by kind. Possessive repeats and look-behinds keep the search linear without changing what matches.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Further spans to vote on. Card numbers that fail their check digit are proposals of the strict pattern.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+() -])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
#: A character without which no pattern of the kind can match.
NEEDS = {"email": "[@(\\[]", "ip": "[0-9][.][0-9]", "card": "[0-9]", "phone": "[0-9]"}
#: Known endings of mail domains, first octets in public use, issuer digits of cards, and area codes as they may begin.
GAZETTEER = {
    "email": r"(?i)[. )\]](?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "ip": r"^(?:[1-9]|[1-9][0-9]|1[0-9][0-9]|2[01][0-9]|22[0-3])\.",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6)",
    "phone": r"^(?:\+[1-9]|\(?[2-9])",
}
#: Words that announce a span.
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|reach|address)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|client|login)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|payment|paid)\b",
    "phone": r"(?i)\b(?:phone|tel|telephone|mobile|cell|fax|call|whatsapp)\b",
}
#: Characters before a span in which cues count, back to the previous match of the same pattern.
CUE_REACH = 40
#: Probability from which a proposed span is kept.
THRESHOLD = 0.5

SPAN = "struct<kind: string, start: int, end: int, strict: boolean, known: boolean, cued: boolean, shape: string>"


def running(numbers: str, combined: Callable[[str, str], str]) -> str:
    """SQL for the running sum or maximum of an array, as ``combined`` does with two numbers.

    Each pass combines every entry with the one twice as far before it as in the last
    pass, so a long array takes a pass for each doubling of its length.
    """
    passes = f"sequence(0, cast(ceil(log2(size({numbers}) + 1)) as int))"
    both = combined("v", "coalesce(acc[i - shiftleft(1, k)], 0)")
    step = f"transform(acc, (v, i) -> case when i >= shiftleft(1, k) then {both} else v end)"
    return f"aggregate({passes}, {numbers}, (acc, k) -> {step})"


def located(kind: str, pattern: str, text: str = "_text") -> Column:
    """Every match of the pattern with its start, in characters: matches and the gaps between them add up."""
    hit = F.col(text).rlike(NEEDS[kind])
    none = F.array().cast("array<string>")
    pair = F.struct(F.when(hit, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(none).alias("m"),
                    F.when(hit, F.split(text, pattern, -1)).otherwise(none).alias("g"))
    return pair


def valid(kind: str, match: str) -> str:
    """SQL condition on a match of the strict pattern."""
    digits = f"regexp_replace({match}, '[^0-9]', '')"
    if kind == "ip":
        return f"forall(split({match}, '[.]'), n -> length(ltrim('0', n)) <= 3 and coalesce(try_cast(ltrim('0', n) as int), 0) <= 255)"
    if kind == "phone":
        return f"length({digits}) between 9 and 15"
    if kind == "card":
        digit = "cast(substr(reverse(d), i, 1) as int)"
        luhn = (f"aggregate(sequence(1, length(d)), 0, (a, i) -> a + case when i % 2 = 1 then {digit} "
                f"when {digit} > 4 then 2 * {digit} - 9 else 2 * {digit} end) % 10 = 0")
        return f"case when length({digits}) between 13 and 19 then {luhn.replace('(d)', f'({digits})')} else false end"
    return "true"


def spans(kind: str, source: str, strict: bool) -> Column:
    """The matches in column ``source`` as spans with their votes and shape."""
    check = valid(kind, "p.v") if strict else "false"
    gaps = f"slice({source}.g, 1, size({source}.m))"
    ends = running(f"zip_with({source}.m, {gaps}, (v, g) -> length(g) + length(v))", "{} + {}".format)
    pieces = f"zip_with({source}.m, {gaps}, (v, g) -> struct(v, right(g, {CUE_REACH}) as before))"
    placed = f"zip_with({pieces}, {ends}, (p, e) -> struct(p.v, p.before, e - length(p.v) as s, e, {check} as ok))"
    if strict and kind != "card":
        placed = f"filter({placed}, x -> x.ok)"
    elif strict:
        placed = f"filter({placed}, x -> x.ok or length(regexp_replace(x.v, '[^0-9]', '')) between 13 and 19)"
    quoted = lambda pattern: "r'" + pattern + "'"
    # The signs that a span holds beside letters and digits: few combinations, however long spans are.
    signs = "array_join(array_sort(array_distinct(split(regexp_replace(x.v, '[A-Za-z0-9]+', ''), ''))), '')"
    return F.expr(f"""transform({placed}, x -> struct('{kind}' as kind, x.s as start, x.e as end, x.ok as strict,
        x.v rlike {quoted(GAZETTEER[kind])} as known, x.before rlike {quoted(CUES[kind])} as cued,
        concat('{kind} ', {signs}) as shape))""")


def clear_of(rows: DataFrame) -> DataFrame:
    """``rows`` with ``more`` reduced to the spans that overlap none of ``own``.

    A span is clear if, of all others that start before its end, none reaches beyond its
    start: one sort and one running maximum tell that for all spans.
    """
    marks = (f"array_sort(concat(transform(more, x -> struct(x.end as at, 0 as reach, x as span)), "
             f"transform(own, y -> struct(y.start as at, y.end as reach, cast(null as {SPAN}) as span))))")
    reach = running("_marks.reach", "greatest({}, {})".format)
    clear = f"zip_with(_marks, {reach}, (m, r) -> case when m.span.start >= r then m.span end)"
    return rows.withColumn("_marks", F.expr(marks)).select("doc_id", "own", F.expr(f"filter({clear}, x -> x is not null)").alias("more"))


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, found``: strict spans and the proposals that overlap none of them."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    rows = rows.withColumns({f"_{k}": located(k, p) for k, p in STRICT.items()} | {f"_{k}_loose": located(k, p) for k, p in LOOSE.items()})
    rows = rows.select("doc_id", F.concat(*(spans(k, f"_{k}", True) for k in KINDS)).alias("own"),
                       F.concat(*(spans(k, f"_{k}_loose", False) for k in LOOSE)).alias("more"))
    rows = rows.select("doc_id", F.filter("own", lambda s: s["strict"]).alias("own"),
                       F.concat(F.filter("own", lambda s: ~s["strict"]), "more").alias("more"))
    return clear_of(rows).select("doc_id", F.concat("own", "more").alias("found"))


def reliabilities(counts: dict[tuple[bool, ...], int]) -> dict[tuple[bool, ...], float]:
    """Probability of a true span by its votes, from how often each combination of votes occurs.

    Labelers err independently, each at its own rate on true and on false spans.
    """
    truth = {votes: (sum(votes) + 0.5) / (len(votes) + 1) for votes in counts}
    for _ in range(100):
        n = sum(counts.values())
        true = sum(c * truth[v] for v, c in counts.items())
        logit = {v: log((true + 1) / (n - true + 1)) for v in counts}
        for k in range(3):
            hit = sum(c * truth[v] for v, c in counts.items() if v[k])
            false = sum(c * (1 - truth[v]) for v, c in counts.items() if v[k])
            right, wrong = (hit + 2) / (true + 3), (false + 1) / (n - true + 3)  # voters are taken to beat chance
            for v in counts:
                logit[v] += log(right / wrong) if v[k] else log((1 - right) / (1 - wrong))
        truth = {v: 1 / (1 + exp(-max(-30.0, min(30.0, x)))) for v, x in logit.items()}
    return truth


def find_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, spans`` for each row of ``docs`` (``doc_id``, ``text``; others are ignored).

    A span has ``kind``, ``start``, ``end`` (characters, exclusive), ``strict``
    (matched by the strict pattern) and ``probability``. They are listed by kind
    and then start. Whole texts are searched; a null or empty one has no spans.
    """
    shared_dir(docs.sparkSession)
    rows = candidates(docs).checkpoint()
    each = rows.select(F.explode("found").alias("s")).select("s.*")
    votes = [c.strip() for c in ("strict", "known", "cued")]
    truth = reliabilities({tuple(r[v] for v in votes): r["n"] for r in each.groupBy(*votes).agg(F.count("*").alias("n")).collect()})
    soft = F.lit(0.0)
    for v, p in truth.items():
        soft = F.when(F.struct(*votes) == F.struct(*map(F.lit, v)), p).otherwise(soft)
    # Spans of a rare shape lean on the overall rate.
    shapes = each.withColumn("p", soft).groupBy("shape").agg(F.sum("p").alias("true"), F.count("*").alias("n")).collect()
    total, true = sum(r["n"] for r in shapes), sum(r["true"] for r in shapes)
    base = (true + 1) / (total + 2)
    weight = {r["shape"]: (r["true"] + 5 * base) / (r["n"] + 5) for r in shapes}
    odds = lambda p: log(max(p, 1e-6) / max(1 - p, 1e-6))
    by_shape = F.create_map(*(F.lit(x) for s, p in weight.items() for x in (s, odds(p) - odds(base)))) if weight else None

    def rate(s: Column) -> Column:
        told = F.lit(odds(base))
        for v, p in truth.items():
            told = F.when((s["strict"] == v[0]) & (s["known"] == v[1]) & (s["cued"] == v[2]), odds(p)).otherwise(told)
        if by_shape is not None:
            told = told + F.coalesce(F.try_element_at(by_shape, s["shape"]), F.lit(0.0))
        return F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["strict"].alias("strict"),
                        (1 / (1 + F.exp(-told))).alias("probability"))

    kept = F.filter(F.transform("found", rate), lambda s: s["strict"] | (s["probability"] >= threshold))
    order = F.concat(*(F.array_sort(F.filter("spans", of_kind(k)), earlier) for k in KINDS))
    return rows.select("doc_id", kept.alias("spans")).select("doc_id", order.alias("spans"))


def of_kind(kind: str):
    return lambda s: s["kind"] == kind


def earlier(a: Column, b: Column) -> Column:
    return F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(0)


def written(spans: str | Column) -> Column:
    """An array of spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the strict spans, and all spans."""
    found = find_personal_data(read_landed(spark, folder, "documents")).withColumn("own", F.filter("spans", lambda s: s["strict"]))
    kinds = F.col("own.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(written("own"), 256).alias("base_sha256"), written("spans").alias("spans"))
