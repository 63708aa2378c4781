"""Toxic passages by maximum-scoring segments of token log-odds.

Every word has a log-odds of toxic against clean documents, smoothed by Dirichlet
priors that nest: a word leans on its first six letters, those on its first four,
those on the overall rate. Less a constant drift, the scores of clean text sum to
a falling walk, and a linear scan finds every segment that rises against it. The
best segment of a clean text of n words follows an extreme-value distribution,
which turns segment scores into significances that texts of all lengths share.
A logistic curve, fitted on documents left out of the word counts, maps them to a
probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.folds import in_fold, share
from refinery.sources.landing import read_landed

#: At most so many labelled documents teach a model.
SAMPLE = 20_000
#: Share of the sample that calibrates instead of counting words.
CALIBRATION = 0.3
#: Letters of the word beginnings that back up rare words, longest first.
BEGINNINGS = (6, 4)
#: Weight of a prior, in documents; rarer units than MIN_DOCS are left to their prior.
PRIOR, MIN_DOCS = 10.0, 3
#: Taken from every token's log-odds.
DRIFT = 1.5
#: Documents scoring this much count as toxic.
THRESHOLD = 0.3

WORD = re.compile(r"\w+")


def units(word: str) -> list[str]:
    """The word and the beginnings that back it up, the most specific first."""
    return [word, *(word[:k] + "*" for k in BEGINNINGS if len(word) > k)]


class TokenScores(dict):
    """Score by word; a word without its own takes that of its longest known beginning."""

    def __missing__(self, word: str) -> float:
        for k in BEGINNINGS:
            if len(word) > k and (found := self.get(word[:k] + "*")) is not None:
                return found
        return -DRIFT


@dataclass
class Model:
    """Token scores, extreme-value parameters of clean text, and the logistic curve over significances."""

    scores: TokenScores
    decay: float
    scale: float
    weights: tuple[float, float, float]


def token_scores(counts: pd.DataFrame, rate: float) -> TokenScores:
    """Log-odds less the drift, from ``unit, toxic, clean`` document counts; parents before children."""
    logit = lambda p: float(np.log(p / (1 - p)))
    by_unit = {u: (t, c) for u, t, c in counts.itertuples(index=False)}
    shares: dict[str, float] = {}
    for unit in sorted(by_unit, key=lambda u: (not u.endswith("*"), len(u))):
        toxic, clean = by_unit[unit]
        word = unit.rstrip("*")
        backing = next((shares[b] for b in units(word)[1:] if b in shares), rate)
        shares[unit] = (toxic + PRIOR * backing) / (toxic + clean + PRIOR)
    return TokenScores({u: logit(p) - logit(rate) - DRIFT for u, p in shares.items()})


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments ``(start, end, score)``, in one pass over the positive scores.

    Each is the best of its surroundings: no part of it scores more, and no longer segment holds it with that property.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, last one that began lower
    for i in np.flatnonzero(scores > 0).tolist():
        start, end, low, high = i, i + 1, float(sums[i]), float(sums[i + 1])
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                break
            start, low = found[j][0], found[j][2]
            del found[j:]
        found.append((start, end, low, high, j))
    return [(a, b, high - low) for a, b, low, high, _ in found]


def significances(text: str | None, model: Model) -> tuple[float, float, list[tuple[int, int, float]]]:
    """Significance of the best segment, the sum over all significant ones, and these: first word, words, significance."""
    words = WORD.findall((text or "").lower())
    scores = np.fromiter(map(model.scores.__getitem__, words), float, len(words))
    expected = np.log(model.scale * max(1, len(words)))
    rated = [(a, b - a, float(model.decay * s - expected)) for a, b, s in segments(scores)]
    passages = [x for x in rated if x[2] > 0]
    # A text without words holds nothing significant, though the fewest words make for the highest level.
    least = float(-expected) if words else min(0.0, float(-expected))
    return max([x[2] for x in rated], default=least), sum(x[2] for x in passages), passages


def probability(best: np.ndarray, total: np.ndarray, weights: tuple[float, float, float]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + weights[1] * best + weights[2] * np.log1p(total), -30, 30)))


def count_units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Toxic and clean documents that hold each unit, added up by batch."""
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(batch["text"], batch["toxic"]):
            counts[toxic].update({u for w in set(WORD.findall((text or "").lower())) for u in units(w)})
        names = list(counts[0] | counts[1])
        yield pd.DataFrame({"unit": names, "toxic": [counts[1][u] for u in names], "clean": [counts[0][u] for u in names]})


def clean_text_decay(scores: np.ndarray) -> float:
    """The positive root of mean(exp(decay * score)) = 1, the rate at which chance segments thin out with their score."""
    low, high = 1e-3, 20.0
    if scores.max(initial=-1.0) <= 0:
        return 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if np.mean(np.exp(np.minimum(middle * scores, 600))) > 1 else (middle, high)
    return low


def logistic(features: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Ridge logistic regression by Newton steps, with an intercept."""
    x, w = np.column_stack([np.ones(len(features)), features]), np.zeros(features.shape[1] + 1)
    ridge = np.diag([1e-3, 0.1, 0.1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (toxic - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(w.tolist())


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model | None:
    """Learn from at most ``sample`` documents (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic``) marks 0 or 1.

    A document labelled twice is toxic if either says so. None if either kind is missing.
    """
    marks = labels.filter("doc_id is not null and toxic in (0, 1)").join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    chosen = (marks.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    calibrates = share("doc_id", 1) < CALIBRATION
    totals = {r["toxic"]: r["n"] for r in rows.filter(~calibrates).groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(totals) < 2:
        return None
    counts = (rows.filter(~calibrates).select("text", "toxic").mapInPandas(count_units, "unit string, toxic bigint, clean bigint")
              .groupBy("unit").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .filter(F.col("toxic") + F.col("clean") >= MIN_DOCS).toPandas())
    model = Model(token_scores(counts, totals[1] / (totals[0] + totals[1])), 1.0, 1.0, (0.0, 0.0, 0.0))

    def best_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = WORD.findall((text or "").lower())
                scores = np.fromiter(map(model.scores.__getitem__, words), float, len(words))
                levels, n = np.unique(np.round(scores, 1), return_counts=True)
                out.append((toxic, len(words), [s for _, _, s in segments(scores)], levels, n))
            yield pd.DataFrame(out, columns=["toxic", "words", "rises", "levels", "n"])

    held = rows.filter(calibrates).select("text", "toxic").mapInPandas(
        best_segments, "toxic int, words int, rises array<double>, levels array<double>, n array<bigint>").toPandas()
    clean = held[(held["toxic"] == 0) & (held["words"] > 0)]
    if len(clean) and (held["toxic"] == 1).any():
        model.decay = clean_text_decay(np.repeat(np.concatenate(list(clean["levels"])), np.concatenate(list(clean["n"]))))
        best = np.array([max(r, default=0.0) for r in clean["rises"]])
        model.scale = float(1 / np.mean(clean["words"] * np.exp(-model.decay * best)))
        rated = [[model.decay * s - np.log(model.scale * max(1, n)) for s in r] or [-np.log(model.scale * max(1, n))]
                 for n, r in zip(held["words"], held["rises"])]
        features = np.array([(max(r), np.log1p(sum(x for x in r if x > 0))) for r in rated])
        model.weights = logistic(features, held["toxic"].to_numpy(float))
    else:
        model.weights = (-2.0, 1.0, 0.0)
    return model


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``passages`` (first word, number of words, significance) added.

    Whole texts are read. A null or empty text scores like one without any
    telling word; without a model every score is 0. Columns of those two names
    are replaced.
    """
    kind = "struct<toxicity: double, passages: array<struct<first: int, words: int, significance: double>>>"
    if model is None:
        return docs.withColumns({"toxicity": F.lit(0.0), "passages": F.from_json(F.lit("[]"), kind.split("passages: ")[1][:-1])})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(kind)
    def rate(texts: pd.Series) -> pd.DataFrame:
        found = [significances(t, shared.value) for t in texts]
        best, total = (np.array([x[k] for x in found], float) for k in (0, 1))
        return pd.DataFrame({"toxicity": probability(best, total, shared.value.weights),
                             "passages": [[dict(first=a, words=n, significance=s) for a, n, s in x[2]] for x in found]})

    fresh = [c for c in docs.columns if c.lower() not in ("toxicity", "passages")]
    return docs.withColumn("passages", rate("text")).select(
        *fresh, F.col("passages.toxicity").alias("toxicity"), F.col("passages.passages").alias("passages"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one fold of four never teaches the model."""
    docs = read_landed(spark, folder, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = fit(docs.filter(~held_out), read_landed(spark, folder, "labels"))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"), "passages")
