"""URL filter: rules for known places, character language models for all others.

A rule allows or blocks a host with its subdomains, below a path. URLs that a rule
decides are also examples: two variable-order Markov models learn how accepted and
rejected URLs are written. A character is predicted by the longest context before it
that is common enough to be in the model, smoothed with all shorter ones. A URL's
score is the difference of both log-likelihoods over its length. A logistic curve,
fitted on examples that the models never saw, turns scores into probabilities.

Every example is counted. How many contexts a model keeps is bounded by its
resolution: an n-gram stays if it makes up at least that share of all characters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.folds import share
from refinery.sources.landing import read_landed

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Rule:
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


#: Places decided by hand; the longest fitting rule wins.
RULES = (Rule("org", "/", ALLOW), Rule("example.org", "/es/", BLOCK), Rule("example.org", "/en/1", BLOCK),
         Rule("com", "/fr/", ALLOW), Rule("com", "/de/", BLOCK))

#: Longest n-gram of the models: a character and the context before it.
ORDER = 6
#: Share of all characters that an n-gram must make up to be kept: at most its inverse, for each length.
RESOLUTION = 5e-6
#: Share of the examples that calibrate the score instead of teaching the models.
CALIBRATION = 0.25
#: Width of the bins in which scores are counted for calibration, in nats a character, and the largest score told apart.
BIN, FARTHEST = 1 / 256, 8.0


def lowered(c: Column) -> Column:
    """``c`` with A to Z in lower case; other letters stay."""
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next slash, question mark or hash; empty if there is none."""
    return F.coalesce(lowered(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Name and verdict of the longest rule that fits; null if none does. Of equally long ones, that of the longer host."""
    out = F.lit(None).cast("struct<name: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        out = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(out)
    return out


def ngrams(texts: Sequence[bytes], n: int) -> np.ndarray:
    """The n-gram that ends at each byte of each text, as a number; texts start after spaces."""
    raw = np.frombuffer(b"".join(b" " * (ORDER - 1) + t for t in texts), np.uint8).astype(np.int64)
    codes = np.zeros(len(raw), np.int64)
    for back in range(n):
        codes[back:] |= raw[:len(raw) - back] << (8 * back)
    own = np.ones(len(raw), bool)
    lengths = np.array([len(t) + ORDER - 1 for t in texts], np.int64)
    own[(np.cumsum(lengths) - lengths)[:, None] + np.arange(ORDER - 1)] = False
    return codes[own]


def count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each n-gram occurs in accepted and in rejected texts."""
    for batch in batches:
        for verdict, texts in batch.groupby("verdict")["data"]:
            for n in range(1, ORDER + 1):
                codes, times = np.unique(ngrams(list(texts), n), return_counts=True)
                yield pd.DataFrame({"n": n, "code": codes, "accepted": times * (verdict == ALLOW),
                                    "rejected": times * (verdict == BLOCK)})


@dataclass(frozen=True)
class Tree:
    """For each n, the n-grams in order, and of accepted and rejected texts (columns) how often each occurs,
    how often its context does, and how many characters follow that context."""

    codes: list[np.ndarray]
    times: list[np.ndarray]
    contexts: list[np.ndarray]
    totals: list[np.ndarray]
    kinds: list[np.ndarray]

    def log_ratios(self, texts: Sequence[bytes]) -> np.ndarray:
        """Mean difference of log-likelihood between accepted and rejected texts for each text; 0 for an empty one."""
        lengths = np.array([len(t) for t in texts])
        chance = np.full((int(lengths.sum()), 2), 1 / 256)
        for k in range(ORDER):
            codes = ngrams(texts, k + 1)
            # Witten-Bell smoothing: a context's new characters stand for what the shorter contexts predict.
            times, total, kinds = (looked_up(*x) for x in ((self.codes[k], self.times[k], codes), (
                self.contexts[k], self.totals[k], codes >> 8), (self.contexts[k], self.kinds[k], codes >> 8)))
            chance = np.where(total > 0, (times + kinds * chance) / np.maximum(total + kinds, 1), chance)
        sums = np.append(0, np.cumsum(np.log(chance[:, 0]) - np.log(chance[:, 1])))
        ends = np.cumsum(lengths)
        return (sums[ends] - sums[ends - lengths]) / np.maximum(lengths, 1)


def looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The values of the wanted keys; 0 where there are none."""
    if not len(keys):
        return np.zeros((len(wanted), 2), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return values[at] * (keys[at] == wanted)[:, None]


@dataclass(frozen=True)
class Model:
    tree: Tree
    slope: float
    offset: float


def grow(counts: pd.DataFrame) -> Tree:
    """The context tree that holds the given n-grams."""
    levels = []
    for n in range(1, ORDER + 1):
        own = counts[counts["n"] == n].sort_values("code")
        codes, times = own["code"].to_numpy(np.int64), own[["accepted", "rejected"]].to_numpy(np.int64)
        contexts, first = np.unique(codes >> 8, return_index=True)
        totals, kinds = ((np.add.reduceat(x, first, axis=0) if len(first) else times) for x in (times, (times > 0).astype(np.int64)))
        levels.append((codes, times, contexts, totals, kinds))
    return Tree(*map(list, zip(*levels)))


def calibrate(scores: np.ndarray, accepted: np.ndarray, rejected: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits the counts at each score best.

    Both are held slightly towards 0, which keeps them finite when the scores part all examples.
    """
    x, n = np.stack([scores, np.ones(len(scores))], axis=1), accepted + rejected
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (accepted - n * p) - 1e-3 * w
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
        w += np.clip(step, -10, 10)
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0]), float(w[1])


def log_ratio(tree):
    @F.pandas_udf("double")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(tree.value.log_ratios(list(texts)), dtype=float)
    return run


def fit(examples: DataFrame) -> Model:
    """Learn from ``examples`` (``url``, ``verdict``); rows with a null in either teach nothing."""
    spark = examples.sparkSession
    usable = examples.filter("url is not null and verdict is not null").select("verdict", "url")
    calibrating = share("url", 11) < CALIBRATION
    found = (usable.filter(~calibrating).select("verdict", written("url").alias("data"))
             .mapInPandas(count_ngrams, "n int, code bigint, accepted bigint, rejected bigint")
             .groupBy("n", "code").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
             .checkpoint())
    characters = found.filter("n = 1").agg(F.sum(F.col("accepted") + F.col("rejected"))).first()[0] or 0
    # At most ORDER / RESOLUTION rows, however many characters were counted.
    tree = grow(found.filter(F.col("accepted") + F.col("rejected") >= RESOLUTION * characters).toPandas())
    score = log_ratio(spark.sparkContext.broadcast(tree))(written("url"))
    near = F.greatest(F.lit(-FARTHEST), F.least(F.lit(FARTHEST), F.col("score")))
    bins = (usable.filter(calibrating).select("verdict", score.alias("score"))
            .groupBy(F.round(near / BIN).alias("bin")).agg(F.count_if(F.col("verdict") == ALLOW).alias("accepted"), F.count_if(F.col("verdict") == BLOCK).alias("rejected"))
            .toPandas())
    return Model(tree, *calibrate(bins["bin"].to_numpy(float) * BIN, bins["accepted"].to_numpy(float),
                                  bins["rejected"].to_numpy(float)))


def written(url: str) -> Column:
    """What the models read of a URL: all that follows its scheme, in lower case."""
    return lowered(F.regexp_replace(url, r"(?s)^.*?://", "")).cast("binary")


def judge(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``score`` added; columns of those names are replaced.

    ``rule`` names the longest rule that fits ``url``, null if none does. ``score`` is the
    models' probability that the URL is acceptable; it decides where no rule does, from a
    half up. A null or empty URL tells nothing: its score is a half. So is every score if
    no rule fits any URL.
    """
    parts = pages.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    decided = parts.withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    model = fit(decided.select("url", F.col("_rule.verdict").alias("verdict")))
    ratio = log_ratio(pages.sparkSession.sparkContext.broadcast(model.tree))(F.coalesce(written("url"), F.lit(b"")))
    chance = F.when(F.coalesce(F.length("url"), F.lit(0)) == 0, 0.5).otherwise(
        1 / (1 + F.exp(-(ratio * model.slope + model.offset))))
    scored = decided.withColumn("score", chance)
    own = F.when(F.col("score") >= 0.5, ALLOW).otherwise(BLOCK)
    fresh = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict", "score")]
    return scored.select(*fresh, "host", "path", F.col("_rule.name").alias("rule"),
                         F.coalesce("_rule.verdict", own).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be kept, by its URL."""
    return judge(read_landed(spark, folder, "pages").select("page_id", "url"))
