"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts. A byte is coded by its share in the
longest context that has seen it; every shorter step pays the escape probability
of the context it leaves, down to a uniform code. The statistics are frozen after
training, so the code length of a byte depends only on it and its context and is
tabulated once for each run of bytes that training met. Scoring looks up the longest
known run that ends at each byte and adds the escapes that led to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.folds import in_fold, share
from refinery.sources.landing import read_landed

#: About so many documents of each language teach its tree.
SAMPLE = 4_000
#: Bytes of the longest context.
ORDER = 4
#: Bytes of a text that are scored at once.
PIECE = 1 << 16
#: Answer for a text without any letter.
UNDETERMINED = "und"


@dataclass
class Level:
    """The contexts of one length, as numbers in order, with one column for each language.

    ``lengths`` holds the code length in nats of the last byte of each of ``runs`` (a
    context and the byte after it); ``escapes`` what a byte pays that is in none of them.
    """

    runs: np.ndarray
    lengths: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


@dataclass
class Model:
    """Context trees of all languages, longest contexts first."""

    languages: list[str]
    levels: list[Level]


def runs_of(data: bytes) -> np.ndarray:
    """Each byte with the ``ORDER`` before it, as one number; the text starts after spaces."""
    raw = np.frombuffer(b" " * ORDER + data, np.uint8).astype(np.int64)
    out = np.zeros(len(data), np.int64)
    for k in range(ORDER + 1):
        out = (out << 8) | raw[k:k + len(data)]
    return out


def count_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["data"]:
            runs, n = np.unique(np.concatenate([runs_of(t) for t in texts]), return_counts=True)
            yield pd.DataFrame({"lang": lang, "run": runs, "n": n})


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of the rows of each."""
    order = np.argsort(keys, kind="stable")
    distinct, first = np.unique(keys[order], return_index=True)
    return distinct, np.add.reduceat(values[order], first, axis=0)


def grow(runs: np.ndarray, counts: np.ndarray) -> list[Level]:
    """The context trees for how often (by language) each of the longest runs occurs."""
    levels, longer = [], []
    for k in range(ORDER, -1, -1):
        runs, counts = summed(runs & ((1 << 8 * (k + 1)) - 1), counts)
        longer.append((runs, counts))
    shorter = np.full((1, counts.shape[1]), np.log(256))
    for k, (runs, counts) in enumerate(reversed(longer)):
        contexts, totals = summed(runs >> 8, counts)
        kinds = summed(runs >> 8, (counts > 0).astype(np.int64))[1]
        escapes = np.log(np.maximum(totals + kinds, 1)) - np.log(np.maximum(kinds, 1))
        own = np.searchsorted(contexts, runs >> 8)
        below = np.searchsorted(levels[0].runs, runs & ((1 << 8 * k) - 1)) if levels else np.zeros(len(runs), int)
        lengths = np.where(counts > 0, np.log(np.maximum((totals + kinds)[own], 1)) - np.log(np.maximum(counts, 1)),
                           escapes[own] + shorter[below])
        shorter = lengths
        levels.insert(0, Level(runs, lengths, contexts, escapes))
    return levels


def fit(docs: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn each value of ``lang`` from about ``sample`` of its documents (``doc_id``, ``text``, ``lang``).

    Rows with a null or empty text or a null language teach nothing.
    """
    usable = docs.filter("text <> '' and lang is not null")
    sizes = usable.groupBy("lang").agg(F.count("*").alias("docs"))
    # One row a language; texts are drawn where they lie and only their counts are shuffled.
    chosen = usable.join(F.broadcast(sizes), "lang").filter(share("doc_id", 2) * F.col("docs") < sample)
    counts = (chosen.select("lang", F.lower("text").cast("binary").alias("data"))
              .mapInPandas(count_runs, "lang string, run bigint, n bigint")
              .groupBy("run", "lang").agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        return Model([], [])
    column, languages = pd.factorize(counts["lang"], sort=True)
    table = np.zeros((len(counts), len(languages)), np.int64)
    table[np.arange(len(counts)), column] = counts["n"]
    return Model(list(languages), grow(counts["run"].to_numpy(), table))


def code_length(data: bytes, model: Model) -> np.ndarray:
    """Nats that each language takes to code a text."""
    total = np.zeros(len(model.languages))
    for lo in range(0, len(data), PIECE):
        before = data[max(0, lo - ORDER):lo]
        left = np.sort(runs_of(before + data[lo:lo + PIECE])[len(before):])  # order does not matter, and near runs share memory
        for k, level in zip(range(ORDER, -1, -1), model.levels):
            own = left & ((1 << 8 * (k + 1)) - 1)
            at = np.minimum(np.searchsorted(level.runs, own), len(level.runs) - 1)
            known = level.runs[at] == own
            total += level.lengths[at[known]].sum(axis=0)
            left, context = left[~known], own[~known] >> 8
            if not len(left):
                break
            at = np.minimum(np.searchsorted(level.contexts, context), len(level.contexts) - 1)
            total += level.escapes[at[level.contexts[at] == context]].sum(axis=0)
        total += len(left) * np.log(256)
    return total


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``score`` (0 to 1) added; columns of those names are replaced.

    Whole texts are coded. ``und``, with score 0, stands for a null text, one
    without any letter, and every text if no language was learned; ties go to
    the first language in order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang_pred: string, score: double>")
    def guess(texts: pd.Series) -> pd.DataFrame:
        m, out = shared.value, []
        for data in texts:
            if data is None or not m.languages:
                out.append((UNDETERMINED, 0.0))
                continue
            total = code_length(data, m)
            best = int(total.argmin())
            out.append((m.languages[best], float(1 / np.exp(total[best] - total).sum())))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    fresh = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    text = F.when(F.col("text").rlike(r"\p{L}"), F.lower("text").cast("binary"))
    return docs.withColumn("lang_pred", guess(text)).select(*fresh, "lang_pred.lang_pred", "lang_pred.score")


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one fold of five never teaches the model."""
    docs = read_landed(spark, folder, "documents")
    held_out = in_fold("doc_id", 5, 0)
    return predict(docs.select("doc_id", "text"), fit(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
