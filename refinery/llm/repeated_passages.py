"""Removal of long passages that an earlier document already holds.

A window is a run of consecutive words. A word goes if some window over it also
starts in a document with a smaller id. Documents are first reduced to
fingerprints: the smallest short n-gram hash of each window, about one in twenty
words. Neighbouring windows with the same fingerprint form a stretch, so copied
text falls into the same stretches wherever it stands. Where a fingerprint occurs
in several documents, whole stretches are compared first, by 128-bit hashes: all
but the earliest holder of a stretch lose it. Only the earliest holders, which
together hold every window, then compare single windows, to find passages that
begin or end within a stretch. Minima combine before the shuffle, so a passage
that a third of all documents share costs few rows per task and no group is ever
gathered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.words import WORD_BASES, ngram_hashes, sliding_min, span_hashes, word_hashes
from refinery.sources.landing import read_landed
from refinery.sources.workspace import shared_dir

#: Words in a window, and in the n-grams that fingerprint it.
WINDOW, GRAM = 50, 8
#: A task hands on its rows whenever it has this many.
OUTPUT_ROWS = 500_000

SPANS = "doc_id bigint, text_key bigint, at int, n int, h1 bigint, h2 bigint"


def fingerprints(words: np.ndarray, window: int) -> np.ndarray:
    """The smallest n-gram hash of each window."""
    gram = min(GRAM, window)
    return sliding_min(ngram_hashes(words, gram), window - gram + 1)


def kept_words(data: bytes, starts: np.ndarray, ends: np.ndarray, gone: np.ndarray) -> str:
    """SHA-256 of the words that stay, joined by one space."""
    return hashlib.sha256(b" ".join(data[a:b] for a, b in zip(starts[~gone].tolist(), ends[~gone].tolist()))).hexdigest()


def outline(window: int):
    """Word count, digest of all words and distinct fingerprints of each text."""
    @F.pandas_udf("struct<n_words: bigint, all_sha256: string, prints: array<bigint>>")
    def run(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for data in texts:
            data = data or b""
            words = word_hashes(data)[2]
            rows.append((len(words), hashlib.sha256(b" ".join(data.split())).hexdigest(),
                         np.unique(fingerprints(words, window)).view(np.int64)))
        return pd.DataFrame(rows, columns=["n_words", "all_sha256", "prints"])
    return run


def hashed(documents: Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]], window: int) -> Iterator[pd.DataFrame]:
    """Rows of ``SPANS`` from the id, text key and words of each document, its spans' first windows and numbers of windows."""
    held, size = [], 0

    def rows() -> pd.DataFrame:
        docs, keys, *columns = zip(*held)
        times = [len(at) for at in columns[0]]
        return pd.DataFrame({"doc_id": np.repeat(docs, times), "text_key": np.repeat(keys, times),
                             **{c: np.concatenate(v) for c, v in zip(("at", "n", "h1", "h2"), columns)}})

    for doc, key, words, at, n in documents:
        h1, h2 = (span_hashes(words, at, at + n + window - 1, base).view(np.int64) for base in WORD_BASES)
        held.append((doc, key, at, n, h1, h2))
        size += len(at)
        if size > OUTPUT_ROWS:
            yield rows()
            held, size = [], 0
    if held:
        yield rows()


def stretches(window: int):
    """The stretches of each text that carry one of the given fingerprints."""
    def found(batches: Iterator[pd.DataFrame]):
        for batch in batches:
            for doc, key, data, prints in batch[["doc_id", "text_key", "data", "prints"]].itertuples(index=False):
                words = word_hashes(data)[2]
                own = fingerprints(words, window)
                at = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                n = np.diff(np.append(at, len(own)))
                known = np.isin(own[at], np.asarray(prints, np.int64).view(np.uint64))
                yield doc, key, words, at[known], n[known]
    return lambda batches: hashed(found(batches), window)


def single_windows(window: int):
    """The windows of the given stretches of each text."""
    def found(batches: Iterator[pd.DataFrame]):
        for batch in batches:
            for doc, key, data, at, n in batch[["doc_id", "text_key", "data", "at", "n"]].itertuples(index=False):
                each = np.concatenate([np.arange(a, a + k) for a, k in zip(at, n)])
                yield doc, key, word_hashes(data)[2], each, np.ones(len(each), int)
    return lambda batches: hashed(found(batches), window)


def with_first(spans: DataFrame) -> DataFrame:
    """``spans`` with ``first``, the smallest document that holds the same words; null if no other document does."""
    shared = (spans.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .filter("first < last").drop("last"))
    return spans.join(shared, ["h1", "h2"], "left")


def without(window: int):
    """Count the words under the given spans of windows and digest the others."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            removed, digests, texts = [], [], []
            for data, at, n in zip(batch.pop("data"), batch.pop("at"), batch.pop("n")):
                starts, ends, _ = word_hashes(data)
                edge = np.zeros(len(starts) + 1, np.int64)
                np.add.at(edge, np.asarray(at), 1)
                np.add.at(edge, np.asarray(at) + np.asarray(n) + window - 1, -1)
                gone = np.cumsum(edge[:-1]) > 0
                removed.append(int(gone.sum()))
                digests.append(kept_words(data, starts, ends, gone))
            yield batch.assign(n_removed=removed, kept_sha256=digests)
    return run


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` for each row of ``docs`` (``doc_id``, ``text``; others are ignored).

    Windows are judged on the input, not on what is left of it. A null text has
    no words; a text shorter than a window loses none. Rows that share an id are
    one document and take nothing from each other. A row without id loses
    nothing and is no earlier document to any other.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").cast("binary").alias("data"))
    rows = (texts.withColumn("outline", outline(window)("data")).select("doc_id", "text_key", "outline.*").checkpoint())
    prints = rows.filter("doc_id is not null").select("doc_id", "text_key", F.explode("prints").alias("print")).distinct()
    several = (prints.groupBy("print").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"))
               .filter("lo < hi").select("print"))
    suspects = (prints.join(several, "print").groupBy("doc_id", "text_key").agg(F.collect_list("print").alias("prints")))
    read = texts.join(suspects, ["doc_id", "text_key"]).dropDuplicates(["doc_id", "text_key"]).checkpoint()

    def beside_text(spans: DataFrame) -> DataFrame:
        lists = spans.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("at", "n")).alias("spans"))
        return (read.select("doc_id", "text_key", "data").join(lists, ["doc_id", "text_key"])
                .select("doc_id", "text_key", "data", "spans.at", "spans.n"))

    whole = with_first(read.mapInPandas(stretches(window), SPANS).checkpoint())
    single = with_first(beside_text(whole.filter("first is null or doc_id = first")).mapInPandas(single_windows(window), SPANS))
    cut = (beside_text(whole.union(single).filter("doc_id > first"))
           .mapInPandas(without(window), "doc_id bigint, text_key bigint, n_removed bigint, kept_sha256 string"))
    return (rows.drop("prints").join(cut, ["doc_id", "text_key"], "left")
            .select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                    F.coalesce("kept_sha256", "all_sha256").alias("kept_sha256")))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps once passages of earlier documents are removed."""
    return without_repeats(read_landed(spark, folder, "documents"))
