"""Benchmark passages in training text, edited copies included.

Every word n-gram of a test item is a seed, so an edited copy is met wherever it
keeps as many words in a row. Around a seed that turns up in a document, the words
are aligned with the item by Smith-Waterman, which scores inserted, dropped and
replaced words. Stretches with too few of the item's words to reach the threshold
are passed over. Items are taken in blocks of bounded size, each block held by
every task, so documents never move.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.words import PUNCTUATION, ngram_hashes, word_hashes
from refinery.sources.landing import read_landed

#: Words in a seed.
SEED = 4
#: Scores of the alignment; an item that is copied whole has MATCH per word.
MATCH, OTHER, GAP = 2, -1, -1
#: Share of an item's full score from which a document counts as holding it.
THRESHOLD = 0.5
#: Items that tasks hold at once.
BLOCK = 20_000

OVERLAPS = "array<struct<item_id: bigint, score: double, first: int, words: int>>"


@dataclass
class Items:
    """A block of test items with their seeds, sorted by hash."""

    ids: np.ndarray
    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    offset: np.ndarray


def text_words(data: bytes | None) -> np.ndarray:
    """Hashes of the words of a lower-case text; punctuation parts them."""
    return word_hashes(data or b"", PUNCTUATION)[2]


def sow(ids: np.ndarray, words: list[np.ndarray]) -> Items:
    """Items with all their n-grams as seeds."""
    grams = [ngram_hashes(w, SEED) for w in words]
    seeds = np.concatenate([np.zeros(0, np.uint64), *grams])
    item = np.repeat(np.arange(len(words)), [len(g) for g in grams])
    offset = np.concatenate([np.zeros(0, int), *(np.arange(len(g)) for g in grams)])
    order = np.argsort(seeds, kind="stable")
    return Items(ids, words, seeds[order], item[order], offset[order])


def align(text: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """Best local alignment score and the text position where it ends."""
    ramp = -GAP * np.arange(len(text) + 1)
    row, best, end = np.zeros(len(text) + 1, np.int64), 0, 0
    for word in item:
        ahead = np.maximum(row + GAP, 0)
        np.maximum(ahead[1:], row[:-1] + np.where(text == word, MATCH, OTHER), out=ahead[1:])
        row = np.maximum.accumulate(ahead + ramp) - ramp  # gaps in the item
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax())
    return best, end


def overlaps(text: np.ndarray, items: Items, threshold: float) -> list[tuple[int, float, int, int]]:
    """``(item id, share of its full score, first word, words)`` of every item the text holds, best place first found."""
    grams = ngram_hashes(text, SEED)
    lo = np.searchsorted(items.seeds, grams)
    at = np.flatnonzero(items.seeds[np.minimum(lo, len(items.seeds) - 1)] == grams) if len(items.seeds) else []
    places: dict[int, set[int]] = {}
    for p in at:
        for s in range(lo[p], np.searchsorted(items.seeds, grams[p], "right")):
            places.setdefault(int(items.item[s]), set()).add(int(p) - int(items.offset[s]))
    found = []
    for k, begins in places.items():
        item, best = items.words[k], (0.0, 0, 0)
        slack, reached = len(item) // 2 + SEED, -len(item) - 1  # a copy without its first words begins before the text
        for begin in sorted(begins):
            if begin <= reached:
                continue  # the last stretch covered it
            first, reached = max(0, begin - slack), begin + slack // 2
            part = text[first:reached + len(item) + slack]
            most = np.isin(item, part).sum() / len(item)  # the score if all these words match
            if most < threshold or most <= best[0]:
                continue
            score, end = align(part, item)
            if score / (MATCH * len(item)) > best[0]:
                back, length = align(part[:end][::-1], item[::-1])
                best = score / (MATCH * len(item)), first + end - length, length
        if best[0] >= threshold:
            found.append((int(items.ids[k]), *best))
    return found


def finder(sown: Broadcast, threshold: float):
    """The function that lists the overlaps of each text with a block of items."""
    @F.pandas_udf(OVERLAPS)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(item_id=i, score=s, first=a, words=n) for i, s, a, n in
                           overlaps(text_words(t), sown.value, threshold)] for t in texts], dtype=object)
    return find


def mark_overlaps(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``overlaps`` added: ``item_id, score, first, words`` of every item of ``benchmark`` (``item_id``, ``text``) in it.

    Whole texts are read, without regard to case and punctuation. ``score`` is 1
    for a full copy; ``first`` and ``words`` give its best place in words. Items
    of fewer than four words are too common to tell and match nothing, as do
    null texts and items without id. A column named ``overlaps`` is replaced.
    """
    spark, data = docs.sparkSession, F.lower("text").cast("binary")
    items = benchmark.filter("item_id is not null and text is not null").select("item_id", data.alias("data"))
    blocks = -(-items.count() // BLOCK)
    columns = []
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toPandas()
        words = [text_words(t) for t in own["data"]]
        sown = spark.sparkContext.broadcast(sow(own["item_id"].to_numpy(), words))
        columns.append(finder(sown, threshold)(data))
    return docs.withColumn("overlaps", F.concat(*columns) if columns else F.array().cast(OVERLAPS))


def document_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, one row for each pair."""
    docs = read_landed(spark, folder, "documents").select("doc_id", "text")
    return (mark_overlaps(docs, read_landed(spark, folder, "benchmark"))
            .select("doc_id", F.explode("overlaps").alias("overlap")).select("doc_id", "overlap.*"))
