"""Ranked lexical search by the best position algorithm.

Items are queries: each asks for the documents that score highest over its terms.
Documents are indexed in blocks. A block keeps, for every term that some item asks
for, the documents that hold it in order of their impact (the term's share of a
document's score). An item reads the lists of its terms from the top, a few
positions further in each round. Every document met gets its whole score at once, by
direct access to the other lists, which also marks its positions there as seen. The
best position of a list is the last one before which none is unseen, so an unseen
document can't score more than the impacts at the best positions sum up to. The
search ends once that sum lies strictly below the lowest score that still counts;
documents with that very score are therefore all met, and ties go to the smaller id.

Texts are read once: each document is reduced to the items' terms in it. Its blocks
never leave the tasks that build them; only each task's best documents per item do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.words import PUNCTUATION, word_hashes
from refinery.sources.landing import read_landed
from refinery.sources.workspace import shared_dir

#: Documents returned for each item.
TOP = 50
#: Items are searched in rounds of about so many characters, so that a worker holds no more of them at a time.
ITEM_CHARACTERS = 4_000_000
#: A block of documents is indexed once it holds so many postings.
BLOCK_POSTINGS = 1_000_000
#: Positions read from each list in an item's first round; each round reads twice as many as the one before.
FIRST_ROUND = 32

HITS = "item_id bigint, doc_id bigint, score bigint"


@dataclass(frozen=True)
class Items:
    """Items with the numbers of their terms; ``vocabulary`` holds the terms' hashes in order."""

    ids: list[int]
    terms: list[np.ndarray]
    vocabulary: np.ndarray


def terms_of(text: bytes) -> np.ndarray:
    """The hash of each term, repeats included: letters and digits in a row, A to Z in lower case."""
    return word_hashes(text.lower(), PUNCTUATION)[2]


def read_items(items: DataFrame) -> Items:
    """The items of one round. Texts that share an id are one item with all their terms."""
    own: dict[int, list[np.ndarray]] = {}
    for row in items.collect():
        own.setdefault(row["item_id"], []).append(terms_of((row["text"] or "").encode()))
    hashes = {k: np.unique(np.concatenate(v)) for k, v in own.items()}
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes.values()]))
    return Items(list(hashes), [np.searchsorted(vocabulary, h) for h in hashes.values()], vocabulary)


def term_counts(vocabulary):
    """Each text's number of terms, and how often it holds each term of the vocabulary that occurs in it."""
    @F.pandas_udf("n bigint, terms array<int>, counts array<int>")
    def run(texts: pd.Series) -> pd.DataFrame:
        known, rows = vocabulary.value, []
        for data in texts:
            hashes = terms_of(data or b"")
            at = np.searchsorted(known, hashes)
            at = at[known[np.minimum(at, len(known) - 1)] == hashes] if len(known) else at[:0]
            terms, counts = np.unique(at, return_counts=True)
            rows.append((len(hashes), terms.astype(np.int32), counts.astype(np.int32)))
        return pd.DataFrame(rows, columns=["n", "terms", "counts"])
    return run


@dataclass(frozen=True)
class Statistics:
    documents: int
    words: int
    weights: np.ndarray


def gather_statistics(reduced: DataFrame, size: int) -> Statistics:
    """Number of documents with terms, all their terms, and each vocabulary term's weight."""
    total = reduced.filter("n > 0").agg(F.count("*").alias("docs"), F.sum("n").alias("words")).first()
    holders = np.zeros(size, np.int64)
    for row in reduced.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row a term asked for
        holders[row["term"]] = row["count"]
    weights = np.floor(1000 * np.log((2 * total["docs"] + 2) / (2 * holders + 1))).astype(np.int64)
    return Statistics(total["docs"], total["words"] or 0, weights)


class Block:
    """Impact lists of a block of documents."""

    def __init__(self, docs: np.ndarray, owner: np.ndarray, term: np.ndarray, impact: np.ndarray):
        """``docs`` are in order; each posting names its document by position."""
        self.docs = docs
        ranked = np.lexsort((owner, -impact, term))
        self.owner, self.impact = owner[ranked], impact[ranked]
        self.edges = np.searchsorted(term[ranked], np.arange(term.max(initial=-1) + 2))
        # For direct access: the place in its list of each (term, document).
        keys = term[ranked] * len(docs) + self.owner
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]

    def places(self, terms: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Where each document stands in each term's list, -1 if it doesn't; one row a term."""
        wanted = terms[:, None] * len(self.docs) + docs
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.by_key[at], -1)

    def best(self, terms: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the ``top`` best documents of the block that score ``least`` or more."""
        terms = terms[terms < len(self.edges) - 1]
        starts, ends = self.edges[terms], self.edges[terms + 1]
        terms, starts, ends = (x[ends > starts] for x in (terms, starts, ends))
        seen = [np.zeros(n + 1, bool) for n in ends - starts]  # the place after the last one stays unseen
        met = np.zeros(len(self.docs), bool)
        best_docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        read, step = 0, FIRST_ROUND
        while len(terms):
            fresh = np.concatenate([self.owner[min(a + read, b):min(a + read + step, b)] for a, b in zip(starts, ends)])
            fresh = np.unique(fresh[~met[fresh]])
            met[fresh] = True
            read, step = read + step, step * 2
            if len(fresh):
                places = self.places(terms, fresh)
                for k, (row, start) in enumerate(zip(places, starts)):
                    seen[k][row[row >= 0] - start] = True
                found = np.where(places >= 0, self.impact[places], 0).sum(axis=0)
                best_docs, scores = np.append(best_docs, fresh), np.append(scores, found)
                keep = np.lexsort((best_docs, -scores))[:top]
                best_docs, scores = best_docs[keep], scores[keep]
            position = np.array([s.argmin() for s in seen])
            # Beyond the end of a list, a document owes nothing to it.
            bound = self.impact[starts + np.maximum(position, 1) - 1][position < ends - starts].sum()
            if bound < max(least, int(scores[-1]) if len(scores) == top else 1) or (position == ends - starts).all():
                break
        good = scores >= max(least, 1)
        return self.docs[best_docs[good]], scores[good]


def search_blocks(items, statistics: Statistics, top: int):
    """The best documents for each item among those that a task reads."""
    def impacts(n: np.ndarray, term: np.ndarray, count: np.ndarray) -> np.ndarray:
        length = 50 + (50 * n * statistics.documents) // max(statistics.words, 1)
        return statistics.weights[term] * ((1_000_000_000 * count) // (1000 * count + 20 * length))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[Block]:
        held, size = [], 0

        def block() -> Block:
            docs = pd.concat(held).sort_values("doc_id")
            times = docs["terms"].str.len().to_numpy(np.int64)
            term, count = (np.concatenate(docs[c].to_numpy()).astype(np.int64) for c in ("terms", "counts"))
            owner = np.repeat(np.arange(len(docs)), times)
            return Block(docs["doc_id"].to_numpy(), owner, term, impacts(docs["n"].to_numpy()[owner], term, count))

        for batch in batches:
            held.append(batch)
            size += int(batch["terms"].str.len().sum())
            if size > BLOCK_POSTINGS:
                yield block()
                held, size = [], 0
        if size:
            yield block()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = items.value
        hits = [(np.zeros(0, np.int64),) * 2 for _ in asked.ids]
        for block in blocks(batches):
            for k, terms in enumerate(asked.terms):
                docs, scores = hits[k]
                least = int(scores[-1]) if len(scores) == top else 1
                more = block.best(terms, top, least)
                docs, scores = np.append(docs, more[0]), np.append(scores, more[1])
                keep = np.lexsort((docs, -scores))[:top]
                hits[k] = docs[keep], scores[keep]
        for item, (docs, scores) in zip(asked.ids, hits):
            if len(docs):
                yield pd.DataFrame({"item_id": item, "doc_id": docs, "score": scores})
    return run


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` highest-scoring rows of ``docs`` for each of ``items``.

    Both have an id (``doc_id``, ``item_id``) and ``text``; other columns are ignored. A
    term weighs more the fewer documents hold it, counts less with each repeat, and less
    in a long document. Documents without a common term have no row, nor do items
    without one; ties go to the smaller id. A null text has no terms, and rows without id
    take no part. Rows of ``docs`` that share an id are ranked one by one; items that
    share one are a single item.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    texts = docs.filter("doc_id is not null").select("doc_id", F.col("text").cast("binary").alias("data"))
    asked = items.filter("item_id is not null").select("item_id", "text")
    rounds = ceil((asked.agg(F.sum(F.length("text"))).first()[0] or 0) / ITEM_CHARACTERS)
    found = spark.createDataFrame([], HITS)
    for k in range(rounds):
        mine = read_items(asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == k))
        vocabulary, shared = (spark.sparkContext.broadcast(x) for x in (mine.vocabulary, mine))
        reduced = texts.select("doc_id", term_counts(vocabulary)("data").alias("_t")).select("doc_id", "_t.*").checkpoint()
        hits = reduced.filter("size(terms) > 0").mapInPandas(
            search_blocks(shared, gather_statistics(reduced, len(mine.vocabulary)), top), HITS)
        found = found.union(hits.checkpoint())
    ranks = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(ranks)).filter(F.col("rank") <= top)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that come closest to each benchmark item."""
    return search(read_landed(spark, folder, "documents"), read_landed(spark, folder, "benchmark"))
