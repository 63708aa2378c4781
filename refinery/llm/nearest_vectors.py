"""Approximate nearest neighbours over balanced posting lists.

A bounded sample is halved again and again, always its largest part, which gives
lists of even size. Vectors near a boundary are posted to several lists. The
centroids form a small neighbour graph that every task holds: a walk on it finds
the nearest centroid, and from there all centroids within a ratio of that
distance. A query reads just these lists, so one inside a dense cluster reads few
and one between clusters reads many. A query that finds too few vectors there,
such as an outlier with a list of its own, reads further lists. Lists that outgrow
a task, for instance through thousands of equal vectors, are dealt over blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refinery.llm.folds import share
from refinery.sources.landing import read_landed
from refinery.sources.workspace import shared_dir

#: About so many vectors shape the lists; every vector is posted.
SAMPLE = 20_000
#: Vectors to a list, and most lists.
LIST_SIZE, MOST_LISTS = 500, 4096
#: Links of each centroid in the graph, and steps of the walk to the nearest one.
LINKS, STEPS = 16, 12
#: A vector is posted to at most COPIES lists within this ratio of its nearest centroid's distance.
POSTING_RATIO, COPIES = 1.1, 3
#: A query reads all lists within this ratio.
PROBE_RATIO = 1.5
#: Vectors, and queries, that meet in one task.
BLOCK = 20_000


@dataclass
class Lists:
    """Centroids, their neighbours, and over how many blocks each list is dealt."""

    centroids: np.ndarray
    links: np.ndarray
    blocks: np.ndarray


def halves(points: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Split points by two means; None if all are equal."""
    spread = ((points - points.mean(axis=0)) ** 2).sum(axis=1)
    one = points[spread.argmax()]
    two = points[((points - one) ** 2).sum(axis=1).argmax()]
    for _ in range(8):
        nearer = points @ (two - one) > (two @ two - one @ one) / 2
        if nearer.all() or not nearer.any():
            return None
        one, two = points[~nearer].mean(axis=0), points[nearer].mean(axis=0)
    return np.flatnonzero(nearer), np.flatnonzero(~nearer)


def build(sample: np.ndarray, total: int) -> Lists:
    """Lists for ``total`` vectors, shaped by a sample of them."""
    wanted = min(MOST_LISTS, max(1, total // LIST_SIZE))
    parts, whole = [np.arange(len(sample))], []
    while parts and len(parts) + len(whole) < wanted:
        largest = parts.pop(max(range(len(parts)), key=lambda k: len(parts[k])))
        split = halves(sample[largest]) if len(largest) > 1 else None
        if split is None:
            whole.append(largest)
        else:
            parts += [largest[split[0]], largest[split[1]]]
    parts += whole
    centroids = np.array([sample[p].mean(axis=0) for p in parts])
    n = len(centroids)
    order = np.argsort(((centroids[:, None] - centroids[None]) ** 2).sum(axis=2) if n <= 512 else
                       (centroids ** 2).sum(axis=1) - 2 * centroids @ centroids.T, axis=1)[:, :LINKS]
    ring = (np.arange(n)[:, None] + np.array([1, n // 3 + 1])) % n  # keeps the graph in one piece
    sizes = np.array([len(p) for p in parts]) * COPIES * total / max(1, len(sample))
    return Lists(centroids, np.concatenate([order, ring], axis=1), np.ceil(sizes / BLOCK).astype(int))


def lists_near(points: np.ndarray, lists: Lists, ratio: float) -> np.ndarray:
    """Distances to the centroids within ``ratio`` of the nearest one's; infinite for all others."""
    n, k = len(points), len(lists.centroids)
    known, done = np.full((n, k), np.inf), np.zeros((n, k), bool)
    known[:, 0] = np.sqrt(((points - lists.centroids[0]) ** 2).sum(axis=1))

    def expand(p: np.ndarray, c: np.ndarray) -> None:
        done[p, c] = True
        pairs = np.unique(np.repeat(p, lists.links.shape[1]) * k + lists.links[c].ravel())
        pairs = pairs[np.isinf(known.ravel()[pairs])]
        for lo in range(0, len(pairs), 1 << 16):
            p, c = np.divmod(pairs[lo:lo + (1 << 16)], k)
            known[p, c] = np.sqrt(((points[p] - lists.centroids[c]) ** 2).sum(axis=1))

    for _ in range(STEPS):
        expand(np.arange(n), np.where(done, np.inf, known).argmin(axis=1))
    while True:
        near = known <= ratio * known.min(axis=1, keepdims=True) + 1e-12
        p, c = np.nonzero(near & ~done)
        if not len(p):
            return np.where(near, known, np.inf)
        expand(p, c)


def post(lists: Broadcast, query_blocks: int):
    """Send each vector to its lists, for every block of queries."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                part = batch.iloc[lo:lo + 1000]
                near = lists_near(np.stack(part["embedding"]), lists.value, POSTING_RATIO)
                nearest = np.argsort(near, axis=1, kind="stable")[:, :COPIES]
                p, c = np.nonzero(np.isfinite(np.take_along_axis(near, nearest, axis=1)))
                own = part.iloc[p].assign(list=nearest[p, c])
                own["block"] = own["vec_id"] // 7 % lists.value.blocks[own["list"]]
                for q in range(query_blocks):
                    yield own.assign(query_block=q)
    return run


def count_nearest(lists: Broadcast):
    """The task that counts for each list the vectors that are nearest to it."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(lists.value.centroids), np.int64)
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                near = lists_near(np.stack(batch["embedding"].iloc[lo:lo + 1000]), lists.value, POSTING_RATIO)
                total += np.bincount(near.argmin(axis=1), minlength=len(total))
        yield pd.DataFrame({"list": np.arange(len(total)), "n": total})
    return run


def lists_for(points: np.ndarray, lists: Lists, held: np.ndarray, k: int) -> np.ndarray:
    """Distances to the nearest centroids whose lists hold more than ``k`` vectors together, and to all within PROBE_RATIO of the last of these."""
    away = np.stack([np.sqrt(((points - c) ** 2).sum(axis=1)) for c in lists.centroids], axis=1)
    order = np.argsort(away, axis=1)
    missing = (np.cumsum(held[order], axis=1) <= k).sum(axis=1, keepdims=True)
    last = np.take_along_axis(order, np.minimum(missing, len(held) - 1), axis=1)
    return np.where(away <= PROBE_RATIO * np.take_along_axis(away, last, axis=1) + 1e-12, away, np.inf)


def probe(lists: Broadcast, query_blocks: int, held: np.ndarray | None = None, k: int = 0):
    """Send each query to all blocks of the lists it reads; with ``held``, vectors by list, to lists that hold ``k`` others."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lo in range(0, len(batch), 1000):
                part = batch.iloc[lo:lo + 1000]
                points = np.stack(part["embedding"])
                near = lists_near(points, lists.value, PROBE_RATIO) if held is None else lists_for(points, lists.value, held, k)
                p, c = np.nonzero(np.isfinite(near))
                times = lists.value.blocks[c]
                own = part.iloc[np.repeat(p, times)].assign(list=np.repeat(c, times))
                own["block"] = np.concatenate([np.zeros(0, int), *(np.arange(t) for t in times)])
                yield own.assign(query_block=own["vec_id"] // 7 % query_blocks)
    return run


def closest(k: int):
    """The ``k`` nearest vectors of a block for each query sent to it."""
    def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(vectors):
            v, ids = np.stack(vectors["embedding"]), vectors["vec_id"].to_numpy()
            squares = (v ** 2).sum(axis=1)
            for query, q in zip(queries["vec_id"], queries["embedding"]):
                rough = squares - 2 * (v @ q) + q @ q
                rough[ids == query] = np.inf
                bound = np.partition(rough, k - 1)[k - 1] if len(rough) >= k else np.inf
                near = np.flatnonzero((rough <= bound + 1e-9 * (1 + q @ q)) & np.isfinite(rough))
                exact = np.sqrt(((v[near] - q) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], exact))[:k]
                out += [(query, i, s) for i, s in zip(ids[near][best].tolist(), exact[best].tolist())]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])
    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, sample: int = SAMPLE) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows of ``vectors`` (``vec_id``, ``embedding``) to each query row.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id, and a query never finds its own id. Rows without id and vectors
    that are null, zero or hold null or non-finite components take no part, nor
    do those whose length differs from the commonest one. Rows that repeat an id
    count once. With fewer than ``k`` candidates all are returned.
    """
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    usable = (vectors.filter("vec_id is not null and embedding is not null")
              .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
              .filter("forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"))
    lengths = usable.groupBy(F.size("embedding").alias("length")).agg(
        F.count("*").alias("n"), F.count_if(is_query).alias("queries")).orderBy(F.desc("n"), "length").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    usable = usable.filter(F.size("embedding") == lengths["length"]).dropDuplicates(["vec_id"])
    drawn = usable.filter(share("vec_id", 3) * lengths["n"] < sample).select("embedding").toPandas()["embedding"]
    drawn = np.stack(drawn if len(drawn) else [usable.first()["embedding"]])
    lists = vectors.sparkSession.sparkContext.broadcast(build(drawn, lengths["n"]))
    query_blocks = max(1, ceil(lengths["queries"] / BLOCK))

    key, columns = ["list", "block", "query_block"], "vec_id bigint, embedding array<double>, list int, block int, query_block int"
    posted = usable.mapInPandas(post(lists, query_blocks), columns)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")

    def search(queries: DataFrame, *reach) -> DataFrame:
        return (queries.mapInPandas(probe(lists, query_blocks, *reach), columns).groupBy(key).cogroup(posted.groupBy(key))
                .applyInPandas(closest(k), "query_id bigint, vec_id bigint, score double"))

    def ranked(found: DataFrame) -> DataFrame:
        return (found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order))
                .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))

    if len(lists.value.centroids) == 1:
        return ranked(search(usable.filter(is_query)))
    shared_dir(vectors.sparkSession)
    queries = usable.filter(is_query).checkpoint()
    first = ranked(search(queries)).checkpoint()
    served = first.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = queries.join(served, "vec_id", "left_anti").select("vec_id", "embedding").checkpoint()
    if short.isEmpty():
        return first
    counts = usable.mapInPandas(count_nearest(lists), "list int, n bigint").groupBy("list").agg(F.sum("n").alias("n"))
    held = counts.orderBy("list").toPandas()["n"].to_numpy()
    return ranked(first.select("query_id", "vec_id", "score").union(search(short, held, k)))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest(read_landed(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
