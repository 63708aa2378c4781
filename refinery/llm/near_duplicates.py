"""Similarity join on word shingles with Bayesian candidate pruning.

Texts are sets of five-word shingles. Texts with the same words collapse to one
member first. MinHash values in bands put members into buckets; within a bucket,
pairs compare their MinHash values a few at a time and are dropped once the
posterior probability of reaching the threshold is below a tolerance. What is
left is verified on the shingle sets themselves. Pairs live only inside a task:
it returns, for each member, how many links it has and one node it is tied to,
so a group of copies yields rows in proportion to its size, not to its square.
Members are told apart by id and text, so an id that was used for several texts
links none of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.components import connected_components
from refinery.llm.words import mixed, ngram_hashes, word_hashes
from refinery.sources.landing import read_landed
from refinery.sources.workspace import shared_dir

SHINGLE = 5
THRESHOLD = 0.8
#: 16 bands of 4 values: a pair at similarity 0.8 shares no band with probability 0.0002.
BANDS, ROWS = 16, 4
#: Pairs less likely than this to reach the threshold are dropped unverified.
TOLERANCE = 1e-5
#: MinHash values compared between two looks at the posterior.
STEP = 16
#: Members of a bucket that meet in one task; larger buckets are split into pairs of blocks.
BLOCK = 1000
#: What a task returns for each member that has a similar one.
LINKED = "id bigint, text_key bigint, tied_id bigint, tied_key bigint, links bigint"
#: A task hands on its rows whenever their sets exceed this.
OUTPUT_BYTES = 32 << 20

MULTIPLIERS = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
MEMBER = "bucket bigint, cell_a int, cell_b int, id bigint, text_key bigint, block int, copies bigint, shared binary, sig binary, shingles binary"


def shingles(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of a text, sorted, and its word hashes; a shorter text is one shingle."""
    words = word_hashes(data)[2]
    return np.unique(ngram_hashes(words, min(SHINGLE, max(1, len(words))))), words


def signature(items: np.ndarray) -> np.ndarray:
    """MinHash values of a non-empty set."""
    least = np.full(len(MULTIPLIERS), np.iinfo(np.uint64).max)
    for lo in range(0, len(items), 1024):
        least = np.minimum(least, (items[lo:lo + 1024, None] * MULTIPLIERS).min(axis=0))
    return (least >> np.uint64(32)).astype("<u4")


def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Identity of the word sequence and band keys of each text; both null for a text without words."""
    for batch in batches:
        first, second, keys = [], [], []
        for data in batch.pop("data"):
            items, words = shingles(data or b"")
            if not len(items):
                first.append(None), second.append(None), keys.append(None)
                continue
            whole = [ngram_hashes(words, len(words), b).view(np.int64)[0] for b in (0xC2B2AE3D27D4EB4F, 0xA0761D6478BD642F)]
            bands = signature(items).reshape(BANDS, ROWS).astype(np.uint64)
            bands = np.concatenate([np.arange(BANDS, dtype=np.uint64)[:, None], bands], axis=1)
            first.append(whole[0]), second.append(whole[1])
            keys.append([ngram_hashes(band, ROWS + 1).view(np.int64)[0] for band in bands])
        yield batch.assign(words_a=pd.array(first, "Int64"), words_b=pd.array(second, "Int64"), bands=keys)


def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Send each member, with its sets, to the cells of the buckets it shares."""
    columns = [c.split()[0] for c in MEMBER.split(", ")]
    for batch in batches:
        rows, size = [], 0
        for member, key, copies, data, buckets in batch[["id", "text_key", "copies", "data", "buckets"]].itertuples(index=False):
            items, _ = shingles(data)
            shared = np.zeros(BANDS, "<i8")
            for b in buckets:
                shared[b["band"]] = b["bucket"]
            payload = copies, shared.tobytes(), signature(items).tobytes(), items.tobytes()
            for b in buckets:
                own = int(mixed(np.array([member ^ key], np.int64).view(np.uint64))[0] % np.uint64(b["blocks"]))
                rows += [(b["bucket"], min(own, x), max(own, x), member, key, own, *payload) for x in range(b["blocks"])]
                size += b["blocks"] * items.nbytes
            if size > OUTPUT_BYTES:
                yield pd.DataFrame(rows, columns=columns)
                rows, size = [], 0
        yield pd.DataFrame(rows, columns=columns)


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """For 0, 1, 2... compared values: the fewest matches with which a pair may still reach the threshold.

    With a uniform prior, m matches of n leave the similarity Beta(m + 1, n - m + 1) distributed.
    """
    out = []
    for n in range(BANDS * ROWS + 1):
        tail, m = 0.0, -1
        while tail < tolerance:
            m += 1
            tail += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def links_within(cell: pd.DataFrame, threshold: float, least: list[int], count: bool) -> list[tuple[int, ...]]:
    """``LINKED`` of each member that has a similar one in this cell.

    Without ``count``, members that are already tied together are not compared, so ``links`` only tells that there are some.
    """
    cell = cell.drop_duplicates(["id", "text_key"])
    n, bucket, across = len(cell), cell["bucket"].iat[0], cell["cell_a"].iat[0] != cell["cell_b"].iat[0]
    if n < 2:
        return []
    ids, keys, blocks, copies = (cell[c].to_numpy() for c in ("id", "text_key", "block", "copies"))
    shared = np.frombuffer(b"".join(cell["shared"]), "<i8").reshape(n, -1)
    sigs = np.frombuffer(b"".join(cell["sig"]), "<u4").reshape(n, -1)
    sizes = np.array([len(s) // 8 for s in cell["shingles"]])
    names, items = np.unique(np.frombuffer(b"".join(cell["shingles"]), np.uint64), return_inverse=True)
    sets = np.split(items, np.cumsum(sizes)[:-1])
    mark, links, root = np.zeros(len(names), bool), np.zeros(n, np.int64), np.arange(n)
    for i in range(n - 1):
        others = np.arange(i + 1, n)
        if across:
            others = others[blocks[others] != blocks[i]]
        if not count:
            others = others[root[others] != root[i]]
        if not len(others):
            continue
        # A pair that meets in several buckets counts in the first of them.
        first = ((shared[others] == shared[i]) & (shared[i] != 0)).argmax(axis=1)
        others = others[shared[i][first] == bucket]
        matches = np.zeros(len(others), np.int64)
        for lo in range(0, sigs.shape[1], STEP):
            matches += (sigs[others, lo:lo + STEP] == sigs[i, lo:lo + STEP]).sum(axis=1)
            kept = matches >= least[min(lo + STEP, sigs.shape[1])]
            others, matches = others[kept], matches[kept]
        if not len(others):
            continue
        mark[sets[i]] = True
        found = mark[np.concatenate([sets[j] for j in others])]
        common = np.add.reduceat(found.astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
        mark[sets[i]] = False
        others = others[common >= threshold * (sizes[i] + sizes[others] - common) - 1e-9]
        if len(others):
            links[i] += copies[others].sum()
            links[others] += copies[i]
            merged = np.unique(np.append(root[others], root[i]))
            root[np.isin(root, merged)] = merged[0]
    return [tuple(map(int, (ids[i], keys[i], ids[root[i]], keys[root[i]], links[i]))) for i in np.flatnonzero(links)]


def verify(threshold: float, tolerance: float, count: bool):
    """The task that joins the cells of its partition, which come sorted by cell."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        least, key, held = least_matches(threshold, tolerance), ["bucket", "cell_a", "cell_b"], None
        columns = [c.split()[0] for c in LINKED.split(", ")]
        for batch in batches:
            batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
            keys = batch[key].to_numpy()
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1)]
            rows = [x for lo, hi in zip(cuts, cuts[1:]) for x in links_within(batch.iloc[lo:hi], threshold, least, count)]
            held = batch.iloc[cuts[-1]:]
            yield pd.DataFrame(rows, columns=columns)
        if held is not None and len(held):
            yield pd.DataFrame(links_within(held, threshold, least, count), columns=columns)
    return run


def classified(docs: DataFrame, threshold: float, tolerance: float, count: bool) -> DataFrame:
    """``doc_id, text_key, member, class, links, copies`` of each row of ``docs`` that has an id.

    ``member`` is the first ``(id, text_key)`` with the same words and ``class`` the first among all linked ones;
    both are the row's own for a text without words.
    """
    shared_dir(docs.sparkSession)
    known = docs.filter("doc_id is not null").select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.lower("text").cast("binary").alias("data"))
    rows = known.mapInPandas(
        describe, "doc_id bigint, text_key bigint, words_a bigint, words_b bigint, bands array<bigint>").checkpoint()

    members = (rows.filter("words_a is not null").groupBy("words_a", "words_b")
               .agg(F.min(F.struct(F.col("doc_id").alias("id"), "text_key")).alias("member"), F.count("*").alias("copies"),
                    F.first("bands").alias("bands")))
    placed = members.select("member.*", "copies", F.posexplode("bands").alias("band", "bucket"))
    # Buckets with the same members would only repeat each other's work.
    buckets = (placed.groupBy("bucket")
               .agg(F.count("*").alias("n"), F.min("id").alias("lo"), F.max("id").alias("hi"),
                    F.bit_xor(F.xxhash64("id", "text_key")).alias("all"))
               .filter("n > 1").groupBy("n", "lo", "hi", "all").agg(F.min("bucket").alias("bucket"))
               .select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    meeting = (placed.join(buckets, "bucket").groupBy("id", "text_key")
               .agg(F.first("copies").alias("copies"), F.collect_list(F.struct("band", "bucket", "blocks")).alias("buckets")))
    linked = (known.withColumnRenamed("doc_id", "id").join(meeting, ["id", "text_key"])
              .select("id", "text_key", "copies", "data", "buckets").mapInPandas(spread, MEMBER)
              .repartition("bucket", "cell_a", "cell_b").sortWithinPartitions("bucket", "cell_a", "cell_b")
              .mapInPandas(verify(threshold, tolerance, count), LINKED).checkpoint())

    own = F.struct("id", "text_key")
    classes = connected_components(linked.select(own.alias("a"), F.struct(F.col("tied_id").alias("id"), F.col("tied_key").alias("text_key")).alias("b")))
    per_member = (members.drop("bands")
                  .join(linked.groupBy(own.alias("member")).agg(F.sum("links").alias("links")), "member", "left")
                  .join(classes.withColumnRenamed("node", "member"), "member", "left"))
    alone = F.struct(F.col("doc_id").alias("id"), "text_key")
    return (rows.drop("bands").join(per_member, ["words_a", "words_b"], "left")
            .select("doc_id", "text_key", F.coalesce("member", alone).alias("member"),
                    F.coalesce("component", "member", alone).alias("class"),
                    F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("copies", F.lit(1)).alias("copies")))


def similarity_classes(docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """``doc_id, class_id, n_links``: one row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``n_links`` counts the other rows whose shingle sets have a Jaccard
    similarity of at least ``threshold``; linked rows share a class, named by
    its smallest id. Case is ignored and white space parts words. A null, empty
    or blank text links to nothing and is its own class. Rows that repeat an id
    link like any others, by their texts. A row without id has a null class and no links.
    """
    found = classified(docs, threshold, tolerance, count=True).select(
        "doc_id", F.col("class.id").alias("class_id"), (F.col("links") + F.col("copies") - 1).alias("n_links"))
    unnamed = docs.filter("doc_id is null").select(
        F.col("doc_id").cast("bigint"), F.lit(None).cast("bigint").alias("class_id"), F.lit(0).cast("bigint").alias("n_links"))
    return found.union(unnamed)


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` with one row left of each class of near duplicates, the one with the smallest id.

    Different texts under one id are judged apart. Rows that repeat both id and
    text leave one row, texts without words included; rows without id all stay.
    """
    first = (classified(docs, THRESHOLD, TOLERANCE, count=False)
             .filter((F.col("class.id") == F.col("doc_id")) & (F.col("class.text_key") == F.col("text_key")))
             .select("doc_id", "text_key").distinct())
    rows = docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", F.xxhash64("text").alias("text_key"))
    return (rows.join(first, ["doc_id", "text_key"], "left_semi").dropDuplicates(["doc_id", "text_key"]).select("_row")
            .union(rows.filter("doc_id is null").select("_row")).select("_row.*"))


def document_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return similarity_classes(read_landed(spark, folder, "documents"))
