"""Near-duplicate detection over text: word shingles, MinHash and banded LSH.

Everything is built from Spark's higher-order array functions, so the
signatures are computed inside the JVM. To keep the candidate join small,
texts with identical shingle sets are first collapsed into one set (their
pairs are exact copies, similarity 1); banded LSH then runs on the distinct
sets only, and the exact Jaccard similarity of each candidate is computed from
the shingle arrays themselves. A pair at similarity s becomes a candidate with
probability ``1 - (1 - s**rows)**bands``; with 10 bands of 4 rows that is
99.5% at s = 0.8 and under 8% at s = 0.3. Each shingle is hashed once; the
MinHash functions are then cheap re-hashes of that 64-bit value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.sources.workspace import shared_dir

BANDS = 10
ROWS_PER_BAND = 4


def shingles(text: Column, width: int = 3) -> Column:
    """Distinct runs of ``width`` consecutive lower-cased words; a shorter text is one shingle of all its words."""
    words = F.filter(F.split(F.lower(text), r"\s+"), lambda w: w != "")
    n = F.size(words)
    m = F.greatest(n - width + 1, F.lit(1))
    # Zip the word array with its shifted copies: element i becomes words i .. i+width-1.
    grams = F.slice(words, 1, m)
    for k in range(2, width + 1):
        grams = F.zip_with(grams, F.slice(words, k, m), lambda g, w: F.concat(g, F.lit(" "), w))
    return F.array_distinct(F.when(n >= width, grams).otherwise(F.array(F.array_join(words, " "))))


def jaccard(a: Column, b: Column) -> Column:
    """|a ∩ b| / |a ∪ b| for arrays without repeats."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def _signature(sh: Column, hashes: int) -> Column:
    base = F.transform(sh, lambda s: F.xxhash64(s))
    seeds = F.sequence(F.lit(1), F.lit(hashes))
    return F.transform(seeds, lambda seed: F.array_min(F.transform(base, lambda h: F.xxhash64(seed, h))))


def similar_pairs(docs: DataFrame, id_col: str, text_col: str, threshold: float,
                  bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """Pairs ``id_a < id_b`` whose shingle sets have Jaccard similarity >= ``threshold``.

    Returns ``id_a, id_b, similarity`` with the exact similarity.
    """
    items = docs.select(F.col(id_col).alias("_id"), F.array_sort(shingles(F.col(text_col))).alias("_sh"))
    # Shingled once and checkpointed: every later step reads these rows several times.
    items = items.withColumn("_set", F.struct(F.xxhash64("_sh").alias("h1"), F.hash("_sh").alias("h2")))
    shared_dir(docs.sparkSession)
    items = items.checkpoint(eager=True)
    sets = items.groupBy("_set").agg(F.first("_sh").alias("_sh"))
    sig = sets.select("_set", "_sh", _signature(F.col("_sh"), bands * rows).alias("_sig"))
    banded = sig.select("_set", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(F.slice(F.col("_sig"), b * rows + 1, rows)))).alias("_band", "_bucket"))
    a, b = banded.alias("a"), banded.alias("b")
    candidates = (a.join(b, (F.col("a._band") == F.col("b._band")) & (F.col("a._bucket") == F.col("b._bucket"))
                         & (F.col("a._set") < F.col("b._set")))
                  .select(F.col("a._set").alias("set_a"), F.col("b._set").alias("set_b")).distinct())
    sa, sb = sets.alias("sa"), sets.alias("sb")
    scored = (candidates.join(sa, F.col("set_a") == F.col("sa._set")).join(sb, F.col("set_b") == F.col("sb._set"))
              .select("set_a", "set_b", jaccard(F.col("sa._sh"), F.col("sb._sh")).alias("similarity"))
              .filter(F.col("similarity") >= threshold))
    ia, ib = items.alias("ia"), items.alias("ib")
    across = (scored.join(ia, F.col("set_a") == F.col("ia._set")).join(ib, F.col("set_b") == F.col("ib._set"))
              .select(F.least("ia._id", "ib._id").alias("id_a"), F.greatest("ia._id", "ib._id").alias("id_b"),
                      "similarity"))
    copies = (ia.join(ib, (F.col("ia._set") == F.col("ib._set")) & (F.col("ia._id") < F.col("ib._id")))
              .select(F.col("ia._id").alias("id_a"), F.col("ib._id").alias("id_b"),
                      F.lit(1.0).alias("similarity")))
    return across.unionByName(copies).filter(F.col("id_a") < F.col("id_b"))
