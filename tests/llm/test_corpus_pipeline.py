"""The whole corpus pipeline on small made-up documents, and on none."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string"


def prose(seed: int, n: int = 60) -> str:
    pick = random.Random(seed)
    return " ".join(f"word{pick.randrange(5000)}" for _ in range(n))


def stored(spark, folder, docs) -> str:
    """The tables that the pipeline reads. Insults and labels are made up for the test."""
    bench = [(1, prose(9001, 40)), (2, None)]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(300)], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(bench, "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_takes_effect(spark, tmp_path):
    docs = [(k, prose(k) + (" vilest wretch" if k % 5 == 0 else ""), "en" if k % 3 else "de", None) for k in range(400)]
    docs += [(1001, docs[1][1], "en", "copy"), (1002, docs[2][1] + " more", None, "near copy"), (1003, prose(1003) + " " + prose(9001, 40), "en", "leak"),
             (1004, None, None, None), (1005, "", "en", None), (1, prose(1006), "en", "same id, other text")]
    out = corpus_pipeline.run(spark, stored(spark, tmp_path, docs)).collect()
    ids = [r["doc_id"] for r in out]
    assert set(ids) == {k for k in range(400) if k % 5} | {1004, 1005}
    assert len({r["ids_crc32"] for r in out if r["doc_id"] == 1}) == 2
    starts = sorted((r["start"], r["n_tokens"]) for r in out)
    assert all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:]))


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, stored(spark, tmp_path, [])).count() == 0
