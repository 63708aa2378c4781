"""From raw documents to token files: the stages that a training corpus goes through.

Each stage takes what the one before it kept. All but the last return the columns
of the documents they were given; the last sums up the token files it wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm import benchmark_overlap, domain_mixing, near_duplicates, token_files, toxicity
from refinery.sources.landing import read_landed
from refinery.sources.workspace import shared_dir


def carried(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` beside the whole row, so that no column of the documents can clash with an operator's."""
    return docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "text")


def kept(rows: DataFrame, condition: Column) -> DataFrame:
    return rows.filter(condition).select("_row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, taught by the labels, does not reject."""
    model = toxicity.fit(docs, read_landed(spark, folder, "labels"))
    return kept(toxicity.score(carried(docs), model), F.col("toxicity") < toxicity.THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.one_of_each_class(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    marked = benchmark_overlap.mark_overlaps(carried(docs), read_landed(spark, folder, "benchmark"))
    return kept(marked, F.size("overlaps") == 0)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, those of scarce languages repeated until each language has its share."""
    return domain_mixing.mixed(docs, domain_mixing.labelled_by_language(docs), domain_mixing.LANGUAGE_TARGETS)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the documents, summed up by document."""
    return token_files.tokenized(docs, token_files.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("language mixing", mix_languages),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's result is stored before the next one reads it."""
    base = f"{shared_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_landed(spark, folder, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{base}/{k}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
