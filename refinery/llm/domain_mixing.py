"""Document rates that bring the domains of a corpus to target shares of its words.

A labelled table teaches a naive Bayes classifier over all words; every document
then belongs to all domains in part, by its posterior. Projected-gradient least squares
finds a rate for each document, such that the expected words of each domain meet
their target. A rate is a function of the posterior and of the few gradients so
far, so a step is one aggregation of the documents and nothing per document is
ever kept or moved. All of it runs in SQL functions and Spark's own classifier.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.llm.folds import share
from refinery.sources.landing import read_landed
from refinery.sources.workspace import shared_dir

#: About so many labelled documents of each domain teach the classifier.
SAMPLE = 2_000
#: Words are told apart by a hash of this many values.
VOCABULARY = 1 << 16
#: Times that each domain is taken to have used every word beyond what its rows show.
SMOOTHING = 0.1
#: Least rate for a corpus that is to keep every document.
KEEP_ALL = 1.0
#: Gradient steps at most (few are needed unless domains overlap much), and the distance from the targets, as a share of all words, that ends them.
STEPS, TOLERANCE = 100, 1e-3
#: Shares of all words that a corpus of European web text should have by language.
LANGUAGE_TARGETS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}

#: Line ends and tabs count as spaces; punctuation is left out.
GAPS, PUNCTUATION = "\n\t\r", ".,;:!?\"()[]#&%$*|"


@dataclass
class Mixture:
    """The domains that were learned, what tells them apart, and the gradients of the fit."""

    domains: list[str]
    classifier: PipelineModel | None = None
    gradients: list[list[float]] = field(default_factory=list)


def with_words(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_terms`` added: the lower-case words of the text without punctuation."""
    plain = F.translate(F.lower(F.coalesce("text", F.lit(""))), GAPS + PUNCTUATION, " " * len(GAPS))
    return docs.withColumn("_terms", F.array_remove(F.split(plain, " "), ""))


def learn_domains(labelled: DataFrame, domains: list[str], sample: int) -> Mixture:
    """Tell ``domains`` apart by about ``sample`` rows of each (``doc_id``, ``text``, ``domain``)."""
    usable = labelled.filter(F.col("domain").isin(domains) & F.col("text").isNotNull())
    sizes = {r["domain"]: r["n"] for r in usable.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    learned = [d for d in domains if d in sizes]
    if len(learned) < 2:
        return Mixture(learned)
    label, drawn = F.lit(None).cast("double"), F.lit(False)
    for k, d in enumerate(learned):
        label = F.when(F.col("domain") == d, float(k)).otherwise(label)
        drawn = drawn | ((F.col("domain") == d) & (share("doc_id", 4) * sizes[d] < sample))
    # Each drawn row stands for as many as its domain has for every one drawn, so that priors stay true.
    weight = F.lit(1.0)
    for d in learned:
        weight = F.when(F.col("domain") == d, max(1.0, sizes[d] / sample)).otherwise(weight)
    rows = with_words(usable.filter(drawn).select("text", label.alias("_label"), weight.alias("_weight"))).drop("text").checkpoint()
    if rows.select("_label").distinct().count() < len(learned):  # a domain of rows that all share one id may have none drawn
        return learn_domains(labelled, domains, 2 * sample)
    steps = [HashingTF(numFeatures=VOCABULARY, inputCol="_terms", outputCol="_counts"),
             NaiveBayes(featuresCol="_counts", labelCol="_label", weightCol="_weight", probabilityCol="_posterior",
                        rawPredictionCol="", predictionCol="", smoothing=SMOOTHING)]
    return Mixture(learned, Pipeline(stages=steps).fit(rows))


def with_membership(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """``docs`` with ``_words`` (their number) and ``_member`` (posterior by domain) added."""
    docs = with_words(docs).withColumn("_words", F.size("_terms"))
    if mixture.classifier is None:
        return docs.withColumn("_member", F.array(*(F.lit(1.0) for _ in mixture.domains)).cast("array<double>")).drop("_terms")
    return (mixture.classifier.transform(docs).withColumn("_member", vector_to_array("_posterior"))
            .drop("_terms", "_counts", "_posterior"))


def rate(mixture: Mixture, least: float) -> Column:
    """The rate after all gradient steps so far, each followed by the projection onto what is allowed."""
    steps = F.array(*(F.array(*map(F.lit, g)) for g in mixture.gradients)) if mixture.gradients else F.expr("cast(array() as array<array<double>>)")
    move = lambda r, g: F.greatest(F.lit(float(least)), r - F.aggregate(
        F.zip_with("_member", g, lambda p, x: p * x), F.lit(0.0), lambda a, b: a + b))
    return F.aggregate(steps, F.lit(1.0), move)


def fit_rates(members: DataFrame, mixture: Mixture, targets: dict[str, float], least: float = 0.0) -> Mixture:
    """``mixture`` with the gradients that bring ``members`` (``_words``, ``_member``) to the target shares.

    The corpus keeps its size, unless no rate may fall below 1: it then grows until no
    domain would have to shrink. Targets of domains that were not learned are left out
    and the others scaled up.
    """
    if not mixture.domains:
        return mixture

    def expected(weight: Column) -> list[float]:
        row = members.select((F.col("_words") * weight).alias("w"), "_member").agg(
            *(F.sum(F.col("w") * F.col("_member")[k]).alias(f"d{k}") for k in range(len(mixture.domains)))).first()
        return [x or 0.0 for x in row]

    have = expected(F.lit(1.0))
    if sum(have) == 0:
        return mixture
    wanted = [targets[d] / sum(targets[e] for e in mixture.domains) for d in mixture.domains]
    total = sum(have) if least < 1 else max(h / w for h, w in zip(have, wanted))
    for _ in range(STEPS):
        now = expected(rate(mixture, least)) if mixture.gradients else have
        away = [n - w * total for n, w in zip(now, wanted)]
        if max(map(abs, away)) <= TOLERANCE * total:
            break
        # Squared distances are weighted by 1 / words of the domain, which makes a step of 1 safe and near to optimal.
        mixture.gradients.append([a / max(h, 1.0) for a, h in zip(away, have)])
    return mixture


def rated(members: DataFrame, mixture: Mixture, least: float = 0.0) -> DataFrame:
    """``members`` (``doc_id``, ``_words``, ``_member``) with ``domain`` (likeliest), ``rate`` and ``copies`` instead of the last two.

    ``copies`` rounds the rate up or down by a hash of ``doc_id``, so that it is
    right on average. A text without known words follows the priors. Without a learned
    domain all rates are 1 and domains null.
    """
    names = F.array(*map(F.lit, mixture.domains)).cast("array<string>")
    return (members.withColumn("domain", F.get(names, F.array_position("_member", F.array_max("_member")).cast("int") - 1))
            .withColumn("rate", rate(mixture, least))
            .withColumn("copies", F.floor(F.col("rate") + share("doc_id", 5)).cast("int")).drop("_words", "_member"))


def mixed(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], sample: int = SAMPLE) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with scarce domains' rows repeated, so that domains have their target shares. No row is lost.

    ``labelled`` (``doc_id``, ``text``, ``domain``) teaches the domains. All columns stay as they are.
    """
    shared_dir(docs.sparkSession)
    mixture = learn_domains(labelled, [d for d, w in targets.items() if w > 0], sample)
    rows = with_membership(docs.select(F.struct(*docs.columns).alias("_row"), "doc_id", "text"), mixture)
    fit_rates(rows.select("_words", "_member").checkpoint(), mixture, targets, KEEP_ALL)
    return rated(rows, mixture, KEEP_ALL).select("_row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_row.*")


def labelled_by_language(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.col("lang").alias("domain"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Language, rate and copies of every document for the target shares of languages."""
    shared_dir(spark)
    docs = read_landed(spark, folder, "documents")
    mixture = learn_domains(labelled_by_language(docs), list(LANGUAGE_TARGETS), SAMPLE)
    members = with_membership(docs.select("doc_id", "text"), mixture).drop("text").checkpoint()
    return rated(members, fit_rates(members, mixture, LANGUAGE_TARGETS))
