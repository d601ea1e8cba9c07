"""Toxicity by a factorization machine over hashed terms.

A text is the set of its lower-case words and of their first letters, hashed to ``2**16`` places. A
chi-squared test keeps the places that tell toxic from other texts; the factorization machine then
learns a weight for each place and a short vector for each, whose products score pairs of terms that
matter only together, such as an insult next to a group's name.

The model is fitted on at most ``most_labels`` labelled texts, taken in hash order, so the labels can be
broadcast and no text is shuffled. Scoring runs over all texts in one scan.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, UnivariateFeatureSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.llm.staging import read_table, staged

PLACES, STEM = 1 << 16, 5
CHANCE = 0.05  # of keeping any place that tells nothing


def terms(text: Column) -> Column:
    """The distinct words of a text and the stems (first letters) of its longer ones; null counts as empty."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}']+"))
    stems = F.transform(F.filter(words, lambda w: F.length(w) > STEM), lambda w: F.concat(F.lit("^"), F.left(w, F.lit(STEM))))
    return F.concat(words, F.array_distinct(stems))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_labels: int = 20000, seed: int = 7):
    """A model that adds ``score`` and ``predicted`` to texts, or None if the labels tell nothing.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null take no part, repeated ids count once.
    """
    bounded = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
               .groupBy("doc_id").agg(F.max("toxic").cast("double").alias("label"))
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels))
    known = staged(docs.select("doc_id", "text").join(F.broadcast(bounded), "doc_id")
                   .select("label", terms(F.col("text")).alias("terms")), "toxic_sample")
    if known.select("label").distinct().count() < 2:
        return None
    select = UnivariateFeatureSelector(featuresCol="hashed", outputCol="features", labelCol="label")
    select.setFeatureType("categorical").setLabelType("categorical").setSelectionMode("fwe").setSelectionThreshold(CHANCE)
    machine = FMClassifier(factorSize=4, maxIter=120, stepSize=0.1, regParam=1e-4, initStd=0.01, seed=seed,
                           featuresCol="features", labelCol="label")
    hashing = HashingTF(inputCol="terms", outputCol="hashed", numFeatures=PLACES, binary=True)
    hashed = hashing.transform(known)
    selected = select.fit(hashed)
    if not selected.selectedFeatures:
        return None
    return PipelineModel([hashing, selected, machine.fit(selected.transform(hashed))])


def score_toxicity(docs: DataFrame, model) -> DataFrame:
    """``docs`` with ``toxic_score`` (0 to 1); without a model every text scores 0."""
    if model is None:
        return docs.withColumn("toxic_score", F.lit(0.0))
    scored = model.transform(docs.select(F.struct("*").alias("doc"), terms(F.col("text")).alias("terms")))
    return scored.select("doc.*", vector_to_array("probability")[1].alias("toxic_score"))


def held_out() -> Column:
    """Whether a document is kept from training: a fifth of the ids, by their checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learnt from the labelled documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out()))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxic_score").alias("score"),
                         (F.col("toxic_score") >= 0.5).cast("int").alias("predicted"))
