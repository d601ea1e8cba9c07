"""Preparing a document corpus for training: five stages, each a table the next one reads.

``run(spark, folder)`` applies them to ``<folder>/documents.parquet`` and returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakestrata.llm import jaccard, mixing, packing, personal_data, toxicity
from lakestrata.llm.staging import read_table, staged


def _whole(docs: DataFrame) -> DataFrame:
    """The text, and all columns of a document in one struct, so that none can clash with those of a stage."""
    return docs.select(F.struct(*docs.columns).alias("_doc"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, fitted on all labels, does not reject."""
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels"))
    return toxicity.score_toxicity(_whole(docs), model).where("toxic_score < 0.5").select("_doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by four fifths of its five-word shingles: the one with the smallest id.

    Documents without words are kept. Rows that repeat the kept document are dropped with the group.
    """
    groups = jaccard.similar_documents(docs, 5, 80).where("n_shingles > 0")
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    # The group's first row is found by a minimum, which Spark combines before shuffling.
    kept = groups.groupBy(F.coalesce("component_id", "text_key").alias("g"), F.col("component_id").isNull()).agg(F.min(first).alias("one"))
    kept = kept.select(F.col("one.doc_id").alias("_near_id"), F.col("one.text_key").alias("_near_key"))
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    found = _whole(docs.where(worded)).withColumn("_key", F.xxhash64("text")).join(
        kept, F.col("_doc.doc_id").cast("long").eqNullSafe(F.col("_near_id")) & (F.col("_key") == F.col("_near_key")), "left_semi")
    same = Window.partitionBy("_doc.doc_id", "_key").orderBy(*[F.col("_doc")[c] for c in docs.columns if c != "text"])
    found = found.withColumn("_nth", F.row_number().over(same)).where("_nth = 1").select("_doc.*")
    return found.unionByName(docs.where(~worded))


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents without personal data and the words that reveal it; ``n_chars`` follows the text."""
    clean = personal_data.sanitise(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the copies that give each source its share of all words; those with no copy are left out."""
    sizes = docs.select("doc_id", F.xxhash64("text").alias("key"), "source", mixing.size_in_words(F.col("text")).alias("size"))
    copies = mixing.mix_sources(staged(sizes, "mix_sizes")).groupBy("doc_id", "key", "source").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("rows"))
    copies = copies.select(F.col("doc_id").alias("d"), F.col("key").alias("k"), F.col("source").alias("s"), F.struct("copies", "rows").alias("_mix"))
    whole = _whole(docs).select("_doc", F.xxhash64("text").alias("_key"))
    taken = whole.join(copies, F.col("_doc.doc_id").eqNullSafe(F.col("d")) & (F.col("_key") == F.col("k")) & F.col("_doc.source").eqNullSafe(F.col("s")))
    # Equal rows share their copies: a running number gives each the whole part and spreads the rest.
    nth, given, rows = F.row_number().over(Window.partitionBy("d", "k", "s").orderBy(F.lit(0))), F.col("_mix.copies"), F.col("_mix.rows")
    single = taken.where("_mix.rows = 1").withColumn("_mine", given)
    several = taken.where("_mix.rows > 1").withColumn("_mine", F.floor(nth * given / rows) - F.floor((nth - 1) * given / rows))
    both = single.unionByName(several).where("_mine > 0")
    return both.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_mine").cast("int")))).select("_doc.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of 1024 ids, filled with documents and their lexical neighbours."""
    return packing.pack_documents(docs, packing.vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", remove_personal_data),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
