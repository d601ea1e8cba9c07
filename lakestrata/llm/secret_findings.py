"""Findings of leaked secrets, with false positives removed by a random forest.

A scan for secrets flags every long run of key-like characters with a digit in it, and most of those are build
numbers, hashes or identifiers. The forest learns from findings that people have judged: the length and mix of
characters, how often letters and digits alternate, how much of the text looks like words of a dictionary, the path it
was found in and the words around it.

Everything runs as DataFrame expressions and Spark ML. Texts are read once; only findings leave the scan.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.staging import staged

VALUE = r"([A-Za-z0-9+/_-]{12,}={0,2})[^A-Za-z0-9]*$"
#: A part of a word up to the end of its next long run; \G ties it to the part before, so a word is read once.
PART = r"(?s)(\G.*?[A-Za-z0-9+/_-]{12,}={0,2}[^A-Za-z0-9]*)"
LETTERS, CONTEXT_PLACES = 26, 128
MEASURES = ("length", "digits", "capitals", "alternations", "case_changes", "variety", "coverage", "named")


def find_candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, path, word_no, part_no, before, finding, after``: every part of a word that may hold a secret.

    ``docs`` has ``doc_id``, ``text`` and ``path``. Words are runs without ASCII white space, counted from 0. A word with
    several long runs, such as a line of JSON or a URL, is cut after each of them, and each part is a finding. Null and
    empty texts have no findings; a null path counts as empty.
    """
    words = docs.select("doc_id", F.coalesce("path", F.lit("")).alias("path"), F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+").alias("words"))
    numbered = F.transform("words", lambda w, i: F.struct(i.alias("word_no"), w.alias("word")))
    flagged = F.filter(numbered, lambda x: (F.length(x["word"]) >= 12) & x["word"].rlike("[0-9]") & x["word"].rlike("[A-Za-z0-9+/_-]{12}"))
    near = F.flatten(F.transform(flagged, lambda x: F.transform(F.regexp_extract_all(x["word"], F.lit(PART), F.lit(1)), lambda part, i: F.struct(
        x["word_no"], i.alias("part_no"), F.coalesce(F.get("words", x["word_no"] - 1), F.lit("")).alias("before"), part.alias("finding"),
        F.coalesce(F.get("words", x["word_no"] + 1), F.lit("")).alias("after")))))
    return words.select("doc_id", "path", near.alias("near")).where(F.size("near") > 0).select("doc_id", "path", F.inline("near"))


def _pairs(text: Column) -> Column:
    """Places of a text's neighbouring small letters in a table of all pairs."""
    small = F.regexp_replace(F.lower(text), "[^a-z]+", " ")
    at = F.sequence(F.lit(1), F.greatest(F.length(small) - 1, F.lit(1)))
    pairs = F.filter(F.transform(at, lambda i: F.substring(small, i, F.lit(2))), lambda p: p.rlike("^[a-z]{2}$"))
    return F.transform(pairs, lambda p: (F.ascii(p) - 97) * LETTERS + F.ascii(F.substring(p, 2, 1)) - 97)


def _features(findings: DataFrame, dictionary: str) -> DataFrame:
    value = F.regexp_extract("finding", VALUE, 1)
    size = F.greatest(F.length(value), F.lit(1)).cast("double")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    known = F.split(F.lit(dictionary), "")
    pairs = _pairs(value)
    usual = F.size(F.filter(pairs, lambda p: F.get(known, p) == "1"))
    context = F.array(F.concat(F.lit("path "), "path"), F.concat(F.lit("before "), F.lower("before")), F.concat(F.lit("after "), F.lower("after")),
                      F.concat(F.lit("name "), F.lower(F.regexp_extract("finding", "^([^=:]*)[=:]", 1))))
    named = F.lower(F.concat_ws(" ", "before", "finding")).rlike("passw|secret|token|api.?key|credential")
    return findings.withColumns({
        "length": size, "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "alternations": share("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"), "case_changes": share("[a-z](?=[A-Z])"),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / size, "coverage": usual / F.greatest(F.size(pairs), F.lit(1)),
        "named": named.cast("double"), "context": context})


class FindingFilter:
    """A fitted forest and the letter pairs of its dictionary, or one score for all findings."""

    def __init__(self, model: PipelineModel | None, dictionary: str, fixed: float = 1.0):
        self.model, self.dictionary, self.fixed = model, dictionary, fixed

    def score(self, findings: DataFrame) -> DataFrame:
        """``findings`` with ``score``, the chance of a real secret, and ``secret`` (1 from 0.5 on)."""
        if self.model is None:
            return findings.withColumn("score", F.lit(self.fixed)).withColumn("secret", (F.col("score") >= 0.5).cast("int"))
        scored = self.model.transform(_features(findings, self.dictionary))
        return scored.select(*findings.columns, vector_to_array("probability")[1].alias("score")).withColumn("secret", (F.col("score") >= 0.5).cast("int"))


def fit_filter(labelled: DataFrame, most_labels: int = 20000, seed: int = 5) -> FindingFilter:
    """Learns from judged findings: ``path, before, finding, after`` and ``real`` (0 or 1).

    At most ``most_labels`` rows are used, taken in hash order. Rows with a null in any of these take no part.
    The dictionary is made of the words around the findings. If only one label occurs, all findings get it; without
    any label all count as real.
    """
    columns = ["path", "before", "finding", "after"]
    rows = staged(labelled.select(*columns, F.col("real").cast("double").alias("real")).dropna()
                  .orderBy(F.xxhash64(*columns), *columns).limit(most_labels), "judged_findings")
    pairs = rows.select(F.explode(F.concat(_pairs(F.col("before")), _pairs(F.col("after")))).alias("p")).groupBy("p").count()
    usual = {r["p"] for r in pairs.orderBy(F.desc("count"), "p").limit(LETTERS * LETTERS // 3).collect()}
    dictionary = "".join("1" if i in usual else "0" for i in range(LETTERS * LETTERS))
    hashing = HashingTF(inputCol="context", outputCol="around", numFeatures=CONTEXT_PLACES, binary=True)
    together = VectorAssembler(inputCols=[*MEASURES, "around"], outputCol="features")
    forest = RandomForestClassifier(labelCol="real", numTrees=40, maxDepth=8, featureSubsetStrategy="0.3", seed=seed)
    ready = together.transform(hashing.transform(_features(rows, dictionary)))
    labels = [r["real"] for r in ready.select("real").distinct().collect()]
    if len(labels) < 2:
        return FindingFilter(None, dictionary, *labels)
    return FindingFilter(PipelineModel([hashing, together, forest.fit(ready)]), dictionary)
