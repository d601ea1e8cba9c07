"""Mixing sources to target weights by entropy balancing.

Among all document rates that give each source its target of words, entropy balancing takes those
nearest to one copy of each document. They have the form ``exp(lambda * size)``, cut at the largest rate
allowed, with one multiplier for each source: the root of a convex dual's gradient, found by Newton steps
that fall back to halving when a step leaves the bracket. Rates are then rounded to whole copies so that
their running sum, in order of size, never strays by a whole copy.

Scale: a source is reduced to a histogram of document sizes (sizes are exact to 1000 words and kept to
three digits above, so at most a few thousand bins), and all later steps work on it. Numbering documents
for the rounding happens within (source, size bin, shard), so a dominant source is spread over many tasks.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakestrata.llm.staging import read_table, staged

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES, SHARDS, STEPS = 3, 64, 60

#: One multiplier from a source's histogram ``bins`` (size relative to the largest, words, mean size).
#: ``f`` is the dual's gradient and ``g`` its slope at the present multiplier.
_NEWTON = """
aggregate(sequence(1, {steps}), named_struct('at', 0D, 'low', -1D / bins[0].z * 50, 'high', ln({most}) / bins[0].z),
  (s, i) -> transform(array(aggregate(bins, named_struct('f', -target, 'g', 0D), (a, b) -> named_struct(
      'f', a.f + b.words * least({most}, exp(s.at * b.z)),
      'g', a.g + if(s.at * b.z < ln({most}), b.words * b.z * exp(s.at * b.z), 0D)))),
    d -> transform(array(named_struct('low', if(d.f < 0, s.at, s.low), 'high', if(d.f < 0, s.high, s.at), 'to', s.at - d.f / greatest(d.g, 1e-300))),
      n -> named_struct('at', if(n.to > n.low and n.to < n.high, n.to, (n.low + n.high) / 2), 'low', n.low, 'high', n.high))[0])[0],
  s -> s.at)
"""


def size_in_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: float = MOST_COPIES) -> DataFrame:
    """Each source's target: its share of all words by weight, at most ``most`` times its own words.

    ``sources`` has ``source`` and ``source_size``. Weights repeat over the sources in code-point order, null
    last. What a capped source leaves is shared among the others by weight, until none is above its cap.
    """
    by_name, all_of = Window.orderBy(F.col("source").isNull(), "source"), Window.partitionBy(F.lit(0))
    by_room = Window.orderBy("room", "place")
    weight = F.array(*[F.lit(float(w)) for w in weights])
    w = (sources.withColumn("place", F.row_number().over(by_name))
         .withColumn("weight", F.get(weight, (F.col("place") - 1) % len(weights)))
         .withColumn("cap", F.col("source_size") * float(most)).withColumn("room", F.col("cap") / F.col("weight")))
    full = F.coalesce(F.sum("cap").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    w = w.withColumn("level", (F.sum("source_size").over(all_of) - full) / open_weight)
    level = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "place", "level"))).over(all_of)["level"]
    return w.select("source", "source_size", F.least("cap", F.col("weight") * F.coalesce(level, F.lit(0.0))).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies`` (0 to 3) of each document.

    ``docs`` has ``key`` (any value that tells documents apart), ``source`` and ``size``. Null is a source of its
    own. Empty documents keep one copy, which adds no words. Rows that are equal may swap their copies.
    """
    digits = F.pow(F.lit(10.0), F.floor(F.log10(F.greatest("size", F.lit(1)))) - 2)
    sized = docs.withColumn("bin", F.when(F.col("size") <= 1000, F.col("size")).otherwise(
        (F.floor(F.col("size") / digits) * digits).cast("long"))).withColumn("shard", F.pmod(F.xxhash64("key", "size"), F.lit(SHARDS)))
    shards = sized.groupBy("source", "bin", "shard").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    bins = shards.groupBy("source", "bin").agg(F.sum("words").alias("words"), F.sum("n").alias("n"))
    sources = bins.groupBy("source").agg(
        F.sum("words").alias("source_size"), F.max("bin").alias("longest"),
        F.sort_array(F.collect_list(F.when(F.col("bin") > 0, F.struct(F.col("bin").cast("double").alias("z"), F.col("words").cast("double").alias("words"))))).alias("bins"))
    sources = sources.withColumn("bins", F.transform("bins", lambda b: F.struct((b["z"] / F.col("longest")).alias("z"), b["words"].alias("words"))))
    targets = source_targets(sources.select("source", "source_size"), weights)
    newton = F.expr(_NEWTON.format(steps=STEPS, most=float(MOST_COPIES)))
    solved = sources.drop("source_size").withColumnRenamed("source", "s").join(
        targets, F.col("s").eqNullSafe(F.col("source"))).drop("s")
    solved = solved.select("source", "source_size", "target", "longest", F.when(F.size("bins") == 0, F.lit(0.0)).when(
        F.col("target") >= F.col("source_size") * (MOST_COPIES - 1e-9), F.lit(float("inf"))).otherwise(newton).alias("tilt"))
    rate = F.when(F.col("bin") == 0, F.lit(1.0)).when(F.col("tilt") == float("inf"), F.lit(float(MOST_COPIES))).otherwise(
        F.least(F.lit(float(MOST_COPIES)), F.exp(F.col("tilt") * F.col("bin") / F.col("longest"))))
    in_order = Window.partitionBy("source").orderBy("bin", "shard")
    shared = (shards.drop("words").withColumnRenamed("source", "s").join(solved, F.col("s").eqNullSafe(F.col("source"))).drop("s")
              .withColumn("upto", F.round(F.sum(F.col("n") * rate).over(in_order), 6))
              .withColumn("given", F.floor(F.col("upto") + 0.5) - F.coalesce(F.floor(F.lag("upto").over(in_order) + 0.5), F.lit(0)))
              .select(F.col("source").alias("s"), F.col("bin").alias("b"), F.col("shard").alias("h"), "n", "given", "source_size", "target"))
    nth = F.row_number().over(Window.partitionBy("source", "bin", "shard").orderBy("key", "size"))
    placed = sized.withColumn("nth", nth).join(
        shared, F.col("source").eqNullSafe(F.col("s")) & (F.col("bin") == F.col("b")) & (F.col("shard") == F.col("h")))
    copies = F.floor(F.col("nth") * F.col("given") / F.col("n")) - F.floor((F.col("nth") - 1) * F.col("given") / F.col("n"))
    placed = staged(placed.withColumn("copies", copies.cast("int")).drop("s", "b", "h", "n", "given"), "mix_copies")
    # In each source, one document more or less brings the mix as near its target as one document can.
    short = placed.groupBy(F.col("source").alias("s")).agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("short"))
    step = F.when(F.col("short") > 0, 1).otherwise(-1)
    left = F.abs(F.col("short") - step * F.col("size"))
    can = (F.col("copies") + step).between(0, MOST_COPIES) & (left < F.abs("short"))
    best = placed.join(short, F.col("source").eqNullSafe(F.col("s"))).where(can).groupBy("s").agg(
        F.min(F.struct(left.alias("left"), "bin", "shard", "nth", step.alias("step"))).alias("best")).select("s", "best.*")
    best = best.select("s", F.col("bin").alias("b"), F.col("shard").alias("h"), F.col("nth").alias("i"), "step")
    moved = placed.join(best, F.col("source").eqNullSafe(F.col("s")) & (F.col("bin") == F.col("b")) & (F.col("shard") == F.col("h"))
                        & (F.col("nth") == F.col("i")), "left")
    return moved.withColumn("copies", F.col("copies") + F.coalesce("step", F.lit(0))).drop(
        "bin", "shard", "nth", "s", "b", "h", "i", "step")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", size_in_words(F.col("text")).alias("size"))
    mixed = mix_sources(staged(docs.withColumn("key", F.col("doc_id")), "mix_sizes"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
