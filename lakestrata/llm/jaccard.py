"""Documents linked by the Jaccard similarity of their word shingles, and the groups those links form.

1. One scan turns each text into its set of shingle hashes, the set's fingerprint and its band keys:
   minima of the set under random orders, several to a key. Equal sets share a fingerprint and count as one
   from here on. The number of keys is set so that a pair just at the threshold shares none with a chance
   below ``1e-10``, about that of two different shingles sharing a hash elsewhere in a large corpus.
2. Sets that share a key form candidate families; only their texts are read again.
3. Inside a family, sets are compared exactly. An index lists, for every shingle, the sets that hold it, in
   order of size, and entries outside the sizes that can link are skipped. Only the first set of a
   run of similar sets is looked up in full: the overlaps of the next follow from it by adding and taking
   away the lists of the few shingles in which the two differ. Comparing stops once all are connected.

Scale: no pairs are written, only the links that join parts of a family. A family larger than a block is
cut into blocks and every two blocks meet in a task of their own, so memory stays bounded.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.llm.components import connected_components
from lakestrata.llm.staging import read_table, shuffle_partitions, staged
from lakestrata.llm.textops import mix, slices, word_hashes

BAND, MISS, BLOCK = 4, 1e-10, 2048


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; fewer words than ``width`` make one shingle."""
    words, edges = word_hashes(texts)
    factor = mix(np.arange(1, width + 1, dtype=np.uint64))
    whole = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for j in range(width):
        whole += words[j:len(whole) + j] * (factor[j] | np.uint64(1))
    whole = mix(whole)
    sets = []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(whole[a:b - width + 1]))
        else:
            few = words[a:b] * (factor[:b - a] | np.uint64(1))
            sets.append(mix(few.sum(keepdims=True) + np.uint64(b - a)) if b > a else words[:0])
    return sets


class _Index:
    """The sets of one family, smallest first, with the list of sets that hold each shingle."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        _, terms = np.unique(np.concatenate(sets), return_inverse=True)
        self.terms = np.split(terms, np.cumsum(self.sizes)[:-1])
        self.lists = owner[np.argsort(terms, kind="stable")]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(terms))])

    def counts(self, terms: np.ndarray, low: int, high: int) -> np.ndarray:
        """How many of ``terms`` each set holds; sets outside ``low`` to ``high`` are skipped."""
        first, n = self.starts[terms], self.starts[terms + 1] - self.starts[terms]
        at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        sets = self.lists[at]
        return np.bincount(sets[(sets >= low) & (sets < high)], minlength=len(self.sizes))


def links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect all sets linked at ``percent`` or more, directly or through others."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    index, n = _Index([sets[i] for i in order]), len(sets)
    root, found = np.arange(n), []
    leader, overlap, span = None, None, (0, 0)
    for x in range(n):
        size = int(index.sizes[x])
        low = int(np.searchsorted(index.sizes, -(-size * percent // 100)))
        high = int(np.searchsorted(index.sizes, size * 100 // percent, side="right"))
        mine = index.terms[x]
        if leader is not None and 2 * overlap[x] > size and span[0] <= low and high <= span[1]:
            theirs = index.terms[leader]
            more, less = np.setdiff1d(mine, theirs, True), np.setdiff1d(theirs, mine, True)
            shared = overlap + index.counts(more, *span) - index.counts(less, *span)
        else:
            # A new leader; its lists are read a little beyond its own range, for the sets that follow.
            span = low, int(np.searchsorted(index.sizes, size * 120 // percent + 1, side="right"))
            leader, overlap = x, index.counts(mine, *span)
            shared = overlap
        near = np.flatnonzero(100 * shared >= percent * (size + index.sizes - shared))
        near = near[(near >= low) & (near < high)]
        for r in np.unique(root[near]).tolist():
            if r != root[x]:
                found.append((int(order[x]), int(order[near[root[near] == r][0]])))
                root[root == r] = root[x]
        if len(found) == n - 1:
            break
    return found


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as ``doc_id, text_key, n_shingles, component_id``, a row for each row.

    Words are runs without ASCII white space, with A-Z in lower case. ``component_id`` is the smallest id
    reachable over links, the document's own included; null ids are linked too but never name a component
    unless all are null. Null and empty texts have no shingles and stay alone.
    """
    bands = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND))
    seeds = mix(np.arange(1, BAND * bands + 1, dtype=np.uint64)) | np.uint64(1)

    def describe(batches):
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), width)
            sizes = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(sizes)
            keys = np.zeros((len(full), bands), np.uint64)
            prints = np.zeros(len(sets), np.uint64)
            if len(full):
                every = np.concatenate([sets[i] for i in full])
                starts = np.cumsum(sizes[full]) - sizes[full]
                prints[full] = mix(np.add.reduceat(mix(every), starts) + sizes[full].astype(np.uint64))
                for i, seed in enumerate(seeds):
                    spread = every * seed
                    spread ^= spread >> np.uint64(29)
                    keys[:, i // BAND] = keys[:, i // BAND] * np.uint64(0x9E3779B97F4A7C15) + np.minimum.reduceat(spread * seed, starts)
                keys = mix(keys + np.arange(bands, dtype=np.uint64))
            bounds = np.concatenate([[0], np.cumsum((sizes > 0) * bands)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes), pa.array(prints.view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(keys.ravel().view(np.int64)))],
                ["doc_id", "text_key", "n_shingles", "node", "keys"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    described = staged(texts.mapInArrow(
        describe, "doc_id long, text_key long, n_shingles long, node long, keys array<long>"), "shingles")
    nodes = described.where("n_shingles > 0").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("one"), F.first("keys").alias("keys"))
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    firsts = keyed.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last")
    families = connected_components(keyed.join(firsts, "key").select(F.col("node").alias("a"), F.col("first").alias("b")))

    sized = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    wanted = nodes.select("node", "one.doc_id", "one.text_key").join(families, "node").join(sized, "component")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # Each set meets its own block and every other: tasks are the pairs (lower block, higher block).
    wanted = wanted.withColumn("block", block).withColumn("meets", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    wanted = wanted.withColumn("task", F.xxhash64("component", F.least("block", "meets"), F.greatest("block", "meets")))
    wanted = wanted.groupBy("node", "doc_id", "text_key").agg(F.collect_set("task").alias("tasks"))
    chosen = texts.withColumnRenamed("doc_id", "d").withColumnRenamed("text_key", "t").join(
        wanted, F.col("d").eqNullSafe(F.col("doc_id")) & (F.col("t") == F.col("text_key"))).select("node", "tasks", "text")

    def read_sets(batches):
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("tasks"), pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), width)])],
                ["node", "tasks", "shingles"])

    sets = chosen.mapInArrow(read_sets, "node long, tasks array<long>, shingles binary").select(
        F.explode("tasks").alias("task"), "node", "shingles")

    def compare(batches):
        task, members = None, {}

        def answer():
            names = list(members)
            pairs = links([np.frombuffer(members[x], np.uint64) for x in names], percent) if len(names) > 1 else []
            return [(names[a], names[b]) for a, b in pairs]

        out = []
        for batch in batches:
            for t, node, shingles in zip(*(batch.column(c).to_pylist() for c in ("task", "node", "shingles"))):
                if t != task:
                    out += answer()
                    task, members = t, {}
                members[node] = shingles
        out += answer()
        yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in out], pa.int64()) for i in (0, 1)], ["a", "b"])

    together = sets.repartition(shuffle_partitions(docs.sparkSession), "task").sortWithinPartitions("task")
    groups = connected_components(together.mapInArrow(compare, "a long, b long"))
    named = nodes.select("node", F.col("one.doc_id").alias("least")).join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    named = named.join(named.groupBy("component").agg(F.min("least").alias("component_id")), "component").select("node", "component_id")
    return described.select("doc_id", "text_key", "n_shingles", "node").join(named, "node", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by nine tenths of their three-word shingles."""
    return similar_documents(read_table(spark, folder, "documents"), 3, 90).drop("text_key")
