"""Approximate nearest neighbours by largest inner product: multi-probe p-stable hashing.

Each of several tables projects vectors on a few Gaussian directions and cuts each projection into
intervals; a bucket is one combination of intervals. A query visits buckets in the order of the
estimated chance that they hold a neighbour: given the query's own projection ``p`` and a neighbour
at cosine ``s``, the neighbour's projection follows N(s p, 1 - s²). It stops when the visited
buckets reach the wanted chance and hold enough rows. The candidates of all tables are ranked by
their exact inner product in double precision.

Vectors are grouped by norm (powers of two) and, within a group, lifted onto a sphere by one more
component, so that the largest inner product is the nearest point whatever the norms are.

Scale: buckets are packed into blocks of bounded size and a bucket that is too large is split over
several blocks; a query is sent once to each block it visits and gets back at most ``k`` rows.
What reaches the Spark driver is bounded: a sample of ``sample_rows`` vectors, one row per norm group
and one count per bucket (at most 4096 for each table and norm group).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakestrata.llm.staging import read_table

HASHES, CUTS = 6, np.array([-0.9, 0.0, 0.9])
BLOCK_ROWS, QUERY_ROWS = 65536, 20000


def usable_vectors(df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Rows ``id, vec`` with finite vectors; of rows repeating an id the smallest vector counts."""
    finite = F.forall(vector_column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return (df.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull() & (F.size(vector_column) > 0) & finite)
            .select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vec"))
            .groupBy("id").agg(F.min("vec").alias("vec")))


def matrix(column) -> np.ndarray:
    """A list column as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)


class _Tables:
    """The hash functions, and what the queries know of the buckets."""

    def __init__(self, dim: int, tables: int, tops: dict[int, float], seed: int):
        rng = np.random.default_rng(seed)
        self.tops, self.tables = tops, tables
        self.directions = rng.standard_normal((tables, dim + 1, HASHES))
        self.shifts = rng.uniform(-0.2, 0.2, (tables, HASHES))

    def group(self, norms: np.ndarray) -> np.ndarray:
        return np.floor(np.log2(norms) + 0.5).astype(np.int64)

    def codes(self, vectors: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        unit = vectors / np.array([self.tops[g] for g in groups])[:, None]
        lift = np.sqrt(np.maximum(0.0, 1.0 - (unit ** 2).sum(axis=1)))
        points = np.column_stack([unit, lift])
        place = [(points @ a + b)[:, :, None] > CUTS for a, b in zip(self.directions, self.shifts)]
        return np.stack([p.sum(axis=2) @ (4 ** np.arange(HASHES)) for p in place], axis=1)

    def visits(self, vectors: np.ndarray, t: int, codes: np.ndarray, counts: np.ndarray, cosine: float,
               chance: float, k: int) -> list[np.ndarray]:
        """For each query the buckets (positions in ``codes``) it visits in table ``t``."""
        unit = vectors / np.sqrt((vectors ** 2).sum(axis=1))[:, None]
        p = unit @ self.directions[t][:-1]
        edges = (CUTS - self.shifts[t][None, :, None] - cosine * p[:, :, None]) / math.sqrt(1 - cosine ** 2)
        below = 1 / (1 + np.exp(-np.clip(1.702 * edges, -30, 30)))  # the normal distribution, nearly
        full = np.concatenate([np.zeros_like(below[:, :, :1]), below, np.ones_like(below[:, :, :1])], axis=2)
        likely = np.log(np.maximum(np.diff(full, axis=2), 1e-12))
        digits = codes[:, None] // 4 ** np.arange(HASHES) % 4
        score = sum(likely[:, j, :][:, digits[:, j]] for j in range(HASHES))
        order = np.argsort(-score, axis=1, kind="stable")
        hit = np.cumsum(np.exp(np.take_along_axis(score, order, axis=1)), axis=1)
        held = np.cumsum(counts[order], axis=1)
        stop = ((hit < chance) | (held < k + 1)).sum(axis=1) + 1
        return [o[:n] for o, n in zip(order, stop)]


def _best(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, allowed, k: int):
    """The k best rows of a block for each query, ties to the smaller id."""
    for at in range(0, len(queries), 64):
        q = queries[at:at + 64]
        scores = q @ rows.T
        scores[~allowed(at, at + len(q)) | (query_ids[at:at + 64, None] == ids[None, :])] = -np.inf
        cut = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(q), -np.inf)
        # Products may round differently from column to column: keep near-ties, then score them one way.
        slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(cut), cut, 0)))
        who, what = np.nonzero((scores >= (cut - slack)[:, None]) & np.isfinite(scores))
        exact = np.einsum("ij,ij->i", q[who], rows[what])
        order = np.lexsort((ids[what], -exact, who))
        who, what, exact = who[order], what[order], exact[order]
        rank = np.arange(len(who)) - np.searchsorted(who, who)
        keep = rank < k
        yield query_ids[at + who[keep]], ids[what[keep]], exact[keep]


FOUND = "query_id long, vec_id long, score double"


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, tables: int = 3, recall: float = 0.96,
                       sample_rows: int = 4096, seed: int = 11) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k nearest vectors found for each query.

    ``vectors`` has ``id`` and ``vec`` (see ``usable_vectors``); ``is_query`` picks the queries by
    ``id``. All-zero vectors and those of another length than the longest take no part. A query's own
    row is no candidate; ties go to the smaller id; with k or fewer candidates all are returned.
    An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    vectors = vectors.withColumn("norm", F.sqrt(F.aggregate("vec", F.lit(0.0), lambda a, x: a + x * x))).where(
        (F.col("norm") > 0) & (F.col("norm") < float("inf")))
    group = F.floor(F.log2("norm") + 0.5)
    sizes = vectors.groupBy(group.alias("g"), F.size("vec").alias("dim")).agg(
        F.max("norm").alias("top"), F.count("*").alias("n"), F.count_if(is_query).alias("q")).collect()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not sizes:
        return empty
    dim = max(r["dim"] for r in sizes)
    sizes = [r for r in sizes if r["dim"] == dim]
    vectors = vectors.where(F.size("vec") == dim)
    total, n_queries = sum(r["n"] for r in sizes), sum(r["q"] for r in sizes)
    hashed = _Tables(dim, tables, {r["g"]: r["top"] * (1 + 1e-9) for r in sizes}, seed)

    # The cosine of a k-th neighbour, from a bounded sample.
    sample = np.array([r["vec"] for r in vectors.orderBy(F.xxhash64("id")).limit(sample_rows).collect()])
    unit = sample / np.sqrt((sample ** 2).sum(axis=1))[:, None]
    near = np.sort(unit[:256] @ unit.T, axis=1)[:, ::-1]
    place = min(max(1, round(k * len(sample) / total)), near.shape[1] - 1)
    cosine = float(np.clip(np.quantile(near[:, place], 0.25), 0.05, 0.95))
    chance = 1 - (1 - recall) ** (1 / tables)

    def code_rows(batches):
        for batch in batches:
            vecs = matrix(batch.column("vec"))
            groups = hashed.group(np.asarray(batch.column("norm")))
            groups = np.array([g if g in hashed.tops else min(hashed.tops, key=lambda t: abs(t - g)) for g in groups])
            codes = hashed.codes(vecs, groups)
            for t in range(tables):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(vecs), t)), pa.array(groups), pa.array(codes[:, t]), batch.column("id"),
                     batch.column("vec")], ["t", "g", "code", "id", "vec"])

    rows = vectors.mapInArrow(code_rows, "t long, g long, code long, id long, vec array<double>")
    counts = rows.groupBy("t", "g", "code").count().toPandas().sort_values(["t", "g", "code"], ignore_index=True)
    # Pack neighbouring buckets into blocks; a bucket above the limit gets blocks of its own.
    plan, block = {}, 0
    for (t, g), part in counts.groupby(["t", "g"]):
        limit = min(BLOCK_ROWS, max(1024, int(part["count"].sum()) // 8 + 1))
        first, parts, held = [], [], 0
        for n in part["count"]:
            if held and held + n > limit:
                block, held = block + 1, 0
            first.append(block)
            parts.append(-(-int(n) // limit))
            held += n
            if parts[-1] > 1:
                block, held = block + parts[-1], 0
        block += 1
        plan[int(t), int(g)] = part["code"].to_numpy(), part["count"].to_numpy(), np.array(first), np.array(parts)
    query_parts = -(-n_queries // QUERY_ROWS)

    def place_rows(batches):
        for batch in batches:
            t, g, code, ids = (np.asarray(batch.column(c)) for c in ("t", "g", "code", "id"))
            blocks = np.empty(len(t), np.int64)
            for key in set(zip(t.tolist(), g.tolist())):
                mine = (t == key[0]) & (g == key[1])
                codes, _, first, parts = plan[key]
                at = np.searchsorted(codes, code[mine])
                blocks[mine] = first[at] + (ids[mine] * 0x9E3779B1 >> 16) % parts[at]
            for part in range(query_parts):
                yield pa.RecordBatch.from_arrays([pa.array(blocks * query_parts + part), batch.column("code"),
                                                  batch.column("id"), batch.column("vec")], ["block", "code", "id", "vec"])

    def visit_blocks(batches):
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                vecs, ids = matrix(batch.column("vec")), np.asarray(batch.column("id"))
                part = (ids * 0x9E3779B1 >> 16) % query_parts
                out = []
                for (t, _), (codes, held, first, parts) in plan.items():
                    for i, seen in enumerate(hashed.visits(vecs, t, codes, held, cosine, chance, k)):
                        spread = np.repeat(seen, parts[seen])
                        nth = np.arange(len(spread)) - np.repeat(np.cumsum(parts[seen]) - parts[seen], parts[seen])
                        blocks = first[spread] + nth
                        order = np.argsort(blocks, kind="stable")
                        names, cuts = np.unique(blocks[order], return_index=True)
                        out += [(b * query_parts + part[i], i, c) for b, c in
                                zip(names.tolist(), np.split(codes[spread[order]], cuts[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([o[0] for o in out], pa.int64()), pa.array([o[2] for o in out], pa.list_(pa.int64())),
                     batch.column("id").take(pa.array([o[1] for o in out], pa.int64())),
                     batch.column("vec").take(pa.array([o[1] for o in out], pa.int64()))], ["block", "codes", "id", "vec"])

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            codes, at = np.unique(np.asarray(left.column("code")), return_inverse=True)
            visited = np.zeros((right.num_rows, len(codes)), dtype=bool)
            for i, seen in enumerate(right.column("codes").to_pylist()):
                visited[i, np.searchsorted(codes, np.intersect1d(seen, codes))] = True
            found = list(_best(matrix(right.column("vec")), np.asarray(right.column("id")), matrix(left.column("vec")),
                               np.asarray(left.column("id")), lambda a, b: visited[a:b][:, at], k))
        cols = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), cols)))

    placed = rows.mapInArrow(place_rows, "block long, code long, id long, vec array<double>")
    asked = vectors.where(is_query).mapInArrow(visit_blocks, "block long, codes array<long>, id long, vec array<double>")
    found = placed.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(search, FOUND)
    ranked = found.dropDuplicates(["query_id", "vec_id"]).withColumn(
        "rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding, among all others."""
    vectors = usable_vectors(read_table(spark, folder, "embeddings"))
    return nearest_neighbours(vectors, F.col("id") % 20 == 0)
