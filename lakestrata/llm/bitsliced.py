"""Exact top-k by weighted sum over a bit-sliced index.

Every attribute (vector component) is quantised to an integer. A block of rows stores each binary
digit of each attribute as one bitmap over its rows. A query's score, a sum of attributes weighted by
the query's own integers, is then added up for all rows at once with carry-save adders on bitmaps, and
the best rows are picked from the most significant digit of the sum downward. Rows that tie at the
boundary are resolved exactly, by their ids.

Scale: blocks hold ``BLOCK_ROWS`` rows and meet the queries in parts of ``QUERY_ROWS``; a block returns
at most k rows for each query, so one query's traffic is k rows per block whatever the scores are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakestrata.llm.neighbours import matrix, usable_vectors
from lakestrata.llm.staging import read_table

BLOCK_ROWS, QUERY_ROWS = 65536, 20000
FOUND = "query_id long, vec_id long, score long"


class SlicedBlock:
    """One block of rows as bitmaps: ``slices[i]`` is a digit of weight ``2**shift[i]`` of attribute ``owner[i]``."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.values = ids[order], values[order]
        self.least = self.values.min(axis=0)
        above = self.values - self.least
        self.words = -(-len(ids) // 64)
        self.bits = [int(x).bit_length() for x in above.max(axis=0)]
        self.everyone = self._pack(np.ones(len(ids), dtype=bool))
        self.digits = [np.array([self._pack(above[:, d] >> b & 1 == 1) for b in range(n)]).reshape(n, self.words)
                       for d, n in enumerate(self.bits)]

    def _pack(self, flags: np.ndarray) -> np.ndarray:
        padded = np.zeros(self.words * 64, dtype=bool)
        padded[:len(flags)] = flags
        return np.packbits(padded, bitorder="little").view(np.uint64)

    def total(self, weights: np.ndarray) -> list[np.ndarray]:
        """The digits, least significant first, of every row's weighted sum less a constant."""
        columns: dict[int, list[np.ndarray]] = {}
        for d, w in enumerate(weights.tolist()):
            # A negative weight adds its absolute value times the attribute's complement.
            digits = self.digits[d] if w > 0 else ~self.digits[d]
            for j in range(abs(w).bit_length()):
                if abs(w) >> j & 1:
                    for b in range(self.bits[d]):
                        columns.setdefault(b + j, []).append(digits[b:b + 1])
        out, place = [], 0
        while place <= max(columns, default=-1):
            column = np.concatenate(columns.get(place) or [np.zeros((1, self.words), np.uint64)])
            carries = columns.setdefault(place + 1, []) if len(column) > 1 else None
            while len(column) > 1:  # a full adder turns three digits into one here and a carry in the next place
                n = max(len(column) // 3, 1)
                a, b = column[:n], column[n:2 * n]
                c = column[2 * n:3 * n] if len(column) > 2 else np.zeros_like(a)
                both = a ^ b
                carries.append(a & b | both & c)
                column = np.concatenate([both ^ c, column[3 * n:]])
            out.append(column[0])
            place += 1
        return out

    def top(self, weights: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows, ties to the smaller id; the row ``own_id`` takes no part."""
        open_rows = self.everyone.copy()
        own = np.searchsorted(self.ids, own_id)
        if own < len(self.ids) and self.ids[own] == own_id:
            open_rows[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
        sure = np.zeros_like(open_rows)
        if np.bitwise_count(open_rows).sum() > k:
            for digit in reversed(self.total(weights)):
                ahead = sure | (open_rows & digit)
                n = int(np.bitwise_count(ahead).sum())
                if n > k:
                    open_rows &= digit
                else:
                    sure, open_rows = ahead, open_rows & ~digit
                    if n == k:
                        open_rows[:] = 0
                        break
        places = [np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little")) for x in (sure, open_rows)]
        rows = np.concatenate([places[0], places[1][:k - len(places[0])]])
        return self.ids[rows], self.values[rows] @ weights


def sliced_top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k largest integer inner products for each query.

    ``vectors`` has ``id`` and ``vec`` (see ``usable_vectors``); a component x counts as
    ``floor(scale * x)``. A query's own row is no candidate; ties go to the smaller id; with k or fewer
    candidates all are returned. Vectors of another length than the longest take no part. Values so
    large that a score may leave 64 bits raise an error. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    quantised = vectors.select("id", F.transform("vec", lambda x: F.floor(x * scale)).alias("vec"))
    top = F.array_max(F.transform("vec", lambda x: F.abs(x)))
    facts = quantised.agg(F.max(F.size("vec")).alias("dim"), F.count("*").alias("n"), F.count_if(is_query).alias("q"),
                          F.max(top).alias("top")).first()
    if not facts["n"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if facts["dim"] * (2 * float(facts["top"]) + 2) ** 2 >= 2.0 ** 62:
        raise ValueError("the quantised vectors are too large for 64-bit scores")
    quantised = quantised.where(F.size("vec") == facts["dim"])
    blocks, parts = -(-facts["n"] // BLOCK_ROWS), max(1, -(-facts["q"] // QUERY_ROWS))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    rows = quantised.select(block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "id", "vec")
    asked = quantised.where(is_query).select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                                             part.alias("part"), "id", "vec")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            index = SlicedBlock(np.asarray(left.column("id")), matrix(left.column("vec")).astype(np.int64))
            for own, weights in zip(right.column("id").to_pylist(), matrix(right.column("vec")).astype(np.int64)):
                ids, scores = index.top(weights, own, k)
                found.append((np.full(len(ids), own), ids, scores))
        cols = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), cols)))

    found = rows.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(search, FOUND)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_top_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest integer scores of every fiftieth embedding against all others."""
    vectors = usable_vectors(read_table(spark, folder, "embeddings"))
    return sliced_top_k(vectors, F.col("id") % 50 == 0)
