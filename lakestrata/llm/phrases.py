"""Mining phrases: words that stand together much more often than apart.

Phrases grow by one word a round. A round's symbols are the frequent phrases of the last one, at first single words,
numbered by how frequent they are; two symbols that overlap in all but one word make a longer phrase. Pairs of symbols
are counted in square tiles of their numbers. The tiles of common symbols fill up, so each pair addresses its cell
directly and one ``bincount`` counts the tile. Pairs in thin tiles, and those of symbols beyond the numbered ones, are
sorted as coordinates. A phrase cannot be frequent unless both symbols are, so later rounds count few pairs.

Tasks count before Spark shuffles, so a pair that fills the corpus costs one row a task. What is sent to every task has a
fixed size: the numbers of the ``NUMBERED`` commonest symbols, and a bitmap that marks all frequent ones. Words and
phrases compare by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakestrata.llm.hash_filter import bitmap, places, unpacked
from lakestrata.llm.staging import read_table, staged
from lakestrata.llm.textops import _MULTIPLIER, mix, slices, text_bytes, word_hashes, word_starts

NUMBERED, TILE, MOST_PAIRS = 1 << 18, 1 << 10, 1 << 22
#: Characters that end a piece of text; no phrase crosses them.
_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?\n\v\f\r"]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash for each phrase made of two symbols that overlap."""
    return mix(left * np.uint64(_MULTIPLIER) + right)


class _Words:
    """The words of a batch: a hash each, which differs between languages, and whether the next word is in the same piece."""

    def __init__(self, batch: pa.RecordBatch):
        data, self.bounds = text_bytes(batch.column("text"))
        self.data = np.where(_BREAK[data], np.uint8(32), data)
        plain = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(self.bounds.astype(np.int64)), pa.py_buffer(self.data)])
        hashes, edges = word_hashes(plain)
        self.starts = word_starts(self.data, self.bounds)[0]
        self.doc = np.repeat(np.arange(batch.num_rows), np.diff(edges))
        langs = batch.column("lang").dictionary_encode()
        salts = np.array([int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest(), "little") for v in langs.dictionary.to_pylist()], np.uint64)
        self.lang, self.langs = np.asarray(langs.indices)[self.doc], langs.dictionary
        self.hashes = mix(hashes ^ salts[self.lang]) if len(hashes) else hashes
        piece = np.cumsum(_BREAK[data])[self.starts] if len(hashes) else self.starts
        self.joined = (piece[1:] == piece[:-1]) & (self.doc[1:] == self.doc[:-1])

    def spelled(self, which: np.ndarray) -> pa.Array:
        """The chosen words in small letters."""
        spaces = np.flatnonzero(np.append((self.data == 32) | (self.data == 9), True))
        begins = self.starts[which]
        ends = np.minimum(spaces[np.searchsorted(spaces, begins)], self.bounds[self.doc[which] + 1])
        sizes = ends - begins
        at = np.concatenate([[0], np.cumsum(sizes)])
        taken = np.repeat(begins - at[:-1], sizes) + np.arange(at[-1])
        return pa.Array.from_buffers(pa.string(), len(which), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(_LOWER[self.data[taken]])])


def _count_words(texts: DataFrame) -> DataFrame:
    """``symbol, lang, word, n``: how often each word occurs in each language."""
    def count(batches):
        for batch in slices(batches):
            words = _Words(batch)
            symbols, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(symbols.view(np.int64)), words.langs.take(pa.array(words.lang[first])),
                                              words.spelled(first), pa.array(n.astype(np.int64))], ["symbol", "lang", "word", "n"])

    return texts.mapInArrow(count, "symbol long, lang string, word string, n long").groupBy("symbol", "lang", "word").agg(F.sum("n").alias("n"))


def count_pairs(left: np.ndarray, right: np.ndarray, ranked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each different pair of symbols and how often it occurs; ``ranked`` lists the commonest symbols first."""
    order = np.argsort(ranked)
    known = ranked[order]

    def number(symbols: np.ndarray) -> np.ndarray:
        """The symbols' ranks, and -1 for those that have none."""
        if not len(known):
            return np.full(len(symbols), -1)
        place = np.minimum(np.searchsorted(known, symbols), len(known) - 1)
        return np.where(known[place] == symbols, order[place], -1)

    a, b = number(left), number(right)
    rare = (a < 0) | (b < 0)
    others = np.unique(np.concatenate([left[rare], right[rare]]))
    names = np.concatenate([ranked, others])
    for numbers, symbols in ((a, left), (b, right)):
        numbers[rare] = len(ranked) + np.searchsorted(others, symbols[rare])
    across = len(ranked) // TILE + 1
    tile = np.where(rare, across * across, a // TILE * across + b // TILE)
    filled = np.bincount(tile, minlength=across * across + 1)
    dense = filled * 16 >= TILE * TILE
    dense[-1] = False
    out, thin = [], ~dense[tile]
    for t in np.flatnonzero(dense):
        mine = tile == t
        cells = np.bincount(a[mine] % TILE * TILE + b[mine] % TILE, minlength=TILE * TILE)
        cell = np.flatnonzero(cells)
        out.append((t // across * TILE + cell // TILE, t % across * TILE + cell % TILE, cells[cell]))
    pairs, n = np.unique((a[thin] << 32) | b[thin], return_counts=True)
    out.append((pairs >> 32, pairs & 0xFFFFFFFF, n))
    a, b, n = (np.concatenate(c) for c in zip(*out))
    return names[a], names[b], n.astype(np.int64)


def _commonest(known: DataFrame) -> np.ndarray:
    """The commonest symbols in order, at most ``NUMBERED``: as many classes of like frequency as fit whole."""
    step = F.floor(8 * F.log2("a"))
    sizes = known.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()  # at most 8 for each doubling
    fitting = np.cumsum([r["count"] for r in sizes]) <= NUMBERED
    if not fitting.any():
        return np.zeros(0, np.uint64)
    top = known.where(step >= sizes[int(fitting.sum()) - 1]["step"]).select("symbol", "a").toPandas().sort_values(["a", "symbol"], ascending=[False, True])
    return top["symbol"].to_numpy(np.int64).view(np.uint64)


def _longer_phrases(texts: DataFrame, known: DataFrame, width: int, least: int) -> DataFrame:
    """The frequent phrases of ``width + 1`` words, from the frequent ones of ``width`` words."""
    ranked = _commonest(known)
    marked = bitmap(known, "symbol")

    def count(batches):
        frequent, waiting, size = unpacked(marked), [], 0
        for batch in slices(batches):
            words = _Words(batch)
            symbols, whole = words.hashes, np.ones(len(words.hashes), dtype=bool)
            for k in range(width - 1):
                whole = whole[:-1] & whole[1:] & words.joined[:len(whole) - 1]
                symbols = _join(symbols[:-1], symbols[1:])
            whole &= frequent[places(symbols)]
            at = np.flatnonzero(whole[:-1] & whole[1:] & words.joined[:max(len(whole) - 1, 0)])
            waiting.append((symbols[at], symbols[at + 1]))
            size += len(at)
            if size >= MOST_PAIRS:
                yield counted(waiting)
                waiting, size = [], 0
        if size:
            yield counted(waiting)

    def counted(waiting):
        left, right, n = count_pairs(*(np.concatenate(c) for c in zip(*waiting)), ranked)
        return pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(right.view(np.int64)), pa.array(n)], ["left", "right", "n"])

    def named(batches):
        for batch in batches:
            left, right = (np.asarray(batch.column(c)).view(np.uint64) for c in ("left", "right"))
            yield pa.RecordBatch.from_arrays([pa.array(_join(left, right).view(np.int64)), *batch.columns], ["symbol", *batch.schema.names])

    pairs = texts.mapInArrow(count, "left long, right long, n long").groupBy("left", "right").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
    pairs = pairs.mapInArrow(named, "symbol long, left long, right long, a long")
    first = known.select(F.col("symbol").alias("left"), "lang", "phrase", F.col("starts").alias("first_starts"))
    last = known.select(F.col("symbol").alias("right"), F.col("last").alias("last"), F.col("ends").alias("last_ends"))
    return pairs.join(first, "left").join(last, "right").select(
        "symbol", "left", "right", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "a",
        F.concat("first_starts", F.array("a")).alias("starts"), F.concat(F.array("a"), "last_ends").alias("ends"))


def mine_phrases(docs: DataFrame, least: int = 30, most: int = 2000, longest: int = 4) -> DataFrame:
    """Each language's ``most`` best phrases: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty). Words are small-lettered (A-Z only) and split at blanks
    and tabs; ``.,;:!?`` and line breaks end a piece, which no phrase crosses. A phrase has 2 to ``longest`` words and
    occurs ``a >= least`` times. Cut in two, with parts that occur ``l`` and ``r`` times, it scores
    ``floor(2000000 * a / (l + r))``; its lowest cut counts, the first of equals. A phrase that mostly stands inside a longer
    one (four fifths of its occurrences) is left out. ``n`` counts all words of the language. Ties go to the higher
    ``a``, then to the smaller phrase in byte order. Without frequent phrases the result is empty.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = staged(_count_words(texts), "phrase_words")
    none = F.lit(None).cast("long")
    known = words.where(F.col("n") >= least).select("symbol", none.alias("left"), none.alias("right"), "lang", F.col("word").alias("phrase"),
                                                    F.col("word").alias("last"), F.col("n").alias("a"), F.array("n").alias("starts"), F.array("n").alias("ends"))
    rounds = []
    for width in range(1, longest):
        known = staged(_longer_phrases(texts, known, width, least), "phrases")
        rounds.append(known)
    found = reduce(DataFrame.unionByName, rounds)
    # Any longer phrase around one stands in a phrase that is one word longer and at least as frequent.
    around = reduce(DataFrame.unionByName, [p.select(F.explode(F.array("left", "right")).alias("inner"), F.col("a").alias("around")) for p in rounds[1:]] or
                    [found.select(F.col("left").alias("inner"), F.col("a").alias("around")).limit(0)])
    around = around.groupBy("inner").agg(F.max("around").alias("around"))
    wide = lambda c: c.cast("decimal(20,0)")
    alone = found.join(around, F.col("symbol") == F.col("inner"), "left").where(
        F.col("around").isNull() | (100 * wide(F.col("around")) < 80 * wide(F.col("a"))))
    # Element k of ``starts`` counts the first k words, and element k + 1 of ``ends`` all words after them.
    cut = F.expr("""array_min(transform(sequence(1, size(starts) - 1), k -> struct(
        cast(2000000 * cast(a as decimal(20,0)) div (cast(starts[k - 1] as decimal(20,0)) + cast(ends[k] as decimal(20,0))) as bigint) as score,
        k as k, starts[k - 1] as l, ends[k] as r)))""")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = alone.withColumn("cut", cut).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return top.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of each language of the documents."""
    return mine_phrases(read_table(spark, folder, "documents"))
