"""Packing documents into training sequences together with their lexical neighbours.

Documents become token ids and are dealt over shards of about ``SHARD_DOCS`` documents. Each shard holds a BM25
inverted index of its documents' words. A sequence opens with a seed document; the index returns the seed's
best unused neighbours, which fill the window one after the other. What does not fit opens the next sequence, so
only a shard's last sequence can be short.

Text is tokenised by distinct word: a word with the white space before it always gives the same ids, since the
tokenizer's own split never joins across the start of white space.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.llm.staging import read_table
from lakestrata.llm.textops import _CODES, _SPACE, mix, powers, slices, text_bytes

WINDOW, SHARD_DOCS, QUERY_TERMS = 1024, 2048, 24
#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space outside ASCII, as UTF-8.
_WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")

#: The tokenizer's only special token; in a text it counts as that token too.
_END = re.compile(rb"<\|endoftext\|>")


class WordTokenizer:
    """Token ids of many texts at once."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoder = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.end = len(table)  # the id behind the vocabulary's own
        self.width = np.zeros(65536, np.int64)
        self.width[list(table.values())] = list(map(len, table))

    def _alone(self, word: bytes) -> list[int]:
        return [self.end] if _END.fullmatch(word) else self.encoder.encode_ordinary(word.decode())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by id 0, and the bounds of each text."""
        data, bounds = text_bytes(texts)
        if not len(data):
            return np.zeros(len(texts), np.uint16), np.arange(len(texts) + 1)
        space = _SPACE[data]
        first = space.copy()
        first[1:] &= ~space[:-1]
        wide = np.zeros(len(texts), dtype=bool)
        for m in _WIDE_SPACE.finditer(data):  # such a text is encoded whole
            wide[np.searchsorted(bounds, m.start(), side="right") - 1] = True
        for i in np.flatnonzero(wide):
            first[bounds[i]:bounds[i + 1]] = False
        for m in _END.finditer(data):  # a token of its own, which what stands beside it never joins
            first[m.start()] = True
            first[m.end():m.end() + 1] = True
        first[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        starts = np.flatnonzero(first)
        sizes = np.diff(np.append(starts, len(data)))
        place = np.arange(len(data)) - np.repeat(starts, sizes)
        hashes = mix(np.add.reduceat(_CODES[data] * powers(int(sizes.max()))[place], starts))
        _, one, which = np.unique(hashes, return_index=True, return_inverse=True)
        heads, n = starts[one], sizes[one]
        # Words between white space and ink can stand back to back without changing each other's ids, so they are encoded
        # in one go and told apart by the bytes of each id. The few others are encoded one by one.
        plain = _SPACE[data[heads]] & ~_SPACE[data[heads + n - 1]] & ~wide[np.searchsorted(bounds, heads, side="right") - 1]
        ends = np.cumsum(n[plain])
        joined = data[np.repeat(heads[plain] - ends + n[plain], n[plain]) + np.arange(ends[-1] if len(ends) else 0)]
        ids = np.array(self.encoder.encode_ordinary(joined.tobytes().decode()), np.uint16)
        lengths = np.zeros(len(heads), np.int64)
        lengths[plain] = np.diff(np.searchsorted(np.cumsum(self.width[ids]), ends, side="right"), prepend=0)
        others = [self._alone(data[i:i + k].tobytes()) for i, k in zip(heads[~plain].tolist(), n[~plain].tolist())]
        lengths[~plain] = list(map(len, others))
        flat = np.concatenate([ids, np.array([i for x in others for i in x], np.uint16)])
        order = np.argsort(~plain, kind="stable")
        before = np.zeros(len(heads), np.int64)
        before[order] = np.cumsum(lengths[order]) - lengths[order]
        n = lengths[which]
        at = np.repeat(before[which] - np.cumsum(n) + n, n) + np.arange(n.sum())
        ends = np.concatenate([[0], np.cumsum(n)])[np.searchsorted(starts, bounds)]
        return np.insert(flat[at], ends[1:], 0), ends + np.arange(len(ends))


class Neighbours:
    """A BM25 index over the words of one shard's documents."""

    def __init__(self, words: np.ndarray, owner: np.ndarray, n: int):
        _, term = np.unique(words, return_inverse=True)
        pairs, tf = np.unique(term.astype(np.int64) * n + owner, return_counts=True)
        self.doc, term = pairs % n, pairs // n
        df = np.bincount(term)
        self.starts = np.concatenate([[0], np.cumsum(df)])
        length = np.bincount(owner, minlength=n)
        idf = np.log(1 + (n - df + 0.5) / (df + 0.5))
        norm = 0.3 + 0.9 * length / max(length.mean(), 1)
        self.score = idf[term] * tf * 2.2 / (tf + norm[self.doc])
        # A document asks with its most telling words among those that other documents share.
        shared = np.flatnonzero(df[term] > 1)
        order = shared[np.lexsort((-self.score[shared], self.doc[shared]))]
        self.asks, self.from_ = term[order], np.searchsorted(self.doc[order], np.arange(n + 1))
        self.n = n

    def of(self, seed: int, unused: np.ndarray) -> list[int]:
        """Some unused neighbours of a document, best first; none only if no unused document shares a word with it."""
        terms = self.asks[self.from_[seed]:self.from_[seed + 1]]
        for at in range(0, len(terms), QUERY_TERMS):
            spans = [slice(self.starts[t], self.starts[t + 1]) for t in terms[at:at + QUERY_TERMS]]
            total = np.bincount(np.concatenate([self.doc[s] for s in spans]),
                                np.concatenate([self.score[s] for s in spans]), minlength=self.n)
            total[~unused] = 0
            best = np.argsort(-total, kind="stable")[:64]
            if total[best[0]] > 0:
                return best[total[best] > 0].tolist()
        return []


def fill_windows(ids: list[np.ndarray], index: Neighbours, window: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``document, start, length, sequence, offset`` that hold every id once."""
    unused, order, pieces = np.ones(len(ids), dtype=bool), iter(range(len(ids))), []
    queue: list[int] = []
    sequence, offset, seed = 0, 0, None
    while True:
        while queue and not unused[queue[-1]]:
            queue.pop()
        if not queue and seed is not None:
            queue = index.of(seed, unused)[::-1]
            seed = seed if queue else None  # asked again while its window has room
        doc = queue.pop() if queue else next((d for d in order if unused[d]), None)
        if doc is None:
            return pieces
        unused[doc] = False
        if not offset:
            queue, seed = [], doc
        start = 0
        while start < len(ids[doc]):
            n = min(window - offset, len(ids[doc]) - start)
            pieces.append((doc, start, n, sequence, offset))
            start, offset = start + n, offset + n
            if offset == window:
                sequence, offset, queue, seed = sequence + 1, 0, [], None
                if start < len(ids[doc]):
                    seed = doc  # its rest opens the next window


def pack_documents(docs: DataFrame, ranks: bytes, window: int = WINDOW) -> DataFrame:
    """Pieces of documents, one row each, that fill sequences of ``window`` tokens.

    ``docs`` has ``doc_id`` and ``text``; ``ranks`` is a byte-level vocabulary (lines of base64 token and rank). A
    document's ids end with id 0; null texts are empty and hold only that id. Rows: ``doc_id, start, length, ids``
    (little-endian unsigned 32-bit), ``doc_tokens, sequence_id, offset``. Repeated rows are packed as often as they occur.
    """
    spark = docs.sparkSession
    shards = max(1, -(-docs.count() // SHARD_DOCS))
    shared = spark.sparkContext.broadcast(ranks)

    def encode(batches):
        tokenizer = WordTokenizer(shared.value)
        for batch in slices(batches):
            ids, bounds = tokenizer.encode(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("shard"), batch.column("doc_id"), pa.array([ids[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())],
                ["shard", "doc_id", "ids"])

    opens = np.zeros(65536, dtype=bool)
    for line in ranks.splitlines():
        token, rank = line.split()
        opens[int(rank)] = base64.b64decode(token)[:1].isspace()
    opens[0] = True

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        ids = [np.frombuffer(x, np.uint16) for x in table.column("ids").to_pylist()]
        every = np.concatenate(ids)
        size = np.array([len(x) for x in ids])
        first = opens[every]
        first[np.cumsum(size) - size] = True
        starts = np.flatnonzero(first)
        place = np.minimum(np.arange(len(every)) - np.repeat(starts, np.diff(np.append(starts, len(every)))), 63)
        words = np.add.reduceat(mix(every.astype(np.uint64) + np.uint64(1)) * powers(64)[place], starts)
        index = Neighbours(words, np.repeat(np.arange(len(ids)), size)[starts], len(ids))
        pieces = fill_windows(ids, index, window)
        doc, start, length, sequence, offset = (np.array(x, np.int64) for x in zip(*pieces))
        shard = table.column("shard")[0].as_py()
        return pa.table({
            "doc_id": table.column("doc_id").take(pa.array(doc)), "start": start, "length": length,
            "ids": pa.array([ids[d][s:s + n].astype("<u4").tobytes() for d, s, n, _, _ in pieces], pa.binary()),
            "doc_tokens": size[doc], "sequence_id": sequence + (shard << 32), "offset": offset})

    shard = F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).cast("long")
    tokens = docs.select(shard.alias("shard"), F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "shard long, doc_id long, ids binary")
    return tokens.groupBy("shard").applyInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def vocabulary(folder: str | None = None) -> bytes:
    """The ranks of the byte-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; each piece's ids are given by their checksum."""
    return pack_documents(read_table(spark, folder, "documents"), vocabulary()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
