"""Removing every byte that lies in a 50-byte string an earlier document also holds.

This is suffix sorting in blocks with a difference cover. Of every 21 positions, five are sampled so that any two
places in any two texts have a common distance of at most 20 to sampled positions. So if two documents share a string of
50 bytes, they share 30 bytes after some pair of samples in it.

1. Most samples occur once. Half of each hash is enough to tell them, so that they need not be sent whole.
2. The others are ranked one block at a time: a block is a part of the hash space of their 30-byte strings, sorted by
   string, then by the 70 bytes around it (all strings of 50 bytes that contain the 30). Long ties are thereby settled
   from the samples alone: where an earlier document has the same 70 bytes, all 21 strings are repeats, and where no
   other document has the 30 bytes, none is.
3. Only strings next to a sample that occurs elsewhere in other surroundings, mostly the edges of copied passages, are
   sorted themselves.

Strings are compared by 64-bit hashes, computed for any range from running sums. Scale: documents are dealt once, in
compressed chunks of a few megabytes, and stay where they are; samples travel as packed arrays. ``blocks`` bounds how much
is sorted, held and shuffled at a time; a frequent string arrives as one row per chunk, not per document.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.llm.staging import dealt, read_table, shuffle_partitions, staged
from lakestrata.llm.textops import _CODES, mix, powers, slices, text_bytes

LENGTH, PERIOD, COVER = 50, 21, (0, 1, 4, 14, 16)
SHORT, LAST = LENGTH - PERIOD + 1, np.iinfo(np.int64).max
_INVERSE = pow(0x9E3779B97F4A7C15, -1, 1 << 64)
WIRE = "chunk long, slot int, names binary, around binary, places binary, ids binary"
WIRE_SCHEMA = pa.schema([("chunk", pa.int64()), ("slot", pa.int32())] + [(c, pa.binary()) for c in ("names", "around", "places", "ids")])
ANSWER = "chunk long, slot int, codes binary, n long, n_marked long"


class Chunk:
    """Documents back to back, with hashes of any range of their bytes."""

    def __init__(self, row: dict):
        self.ids = np.array([LAST if i is None else i for i in row["ids"]], np.int64)
        sizes = np.array(row["sizes"], np.int64)
        self.bounds = np.concatenate([[0], np.cumsum(sizes)])
        n = int(self.bounds[-1])
        self.data = np.frombuffer(pa.decompress(row["bytes"], n, "zstd"), np.uint8) if n else np.zeros(0, np.uint8)
        self.doc = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[self.data] * powers(n)[:n], dtype=np.uint64)])
        back = np.full(n + 1, _INVERSE, np.uint64)
        back[0] = 1
        self.back = np.multiply.accumulate(back)

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])

    def samples(self, parts: int, low: int = 0, high: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sampled positions and the hashes of their strings, by part (``hash % parts``), and each part's first.

        Only parts from ``low`` to ``high`` have any.
        """
        at = np.concatenate([np.zeros(0, np.int64)] + [np.arange(a + c, b - SHORT + 1, PERIOD) for a, b in zip(
            self.bounds[:-1].tolist(), self.bounds[1:].tolist()) for c in COVER])
        names = self.hash(at, at + SHORT)
        part = (names % np.uint64(parts)).astype(np.int64)
        if high is not None:
            mine = np.flatnonzero((part >= low) & (part < high))
            at, names, part = at[mine], names[mine], part[mine]
        order = np.argsort(part.astype(np.uint16) if parts <= 65536 else part, kind="stable")
        return at[order], names[order], np.searchsorted(part[order], np.arange(parts + 1))

    def around(self, at: np.ndarray) -> np.ndarray:
        """The hash of all that strings holding a sample can hold, cut at the document's ends."""
        start = np.maximum(at - PERIOD + 1, self.bounds[self.doc[at]])
        end = np.minimum(at + LENGTH, self.bounds[self.doc[at] + 1])
        return mix(self.hash(start, end) + (at - start).astype(np.uint64) * np.uint64(977) + (end - at).astype(np.uint64))

    def starts_near(self, at: np.ndarray) -> np.ndarray:
        """Marks the starts of all strings that hold one of the samples ``at``."""
        steps = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(steps, np.maximum(at - PERIOD + 1, self.bounds[self.doc[at]]), 1)
        np.add.at(steps, at + 1, -1)
        fits = np.arange(len(self.data)) + LENGTH <= self.bounds[self.doc + 1]
        return (np.cumsum(steps[:-1]) > 0) & fits


def _bits(flags: np.ndarray) -> bytes:
    return pa.compress(np.packbits(flags).tobytes(), "zstd", asbytes=True) if len(flags) else b""


def _flags(bits: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(pa.decompress(bits, -(-n // 8), "zstd"), np.uint8), count=n).view(bool) if n else np.zeros(0, bool)


def _reply(rows: list[dict], codes: np.ndarray, sizes: list[int]) -> pa.Table:
    """Each row's share of ``codes``, addressed to its chunk, and how many of them there are and are not 0."""
    split = np.split(codes, np.cumsum(sizes)[:-1])
    return pa.table({"chunk": pa.array([r["chunk"] for r in rows], pa.int64()), "slot": pa.array([r["slot"] for r in rows], pa.int32()),
                     "codes": pa.array([pa.compress(c.tobytes(), "zstd", asbytes=True) if len(c) else b"" for c in split], pa.binary()),
                     "n": pa.array(sizes, pa.int64()), "n_marked": pa.array([np.count_nonzero(c) for c in split], pa.int64())})


def _shared(table: pa.Table) -> pa.Table:
    """For each of one part's half hashes, 1 if it is there more than once."""
    rows = table.to_pylist()
    halves = np.concatenate([np.frombuffer(r["halves"], np.uint32) for r in rows])
    order = np.argsort(halves)
    tied = halves[order[1:]] == halves[order[:-1]]
    codes = np.zeros(len(halves), np.uint8)
    codes[order[1:][tied]] = 1
    codes[order[:-1][tied]] = 1
    return _reply(rows, codes, [len(r["halves"]) // 4 for r in rows])


def _answer(table: pa.Table) -> pa.Table:
    """Sorts one part's strings; for each, 2: an earlier document has the same surroundings, 1: unsettled, 0: neither."""
    rows = table.to_pylist()
    names = np.concatenate([np.frombuffer(r["names"], np.uint64) for r in rows])
    around = np.concatenate([np.frombuffer(r["around"], np.uint64) for r in rows]) if rows[0]["around"] else names
    docs = np.concatenate([np.frombuffer(r["ids"], np.int64)[np.frombuffer(r["places"], np.uint32)] for r in rows])
    order = np.lexsort((docs, around, names))
    names, around, docs = names[order], around[order], docs[order]
    new_name = np.concatenate([[True], names[1:] != names[:-1]])[:len(names)]
    new_pair = new_name | np.concatenate([[True], around[1:] != around[:-1]])[:len(names)]
    heads = np.flatnonzero(new_name)
    code = np.zeros(len(names), np.uint8)
    if len(names):
        group = np.cumsum(new_name) - 1
        mixed = (np.add.reduceat(new_pair.astype(np.int64), heads) > 1) & (np.minimum.reduceat(docs, heads) < np.maximum.reduceat(docs, heads))
        code[mixed[group]] = 1
        code[docs > docs[np.flatnonzero(new_pair)][np.cumsum(new_pair) - 1]] = 2
    codes = np.empty_like(code)
    codes[order] = code
    return _reply(rows, codes, [len(r["names"]) // 8 for r in rows])


def _codes(rows: list[dict], sizes: np.ndarray) -> np.ndarray:
    """The answers of all parts, in order; a part without rows has none."""
    out = {r["slot"]: r["codes"] for r in rows}
    return np.concatenate([np.zeros(0, np.uint8)] + [np.frombuffer(pa.decompress(out[s], int(n), "zstd"), np.uint8) for s, n in enumerate(sizes) if n])


def remove_repeats(docs: DataFrame, blocks: int = 4) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans``: each text's bytes without those an earlier document repeats.

    Texts count as UTF-8, null as empty. A document is earlier if its id is smaller; a null id comes after all others.
    Documents with the same id do not affect each other. Strings are judged on the input, not on what is left.
    """
    slots = shuffle_partitions(docs.sparkSession)
    parts = blocks * slots

    def bundle(batches):
        part = TaskContext.get().partitionId()
        for i, batch in enumerate(slices(batches)):
            data, bounds = text_bytes(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([(part << 24) + i]), pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                 pa.array([np.diff(bounds).tolist()], pa.list_(pa.int64())), pa.array([pa.compress(data.tobytes(), "zstd", asbytes=True) if len(data) else b""])],
                ["chunk", "ids", "sizes", "bytes"])

    chunks = dealt(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        bundle, "chunk long, ids array<long>, sizes array<long>, bytes binary"), "chunk")

    def wire(row, slot, chunk, at, names, around):
        """Strings at ``at`` for one part, with the ids of the documents that hold them."""
        docs, places = np.unique(chunk.doc[at], return_inverse=True)
        return pa.RecordBatch.from_arrays([pa.array([row["chunk"]]), pa.array([slot], pa.int32())] + [
            pa.array([x.tobytes()], pa.binary()) for x in (names, around, places.astype(np.uint32), chunk.ids[docs])], schema=WIRE_SCHEMA)

    def send_halves(batches):
        for batch in batches:
            for row in batch.to_pylist():
                _, names, first = Chunk(row).samples(parts)
                halves = (names >> np.uint64(32)).astype(np.uint32)
                sent = np.flatnonzero(np.diff(first))
                yield pa.RecordBatch.from_arrays([pa.array([row["chunk"]] * len(sent), pa.int64()), pa.array(sent, pa.int32()), pa.array(
                    [halves[first[s]:first[s + 1]].tobytes() for s in sent], pa.binary())], ["chunk", "slot", "halves"])

    shared = staged(chunks.mapInArrow(send_halves, "chunk long, slot int, halves binary").groupBy("slot").applyInArrow(_shared, ANSWER), "shared_samples")

    def shared_samples(chunk, rows, low=0, high=None):
        """As ``Chunk.samples``, without those that ``rows`` tell to occur once."""
        at, names, first = chunk.samples(parts, low, high)
        kept = np.flatnonzero(_codes(rows, np.diff(first)))
        return at[kept], names[kept], np.searchsorted(kept, first)

    def send_samples(low, high):
        def send(left: pa.Table, right: pa.Table) -> pa.Table:
            row = left.to_pylist()[0]
            chunk = Chunk(row)
            at, names, first = shared_samples(chunk, right.to_pylist(), low, high)
            around = chunk.around(at)
            return pa.Table.from_batches([wire(row, s, chunk, at[a:b], names[a:b], around[a:b])
                                          for s, (a, b) in enumerate(zip(first[:-1], first[1:])) if a < b], WIRE_SCHEMA)
        return send

    # Where few samples are shared, several blocks together are no more than one of all samples.
    turns = max(1, round(blocks * (shared.agg(F.sum("n_marked") / F.sum("n")).first()[0] or 0)))
    replies = shared.withColumn("ranked", F.lit(False))
    for low, high in ((parts * i // turns, parts * (i + 1) // turns) for i in range(turns)):
        mine = shared.where((F.col("slot") >= low) & (F.col("slot") < high))
        samples = chunks.groupBy("chunk").cogroup(mine.groupBy("chunk")).applyInArrow(send_samples(low, high), WIRE)
        ranks = staged(samples.groupBy("slot").applyInArrow(_answer, ANSWER), "sample_ranks")
        replies = replies.unionByName(ranks.withColumn("ranked", F.lit(True)))

    def send_strings(left: pa.Table, right: pa.Table) -> pa.Table:
        row, rows = left.to_pylist()[0], right.to_pylist()
        chunk = Chunk(row)
        at, _, first = shared_samples(chunk, [r for r in rows if not r["ranked"]])
        codes = _codes([r for r in rows if r["ranked"]], np.diff(first))
        known = chunk.starts_near(at[codes == 2])
        open_ = np.flatnonzero(chunk.starts_near(at[codes == 1]) & ~known)
        names = chunk.hash(open_, open_ + LENGTH)
        order = np.argsort(names % np.uint64(slots), kind="stable")
        open_, names = open_[order], names[order]
        first = np.searchsorted(names % np.uint64(slots), np.arange(slots + 1))
        out = [wire(row, s, chunk, open_[a:b], names[a:b], names[:0])
               for s, (a, b) in enumerate(zip(first[:-1], first[1:])) if a < b]
        flags = np.zeros(len(chunk.data), bool)
        flags[open_] = True
        out.append(pa.RecordBatch.from_arrays([pa.array([row["chunk"]]), pa.array([-1], pa.int32())] + [pa.array([x], pa.binary()) for x in (
            _bits(known), _bits(flags), b"", b"")], schema=WIRE_SCHEMA))
        return pa.Table.from_batches(out)

    strings = staged(chunks.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(send_strings, WIRE), "edge_strings")
    settled = strings.where("slot >= 0").groupBy("slot").applyInArrow(_answer, ANSWER).select("chunk", "slot", "codes")
    marks = strings.where("slot < 0").select("chunk", "slot", F.col("names").alias("codes"), F.col("around").alias("open"))
    verdicts = settled.withColumn("open", F.lit(None).cast("binary")).unionByName(marks)

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        chunk, rows = Chunk(left.to_pylist()[0]), right.to_pylist()
        n = len(chunk.data)
        marks = next(r for r in rows if r["slot"] < 0)
        repeat, open_ = _flags(marks["codes"], n), np.flatnonzero(_flags(marks["open"], n))
        slot = (chunk.hash(open_, open_ + LENGTH) % np.uint64(slots)).astype(np.int64)
        order = np.argsort(slot, kind="stable")
        codes = _codes([r for r in rows if r["slot"] >= 0], np.bincount(slot, minlength=slots))
        repeat[open_[order][codes == 2]] = True
        steps = np.zeros(n + LENGTH + 1, np.int32)
        starts = np.flatnonzero(repeat)
        steps[starts] += 1
        steps[starts + LENGTH] -= 1
        gone = np.cumsum(steps)[:n] > 0
        fresh = gone.copy()
        fresh[1:] &= ~gone[:-1] | (chunk.doc[1:] != chunk.doc[:-1])
        out = {"doc_id": [], "kept": [], "n_bytes": [], "n_removed": [], "n_spans": []}
        for i, (a, b) in enumerate(zip(chunk.bounds[:-1].tolist(), chunk.bounds[1:].tolist())):
            for c, v in zip(out, (None if chunk.ids[i] == LAST else int(chunk.ids[i]), chunk.data[a:b][~gone[a:b]].tobytes(), b - a,
                                  int(gone[a:b].sum()), int(fresh[a:b].sum()))):
                out[c].append(v)
        kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.table([pa.array(v, k) for v, k in zip(out.values(), kinds)], names=list(out))

    return chunks.groupBy("chunk").cogroup(verdicts.groupBy("chunk")).applyInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a checksum of the rest."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
