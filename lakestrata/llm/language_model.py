"""Scoring texts with a hashed maximum-entropy language model.

A word's probability is its bucket's, given the words before it, times the word's share of that bucket.
Buckets are 1024 hash places, arranged as 32 classes of 32 members, so one prediction is two small softmaxes:
the class, then the member in that class. The features are hashes of the previous word, the one before it
(a skip) and both together. Shares come from exact counts over all training documents; with no features the
model equals the smoothed unigram model, from which training starts.

Counting. Each task turns a slice of documents into word hashes and sends every hash once, with the documents
it occurs in, to the task that owns that part of the hash space. The owner knows the total counts and returns
each document's sum of logarithms, so neither the vocabulary nor any text has to be gathered or joined.

Training. In each round every task runs gradient steps over its share of the documents, from the same start;
the changes are averaged by Spark, weighted by tokens. The model has a fixed size of a few megabytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.llm.staging import read_table, shuffle_partitions, staged
from lakestrata.llm.textops import mix, slices, word_hashes

CLASSES, MEMBERS, PLACES, BATCH, PARTS = 32, 32, 1024, 1 << 15, 16
BUCKETS, LIMIT = CLASSES * MEMBERS, 12.0
START, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each text followed by one end token, and the bounds of each text."""
    words, edges = word_hashes(texts)
    return np.insert(words, edges[1:], END), edges + np.arange(len(edges))


def bucket(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(20)).astype(np.int64) % BUCKETS


class MaxEnt:
    """The weights of the class softmax and of the member softmax, and their gradient steps."""

    def __init__(self, shares: np.ndarray):
        mass = np.log(shares.reshape(CLASSES, MEMBERS))
        self.log_shares = np.log(shares)
        self.bias = np.log(shares.reshape(CLASSES, MEMBERS).sum(axis=1)).astype(np.float32)
        self.member_bias = (mass - self.bias[:, None]).astype(np.float32)
        self.of_class = np.zeros((3 * PLACES, CLASSES), np.float32)
        self.of_member = np.zeros((PLACES * CLASSES, MEMBERS), np.float32)

    @staticmethod
    def features(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each token the places of its three features."""
        heads = bounds[:-1][bounds[:-1] < bounds[1:]]
        one = np.concatenate([[START], words[:-1]]).astype(np.uint64)
        one[heads] = START
        two = np.concatenate([[START], one[:-1]]).astype(np.uint64)
        two[heads] = START
        return np.stack([(mix(x) >> np.uint64(40)).astype(np.int64) % PLACES + i * PLACES
                         for i, x in enumerate((one, two + np.uint64(1), one * np.uint64(3) + two))])

    def _softmax(self, logits: np.ndarray) -> np.ndarray:
        np.exp(logits, out=logits)  # weights are bounded, so this can't overflow
        logits /= logits.sum(axis=1, keepdims=True)
        return logits

    def predict(self, places: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The class and the member probabilities of each token, and the rows of its member weights."""
        w, c = self.of_class, target // MEMBERS
        rows = places[0] * CLASSES + c
        return (self._softmax(self.bias + w[places[0]] + w[places[1]] + w[places[2]]),
                self._softmax(self.member_bias[c] + self.of_member[rows]), rows)

    def gains(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """log10 of each token's bucket probability over that bucket's share of all words."""
        places, target, out = self.features(words, bounds), bucket(words), np.zeros(len(words))
        for at in range(0, len(words), BATCH):
            t = target[at:at + BATCH]
            p, q, _ = self.predict(places[:, at:at + BATCH], t)
            i = np.arange(len(t))
            out[at:at + BATCH] = np.log(np.maximum(p[i, t // MEMBERS].astype(float) * q[i, t % MEMBERS], 1e-30)) - self.log_shares[t]
        return out / np.log(10)

    def learn(self, words: np.ndarray, bounds: np.ndarray, seen: list[np.ndarray], rate: float) -> None:
        """One pass of AdaGrad steps; ``seen`` holds the squared gradients of each weight row so far."""
        places, target = self.features(words, bounds), bucket(words)
        for at in range(0, len(words), BATCH):
            t, f = target[at:at + BATCH], places[:, at:at + BATCH]
            p, q, rows = self.predict(f, t)
            i = np.arange(len(t))
            p[i, t // MEMBERS] -= 1
            q[i, t % MEMBERS] -= 1
            for weights, squares, place, gradient in [(self.of_class, seen[0], x, p) for x in f] + [(self.of_member, seen[1], rows, q)]:
                order = np.argsort(place.astype(np.uint16), kind="stable")  # 16-bit keys sort in linear time
                ordered = place[order]
                first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
                names = ordered[first]
                total = np.add.reduceat(gradient[order], first, axis=0)
                squares[names] += (total ** 2).mean(axis=1)
                weights[names] = np.clip(weights[names] - rate * total / np.sqrt(squares[names] + 1)[:, None], -LIMIT, LIMIT)


def _count_words(docs: DataFrame) -> DataFrame:
    """Each chunk of documents with its sums of log10(count + 0.5), and totals (rows without a chunk)."""
    slots = max(4, shuffle_partitions(docs.sparkSession) // 2)
    wire = ("slot int, chunk long, hashes binary, sizes binary, places binary, trained int, "
            "ids array<long>, keys array<long>, lengths array<long>")

    def send(batches):
        part = TaskContext.get().partitionId()
        for i, batch in enumerate(slices(batches)):
            learn = np.asarray(batch.column("learn"), dtype=bool)
            batch = batch.take(pa.array(np.argsort(~learn, kind="stable")))  # training documents come first
            words, bounds = tokens(batch.column("text"))
            place = np.repeat(np.arange(batch.num_rows, dtype=np.uint32), np.diff(bounds))
            order = np.lexsort((words, words % np.uint64(slots)))
            words, place = words[order], place[order]
            heads = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
            sizes, names = np.diff(np.append(heads, len(words))).astype(np.uint32), words[heads]
            cut = np.searchsorted(names % np.uint64(slots), np.arange(slots + 1))
            ends = np.append(heads, len(words))[cut]
            small = np.uint16 if batch.num_rows <= 65536 else np.uint32
            rows = {n: [] for n in ("slot", "chunk", "hashes", "sizes", "places", "trained", "ids", "keys", "lengths")}
            for s in range(slots):
                for n, v in (("slot", s), ("chunk", (part << 24) + i), ("hashes", names[cut[s]:cut[s + 1]].tobytes()),
                             ("sizes", sizes[cut[s]:cut[s + 1]].tobytes()), ("places", place[ends[s]:ends[s + 1]].astype(small).tobytes()),
                             ("trained", int(learn.sum())), ("ids", None if s else batch.column("doc_id").to_pylist()),
                             ("keys", None if s else batch.column("text_key").to_pylist()), ("lengths", None if s else np.diff(bounds).tolist())):
                    rows[n].append(v)
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema([
                ("slot", pa.int32()), ("chunk", pa.int64()), ("hashes", pa.binary()), ("sizes", pa.binary()), ("places", pa.binary()),
                ("trained", pa.int32()), ("ids", pa.list_(pa.int64())), ("keys", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))]))

    answer = "chunk long, logs array<double>, known array<long>, ids array<long>, keys array<long>, lengths array<long>"

    def own(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        names = np.concatenate([np.frombuffer(r["hashes"], np.uint64) for r in rows])
        names, at = np.unique(names, return_inverse=True)
        counts, spots, start = np.zeros(len(names), np.int64), [], 0
        for r in rows:
            sizes = np.frombuffer(r["sizes"], np.uint32)
            mine = at[start:start + len(sizes)]
            start += len(sizes)
            docs_of = np.frombuffer(r["places"], np.uint16 if len(r["places"]) == 2 * int(sizes.sum()) else np.uint32)
            word = np.repeat(mine, sizes)
            counts += np.bincount(word[docs_of < r["trained"]], minlength=len(names))
            spots.append((word, docs_of))
        logs, out = np.log10(counts + 0.5), []
        for r, (word, docs_of) in zip(rows, spots):
            out.append((r["chunk"], np.bincount(docs_of, logs[word]), np.bincount(docs_of[counts[word] > 0]), r["ids"], r["keys"], r["lengths"]))
        used = counts > 0
        mass = np.bincount(bucket(names[used]), counts[used] + 0.5, minlength=BUCKETS)
        out.append((None, mass, [int(counts.sum()), int(used.sum())], None, None, None))
        kinds = [pa.int64(), pa.list_(pa.float64()), pa.list_(pa.int64())] + [pa.list_(pa.int64())] * 3
        return pa.table([pa.array([o[i] for o in out], k) for i, k in enumerate(kinds)],
                        names=["chunk", "logs", "known", "ids", "keys", "lengths"])

    return docs.mapInArrow(send, wire).groupBy("slot").applyInArrow(own, answer)


def _documents_of(counted: DataFrame) -> DataFrame:
    """One row for each document: the sums of all slots put together again."""
    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        head = next(r for r in rows if r["ids"] is not None)
        logs, known = np.zeros(len(head["ids"])), np.zeros(len(head["ids"]), np.int64)
        for r in sorted(rows, key=lambda r: (r["ids"] is None, r["logs"])):  # a fixed order, so that reruns agree
            logs[:len(r["logs"])] += r["logs"]
            known[:len(r["known"])] += r["known"]
        return pa.table([pa.array(head[c], pa.int64()) for c in ("ids", "keys", "lengths")] + [pa.array(known), pa.array(logs)],
                        names=["doc_id", "text_key", "n_tokens", "n_known", "logs"])

    return counted.where("chunk is not null").groupBy("chunk").applyInArrow(
        merge, "doc_id long, text_key long, n_tokens long, n_known long, logs double")


def _train(docs: DataFrame, model: MaxEnt, rate: float) -> None:
    """One round: every task learns from its documents, and the average change is added to ``model``."""
    def learn(batches):
        mine, n = MaxEnt(np.exp(model.log_shares)), 0
        mine.of_class, mine.of_member = model.of_class.copy(), model.of_member.copy()
        seen = [np.zeros(len(w), np.float32) for w in (mine.of_class, mine.of_member)]
        for batch in slices(batches):
            words, bounds = tokens(batch.column("text"))
            mine.learn(words, bounds, seen, rate)
            n += len(words)
        if n:
            change = np.concatenate([(mine.of_class - model.of_class).ravel(), (mine.of_member - model.of_member).ravel()])
            parts = np.split(change * np.float32(n), PARTS)
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([n] * PARTS, pa.int64()),
                                              pa.array([p.astype(np.float32).tobytes() for p in parts])], ["part", "n", "change"])

    def average(batches):
        sums: dict[int, list] = {}
        for batch in batches:
            for part, n, change in zip(*(c.to_pylist() for c in batch.columns)):
                held = sums.setdefault(part, [0, 0.0])
                held[0] += n
                held[1] = held[1] + np.frombuffer(change, np.float32).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s[0] for s in sums.values()], pa.int64()),
                                          pa.array([s[1].astype(np.float32).tobytes() for s in sums.values()], pa.binary())], ["part", "n", "change"])

    wire = "part int, n long, change binary"
    rows = docs.mapInArrow(learn, wire).repartition(PARTS, "part").mapInArrow(average, wire).collect()
    if rows:
        change = np.concatenate([np.frombuffer(r["change"], np.float32) / r["n"] for r in sorted(rows, key=lambda r: r["part"])])
        cut = model.of_class.size
        model.of_class += change[:cut].reshape(model.of_class.shape)
        model.of_member += change[cut:].reshape(model.of_member.shape)


def score_texts(docs: DataFrame, learn: Column, rounds: int = 2, rate: float = 0.3) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``docs`` (``doc_id``, ``text``).

    Both scores are log10 probabilities of the whole text, under the unigram model and the maximum-entropy
    model. ``learn`` marks the training documents; each of them is used in one round. Null texts count as
    empty and hold one end token. Without training documents every word is unknown and equally likely.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"),
                        F.coalesce(learn, F.lit(False)).alias("learn"), "text")
    counted = staged(_count_words(texts), "word_counts")
    totals = counted.where("chunk is null").select(F.posexplode("logs").alias("b", "mass")).groupBy("b").agg(F.sum("mass").alias("mass"))
    sums = counted.where("chunk is null").agg(F.sum(F.get("known", F.lit(0))), F.sum(F.get("known", F.lit(1)))).first()
    n, v = int(sums[0] or 0), int(sums[1] or 0)
    mass = np.full(BUCKETS, 0.5 / BUCKETS)
    for r in totals.collect():
        mass[r["b"]] += r["mass"]
    model = MaxEnt(mass / mass.sum())
    for r in range(rounds if n else 0):
        _train(texts.where(F.col("learn") & (F.pmod(F.xxhash64("text_key", "doc_id"), F.lit(rounds)) == r)).select("text"), model, rate)

    def gain(batches):
        for batch in slices(batches):
            words, bounds = tokens(batch.column("text"))
            total = np.add.reduceat(model.gains(words, bounds), bounds[:-1]) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(total)], ["d", "t", "gain"])

    gains = texts.select("doc_id", "text_key", "text").mapInArrow(gain, "d long, t long, gain double").groupBy("d", "t").agg(F.min("gain").alias("gain"))
    base = F.col("logs") - F.col("n_tokens") * float(np.log10(n + 0.5 * (v + 1)))
    scored = _documents_of(counted).join(gains, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("t")))
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), base.alias("base_score"),
                         (base + F.col("gain")).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability, learnt from the documents that are not held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scored = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
