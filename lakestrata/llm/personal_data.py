"""Finding and removing personal data, and the words that give it away.

Emails, IP addresses, card and phone numbers are found by their form. Removing them is not always enough: a rare
name that stands in the documents of one address again and again tells whose it was. The corpus shows how much. For an
entity e and a word t, counted by the documents that hold them, ``PMI(e, t) / -log P(e)`` is the part of the entity's
information that the word reveals: 1 if the word occurs only together with the entity, 0 if the two are independent.
Words above the threshold are removed as well, wherever they stand in the documents that hold the entity. A word
needs ``support`` different documents with the entity, since a single meeting proves nothing.

Scale: only entities with enough documents are paired with words, and only with words rare enough to reveal them, so a
page full of addresses stays cheap. Which hashes matter is told to each further scan by maps of fixed size; others that
share a place are dropped by the join that follows. No text is shuffled.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.llm.hash_filter import bitmap, greatest, places, unpacked
from lakestrata.llm.staging import read_table, staged
from lakestrata.llm.textops import slices, text_bytes, word_hashes, word_starts

KINDS = ("email", "ip", "card", "phone", "term")
MOST_ROWS = 1 << 20
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
# The possessive run of digits is passed over whole when no address follows, so long numbers cost linear time.
_IP = re.compile(r"[0-9]++(?:(\.[0-9]++)(\.[0-9]++)(\.[0-9]+))?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Words are runs of ASCII letters and digits and of all characters outside ASCII.
_WORD = re.compile(r"[A-Za-z0-9\x80-\U0010FFFF]+")
_IN_WORD = np.array([i > 127 or chr(i).isalnum() for i in range(256)])
_LOCAL_BYTES = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _luhn(digits: str) -> bool:
    twice = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of personal data by its form, in order; kinds are positions in ``KINDS``."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_BYTES:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            spans.append((start, 0, free := domain.end()))
        else:
            free = max(free, at + 1)
        at = text.find("@", max(free, at + 1))
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if m[3] and all(len(p) < 12 and int(p) <= 255 for p in _stripped(m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(spans)


def _stripped(parts: list[str]) -> list[str]:
    return [p.lstrip("0") or "0" for p in parts]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of every word, the bounds of each text's words, and the byte at which each word starts in its text."""
    data, bounds = text_bytes(texts)
    data = np.where(_IN_WORD[data], data, np.uint8(32))
    plain = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])
    hashes, edges = word_hashes(plain)
    return hashes, edges, word_starts(data, bounds)[0] - np.repeat(bounds[:-1], np.diff(edges))


def _entities(texts: list[str]) -> tuple[list[list[tuple[int, int, int]]], list[list[int]]]:
    """The spans of each text, and the hashes of the different entities in them."""
    spans = [find_spans(t) for t in texts]
    values = [re.sub(r"\s", "", f"{KINDS[k]}:{t[a:b].lower()}") for t, s in zip(texts, spans) for a, k, b in s]
    names = iter(word_hashes(pa.array(values, pa.string()))[0].view(np.int64).tolist())
    return spans, [sorted({next(names) for _ in s}) for s in spans]


def _blanked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with spaces in place of its spans."""
    out, done = [], 0
    for start, _, end in spans:
        if end > done:
            start = max(start, done)
            out += [text[done:start], " " * (end - start)]
            done = end
    return "".join(out) + text[done:]


SPANS = "array<struct<start:int,kind:int,end:int>>"


def _revealing_terms(texts: DataFrame, entities: DataFrame, total: int, threshold: float, support: int) -> DataFrame | None:
    """``doc_id, text_key, terms`` of the documents that hold an entity and words that reveal it."""
    def count(batches):
        """In how many documents of a slice each word stands."""
        for batch in slices(batches):
            words, edges, _ = _words(batch.column("text"))
            doc = np.repeat(np.arange(batch.num_rows), np.diff(edges))
            order = np.argsort(words, kind="stable")
            words, doc = words[order], doc[order]
            first = np.ones(len(words), dtype=bool)
            first[1:] = (words[1:] != words[:-1]) | (doc[1:] != doc[:-1])
            names, n = np.unique(words[first], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(n.astype(np.int64))], ["t", "n"])

    # A word in n documents can reveal enough of an entity in ``times`` of them only if n is at most this bound. An
    # entity that all documents hold has no information to reveal.
    bound = F.col("times") * F.pow(F.lit(float(total)) / F.col("times"), F.lit(1 - threshold))
    reach = greatest(entities.where(F.col("times") < total), "e", 1 + F.floor(F.log2(bound) + 1e-9))
    if not reach.any():
        return None
    counts = staged(texts.select("text").mapInArrow(count, "t long, n long").groupBy("t").agg(F.sum("n").alias("n")).where(
        F.col("n").between(support, entities.agg(F.max(F.when(F.col("times") < total, bound))).first()[0] + 1e-6)), "personal_words")
    rarity = greatest(counts, "t", 255 - F.floor(F.log2("n")))

    def meet(batches):
        """Every known entity with the words of its document that are rare enough to reveal it."""
        for batch in slices(batches):
            rows = [t or "" for t in batch.column("text").to_pylist()]
            spans, held = _entities(rows)
            held = [np.array(h, np.int64) for h in held]
            held = [h[reach[places(h)] > 0] for h in held]
            mine = [i for i, h in enumerate(held) if len(h)]
            words, edges, _ = _words(pa.array([_blanked(rows[i], spans[i]) for i in mine], pa.string()))
            keys, out, n = batch.column("text_key").to_pylist(), [], 0
            for j, i in enumerate(mine):
                names = np.unique(words[edges[j]:edges[j + 1]]).view(np.int64)
                size = 256 - rarity[places(names)].astype(np.int64)  # one more than the logarithm of the word's documents
                for e, most in zip(held[i], reach[places(held[i])]):
                    rare = names[size <= most]
                    out.append((np.full(len(rare), e), rare, np.full(len(rare), keys[i])))
                    n += len(rare)
                    if n > MOST_ROWS:
                        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["e", "t", "text_key"])
                        out, n = [], 0
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], ["e", "t", "text_key"])

    together = (texts.select("text_key", "text").mapInArrow(meet, "e long, t long, text_key long")
                .groupBy("e", "t", "text_key").agg(F.count("*").alias("n")).groupBy("e", "t").agg(F.sum("n").alias("both"), F.count("*").alias("texts"))
                .where(F.col("texts") >= support).select("e", "t", "both"))
    reveals = F.log(F.col("both") / F.col("n")) >= (threshold - 1) * F.log(F.lit(float(total)) / F.col("times"))
    telling = staged(together.join(counts, "t").join(entities, "e").where((F.col("times") < total) & reveals).select("e", "t"), "personal_telling")
    revealing = bitmap(telling, "t")
    if not revealing.any():
        return None

    def mark(batches):
        """Every place of a revealing word, with the entities of its document."""
        wanted = unpacked(revealing)
        for batch in slices(batches):
            words, edges, _ = _words(batch.column("text"))
            hits = np.searchsorted(edges, np.flatnonzero(wanted[places(words)]), side="right") - 1
            batch = batch.take(pa.array(np.unique(hits)))
            rows = batch.column("text").to_pylist()
            spans, held = _entities(rows)
            rows = [_blanked(t, s) for t, s in zip(rows, spans)]
            words, edges, starts = _words(pa.array(rows, pa.string()))
            ids, keys, out = batch.column("doc_id").to_pylist(), batch.column("text_key").to_pylist(), []
            for i, text in enumerate(rows):
                if held[i]:
                    raw, at, done = text.encode(), 0, 0
                    for w in edges[i] + np.flatnonzero(wanted[places(words[edges[i]:edges[i + 1]])]):
                        at, done = at + len(raw[done:starts[w]].decode()), int(starts[w])
                        out.append((ids[i], keys[i], int(words[w:w + 1].view(np.int64)[0]), held[i], at, _WORD.match(text, at).end()))
            if out:
                kinds = [pa.int64()] * 3 + [pa.list_(pa.int64())] + [pa.int32()] * 2
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["doc_id", "text_key", "t", "held", "start", "end"])

    marked = texts.mapInArrow(mark, "doc_id long, text_key long, t long, held array<long>, start int, end int")
    return marked.join(telling, "t").where(F.array_contains("held", F.col("e"))).groupBy("doc_id", "text_key").agg(
        F.array_sort(F.collect_set(F.struct("start", F.lit(4).alias("kind"), "end"))).alias("terms"))


def revealing_spans(docs: DataFrame, threshold: float = 0.9, support: int = 3) -> DataFrame:
    """``doc_id, text_key, spans, terms``: personal data by form, and the words that reveal it.

    A row for each row of ``docs`` (``doc_id``, ``text``); positions count code points, the end is exclusive. Null
    texts count as empty and have no spans. Copies of one text count once in ``support``.
    """
    def scan(batches):
        for batch in slices(batches):
            spans, held = _entities([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"),
                 pa.array([[{"start": a, "kind": k, "end": b} for a, k, b in s] for s in spans], pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))),
                 pa.array(held, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "spans", "held"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    found = staged(texts.mapInArrow(scan, f"doc_id long, text_key long, spans {SPANS}, held array<long>"), "personal_spans")
    entities = staged(found.select("text_key", F.explode("held").alias("e")).groupBy("e").agg(
        F.count("*").alias("times"), F.countDistinct("text_key").alias("texts")).where(F.col("texts") >= support).select("e", "times"), "personal_entities")
    terms = _revealing_terms(texts, entities, found.count(), threshold, support)
    if terms is None:
        return found.select("doc_id", "text_key", "spans", F.array().cast(SPANS).alias("terms"))
    terms = terms.withColumnRenamed("doc_id", "d").withColumnRenamed("text_key", "k")
    return found.join(terms, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k")), "left").select(
        "doc_id", "text_key", "spans", F.coalesce("terms", F.array().cast(SPANS)).alias("terms"))


def sanitise(docs: DataFrame, threshold: float = 0.9, support: int = 3) -> DataFrame:
    """``docs`` with personal data replaced by its kind, such as ``<EMAIL>``, and revealing words by ``<TERM>``.

    Other columns and null texts stay as they are. Overlapping spans are replaced together, under the first kind.
    """
    found = revealing_spans(docs, threshold, support).where(F.size("spans") + F.size("terms") > 0)
    found = found.groupBy("doc_id", "text_key").agg(F.first(F.array_sort(F.concat("spans", "terms"))).alias("_spans")).select(
        F.col("doc_id").alias("_d"), F.col("text_key").alias("_k"), "_spans")
    # The document's own columns travel in one struct, so that none can clash with those used here.
    text = F.col("_doc.text")
    joined = docs.select(F.struct(*docs.columns).alias("_doc")).join(
        found, F.col("_doc.doc_id").cast("long").eqNullSafe(F.col("_d")) & (F.xxhash64(text) == F.col("_k")), "left")

    # Pieces between spans, joined again; ``done`` is the end of what has been copied so far.
    cut = F.aggregate(
        "_spans", F.struct(F.lit("").alias("out"), F.lit(0).alias("done")),
        lambda a, s: F.when(s["start"] < a["done"], F.struct(a["out"].alias("out"), F.greatest(a["done"], s["end"]).alias("done"))).otherwise(
            F.struct(F.concat(a["out"], F.substring(text, a["done"] + 1, s["start"] - a["done"]), F.lit("<"),
                              F.upper(F.get(F.array(*map(F.lit, KINDS)), s["kind"])), F.lit(">")).alias("out"), s["end"].alias("done"))),
        lambda a: F.concat(a["out"], F.substring(text, a["done"] + 1, F.length(text))))
    clean = F.when(F.col("_spans").isNull(), text).otherwise(cut)
    return joined.select(*[clean.alias(c) if c == "text" else F.col("_doc")[c].alias(c) for c in docs.columns])


def document_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data every document holds, and where."""
    found = revealing_spans(read_table(spark, folder, "documents"))
    kinds = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[number(i).alias(f"n_{k}") for i, k in enumerate(KINDS[:4])], F.sha2(listed(F.col("spans")), 256).alias("base_sha256"),
                        listed(F.array_sort(F.concat("spans", "terms"))).alias("spans"))
