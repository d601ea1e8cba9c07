"""Finding stretches in which a text repeats itself, and collapsing them to one period.

A run is a stretch of words with smallest period q (words q apart are identical) that no neighbouring word extends.
Every run holds a Lyndon word of length q, its root, which is the longest Lyndon word at its place under one of the two
orders of the alphabet (the runs theorem). So the roots come from two Lyndon arrays, each read off the first phase of
Baier's suffix sorter, which groups suffixes by exactly that longest Lyndon prefix. Comparing the words one root apart
to both sides then gives the run.

Texts are read once, nothing is shuffled. A run that is long enough lies whole inside a stretch whose word groups
occur again in the same text; a sort per batch finds those stretches, and only they are searched for roots.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.textops import _MULTIPLIER, _SPACE, mix, slices, text_bytes, word_hashes, word_starts

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_lengths(codes: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place of ``codes``.

    Suffixes with a common Lyndon prefix form a group, at first by their first code. Groups are taken from the highest
    down. Each suffix of a group stands right behind the prefix of an earlier one, the nearest whose turn has not come;
    that prefix grows by the group's prefix, as often as it is met, and its suffix moves to a group just above its own.
    """
    group, prefix, members, lower, upper = list(codes), {}, {}, {}, {}
    for place, code in enumerate(codes):
        members.setdefault(code, []).append(place)
    ranked = sorted(members)
    for below, code in zip([-1, *ranked], ranked):
        lower[code], upper[below], prefix[code] = below, code, 1
    fresh, now = ranked[-1] + 1 if ranked else 0, ranked[-1] if ranked else -1
    open_, before, lengths = [True] * len(codes), list(range(-1, len(codes) - 1)), [0] * len(codes)
    while now >= 0:
        places, size, met = [i for i in members.pop(now) if group[i] == now], prefix[now], {}
        for i in places:
            open_[i], lengths[i] = False, size
        for i in places:
            j = before[i]
            while j >= 0 and not open_[j]:
                before[i] = j = before[j]
            if j >= 0:
                met[j] = met.get(j, 0) + 1
        for times in sorted(set(met.values()), reverse=True):
            moved = {}
            for j, n in met.items():
                if n == times:
                    old = group[j]
                    if old not in moved:
                        above = upper.get(old)
                        lower[fresh], upper[old], prefix[fresh], members[fresh] = old, fresh, prefix[old] + times * size, []
                        if above is not None:
                            lower[above], upper[fresh] = fresh, above
                        moved[old], fresh = fresh, fresh + 1
                    group[j] = moved[old]
                    members[group[j]].append(j)
        now = lower[now]
    return lengths


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading entries of ``a`` and ``b`` agree, compared in steps that double."""
    done, step, most = 0, 16, min(len(a), len(b))
    while done < most:
        differ = a[done:done + step][:most - done] != b[done:done + step][:most - done]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 2 * step
    return most


def find_runs(words: np.ndarray, least: int = 24, times: int = 3) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run of at least ``least`` words and ``times`` (2 or more) periods, in order."""
    codes, runs = np.unique(words, return_inverse=True)[1], set()
    for ordered in (codes, len(words) - codes):
        periods = np.array(lyndon_lengths(ordered.tolist()), dtype=np.int64)
        at = np.flatnonzero(np.arange(len(words)) + periods < len(words))
        at = at[codes[at] == codes[at + periods[at]]]
        at = at[np.argsort(periods[at], kind="stable")]
        period = covered = 0
        for i, p in zip(at.tolist(), periods[at].tolist()):
            if p == period and i < covered:
                continue  # another root of the run just seen
            ahead = _common(codes[i:], codes[i + p:])
            back = _common(codes[:i][::-1], codes[:i + p][::-1])
            period, covered = p, i + ahead
            if ahead + back + p >= max(least, times * p):
                runs.add((i - back, ahead + back + p, p))
    return sorted(runs)


def _repeating(hashes: np.ndarray, edges: np.ndarray, width: int) -> np.ndarray:
    """Which words lie in a group of ``width`` words that occurs more than once in their text."""
    doc = np.repeat(np.arange(len(edges) - 1, dtype=np.uint64), np.diff(edges))
    grams = mix(hashes ^ mix(doc + np.uint64(1)))
    whole = grams.copy()
    for k in range(1, width):
        whole[:-k] = whole[:-k] * np.uint64(_MULTIPLIER) + grams[k:]
    inside = np.arange(len(hashes)) + width <= np.repeat(edges[1:], np.diff(edges))
    found = np.sort(whole[inside])
    twice = np.unique(found[1:][found[1:] == found[:-1]])
    cover = np.zeros(len(hashes) + 1, dtype=np.int64)
    if len(twice):
        place = np.minimum(np.searchsorted(twice, whole), len(twice) - 1)
        starts = np.flatnonzero(inside & (twice[place] == whole))
        cover[starts] += 1
        cover -= np.bincount(starts + width, minlength=len(cover))
    return np.cumsum(cover)[:-1] > 0


def _runs_of_texts(hashes: np.ndarray, edges: np.ndarray, least: int) -> list[list[tuple[int, int, int]]]:
    runs: list[list] = [[] for _ in edges[1:]]
    # A run of three periods and ``least`` words holds each of its words in a group of a third of ``least`` that
    # occurs again one period on or back, so it lies in one such stretch.
    marked = np.concatenate([[False], _repeating(hashes, edges, max(least // 3, 1)), [False]])
    firsts = np.flatnonzero(marked[1:] & ~marked[:-1])
    lasts = np.flatnonzero(marked[:-1] & ~marked[1:])
    inner = edges[1:-1]
    inner = inner[marked[inner] & marked[inner + 1]]  # stretches end where texts do
    for a, b in zip(np.sort(np.append(firsts, inner)).tolist(), np.sort(np.append(lasts, inner)).tolist()):
        if b - a >= least:
            doc = int(np.searchsorted(edges, a, side="right")) - 1
            runs[doc] += [(a - int(edges[doc]) + s, n, p) for s, n, p in find_runs(hashes[a:b], least)]
    return runs


def _joined_words(texts: pa.Array, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    data, bounds = text_bytes(texts)
    starts, edges = word_starts(data, bounds)
    ink = np.append(~_SPACE[data], False)
    last = ink[:-1] & ~ink[1:]
    heads = bounds[1:][bounds[1:] > 0] - 1
    last[heads] = ink[heads]
    ends = np.flatnonzero(last) + 1
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[starts[keep]] += 1
    np.subtract.at(inside, ends[keep], 1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    kept = np.flatnonzero(keep)
    doc = np.searchsorted(edges, kept, side="right")
    gaps = ends[kept[:-1][doc[:-1] == doc[1:]]]  # the white space behind each kept word that another follows
    out = data.copy()
    out[gaps], inside[gaps] = 32, True
    sizes = np.concatenate([[0], np.cumsum(inside)])[bounds]
    return pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(sizes.astype(np.int32)), pa.py_buffer(out[inside])])


def collapse_runs(docs: DataFrame, least: int = 24) -> DataFrame:
    """``doc_id, runs, collapsed`` for each row of ``docs`` (``doc_id``, ``text``).

    ``runs`` lists start, length and period, in words, of every run of at least ``least`` words and three periods, by
    start and period. ``collapsed`` is the text's words joined by single spaces, without those that some run holds after
    its first period. Words are runs of characters other than ASCII white space and compare by 64-bit hashes. A null,
    empty or blank text has no runs and an empty ``collapsed``. Repeated rows and null ids are rows like any other.
    """
    def scan(batches):
        for batch in slices(batches):
            hashes, edges = word_hashes(batch.column("text"), lower=False)
            runs, keep = _runs_of_texts(hashes, edges, least), np.ones(len(hashes), dtype=bool)
            for first, found in zip(edges.tolist(), runs):
                for start, length, period in found:
                    keep[first + start + period:first + start + length] = False
            listed = pa.array([[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs], pa.list_(RUN))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), listed, _joined_words(batch.column("text"), keep)],
                                             ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document, how many runs it has, the one with the most periods, and digests of all runs and the collapsed text.

    Of runs with equally many periods the first counts, then the one with the smallest period.
    """
    most = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("n"), r["start"], r["period"], r["length"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
