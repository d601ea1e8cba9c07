"""Runs in texts against all stretches tried one by one, on small made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from lakestrata.llm import periodic_runs


def every_run(words, least, times=3):
    """Runs found by trying every period at every place."""
    found = {}
    for p in range(1, len(words) // times + 1):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            if end + p - start >= max(least, times * p):
                found.setdefault((start, end + p - start), p)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_lengths_are_those_of_the_longest_lyndon_words():
    rng = random.Random(1)
    for _ in range(300):
        codes = [rng.randrange(3) for _ in range(rng.randrange(13))]
        lyndon = lambda w: all(w < w[k:] for k in range(1, len(w)))
        want = [max(j - i for j in range(i + 1, len(codes) + 1) if lyndon(codes[i:j])) for i in range(len(codes))]
        assert periodic_runs.lyndon_lengths(codes) == want


@pytest.mark.parametrize("letters", [1, 2, 4])
def test_runs_equal_all_stretches(letters):
    rng = random.Random(letters)
    for _ in range(400):
        words = [rng.randrange(letters) for _ in range(rng.randrange(45))]
        period = rng.randrange(1, 9)
        words = words if rng.random() < 0.5 else [words[i % period] if i % period < len(words) else 9 for i in range(len(words))]
        assert periodic_runs.find_runs(np.array(words, np.uint64), 6) == every_run(words, 6)


def test_texts_are_collapsed_to_one_period(spark):
    song = [f"la{i}" for i in range(7)]
    texts = {1: ["x"] * 24, 2: ["x"] * 23, 3: ["start", *song * 5, "la0", "end"], 4: song * 3 + ["mid"] + ["a", "b"] * 20 + ["a"],
             5: (["a", "b", "a", "b", "c"] * 9) * 2, 6: [f"w{i % 4000}" for i in range(14_000)], 7: ["x" * 5000] * 30, 8: ["é", "ü"] * 13, 9: ["X", "x"] * 13}
    rows = [(i, " \n".join(w), "extra") for i, w in texts.items()] + [(20, None, None), (21, "", None), (22, " \t\n", None), (None, " x " * 30, None), (1, " ".join(texts[1]), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(docs).collect()}
    for i, words in texts.items():
        runs = every_run(words, 24) if len(words) < 9000 else [(0, 14_000, 4000)]
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert [tuple(r) for r in got[i].runs] == runs and got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert [(got[i].runs, got[i].collapsed) for i in (20, 21, 22)] == [([], "")] * 3 and got[None].collapsed == "x"
    report = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert tuple(report[3])[1:6] == (1, 1, 36, 7, 5142) and tuple(report[2])[1:6] == (0, None, None, None, None)
    assert report[3].runs_sha256 == hashlib.sha256(b"1,36,7\n").hexdigest() and report[21].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
