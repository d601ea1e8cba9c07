"""Phrases against counting every phrase of every text, on small made-up texts."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lakestrata.llm import phrases


def every_phrase(rows, least, most):
    total, count = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    count[lang][tuple(words[i:i + n])] += 1
    out = []
    for lang, f in count.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]}
        scored = []
        for p, a in found.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:most])]
    return sorted(out)


def test_phrases_equal_counting_everything(spark, monkeypatch):
    monkeypatch.setattr(phrases, "NUMBERED", 40)  # so that some words have a number and others don't
    rng = np.random.default_rng(5)
    words = ["the", "of", "New", "york", "é", "ü", "a-b", "x" * 300] + [f"w{i}" for i in range(60)]
    text = lambda n: "".join(words[min(int(rng.exponential(6)), 67)] + rng.choice([" ", "  ", "\t", ", ", ". ", "\n"], p=[.8, .05, .05, .04, .03, .03]) for _ in range(n))
    rows = [(str(rng.choice(["en", "de", ""])), text(rng.integers(0, 200))) for _ in range(60)]
    rows += [(None, "one two three four five " * 50), ("und", "two three"), ("en", None), ("en", ""), (None, " .,\n"), ("de", "New York " * 3000)] + [rows[3]] * 2
    docs = spark.createDataFrame([(*r, 1, 1) for r in rows], "lang string, text string, n int, symbol int")
    for least, most in ((5, 30), (2, 10_000)):
        assert sorted(map(tuple, phrases.mine_phrases(docs, least, most).collect())) == every_phrase(rows, least, most)
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


@pytest.mark.parametrize("tile", [1, 4, 1024])
def test_tiles_count_every_pair(monkeypatch, tile):
    monkeypatch.setattr(phrases, "TILE", tile)
    rng = np.random.default_rng(tile)
    left, right = (np.minimum(rng.exponential(5, 3000), 50).astype(np.uint64) * 977 for _ in range(2))
    for ranked in (np.arange(20, dtype=np.uint64) * 977, np.zeros(0, np.uint64)):
        a, b, n = phrases.count_pairs(left, right, ranked)
        assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == Counter(zip(left.tolist(), right.tolist()))


def test_phrases_of_the_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text").collect()]
    assert sorted(map(tuple, phrases.document_phrases(spark, folder).collect())) == every_phrase(rows, 30, 2000)
