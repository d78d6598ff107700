"""Collocations against a plain count. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from loomtext.llm import collocations

DOCS = "doc_id bigint, lang string, text string, rank string"


def plain_collocations(docs, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, lang, text, *_ in docs:
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    rows = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            if len(phrase) == 2 and any(len(p) == 3 and b >= least and phrase in (p[:2], p[1:]) and 100 * b >= 50 * a
                                        for p, b in f.items()):
                continue
            cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        rows += [(lang, i + 1, p.decode(), -a, left, right, totals[lang], -s)
                 for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(rows)


def made_docs():
    draw = random.Random(4)
    words = ["a", "B", "b", "c.", "d", "é", "É", "new york", "new york city", "\t", "x\x1cy", "!", "f\n", "😀", "und"]
    docs = [(i, draw.choice(["en", "en", "en", "de", None]),
             draw.choice([" ", "  ", " ", "\t"]).join(draw.choice(words) for _ in range(draw.randint(0, 40))), "x")
            for i in range(300)]
    return [*docs, (None, None, None, None), (1, "en", "", None), (2, "xx", "lone", None), docs[5], docs[5]]


@pytest.mark.parametrize("ranked", [1 << 15, 4])
def test_collocations_equal_a_plain_count(spark, monkeypatch, ranked):
    """With few numbered words most are known by their hash; the result is the same."""
    monkeypatch.setattr(collocations, "RANKED", ranked)
    docs = made_docs()
    got = collocations.collocations(spark.createDataFrame(docs, DOCS).repartition(4), least=5, top=40)
    want = plain_collocations(docs, 5, 40)
    assert len(want) > 60
    assert sorted(map(tuple, got.collect())) == want


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_dense_and_sparse_tiles_count_alike():
    draw = np.random.default_rng(1)
    first = np.minimum(draw.geometric(0.01, 200_000), 30_000).astype(np.int64)
    second = np.where(draw.random(200_000) < 0.1, -draw.integers(1, 50, 200_000), draw.geometric(0.01, 200_000))
    at, counts = collocations.count_tiles(first, second)
    got = dict(zip(zip(first[at].tolist(), second[at].tolist(), strict=True), counts.tolist(), strict=True))
    assert got == Counter(zip(first.tolist(), second.tolist(), strict=True))
    assert len(at) == len(got)
