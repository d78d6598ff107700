"""Near-duplicate classes against a comparison of all pairs. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from loomtext.llm import minhash
from loomtext.llm.common import read
from loomtext.llm.shingles import shingle_set


def plain_classes(docs, n, pct):
    """Classes by comparing each pair of texts; one id may have several texts."""
    sets = [(i, frozenset(shingle_set(t, n).tolist())) for i, t in docs]
    root = {i: i for i, _ in docs}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for at, (a, first) in enumerate(sets):
        for b, second in sets[:at]:
            both = len(first & second)
            if both and 100 * both >= pct * (len(first) + len(second) - both):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return sorted((i, len(s), find(i), find(i) == i) for i, s in sets)


def families(count, seed=2):
    """Texts in families: some members are near copies of each other, some just less alike than that."""
    draw = random.Random(seed)
    passage = [f"p{i}" for i in range(60)]
    texts = []
    while len(texts) < count:
        source = [f"w{draw.randint(0, 400)}" for _ in range(draw.randint(3, 80))] + draw.choice([[], passage])
        for _ in range(draw.choice([1, 1, 2, 12])):
            words = list(source)
            for _ in range(draw.randint(0, 1 + len(words) // 12)):
                words[draw.randrange(len(words))] = f"x{draw.randint(0, 9)}"
            texts.append(" ".join(words))
    return [(draw.randint(0, 10 ** 6) * 2000 + i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("block", [1000, 7])
def test_classes_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    """In small blocks too: each text then meets its neighbours in several tasks."""
    monkeypatch.setattr(minhash, "BLOCK_TEXTS", block)
    docs = families(700)
    docs += [(1, ""), (2, None), (3, " \n"), (4, "one"), (5, "ONE"), (6, "two words"), docs[0], (docs[9][0], docs[300][1])]
    got = minhash.near_duplicates(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3), n=2)
    want = plain_classes(docs, 2, 80)
    assert sum(not kept for *_, kept in want) > 100
    assert sorted(map(tuple, got.collect())) == want


def test_rows_without_ids_and_clashing_columns(spark):
    rows = [(None, "a b c", 1), (7, "a b c", 1), (None, "alone", 1), (None, None, 1)]
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id int, text string, centre int"))
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got.collect()} == {
        (None, 1, 7, False), (7, 1, 7, True), (None, 1, None, True), (None, 0, None, True)}
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_signatures_estimate_similarity():
    draw = np.random.default_rng(3)
    for share in (0.2, 0.5, 0.9):
        tokens = draw.integers(0, 1 << 63, 6000).astype(np.uint64)
        both = int(3000 * share)
        a, b = tokens[:3000], np.concatenate([tokens[:both], tokens[3000:6000 - both]])
        same = np.mean(minhash.signature(a, 2000) == minhash.signature(b, 2000))
        assert abs(same - share / (2 - share)) < 0.05


def test_documents_equal_a_comparison_of_all_pairs(spark, sf001):
    docs = [tuple(r) for r in read(spark, sf001, "documents").select("doc_id", "text").collect()]
    assert os.path.isdir(sf001) and sorted(map(tuple, minhash.document_duplicates(spark, sf001).collect())) == \
        plain_classes(docs, 2, 80)
