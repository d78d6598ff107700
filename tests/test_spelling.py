"""The spelling stage equals a search through all possible readings of short texts, and loads by name."""

from __future__ import annotations

import json
from itertools import pairwise, product
from math import log

import pytest

from loomtext.operators.persist import save_model
from loomtext.operators.spelling import PRIOR, fit_spelling, likeliest
from loomtext.plans.specs import ModelRegistry, apply_spec

# Made-up training texts, and texts with deliberate spelling errors.
TRAINING = ["the cat sat on the mat"] * 4 + ["the car ran on the road"] * 5 + ["a bat hit the ball"] * 3 + [None, "", "odd"]
TEXTS = [(1, "The czt sat."), (2, "the caz ran"), (3, "teh cav san on"), (4, None), (5, ""), (6, "Zzzzzzzz 42 !"),
         (7, "Tje ball"), (7, "Tje ball"), (8, "xat xat xat")]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def chance(path, words, pairs, total):
    """Log likelihood of a sequence of known words (None: unknown)."""
    value = 0.0
    for a, b in pairwise([None, *path]):
        if b is not None:
            value += log((pairs.get((a, b), 0) + PRIOR * words[b] / total) / (words.get(a, 0) + PRIOR))
    return value


@pytest.fixture(scope="module")
def model(spark):
    return fit_spelling(spark.createDataFrame([(t,) for t in TRAINING], "content string"), "content", "spelling")


def test_the_likeliest_path_beats_all_others():
    words = {"a": 5, "b": 3, "c": 3, "d": 1}
    pairs = {("a", "b"): 2, ("b", "c"): 3, ("c", "d"): 1, ("d", "a"): 1, ("c", "a"): 2}
    places = [["a", "b", "c"], ["b", "c"], None, ["a", "c", "d"], ["a"], ["b", "d"], ["c", "d", "a"]]
    got = likeliest([p and [(w, words[w]) for w in p] for p in places], pairs, 12)
    best = max(chance(x, words, pairs, 12) for x in product(*[p or [None] for p in places]))
    assert chance(got, words, pairs, 12) == pytest.approx(best)
    assert likeliest([], {}, 1) == []


@pytest.mark.parametrize("most", [0, 1000])
def test_a_spec_corrects_texts(spark, model, tmp_path, most):
    save_model(model, str(tmp_path), "spellcheck_dl")
    stages = [("document_assembler", {"inputCol": "content", "outputCol": "document"}),
              ("tokenizer", {"inputCols": ["document"], "outputCol": "token"}),
              ("spell_checker", {"inputCol": "token", "outputCol": "checked", "maxBroadcastRows": most})]
    spec = {"spec_key": "made", "stages": [{"name": n, "params": json.loads(json.dumps(p))} for n, p in stages]}
    rows = apply_spec(spark.createDataFrame(TEXTS, "id int, content string"), spec, ModelRegistry(spark, str(tmp_path)))
    rows = rows.select("id", "token.result", "checked").collect()
    words = {r.word: r["count"] for r in model.tables["words"].collect()}
    pairs = {tuple(r.pair.split(" ")): r["count"] for r in model.tables["pairs"].collect()}
    assert words["the"] == 21 and "odd" not in words and pairs["the", "cat"] == 4
    got = {r.id: [a.result for a in r.checked] for r in rows}
    assert len(rows) == len(TEXTS)
    assert got[1] == ["The", "cat", "sat", "."] and got[2] == ["the", "car", "ran"] and got[7] == ["The", "ball"]
    assert got[4] == got[5] == [] and got[6] == ["Zzzzzzzz", "42", "!"]
    for r in rows:
        places = []
        for token in map(str.lower, r.result):
            near = {w: edits(token, w) for w in words} if token.isalpha() else {}
            least = min(near.values(), default=9)
            places.append([token] if token in words else [w for w, d in near.items() if d == least <= 2] or [None])
        best = max(chance(x, words, pairs, model.values["total"]) for x in product(*places))
        path = [a.result.lower() if p != [None] else None for a, p in zip(r.checked, places)]
        assert all(w in p for w, p in zip(path, places))
        assert chance(path, words, pairs, model.values["total"]) == pytest.approx(best)
