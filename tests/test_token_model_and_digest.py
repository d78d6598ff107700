"""The next-token model and the review digest against plain Python. Texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from loomtext.operators.text_stages import english_stop_words
from loomtext.plans import token_model

TOKEN = re.compile(r"[^\W_]+(?:['.-][^\W_]+)*|[^\s\w]|_")


def made_texts(count):
    draw = random.Random(8)
    words = ["the", "Cat", "dog", "ran", "sat", ".", "!", "far", "home", "old"]
    return [*[" ".join(draw.choice(words) for _ in range(draw.randint(1, 14))) for _ in range(count)], "", "  ", None]


def test_probabilities_equal_plain_counts_and_sum_to_one(spark):
    texts = made_texts(60)
    c = Counter()
    for text in texts:
        if text and text.strip():
            w = ["<s>", "<s>", *TOKEN.findall(text.lower()), "</s>"]
            c.update(zip(w, w[1:], w[2:], strict=False))
    n = Counter((b, w) for _, b, w in c)
    m = Counter(w for _, w in n)
    vocabulary = sorted(m)

    def level(counts, shorter, w):
        total = sum(counts.values())
        return shorter if not total else (max(counts.get(w, 0) - 0.75, 0) + 0.75 * len(counts) * shorter) / total

    def plain(a, b, w):
        two = level({x: k for (y, x), k in n.items() if y == b}, m[w] / sum(m.values()), w)
        return level({x: k for (y, z, x), k in c.items() if (y, z) == (a, b)}, two, w)

    model = token_model.fit_next_tokens(spark.createDataFrame([(t,) for t in texts], "content string"), "content")
    contexts = [("<s>", "<s>"), ("the", "cat"), ("cat", "."), ("unseen", "dog"), ("unseen", "unseen")]
    asked = spark.createDataFrame([(a, b, w) for a, b in contexts for w in [*vocabulary, "new"]],
                                  "first string, second string, next string")
    sums = defaultdict(float)
    for r in model.probabilities(asked).collect():
        assert r.probability == pytest.approx(plain(r.first, r.second, r.next))
        sums[r.first, r.second] += r.probability
    assert len(sums) == 5 and all(s == pytest.approx(1) for s in sums.values())


def test_saved_model_gives_every_triple(spark, sf0001, tmp_path):
    rows = token_model.next_token_model(spark, sf0001, str(tmp_path))
    assert rows.columns == ["first", "second", "next", "count", "probability"]
    assert rows.where("not (probability > 0 and probability <= 1 and count > 0)").count() == 0 < rows.count()


def plain_digest(reviews):
    stop_words = {w.lower() for w in english_stop_words()}
    sentences, holders = defaultdict(list), defaultdict(set)
    for review, product, text in reviews:
        for number, sentence in enumerate(s.strip() for s in re.findall(r"[^.!]+[.!]?|[.!]", text or "") if s.strip()):
            tokens = [t.lower() for t in TOKEN.findall(sentence)]
            words = {t for t in tokens if re.search(r"[^\W\d_]", t)} - stop_words
            sentences[product].append((review, number, sentence, len(tokens), words))
            for w in words:
                holders[product, w].add(review)
    found = []
    for product, rows in sentences.items():
        covered = set()
        for rank in range(1, 6):
            gains = [(-round(sum(len(holders[product, w]) for w in words - covered) / math.sqrt(size), 9), review, number, text,
                      words) for review, number, text, size, words in rows]
            gain, review, number, text, words = min(gains, key=lambda g: g[:3])
            if gain == 0:
                break
            covered |= words
            found.append((product, rank, review, number, text, -gain))
    return sorted(found)
