"""Model jobs against brute-force references on small inputs, and held-out quality."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import regex
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from loomtext.operators import classify
from loomtext.operators.vectors import hashed_tfidf_vectors
from loomtext.plans import corpus_models as cm

TOKEN = regex.compile(r"[\p{L}\p{N}]+(?:['.-][\p{L}\p{N}]+)*|[^\s\p{L}\p{N}]")


def _terms(text):
    return [t.lower() for t in TOKEN.findall(text or "") if regex.search(r"[\p{L}\p{N}]", t)]


def test_hashed_tfidf_matches_brute_force(spark):
    # Made-up review texts, including an empty and a null one.
    texts = [(1, "Good good product, BAD box."), (2, "bad"), (3, ""), (4, None), (5, "Ünïcode café café 42")]
    df = spark.createDataFrame(texts, "review_id long, content string")
    width = 16
    got = {r.review_id: r.vector for r in hashed_tfidf_vectors(df, ["review_id"], "content", width).collect()}
    n = len(texts)
    dfreq = Counter(t for _, x in texts for t in set(_terms(x)))
    for rid, text in texts:
        vec = [0.0] * width
        for term, tf in Counter(_terms(text)).items():
            slot = int(hashlib.md5(term.encode()).hexdigest()[:8], 16) % width
            vec[slot] += tf * math.log((n + 1) / (dfreq[term] + 1))
        norm = math.sqrt(sum(v * v for v in vec)) or 1.0
        assert [round(v / norm, 5) for v in vec] == [round(v, 5) for v in got[rid]]


def test_hashed_vectors_are_made_in_their_rows(spark):
    # Made-up review texts.
    df = spark.createDataFrame([(1, "good box"), (2, "bad box")], "review_id long, content string")
    plan = hashed_tfidf_vectors(df, ["review_id"], "content", 16)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_sentiment_is_fitted_on_sparse_vectors(spark, monkeypatch):
    seen, fit = [], classify.LogisticRegression.fit
    monkeypatch.setattr(classify.LogisticRegression, "fit", lambda self, data: seen.append(data) or fit(self, data))
    rows = [([0.0] * 50 + [float(i % 2)], i % 2) for i in range(6)]
    classify.fit_sentiment(spark.createDataFrame(rows, "vec array<float>, label int"), "vec", "label", max_iter=2)
    assert all(isinstance(r.features, SparseVector) for r in seen[0].collect())


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_spell_corrections_match_brute_force(spark):
    words = ["apple"] * 3 + ["apply"] * 4 + ["ample"] * 3 + ["appel", "aple", "zzzz", "b", "ab", "apples", "é"]
    df = spark.createDataFrame([(w,) for w in words], "word string")
    got = {r["word"]: (r["count"], r["correction"], r["distance"]) for r in cm.spell_corrections(df, 3, 2).collect()}
    counts = Counter(words)
    vocab = {w: c for w, c in counts.items() if c >= 3}
    for w, c in counts.items():
        if c >= 3:
            continue
        cands = [(d, -vocab[v], v) for v in vocab for d in [_levenshtein(w, v)] if d <= 2]
        if cands:
            d, _, v = min(cands)
            assert got[w] == (c, v, d)
        else:
            assert got[w] == (c, w, None)
    assert set(got) == {w for w, c in counts.items() if c < 3}


def test_gazetteer_longest_match_and_spans(spark):
    # Made-up names for the test.
    gaz = spark.createDataFrame([("New York", "LOC"), ("New York Times", "ORG"), ("York", "LOC"),
                                 (" Acme Corp. ", "ORG"), ("Acme Corp.", "MISC"), ("new york", "LOC")],
                                "phrase string, entity string")
    texts = spark.createDataFrame([(1, "I read the New York Times in New York, then York."),
                                   (2, "Acme Corp. hired NEW YORK staff."), (3, None)], "id long, t string")
    got = [(r.id, r.mention, r.entity, r.begin, r.end, r.text)
           for r in cm.gazetteer_mentions(texts, "id", "t", gaz).orderBy("id", "mention").collect()]
    assert got == [(1, 0, "ORG", 11, 24, "New York Times"), (1, 1, "LOC", 29, 36, "New York"),
                   (1, 2, "LOC", 44, 47, "York"), (2, 0, "MISC", 0, 9, "Acme Corp.")]


def test_ibm1_matches_python(spark):
    pairs = [("es", 1, "the house", "la casa"), ("es", 2, "the book", "el libro"), ("es", 3, "a book", "un libro"),
             ("es", 4, "the house is big", "la casa es grande")]
    df = spark.createDataFrame(pairs, "tgt_lang string, pair_key long, source string, target string")
    got = {(r.f, r.e): r.t for r in cm.ibm1_fit(df, rounds=3, checkpoint=False).collect()}
    sents = [(s.split(), t.split()) for _, _, s, t in pairs]
    t = {}
    for es, fs in sents:
        for f in fs:
            for e in es:
                t[(f, e)] = 1.0
    for _ in range(3):
        c, total = Counter(), Counter()
        for es, fs in sents:
            for f in fs:
                z = sum(t[(f, e)] for e in es)
                for e in es:
                    c[(f, e)] += t[(f, e)] / z
        for (f, e), v in c.items():
            total[e] += v
        t = {(f, e): v / total[e] for (f, e), v in c.items()}
    assert {k: round(v, 9) for k, v in got.items()} == {k: round(v, 9) for k, v in t.items()}


def test_ibm1_is_the_same_for_very_frequent_words(spark, sf0001, monkeypatch):
    pairs = cm.translation_pairs(spark, sf0001, "es")
    plain = {(r.f, r.e): round(r.t, 9) for r in cm.ibm1_fit(pairs, 3).collect()}
    monkeypatch.setattr(cm, "MOST_CELLS", 60)
    assert {(r.f, r.e): round(r.t, 9) for r in cm.ibm1_fit(pairs, 3).collect()} == plain


def test_ibm1_rounds_write_no_more_than_the_source_words(spark, sf0001, monkeypatch):
    write, rows = cm.stored, []

    def counted(df, label):
        table = write(df, label)
        rows.append(table.count())
        return table

    monkeypatch.setattr(cm, "stored", counted)
    pairs = cm.translation_pairs(spark, sf0001, "es")
    fitted = cm.ibm1_fit(pairs, 4)
    assert rows[-4:] == [fitted.select("e").distinct().count()] * 4


def test_chat_prompt_order_and_format(spark):
    # Made-up chat turns for the test.
    rows = [(1, 2, "Assistant ", "hi"), (1, 1, "USER", "hello\n"), (1, 1, "USER", "hello\n"), (2, 1, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.prompt, r.turns) for r in cm.chat_prompts(df).collect()}
    assert got[1] == ("### user:\nhello\n\n### assistant:\nhi\n### assistant:\n", 2)
    assert got[2] == ("### :\n\n### assistant:\n", 1)


def test_beam_search_picks_most_probable_path(spark):
    import math
    from loomtext.plans.generation import beam_continue
    table = spark.createDataFrame(
        [("a", [("b", 3), ("c", 1)]), ("b", [("c", 1)])],
        "a string, cands array<struct<b:string,n:bigint>>")
    prompts = spark.createDataFrame([(1, " x a "), (2, "")], "prompt_id long, text string")
    got = {r.prompt_id: r for r in beam_continue(prompts, table, max_new=5, beam_size=2).collect()}
    assert got[1].generated == "x a b c" and got[1].new_tokens == 2
    assert abs(got[1].log_prob - math.log(0.75)) < 1e-9
    assert got[2].generated == "" and got[2].new_tokens == 0


def test_probabilities_count_all_successors(spark):
    import math
    from loomtext.plans import generation as g
    # Made-up texts: "a" is followed by "b" three times and by 27 other tokens once.
    texts = spark.createDataFrame([("a b",)] * 3 + [(f"a w{i}",) for i in range(27)], "content string")
    prompts = spark.createDataFrame([(1, "a")], "prompt_id long, text string")
    best = g.beam_continue(prompts, g.next_token_table(texts, "content", 20, totals=True), max_new=1).first()
    assert best.generated == "a b" and abs(best.log_prob - math.log(3 / 30)) < 1e-9
    counts = g.successor_counts(texts, "content")
    sizes = {p: len(g.nucleus_table(counts, p).first().cands) for p in (0.0, 0.05, 0.5, 0.9, 1.0)}
    assert sizes == {0.0: 1, 0.05: 1, 0.5: 13, 0.9: 25, 1.0: 28}


def test_broadcast_decoding_equals_join_rounds(spark, monkeypatch):
    from loomtext.plans import generation as g
    # Made-up texts and prompts for the test.
    texts = spark.createDataFrame([("the cat sat on the mat . the cat ran",), ("a cat sat . the dog sat on a mat",)],
                                  "content string")
    table = g.next_token_table(texts, "content", 5)
    prompts = spark.createDataFrame([(1, "The", 6), (2, " a cat ", 4), (3, "", 3), (4, "zebra", 2)],
                                    "prompt_id long, text string, n int")
    fast = {r.prompt_id: (r.generated, r.new_tokens)
            for r in g.sample_continue(prompts, table, max_new=F.col("n"), temperature=0.7, seed=3).collect()}
    monkeypatch.setattr(g, "MAX_BROADCAST_ROWS", -1)
    slow = {r.prompt_id: (r.generated, r.new_tokens)
            for r in g.sample_continue(prompts, table, max_new=F.col("n"), temperature=0.7, seed=3).collect()}
    assert fast == slow
    assert fast[3] == ("", 0) and fast[4] == ("zebra", 0)


def test_loading_a_model_that_was_never_saved_fails(spark, tmp_path):
    import pytest
    from loomtext.operators.persist import load_model
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path), "no_such_model", "xx")
