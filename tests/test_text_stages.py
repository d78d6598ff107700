"""Unit tests of spans, sentences, tokens, chunks, finishers and stemming on hand-made rows."""

from __future__ import annotations

import math
import re

import regex
from pyspark.sql import functions as F

from loomtext.functions.text import TOKEN_PATTERN, sentence_spans, token_spans
from loomtext.operators import porter
from loomtext.operators import text_stages as ts
from loomtext.plans import text_queries

ODD_TEXTS = [
    (1, "Hello, Mr. Smith! It's 3.5 km.\r\nNew line here  "),
    (2, None),
    (3, "   "),
    (4, "e.g. this U.S. thing vs. A. B. Then done? Yes!"),
    (5, "emoji \U0001F600 x́y ️ end"),
    (6, ""),
    (7, "straße Ärger naïve café... !!!"),
    (8, "word " * 3000),
]


def _frame(spark):
    return spark.createDataFrame(ODD_TEXTS, "id long, t string")


def python_tokens(text):
    """Brute-force reference: left-to-right regex matches with code-point spans."""
    if text is None:
        return []
    pat = regex.compile(r"[\p{L}\p{N}]+(?:['.-][\p{L}\p{N}]+)*|[^\s\p{L}\p{N}]")
    return [(m.start(), m.end() - 1, m.group()) for m in pat.finditer(text)]


def test_token_spans_match_brute_force(spark):
    rows = _frame(spark).select("id", "t", token_spans(F.col("t")).alias("s")).collect()
    for r in rows:
        got = [(x.begin, x.end, x.result) for x in r.s]
        assert got == python_tokens(r.t)
        for b, e, tok in got:
            assert r.t[b:e + 1] == tok


def test_sentence_spans_slice_back_and_ascend(spark):
    rows = _frame(spark).select("id", "t", sentence_spans(F.col("t")).alias("s")).collect()
    by_id = {r.id: r for r in rows}
    for r in rows:
        last = -1
        for x in r.s:
            assert r.t[x.begin:x.end + 1] == x.result
            assert x.begin > last
            last = x.end
    assert [x.result for x in by_id[1].s] == ["Hello, Mr. Smith!", "It's 3.5 km.", "New line here"]
    assert [x.result for x in by_id[4].s] == ["e.g. this U.S. thing vs. A. B. Then done?", "Yes!"]
    assert by_id[2].s == [] and by_id[3].s == [] and by_id[6].s == []


def test_pattern_is_shared():
    assert TOKEN_PATTERN.startswith("[\\p{L}\\p{N}]+")


def test_pipeline_tokens_keep_document_offsets(spark):
    df = _frame(spark)
    d = ts.DocumentAssembler({"inputCol": "t", "outputCol": "document"}).transform(df)
    s = ts.SentenceDetector({"inputCols": ["document"], "outputCol": "sentence"}).transform(d)
    t = ts.Tokenizer({"inputCols": ["sentence"], "outputCol": "token"}).transform(s)
    for r in t.select("id", "t", "token").collect():
        assert [(a.begin, a.end, a.result) for a in r.token] == python_tokens(r.t)


def test_normalizer_stopwords_and_finisher(spark):
    df = spark.createDataFrame([(1, "The CAT's toys, and the Dog!"), (2, None)], "id long, t string")
    d = ts.DocumentAssembler({"inputCol": "t", "outputCol": "document"}).transform(df)
    t = ts.Tokenizer({"inputCol": "document", "outputCol": "token"}).transform(d)
    n = ts.Normalizer({"inputCol": "token", "outputCol": "normal",
                       "cleanupPatterns": ["[^\\p{L}\\p{N}'-]"]}).transform(t)
    c = ts.StopWordsCleaner({"inputCol": "normal", "outputCol": "clean"}).transform(n)
    f = ts.Finisher({"inputCols": ["clean"], "outputCols": ["words"], "outputAsArray": True,
                     "includeMetadata": True}).transform(c)
    rows = {r.id: r for r in f.collect()}
    assert rows[1].words == ["cat's", "toys", "dog"]
    assert rows[1].words_metadata == ["sentence->0"] * 3
    assert rows[2].words == []
    assert "token" not in f.columns and "document" not in f.columns


def test_iob_chunks_rules(spark):
    rows = [(1, ["I-PER", "I-PER", "O", "B-LOC", "I-LOC", "B-LOC", "I-ORG"]),
            (2, []), (3, ["b-misc", "i-misc"]), (4, ["O", "I-ORG"])]
    df = spark.createDataFrame(rows, "id long, tags array<string>")
    out = {r.id: [(c.first, c.last, c.entity) for c in r.c]
           for r in ts.with_iob_chunks(df, "tags", "c").collect()}
    assert out[1] == [(0, 1, "PER"), (3, 4, "LOC"), (5, 5, "LOC"), (6, 6, "ORG")]
    assert out[2] == []
    assert out[3] == [(0, 1, "MISC")]
    assert out[4] == [(1, 1, "ORG")]


def test_porter_published_examples():
    # Final stems of the words used as rule examples in the paper.
    cases = {
        "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
        "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor",
        "sing": "sing", "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop",
        "tanned": "tan", "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
        "filing": "file", "happy": "happi", "sky": "sky", "relational": "relat", "conditional": "condit",
        "rational": "ration", "valenci": "valenc", "digitizer": "digit", "conformabli": "conform",
        "radicalli": "radic", "differentli": "differ", "vileli": "vile", "analogousli": "analog",
        "vietnamization": "vietnam", "predication": "predic", "operator": "oper", "feudalism": "feudal",
        "decisiveness": "decis", "hopefulness": "hope", "callousness": "callous", "formaliti": "formal",
        "sensitiviti": "sensit", "sensibiliti": "sensibl", "triplicate": "triplic", "formative": "form",
        "formalize": "formal", "electriciti": "electr", "electrical": "electr", "hopeful": "hope",
        "goodness": "good", "revival": "reviv", "allowance": "allow", "inference": "infer",
        "airliner": "airlin", "gyroscopic": "gyroscop", "adjustable": "adjust", "defensible": "defens",
        "irritant": "irrit", "replacement": "replac", "adjustment": "adjust", "dependent": "depend",
        "adoption": "adopt", "homologou": "homolog", "communism": "commun", "activate": "activ",
        "angulariti": "angular", "homologous": "homolog", "effective": "effect", "bowdlerize": "bowdler",
        "probate": "probat", "rate": "rate", "cease": "ceas", "controll": "control", "roll": "roll",
        "generalizations": "gener", "oscillators": "oscil", "a": "a", "is": "is",
    }
    for word, expected in cases.items():
        assert porter.stem(word) == expected, word


def test_keywords_are_chosen_in_their_rows(spark, tmp_path):
    # Made-up documents: one without a text, and one in two rows.
    rows = [(1, "red red box"), (1, "red"), (2, "blue box 7"), (3, None), (4, "b a c f e d")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = text_queries.tfidf_keywords(spark, str(tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"hashpartitioning\((\w+)", plan)) == {"doc_id"}
    got = {(r.doc_id, r["rank"]): (r.word, round(r.score, 9)) for r in found.collect()}
    once, twice = round(math.log(5), 9), round(math.log(5 / 2), 9)
    assert got == {(1, 1): ("red", round(3 * math.log(5), 9)), (1, 2): ("box", twice), (2, 1): ("blue", once),
                   (2, 2): ("box", twice), **{(4, i + 1): (w, once) for i, w in enumerate("abcde")}}
