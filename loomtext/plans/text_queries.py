"""Text jobs over the review, document, page and labelled-sentence tables.

Each public function takes ``(spark, root)`` where ``root`` is the folder of
input tables, and returns a lazy DataFrame. Per-row work is narrow column
expressions; aggregations use partial (map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomtext.functions.arrays import explode_rows, posexplode_rows
from loomtext.functions.annotations import document
from loomtext.functions.lookup import look_up
from loomtext.functions.text import (
    TOKEN_PATTERN, is_blank, sentence_spans, token_spans, word_tokens,
)
from loomtext.functions.topk import top_k, top_k_per_group
from loomtext.functions.vectorised import word_counts
from loomtext.operators import text_stages as ts
from loomtext.operators.lemmas import fit_lemma_model, lemma_dictionary, stem_vocabulary
from loomtext.plans.reviews import load_current_reviews
from loomtext.plans.specs import ModelRegistry, apply_spec, load_spec
from loomtext.session import read_table, stored


def document_assembly(spark: SparkSession, root: str) -> DataFrame:
    cur = load_current_reviews(spark, root, ["content"])
    return cur.select("review_id", document(F.col("content")).alias("document"))


def sentence_rows(df: DataFrame, key: str, text_col: str) -> DataFrame:
    """One row per trimmed sentence: (key, sentence, begin, end, text)."""
    spans = df.select(key, sentence_spans(F.col(text_col)).alias("s"))
    return posexplode_rows(spans, [key], F.col("s"), "sentence", "x").select(
        key, F.col("sentence").cast("int"), F.col("x.begin"), F.col("x.end"), F.col("x.result").alias("text"))


def sentence_split(spark: SparkSession, root: str) -> DataFrame:
    return sentence_rows(load_current_reviews(spark, root, ["content"]), "review_id", "content")


def token_rows(df: DataFrame, key: str, text_col: str) -> DataFrame:
    spans = df.select(key, token_spans(F.col(text_col)).alias("t"))
    return posexplode_rows(spans, [key], F.col("t"), "position", "x").select(
        key, F.col("position").cast("int"), F.col("x.begin"), F.col("x.end"), F.col("x.result").alias("token"))


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    return token_rows(load_current_reviews(spark, root, ["content"]), "review_id", "content")


def token_normalize(spark: SparkSession, root: str, patterns: list[str] | None = None) -> DataFrame:
    """Tokens with every pattern match removed in order, lower-cased; emptied tokens dropped."""
    toks = tokenize(spark, root)
    normal = F.col("token")
    for pat in patterns or []:
        normal = F.regexp_replace(normal, pat, "")
    normal = F.lower(normal)
    out = toks.select("review_id", "position", "begin", "end", normal.alias("normal"))
    return out.filter(F.length("normal") > 0)


def stopword_removal(spark: SparkSession, root: str, stop_words: list[str] | None = None,
                     case_sensitive: bool = False) -> DataFrame:
    words = stop_words or ts.english_stop_words()
    toks = tokenize(spark, root)
    if case_sensitive:
        keep = ~F.col("token").isin(*sorted(set(words)))
    else:
        keep = ~F.lower(F.col("token")).isin(*sorted({w.lower() for w in words}))
    return toks.filter(keep).select("review_id", "position", "token")


def _word_counts(cur: DataFrame, require: str) -> DataFrame:
    words = explode_rows(cur, ["review_id"], word_tokens(F.col("content"), require), "word")
    per_review = words.groupBy("review_id", "word").agg(F.count(F.lit(1)).alias("n"))
    return per_review.groupBy("word").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).cast("bigint").alias("reviews"))


def porter_stem(spark: SparkSession, root: str) -> DataFrame:
    """Stems of the ASCII-letter vocabulary: each distinct word is stemmed once."""
    cur = load_current_reviews(spark, root, ["content"])
    vocab = _word_counts(cur, "ascii_only")
    return stem_vocabulary(vocab).select("word", "stem", "occurrences", "reviews")


def lemmatize(spark: SparkSession, root: str) -> DataFrame:
    cur = load_current_reviews(spark, root, ["content"])
    words = explode_rows(cur, [], word_tokens(F.col("content"), "letter"), "word")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
    dictionary = lemma_dictionary(read_table(spark, root, "lemma_forms")).withColumnRenamed("form", "word")
    joined = counts.join(dictionary, "word", "left")
    return joined.select("word", F.coalesce("lemma", "word").alias("lemma"),
                         F.col("lemma").isNotNull().alias("found"), "occurrences")


def html_clean(spark: SparkSession, root: str, patterns: list[str] | None = None, action: str = "clean") -> DataFrame:
    """Markup removed by the document normaliser (defaults of the page-text spec)."""
    pages = read_table(spark, root, "pages").select("page_id", "html")
    stage = ts.DocumentNormalizer({"inputCol": "doc", "outputCol": "clean", "action": action,
                                   "patterns": patterns if patterns is not None else ["<[^>]*>"]})
    docs = pages.withColumn("doc", F.when(F.col("html").isNull(), None).otherwise(
        F.array(F.struct(F.lit("document").alias("annotatorType"), F.lit(0).alias("begin"),
                         (F.length("html") - 1).alias("end"), F.col("html").alias("result"),
                         F.create_map().cast("map<string,string>").alias("metadata"),
                         F.array().cast("array<float>").alias("embeddings")))))
    cleaned = stage.transform(docs)
    return cleaned.select("page_id", F.when(F.col("html").isNull(), None).otherwise(
        F.col("clean")[0]["result"]).alias("text"))


def _located_tokens(sentences: DataFrame) -> DataFrame:
    """Token spans located in ``text``: each at its first occurrence after the previous token.

    Positions come from one left-to-right scan per sentence (``aggregate``
    carrying the search offset); a sentence's tokens are bounded by its text.
    """
    def step(acc, tok):
        pos = F.call_function("locate", tok, F.col("text"), acc["next"] + 1)  # 1-based, 0 when absent
        begin = F.when(pos > 0, pos - 1).otherwise(F.lit(None))
        nxt = F.when(pos > 0, pos - 1 + F.length(tok)).otherwise(acc["next"])
        return F.struct(nxt.alias("next"), F.concat(acc["b"], F.array(begin)).alias("b"))

    init = F.struct(F.lit(0).alias("next"), F.array().cast("array<int>").alias("b"))
    return sentences.withColumn("tok_begin", F.aggregate("tokens", init, step)["b"])


def iob_chunk_rows(ner: DataFrame) -> DataFrame:
    """Chunks of labelled sentences (see :func:`loomtext.operators.text_stages.with_iob_chunks`)."""
    n_tok = F.size("tokens")
    tags = F.transform(F.sequence(F.lit(0), F.greatest(n_tok - 1, F.lit(0))),
                       lambda i: F.coalesce(F.get(F.col("tags"), i), F.lit("O")))
    base = ner.select("sent_id", "text", "tokens",
                      F.when(n_tok > 0, tags).otherwise(F.array().cast("array<string>")).alias("t"))
    base = _located_tokens(base)
    chunks = ts.with_iob_chunks(base, "t", "c")
    starts, tokens, text = F.col("tok_begin"), F.col("tokens"), F.col("text")

    def finish(x, i):
        begin = starts[x["first"]]
        end = starts[x["last"]] + F.length(tokens[x["last"]]) - 1
        return F.struct(i.cast("int").alias("chunk"), x["entity"].alias("entity"), begin.cast("int").alias("begin"),
                        end.cast("int").alias("end"), F.substring(text, begin + 1, end - begin + 1).alias("chunk_text"))

    done = chunks.select("sent_id", F.transform("c", finish).alias("rows"))
    return explode_rows(done, ["sent_id"], F.col("rows"), "r").select("sent_id", "r.*")


def iob_to_chunks(spark: SparkSession, root: str) -> DataFrame:
    return iob_chunk_rows(read_table(spark, root, "ner_sentences"))


def chunk_to_documents(spark: SparkSession, root: str) -> DataFrame:
    chunks = iob_to_chunks(spark, root)
    docs = chunks.select("sent_id", "chunk", F.struct(
        F.lit("document").alias("annotatorType"), F.col("begin"), F.col("end"), F.col("chunk_text").alias("result"),
        F.create_map(F.lit("entity"), F.col("entity"), F.lit("chunk"), F.col("chunk").cast("string"),
                     F.lit("sentence"), F.lit("0")).alias("metadata"),
        F.array().cast("array<float>").alias("embeddings")).alias("d"))
    grouped = docs.groupBy("sent_id").agg(F.array_sort(
        F.collect_list(F.struct("chunk", "d")),
        lambda l, r: F.when(l["chunk"] < r["chunk"], -1).when(l["chunk"] > r["chunk"], 1).otherwise(0)).alias("ds"))
    return grouped.select("sent_id", F.transform("ds", lambda x: x["d"]).alias("chunk_docs"))


def token_label_table(spark: SparkSession, root: str) -> DataFrame:
    ner = read_table(spark, root, "ner_sentences").select("sent_id", "tokens", "tags")
    zipped = posexplode_rows(ner, ["sent_id"], F.arrays_zip(
        F.col("tokens").alias("token"), F.col("tags").alias("tag")), "position", "x")
    return zipped.select("sent_id", F.col("position").cast("int"), F.col("x.token").alias("token"),
                         F.col("x.tag").alias("tag"))


def multi_column_assembly(spark: SparkSession, root: str) -> DataFrame:
    qa = read_table(spark, root, "qa_items").select("qa_id", "question", "context")
    stage = ts.MultiDocumentAssembler({"inputCols": ["question", "context"],
                                       "outputCols": ["question_doc", "context_doc"]})
    return stage.transform(qa).select("qa_id", "question_doc", "context_doc")


def finish_annotations(spark: SparkSession, root: str, annotation_sep: str = "@", value_sep: str = "#") -> DataFrame:
    cur = load_current_reviews(spark, root, ["content"]).select("review_id", "content")
    with_doc = ts.DocumentAssembler({"inputCol": "content", "outputCol": "document"}).transform(cur)
    with_sent = ts.SentenceDetector({"inputCols": ["document"], "outputCol": "sentence"}).transform(with_doc)
    arr = ts.Finisher({"inputCols": ["sentence"], "outputCols": ["finished_array"], "outputAsArray": True,
                       "includeMetadata": True, "valueSplitSymbol": value_sep,
                       "cleanAnnotations": False}).transform(with_sent)
    done = ts.Finisher({"inputCols": ["sentence"], "outputCols": ["finished"], "outputAsArray": False,
                        "annotationSplitSymbol": annotation_sep}).transform(arr)
    return done.select("review_id", "finished", "finished_array",
                       F.col("finished_array_metadata").alias("finished_metadata"))


def content_words_by_lang(spark: SparkSession, root: str, stop_lists: dict[str, list[str]] | None = None,
                          k: int = 10) -> DataFrame:
    """Top-k content words per language: tokens with a letter, minus that language's stop words."""
    if stop_lists is None:
        stop_lists = {"en": ts.default_stop_words("english"), "es": ts.default_stop_words("spanish"),
                      "fr": ts.default_stop_words("french"), "de": ts.default_stop_words("german")}
    docs = read_table(spark, root, "documents").select("lang", "text")
    words = F.col("w")
    is_stop = F.lit(False)
    for lang, listed in stop_lists.items():
        lowered = sorted({x.lower() for x in listed})
        is_stop = F.when(F.col("lang") == lang, words.isin(*lowered)).otherwise(is_stop)
    exploded = explode_rows(docs, ["lang"], word_tokens(F.col("text"), "letter"), "w")
    counts = exploded.filter(~is_stop).groupBy("lang", "w").agg(F.count(F.lit(1)).alias("count"))
    ranked = top_k_per_group(counts, ["lang"], [F.col("count").desc(), F.col("w")], k)
    return ranked.select("lang", F.col("rank").cast("int"), F.col("w").alias("word"), F.col("count").cast("bigint"))


def clean_lemma_registry(spark: SparkSession, root: str) -> ModelRegistry:
    registry = ModelRegistry(spark)
    registry.register("lemma_dict", fit_lemma_model(read_table(spark, root, "lemma_forms")))
    return registry


def clean_lemmas_frame(spark: SparkSession, root: str, reviews: DataFrame | None = None,
                       spec_key: str = "clean_tokens", keep: tuple = ()) -> DataFrame:
    """The stored ``clean_tokens`` spec applied to review content: (review_id, *keep, lemmas)."""
    spec = load_spec(spark, read_table(spark, root, "pipeline_specs"), spec_key)
    cur = reviews if reviews is not None else load_current_reviews(spark, root, ["content", *keep])
    out = apply_spec(cur.select("review_id", *keep, "content"), spec, clean_lemma_registry(spark, root))
    return out.select("review_id", *keep,
                      F.coalesce(F.col("lemmas"), F.array().cast("array<string>")).alias("lemmas"))


def review_clean_lemmas(spark: SparkSession, root: str) -> DataFrame:
    """The clean_tokens spec on all current reviews; the result is written as Parquet and read back."""
    from loomtext.plans.presets import route_output
    return route_output(spark, clean_lemmas_frame(spark, root), "clean_tokens", "reviews.parquet")


def review_terms_by_product(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Top-k lemmas per product by occurrences, then reviews using them.

    Counts are combined per (review, lemma) and per (product, lemma) with
    map-side aggregation; the per-product rank uses a partial group limit,
    so the product holding a tenth of all reviews is not one hot task.
    """
    # product_code rides through the spec's stages, so no join back is needed.
    lemmas = clean_lemmas_frame(spark, root, keep=("product_code",))
    per_review = explode_rows(lemmas, ["product_code", "review_id"], F.col("lemmas"), "lemma")
    counted = per_review.groupBy("product_code", "review_id", "lemma").agg(F.count(F.lit(1)).alias("n"))
    per_product = counted.groupBy("product_code", "lemma").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("reviews"))
    ranked = top_k_per_group(per_product, ["product_code"],
                             [F.col("count").desc(), F.col("reviews").desc(), F.col("lemma")], k)
    return ranked.select("product_code", F.col("rank").cast("int"), "lemma",
                         F.col("count").cast("bigint"), F.col("reviews").cast("bigint"))


def bigram_counts(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    cur = load_current_reviews(spark, root, ["content"])
    w = word_tokens(F.col("content"), "letter")
    words = cur.select(w.alias("w"))
    n = F.size("w")
    pairs = explode_rows(words, [], F.when(n > 1, F.arrays_zip(
        F.slice("w", 1, n - 1).alias("first"), F.slice("w", 2, n - 1).alias("second"))), "p")
    counts = pairs.groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second")).agg(
        F.count(F.lit(1)).alias("count"))
    ranked = top_k(counts, [F.col("count").desc(), F.col("first"), F.col("second")], k)
    return ranked.select(F.col("rank").cast("int"), "first", "second", F.col("count").cast("bigint"))


def tfidf_keywords(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` best words of each document, chosen in its row: texts are exchanged, but not their words."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    n_docs = docs.count()
    docs = docs.groupBy("doc_id").agg(F.array_join(F.collect_list("text"), "\n").alias("text"))  # rows of one id count together
    words = word_tokens(F.col("text"), "letter")
    shared = stored(explode_rows(docs, [], F.array_distinct(words), "word").groupBy("word").agg(
        F.count(F.lit(1)).alias("df")).where("df > 1"), "word-counts")  # a word that is not in it has one document
    counted = look_up(docs.select("doc_id", word_counts(words).alias("tf")), F.col("tf.word"), shared, "word", "df", "df")
    scored = F.zip_with("tf", "df", lambda t, df: F.struct(
        (-t["n"] * F.log(F.lit(float(n_docs)) / F.coalesce(df, F.lit(1)))).alias("low"), t["word"].alias("word")))
    best = F.slice(F.array_sort(F.filter(scored, lambda s: s["low"] < 0)), 1, k)
    return posexplode_rows(counted, ["doc_id"], best, "pos", "b").select(
        "doc_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("b.word").alias("word"), (-F.col("b.low")).alias("score"))


__all__ = [
    "TOKEN_PATTERN", "is_blank", "document_assembly", "sentence_split", "tokenize", "token_normalize",
    "stopword_removal", "porter_stem", "lemmatize", "html_clean", "iob_to_chunks", "chunk_to_documents",
    "token_label_table", "multi_column_assembly", "finish_annotations", "content_words_by_lang",
    "review_clean_lemmas", "review_terms_by_product", "bigram_counts", "tfidf_keywords",
]


# Reference SQL (DuckDB) for jobs with an exact answer.
CURRENT_REVIEWS_SQL = """SELECT DISTINCT ON (review_id) * FROM reviews ORDER BY review_id, ingested_at DESC"""

BIGRAM_COUNTS_SQL = r"""
WITH c AS (""" + CURRENT_REVIEWS_SQL + r"""),
w AS (SELECT list_transform(list_filter(regexp_extract_all(coalesce(content, ''),
             '[\p{L}\p{N}]+(?:[''.-][\p{L}\p{N}]+)*|[^\s\p{L}\p{N}]'), lambda x: regexp_matches(x, '\p{L}')),
             lambda x: lower(x)) AS ws FROM c),
p AS (SELECT ws[i] AS first, ws[i + 1] AS second FROM w, range(1, len(ws)) t(i)),
g AS (SELECT first, second, count(*) AS count FROM p GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY count DESC, first, second) AS INTEGER) AS rank, first, second, count
FROM g ORDER BY rank LIMIT 100
"""

TFIDF_KEYWORDS_SQL = r"""
WITH w AS (SELECT doc_id, unnest(list_transform(list_filter(regexp_extract_all(coalesce(text, ''),
             '[\p{L}\p{N}]+(?:[''.-][\p{L}\p{N}]+)*|[^\s\p{L}\p{N}]'), lambda x: regexp_matches(x, '\p{L}')),
             lambda x: lower(x))) AS word FROM documents),
tf AS (SELECT doc_id, word, count(*) AS tf FROM w GROUP BY 1, 2),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY 1),
n AS (SELECT count(*) AS n FROM documents),
s AS (SELECT doc_id, word, tf * ln(n.n / df.df) AS score FROM tf JOIN df USING (word), n),
r AS (SELECT doc_id, word, score, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS rank
      FROM s WHERE score > 0)
SELECT doc_id, CAST(rank AS INTEGER) AS rank, word, score FROM r WHERE rank <= 5
"""

TOKEN_LABEL_TABLE_SQL = """
SELECT sent_id, CAST(i - 1 AS INTEGER) AS position, tokens[i] AS token, tags[i] AS tag
FROM ner_sentences, range(1, greatest(len(tokens), len(tags)) + 1) t(i)
"""
