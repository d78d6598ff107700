"""Corpus-fitted models as Spark jobs: spelling, gazetteer tagging, word
translation (IBM Model 1), greedy continuation, chat prompts and answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomtext.functions.arrays import explode_rows, posexplode_rows
from loomtext.functions.hashing import held_out
from loomtext.functions.text import TOKEN_PATTERN, is_blank, token_spans, word_tokens
from loomtext.functions.topk import top_k_per_group
from loomtext.operators.alignment import aligned, group_by_target, word_key
from loomtext.operators.spelling import spell_candidates
from loomtext.plans.reviews import load_current_reviews
from loomtext.plans.text_queries import sentence_rows
from loomtext.session import read_table, stored

# ---------------------------------------------------------------- spelling


def spell_corrections(words: DataFrame, min_count: int = 3, max_distance: int = 2) -> DataFrame:
    """(word, count, correction, distance) for every word below ``min_count``."""
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    rare = counts.filter(F.col("count") < min_count)
    scored = spell_candidates(counts, min_count, max_distance)
    best = scored.groupBy("word").agg(F.min_by(F.struct("cand", "distance"), F.struct(
        F.col("distance"), -F.col("cand_count"), F.col("cand"))).alias("b"))
    out = rare.join(best, "word", "left")
    return out.select("word", F.col("count").cast("bigint"),
                      F.coalesce(F.col("b.cand"), F.col("word")).alias("correction"),
                      F.col("b.distance").cast("int").alias("distance"))


def spell_correct(spark: SparkSession, root: str, min_count: int = 3, max_distance: int = 2) -> DataFrame:
    cur = load_current_reviews(spark, root, ["content"])
    words = explode_rows(cur, [], word_tokens(F.col("content"), "letters_only"), "word")
    return spell_corrections(words, min_count, max_distance)


def checked_texts(texts: DataFrame, key: str, text_col: str, min_count: int = 3, max_distance: int = 2) -> DataFrame:
    """(key, checked, corrections): the tokens of each text with its rare words corrected in place.

    Among the closest frequent words, the one that stands most often beside the same neighbours is taken, then the most
    frequent. Only rare words and their neighbours are joined, each at most ``min_count`` - 1 times in all texts.
    """
    toks = texts.select(key, F.coalesce(F.regexp_extract_all(text_col, F.lit(TOKEN_PATTERN), 0),
                                        F.array().cast("array<string>")).alias("toks"))
    low = toks.select(key, F.transform("toks", F.lower).alias("low"))
    beside = low.select(key, F.transform("low", lambda t, i: F.struct(
        t.alias("token"), F.get("low", i - 1).alias("before"), F.get("low", i + 1).alias("after"))).alias("beside"))
    rows = posexplode_rows(beside, [key], F.col("beside"), "pos", "x").select(key, "pos", "x.*")
    counts = rows.filter(F.col("token").rlike(r"^\p{L}+$")).groupBy(F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("count"))
    found = spell_candidates(counts, min_count, max_distance)
    nearest = found.groupBy("word").agg(F.min("distance").alias("distance"))
    found = found.join(nearest, ["word", "distance"]).select(F.col("word").alias("token"), "cand", "cand_count")
    pairs = rows.filter(F.col("after").isNotNull()).groupBy("token", "after").agg(F.count(F.lit(1)).alias("n"))
    options = rows.join(found, "token").join(
        pairs.select(F.col("token").alias("before"), F.col("after").alias("cand"), F.col("n").alias("n_before")),
        ["before", "cand"], "left").join(
        pairs.select(F.col("token").alias("cand"), "after", F.col("n").alias("n_after")), ["cand", "after"], "left")
    near = F.coalesce("n_before", F.lit(0)) + F.coalesce("n_after", F.lit(0))
    chosen = options.groupBy(key, "pos").agg(F.min_by("cand", F.struct(-near, -F.col("cand_count"), "cand")).alias("w"))
    fixes = chosen.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("pos", "w"))).alias("fixes"))
    return toks.join(fixes, key, "left").select(
        key, F.when(F.col("fixes").isNull(), F.col("toks")).otherwise(
            F.transform("toks", lambda t, i: F.coalesce(F.col("fixes")[i], t))).alias("checked"),
        F.coalesce(F.size("fixes"), F.lit(0)).cast("int").alias("corrections"))


def review_spell_check(spark: SparkSession, root: str, min_count: int = 3, max_distance: int = 2) -> DataFrame:
    """Current reviews as tokens, with rare words corrected by what stands beside them."""
    cur = load_current_reviews(spark, root, ["content"]).select("review_id", "content")
    return checked_texts(cur, "review_id", "content", min_count, max_distance)


# ---------------------------------------------------------------- gazetteer


def phrase_table(gazetteer: DataFrame, split: str = "regex") -> DataFrame:
    """Trimmed phrases cut into tokens; one entity per token sequence (the smallest).

    ``split="regex"`` cuts phrases like texts are tokenized; ``split="space"``
    cuts at white space, for token lists that keep punctuation attached.
    """
    trimmed = gazetteer.select(F.trim(F.col("phrase")).alias("phrase"), "entity")
    if split == "space":
        cut = F.filter(F.split(F.col("phrase"), r"\s+"), lambda t: F.length(t) > 0)
    else:
        cut = F.regexp_extract_all("phrase", F.lit(TOKEN_PATTERN), 0)
    toks = trimmed.select(cut.alias("ptoks"), "entity")
    toks = toks.filter(F.size("ptoks") > 0)
    return toks.groupBy("ptoks").agg(F.min("entity").alias("entity")).select(
        "ptoks", "entity", F.size("ptoks").alias("plen"), F.col("ptoks")[0].alias("first"))


def gazetteer_mentions(texts: DataFrame, key: str, text_col: str, gazetteer: DataFrame) -> DataFrame:
    """Longest-match mentions: (key, mention, entity, begin, end, text).

    Each token position carries a window of the next L tokens (L = the
    longest phrase), so candidate checks never copy a whole text per token.
    Greedy left-to-right selection runs per text over its matches only.
    """
    phrases = phrase_table(gazetteer)
    max_len = phrases.agg(F.max("plen")).first()[0] or 1
    spans = texts.select(key, token_spans(F.col(text_col)).alias("__spans"))
    toks = spans.select(key, F.transform("__spans", lambda x: x["result"]).alias("__r"),
                        F.transform("__spans", lambda x: x["end"]).alias("__e"), F.col("__spans"))
    # Windows are cut inside the row (O(tokens x L)) and only then exploded.
    n = F.size("__r")
    win = F.transform(F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>")),
                      lambda i: F.struct(i.alias("pos"), F.col("__r")[i].alias("first"),
                                         F.slice("__r", i + 1, max_len).alias("win"),
                                         F.slice("__e", i + 1, max_len).alias("ends"),
                                         F.col("__spans")[i]["begin"].alias("begin")))
    windows = explode_rows(toks, [key], win, "w").select(key, "w.*")
    cand = windows.join(phrases, "first").filter(F.slice("win", 1, F.col("plen")) == F.col("ptoks"))
    longest = cand.groupBy(key, "pos").agg(F.max_by(F.struct("plen", "entity", "begin", "ends"), "plen").alias("m"))
    per_text = longest.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(
        F.col("pos"), F.col("m.plen").alias("plen"), F.col("m.entity").alias("entity"), F.col("m.begin").alias("begin"),
        F.col("m.ends")[F.col("m.plen") - 1].alias("end")))).alias("c"))

    def pick(acc, x):
        take = x["pos"] >= acc["free"]
        return F.struct(F.when(take, x["pos"] + x["plen"]).otherwise(acc["free"]).alias("free"),
                        F.when(take, F.concat(acc["sel"], F.array(x))).otherwise(acc["sel"]).alias("sel"))

    init = F.struct(F.lit(0).alias("free"), F.array().cast(
        "array<struct<pos:int,plen:int,entity:string,begin:int,end:int>>").alias("sel"))
    chosen = per_text.select(key, F.aggregate("c", init, pick)["sel"].alias("sel"))
    rows = posexplode_rows(chosen, [key], F.col("sel"), "mention", "x")
    with_text = rows.join(texts.select(key, text_col), key)
    return with_text.select(key, F.col("mention").cast("int"), F.col("x.entity").alias("entity"),
                            F.col("x.begin").cast("int").alias("begin"), F.col("x.end").cast("int").alias("end"),
                            F.substring(F.col(text_col), F.col("x.begin") + 1, F.col("x.end") - F.col("x.begin") + 1)
                            .alias("text"))


def ner_gazetteer_tag(spark: SparkSession, root: str) -> DataFrame:
    cur = load_current_reviews(spark, root, ["content"]).select("review_id", "content")
    return gazetteer_mentions(cur, "review_id", "content", read_table(spark, root, "gazetteer"))


def entity_mentions_by_product(spark: SparkSession, root: str) -> DataFrame:
    cur = load_current_reviews(spark, root, ["content", "product_code"]).select("review_id", "content", "product_code")
    mentions = gazetteer_mentions(cur.select("review_id", "content"), "review_id", "content",
                                  read_table(spark, root, "gazetteer"))
    m = mentions.join(cur.select("review_id", "product_code"), "review_id")
    per_name = m.groupBy("product_code", "entity", "text").agg(F.count(F.lit(1)).alias("n"))
    top = top_k_per_group(per_name, ["product_code", "entity"], [F.col("n").desc(), F.col("text")], 1)
    names = per_name.groupBy("product_code", "entity").agg(
        F.sum("n").alias("mentions"), F.count(F.lit(1)).alias("names"))
    per_review = m.groupBy("product_code", "entity", "review_id").agg(F.count(F.lit(1)).alias("k"))
    reviews = per_review.groupBy("product_code", "entity").agg(F.count(F.lit(1)).alias("reviews"))
    out = names.join(top.select("product_code", "entity", F.col("text").alias("top_name")), ["product_code", "entity"]) \
               .join(reviews, ["product_code", "entity"])
    return out.select("product_code", "entity", F.col("mentions").cast("bigint"), F.col("names").cast("bigint"),
                      "top_name", F.col("reviews").cast("bigint"))


# ---------------------------------------------------------------- translation


def ibm1_words(text):
    """Split on white space, lower-case, strip non-alphanumeric ends, drop empties."""
    parts = F.split(F.lower(text), r"\s+")
    stripped = F.transform(parts, lambda w: F.regexp_replace(w, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))
    return F.filter(stripped, lambda w: F.length(w) > 0)


#: A target word whose sentences hold more source words than this is counted over many tasks.
MOST_CELLS = 5_000_000


def _frequent_cells(words: DataFrame, frequent: DataFrame) -> DataFrame:
    """(tgt_lang, pair_key, e, n_e, f, m_f) for the target words in ``frequent``; repeated words are folded into counts."""
    src = explode_rows(words, ["tgt_lang", "pair_key"], F.col("src"), "e").groupBy("tgt_lang", "pair_key", "e") \
               .agg(F.count(F.lit(1)).alias("n_e"))
    tgt = explode_rows(words, ["tgt_lang", "pair_key"], F.col("tgt"), "f").join(
        F.broadcast(frequent), ["tgt_lang", "f"], "left_semi").groupBy("tgt_lang", "pair_key", "f").agg(
        F.count(F.lit(1)).alias("m_f"))
    return src.join(tgt, ["tgt_lang", "pair_key"])


def ibm1_fit(pairs: DataFrame, rounds: int = 5, checkpoint: bool = True) -> DataFrame:
    """t(f|e) after ``rounds`` EM rounds of IBM Model 1, per ``tgt_lang``.

    ``pairs`` has (tgt_lang, pair_key, source, target). Per sentence pair the E-step distributes each target word over the
    pair's source words (see :mod:`loomtext.operators.alignment`). Only the totals of the source words are written down
    after every round, so neither the plan nor the disk use grows with the sentence pairs in each round.
    """
    keep = stored if checkpoint else lambda df, label: df
    words = pairs.select("tgt_lang", "pair_key", ibm1_words(F.col("source")).alias("src"),
                         ibm1_words(F.col("target")).alias("tgt")).where("tgt_lang is not null and size(src) > 0")
    uses = explode_rows(words, ["tgt_lang", F.array_join("src", " ").alias("src"), F.size("src").alias("n")], F.col("tgt"), "f")
    frequent = keep(uses.groupBy("tgt_lang", "f").agg(F.sum("n").alias("n")).where(F.col("n") > MOST_CELLS).select(
        "tgt_lang", "f"), "frequent-words")
    grouped = keep(group_by_target(uses.join(F.broadcast(frequent), ["tgt_lang", "f"], "left_anti")), "target-words")
    cells = None if frequent.isEmpty() else keep(_frequent_cells(words, frequent), "frequent-cells")
    t = None if cells is None else cells.select("tgt_lang", "f", "e").distinct().withColumn("t", F.lit(1.0))
    by_pair_word = Window.partitionBy("tgt_lang", "pair_key", "f")
    totals = None
    for done in range(rounds):
        counts = aligned(grouped, totals, done, counts=True)
        if cells is not None:
            w = F.col("n_e") * F.col("t")
            contrib = cells.join(t, ["tgt_lang", "f", "e"]).withColumn("c", F.col("m_f") * w / F.sum(w).over(by_pair_word))
            c = keep(contrib.groupBy("tgt_lang", "f", "e").agg(F.sum("c").alias("value")), "frequent-counts")
            counts = counts.unionByName(c)
        sums = counts.groupBy(word_key(F.col("tgt_lang"), F.col("e")).alias("key")).agg(F.sum("value").alias("total"))
        before = F.array().cast("array<double>") if totals is None else F.col("totals")
        totals = keep((sums if totals is None else sums.join(totals, "key")).select(
            "key", F.concat(before, F.array("total")).alias("totals")), "source-word-totals")
        if cells is not None:
            t = c.withColumn("key", word_key(F.col("tgt_lang"), F.col("e"))).join(totals, "key").select(
                "tgt_lang", "f", "e", (F.col("value") / F.element_at("totals", -1)).alias("t"))
    rest = aligned(grouped, totals, rounds, counts=False).withColumnRenamed("value", "t")
    return rest if t is None else rest.unionByName(t)


def translation_pairs(spark: SparkSession, root: str, lang: str | None = None, split: str = "all") -> DataFrame:
    pairs = read_table(spark, root, "parallel_pairs").dropDuplicates()
    pairs = pairs.filter(~is_blank(F.col("source")) & ~is_blank(F.col("target")))
    if lang is not None:
        pairs = pairs.filter(F.col("tgt_lang") == lang)
    if split == "train":
        pairs = pairs.filter(~held_out(F.col("pair_id")))
    elif split == "test":
        pairs = pairs.filter(held_out(F.col("pair_id")))
    key = F.xxhash64("pair_id", "source", "target")
    return pairs.select("tgt_lang", key.alias("pair_key"), "pair_id", "source", "target")


def best_translations(t: DataFrame) -> DataFrame:
    # Sums of doubles vary with their order, which must not decide between equal words.
    ranked = top_k_per_group(t, ["tgt_lang", "e"], [F.round("t", 12).desc(), F.col("f")], 1)
    return ranked.select("tgt_lang", F.col("e").alias("source_word"), F.col("f").alias("target_word"),
                         F.col("t").cast("double").alias("prob"))


def translation_fit(spark: SparkSession, root: str, rounds: int = 5) -> DataFrame:
    return best_translations(ibm1_fit(translation_pairs(spark, root), rounds))


# ---------------------------------------------------------------- continuation


def prompt_continue_greedy(spark: SparkSession, root: str, default_len: int = 20) -> DataFrame:
    """Greedy continuation: the shared decoder at temperature 0 with one successor per token."""
    from loomtext.plans.generation import next_token_table, sample_continue
    cur = load_current_reviews(spark, root, ["content"])
    prompts = read_table(spark, root, "prompts").filter(F.col("kind") == "completion")
    limit = F.coalesce(F.col("max_new_tokens"), F.lit(default_len))
    return sample_continue(prompts, next_token_table(cur, "content", 1), max_new=limit, top_k=1,
                           temperature=0.0, no_repeat_ngram=0)


# ---------------------------------------------------------------- chat prompts


def chat_prompts(conversations: DataFrame) -> DataFrame:
    rows = conversations.dropDuplicates()
    role = F.lower(F.trim(F.coalesce(F.col("role"), F.lit(""))))
    text = F.coalesce(F.col("text"), F.lit(""))
    # Turns sort ascending with a missing turn last, then by role and text.
    turns = rows.select("conv_id", F.struct(F.col("turn").isNull().alias("no_turn"), F.col("turn"), role.alias("role"),
                                            text.alias("text")).alias("t"))
    grouped = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("ts"))
    body = F.array_join(F.transform("ts", lambda x: F.concat(F.lit("### "), x["role"], F.lit(":\n"), x["text"],
                                                             F.lit("\n"))), "")
    return grouped.select("conv_id", F.concat(body, F.lit("### assistant:\n")).alias("prompt"),
                          F.size("ts").cast("int").alias("turns"))


def chat_prompt_build(spark: SparkSession, root: str) -> DataFrame:
    return chat_prompts(read_table(spark, root, "conversations"))


# ---------------------------------------------------------------- answers


def extractive_answers(items: DataFrame) -> DataFrame:
    """Best context sentence per question by IDF-weighted overlap of distinct terms."""
    ctx = items.select(F.xxhash64("context").alias("ctx"), "context").dropDuplicates(["ctx", "context"])
    sents = sentence_rows(ctx, "ctx", "context")
    terms = explode_rows(sents, ["ctx", "sentence"], F.array_distinct(word_tokens(F.col("text"), "alnum")), "term")
    n_sent = sents.count()
    df_ = terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = df_.select("term", F.log(F.lit(float(max(n_sent, 1))) / F.col("df")).alias("idf"))
    q = explode_rows(items, ["qa_id", F.xxhash64("context").alias("ctx")],
                     F.array_distinct(word_tokens(F.col("question"), "alnum")), "term")
    hits = q.join(terms, ["ctx", "term"]).join(idf, "term")
    scores = hits.groupBy("qa_id", "ctx", "sentence").agg(F.sum("idf").alias("score"))
    best = scores.groupBy("qa_id").agg(F.min_by(F.struct("sentence", "score"), F.struct(
        -F.round("score", 9), F.col("sentence"))).alias("b"))  # sums of doubles vary with their order
    spans = sents.select("ctx", "sentence", "begin", "end", "text")
    picked = best.select("qa_id", F.col("b.sentence").alias("sentence"), F.col("b.score").alias("score"))
    base = items.select("qa_id", F.xxhash64("context").alias("ctx"))
    out = base.join(picked, "qa_id", "left").join(spans, ["ctx", "sentence"], "left")
    ok = F.coalesce(F.col("score") > 0, F.lit(False))
    return out.select("qa_id", F.when(ok, F.col("text")).alias("answer"), F.when(ok, F.col("begin")).cast("int").alias("begin"),
                      F.when(ok, F.col("end")).cast("int").alias("end"),
                      F.when(ok, F.col("score")).otherwise(F.lit(0.0)).cast("double").alias("score"))


def extractive_answer(spark: SparkSession, root: str) -> DataFrame:
    return extractive_answers(read_table(spark, root, "qa_items").select("qa_id", "context", "question"))


# Reference SQL (DuckDB) for the chat prompts.
CHAT_PROMPTS_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM conversations),
t AS (SELECT conv_id, turn, lower(trim(coalesce(role, ''))) AS role, coalesce(text, '') AS text FROM d)
SELECT conv_id,
       string_agg('### ' || role || ':' || chr(10) || text || chr(10), '' ORDER BY turn, role, text)
         || '### assistant:' || chr(10) AS prompt,
       CAST(count(*) AS INTEGER) AS turns
FROM t GROUP BY conv_id
"""
