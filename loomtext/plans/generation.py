"""Prompt continuation sampled from a word-pair model counted with Spark.

The model keeps, per lower-cased token, its K most frequent next tokens with
counts (a bounded list per token, built with a partial group limit). Each
round joins the unfinished prompts with that table and draws one token:
candidates that would repeat a generated n-gram are removed, weights are
count^(1/temperature), and the draw is a hash of (seed, prompt, step), so a
retried task or a rerun draws the same tokens. Temperature 0 is greedy.
The state is checkpointed every few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomtext.functions.annotations import annotation, empty_annotations
from loomtext.functions.arrays import explode_rows
from loomtext.functions.hashing import md5_prefix_int
from loomtext.functions.text import TOKEN_PATTERN, WHITE_SPACE
from loomtext.functions.topk import top_k_per_group
from loomtext.operators.base import ModelStage
from loomtext.plans.reviews import load_current_reviews
from loomtext.session import checkpoint_root, read_table


def successor_counts(texts: DataFrame, text_col: str = "content") -> DataFrame:
    """(a, b, n): how often token b follows token a."""
    toks = texts.select(F.transform(F.coalesce(F.regexp_extract_all(F.col(text_col), F.lit(TOKEN_PATTERN), 0),
                                               F.array().cast("array<string>")), F.lower).alias("w"))
    n = F.size("w")
    pairs = explode_rows(toks, [], F.when(n > 1, F.arrays_zip(
        F.slice("w", 1, n - 1).alias("a"), F.slice("w", 2, n - 1).alias("b"))), "p")
    return pairs.groupBy(F.col("p.a").alias("a"), F.col("p.b").alias("b")).agg(F.count(F.lit(1)).alias("n"))


def _candidates(counts: DataFrame) -> DataFrame:
    """(a, cands array<struct<b, n>>): the counted successors of each token, most frequent first."""
    return counts.groupBy("a").agg(F.array_sort(F.collect_list(F.struct(-F.col("n"), F.col("b"), F.col("n")))).alias("c")) \
                 .select("a", F.transform("c", lambda x: F.struct(x["b"].alias("b"), x["n"].alias("n"))).alias("cands"))


def next_token_table(texts: DataFrame, text_col: str = "content", k: int = 50, totals: bool = False) -> DataFrame:
    """(a, cands array<struct<b, n>>): the k most frequent successors of each token.

    With ``totals`` also ``total``, the count of all its successors, which probabilities need.
    """
    counts = successor_counts(texts, text_col)
    table = _candidates(top_k_per_group(counts, ["a"], [F.col("n").desc(), F.col("b")], k))
    return table.join(counts.groupBy("a").agg(F.sum("n").alias("total")), "a") if totals else table


def nucleus_table(counts: DataFrame, top_p: float) -> DataFrame:
    """(a, cands): per token the fewest most frequent successors whose share of all its successors reaches ``top_p``."""
    ordered = Window.partitionBy("a").orderBy(F.col("n").desc(), "b").rowsBetween(Window.unboundedPreceding, -1)
    shares = counts.select("a", "b", "n", F.coalesce(F.sum("n").over(ordered), F.lit(0)).alias("before"),
                           F.sum("n").over(Window.partitionBy("a")).alias("total"))
    return _candidates(shares.filter((F.col("before") == 0) | (F.col("before") < F.lit(top_p) * F.col("total"))))


MAX_BROADCAST_ROWS = 2_000_000


def _checked_broadcast(table: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a lookup table for broadcast only when its row count is within ``limit``."""
    table = table.checkpoint()
    return F.broadcast(table) if table.count() <= limit else table


def _uniform(seed: int, prompt: str, step: F.Column) -> F.Column:
    """Draw in [0, 1): md5 of 'seed:key:step', first 8 hex digits / 2^32 (same as ``_draw``)."""
    text = F.concat_ws(":", F.lit(str(seed)), F.col(prompt).cast("string"), step.cast("string"))
    return md5_prefix_int(text).cast("double") / F.lit(4294967296.0)


def _draw(seed: int, key, step: int) -> float:
    import hashlib
    return int(hashlib.md5(f"{seed}:{key}:{step}".encode()).hexdigest()[:8], 16) / 4294967296.0


def _decode_partition(shared, key: str, top_k: int, temperature: float, no_repeat_ngram: int, seed: int, min_new: int,
                      stops: frozenset):
    """mapInPandas body: decode every prompt of a batch against the broadcast next-token table.

    Rows carry the trimmed prompt ``p``, its limit ``L`` and its last token
    ``cur`` (lower-cased, cut on the JVM with the shared token pattern).
    """
    import pandas as pd

    def decode(batches):
        table = shared.value
        for pdf in batches:
            gens, counts = [], []
            for k, text, limit, start in zip(pdf[key], pdf["p"], pdf["L"], pdf["cur"]):
                cur = start if isinstance(start, str) else None
                out, met, tokens = [], {(cur,)} if no_repeat_ngram == 1 else set(), [cur]
                step = 0
                while cur is not None and len(out) < int(limit):
                    early = len(out) < min_new
                    latest = tuple(tokens[max(0, len(tokens) - no_repeat_ngram + 1):])
                    for state in (cur, "") if early else (cur,):
                        cands = [c for c in table.get(state, []) if not (early and c[0] in stops)][:top_k]
                        if no_repeat_ngram:
                            cands = [c for c in cands if (*latest, c[0]) not in met]
                        if cands:
                            break
                    if not cands:
                        break
                    if temperature <= 0:
                        nxt = cands[0][0]
                    else:
                        weights = [float(n) ** (1.0 / temperature) for _, n in cands]
                        target = _draw(seed, k, step) * sum(weights)
                        acc, nxt = 0.0, cands[-1][0]
                        for (b, _), w in zip(cands, weights):
                            acc += w
                            if acc > target:
                                nxt = b
                                break
                    if nxt in stops:
                        break
                    met.add((*latest, nxt))
                    out.append(nxt)
                    tokens.append(nxt)
                    cur = nxt
                    step += 1
                gens.append(text + " " + " ".join(out) if out else text)
                counts.append(len(out))
            yield pd.DataFrame({key: pdf[key], "generated": gens, "new_tokens": counts})
    return decode



def sample_continue(prompts: DataFrame, table: DataFrame, key: str = "prompt_id", text: str = "text",
                    max_new: int | F.Column = 50, min_new: int = 0, top_k: int = 50, temperature: float = 0.7,
                    no_repeat_ngram: int = 2, seed: int = 42, rounds: int | None = None, stop_tokens: tuple = (),
                    start: str | None = None) -> DataFrame:
    """(key, generated, new_tokens): prompt text, a space and the drawn tokens.

    A continuation begins at the prompt's last token, or in the state ``start``. It stops at its length limit, at a token
    of ``stop_tokens``, which is not written, or at one without successors. Before ``min_new`` tokens it does not stop:
    stop tokens are not drawn, and where a token has no successor those of the state '' take their place. No run of
    ``no_repeat_ngram`` tokens comes twice (0: no such rule).
    """
    spark = prompts.sparkSession
    limit = max_new if isinstance(max_new, F.Column) else F.lit(int(max_new))
    p = prompts.select(key, F.btrim(F.col(text), F.lit(WHITE_SPACE)).alias("p"), limit.alias("L"))
    last = F.element_at(F.regexp_extract_all(F.col("p"), F.lit(TOKEN_PATTERN), 0), -1)
    first = F.lower(last) if start is None else F.lit(start)
    state = p.select(key, "p", "L", F.when(F.length("p") > 0, first).alias("cur"),
                     F.array().cast("array<string>").alias("gen"), (F.length("p") > 0).alias("live"))
    state = state.withColumn("start", F.col("cur"))
    checkpoint_root(spark)
    small = table.checkpoint()
    if small.count() <= MAX_BROADCAST_ROWS:
        # Sequential decoding per prompt against a broadcast table: one pass, no rounds.
        rows = small.select("a", F.transform("cands", lambda c: F.array(c["b"], c["n"].cast("string"))).alias("c"))
        lookup = {r["a"]: [(b, int(n)) for b, n in r["c"]] for r in rows.toLocalIterator()}
        shared = spark.sparkContext.broadcast(lookup)
        key_type = prompts.schema[key].dataType.simpleString()
        rows_in = state.select(key, "p", "L", "cur")
        return rows_in.mapInPandas(_decode_partition(shared, key, top_k, temperature, no_repeat_ngram, seed, min_new,
                                                     frozenset(stop_tokens)),
                                   f"{key} {key_type}, generated string, new_tokens int")
    n_rounds = rounds if rounds is not None else (state.agg(F.max("L")).first()[0] or 0)
    succ = small.select(F.col("a").alias("cur"), "cands")
    none = F.array().cast("array<struct<b:string,n:bigint>>")
    anywhere = small.filter("a = ''").select("cands").first() if min_new else None  # at most the successors of one token
    fallback = none if anywhere is None else F.array(*[
        F.struct(F.lit(c.b).alias("b"), F.lit(c.n).cast("bigint").alias("n")) for c in anywhere.cands[:top_k + len(stop_tokens)]])
    for step in range(int(n_rounds)):
        j = state.join(succ, "cur", "left")
        early = F.size("gen") < min_new
        tokens = F.concat(F.array(F.col("start")), F.col("gen"))
        latest = F.slice(tokens, F.greatest(F.size(tokens) - no_repeat_ngram + 2, F.lit(1)), max(no_repeat_ngram - 1, 0))
        met = F.transform(F.sequence(F.lit(1), F.greatest(F.size(tokens) - no_repeat_ngram + 1, F.lit(1))),
                          lambda i: F.array_join(F.slice(tokens, i, max(no_repeat_ngram, 1)), "\u0001"))

        def allowed(found):
            """The successors that may follow, of the ``top_k`` first ones."""
            if stop_tokens and min_new:
                found = F.filter(found, lambda c: ~(early & c["b"].isin(*stop_tokens)))
            found = F.slice(found, 1, top_k)
            return found if not no_repeat_ngram else F.filter(found, lambda c: ~F.array_contains(
                met, F.array_join(F.concat(latest, F.array(c["b"])), "\u0001")))

        cands = allowed(F.coalesce(F.col("cands"), none))
        if min_new:
            cands = F.when(early & (F.size(cands) == 0), allowed(fallback)).otherwise(cands)
        if temperature <= 0:
            pick = F.get(cands, 0)["b"]
        else:
            weights = F.transform(cands, lambda c: F.pow(c["n"].cast("double"), F.lit(1.0 / temperature)))
            total = F.aggregate(weights, F.lit(0.0), lambda acc, w: acc + w)
            target = _uniform(seed, key, F.lit(step)) * total
            running = F.aggregate(weights, F.struct(F.lit(0.0).alias("s"), F.lit(-1).alias("i"), F.lit(0).alias("k")),
                                  lambda acc, w: F.struct(
                                      (acc["s"] + w).alias("s"),
                                      F.when((acc["i"] < 0) & (acc["s"] + w > target), acc["k"]).otherwise(acc["i"]).alias("i"),
                                      (acc["k"] + 1).alias("k")))
            pick = F.get(cands, F.when(running["i"] >= 0, running["i"]).otherwise(F.size(cands) - 1))["b"]
        active = F.col("live") & (F.size("gen") < F.col("L"))
        stepped = j.withColumn("__next", F.when(active, pick))
        if stop_tokens:
            stepped = stepped.withColumn("__next", F.when(~F.col("__next").isin(*stop_tokens), F.col("__next")))
        grows = active & F.col("__next").isNotNull()
        state = stepped.select(
            key, "p", "L", "start", F.when(grows, F.col("__next")).otherwise(F.col("cur")).alias("cur"),
            F.when(grows, F.concat("gen", F.array("__next"))).otherwise(F.col("gen")).alias("gen"),
            (F.col("live") & (~active | F.col("__next").isNotNull())).alias("live"))
        if step % 4 == 3:
            # Persist first so the checkpoint writes the rows computed once.
            kept = state.persist()
            state = kept.checkpoint()
            kept.unpersist()
            if state.filter(F.col("live") & (F.size("gen") < F.col("L"))).limit(1).count() == 0:
                break
    return state.select(key, F.when(F.size("gen") > 0, F.concat_ws(" ", F.col("p"), F.array_join("gen", " ")))
                        .otherwise(F.col("p")).alias("generated"), F.size("gen").cast("int").alias("new_tokens"))


def continue_sampled(prompts: DataFrame, table: DataFrame, top_k: int = 50, temperature: float = 0.7, max_new: int = 50,
                     seed: int = 42) -> DataFrame:
    """Each of ``prompts`` continued by its own ``max_new_tokens``, at most ``max_new``. Draws depend on the prompt alone."""
    limit = F.least(F.coalesce(F.col("max_new_tokens"), F.lit(max_new)), F.lit(max_new))
    return sample_continue(prompts, table, max_new=limit, top_k=top_k, temperature=temperature, seed=seed)


def prompt_continue_sampled(spark: SparkSession, root: str, top_k: int = 50, temperature: float = 0.7,
                            max_new: int = 50, seed: int = 42) -> DataFrame:
    """Every prompt continued with a word-pair model of the current reviews."""
    cur = load_current_reviews(spark, root, ["content"])
    return continue_sampled(read_table(spark, root, "prompts"), next_token_table(cur, "content", top_k), top_k, temperature,
                            max_new, seed)


def fit_continuation(texts: DataFrame, text_col: str, name: str, k: int = 50) -> ContinuationModel:
    """The word-pair model ``name``. Its state '' holds the most frequent tokens, for where nothing is known to follow."""
    table = next_token_table(texts, text_col, k)
    words = successor_counts(texts, text_col).groupBy(F.lit("").alias("a"), "b").agg(F.sum("n").alias("n"))
    anywhere = _candidates(top_k_per_group(words, ["a"], [F.col("n").desc(), F.col("b")], k))
    return ContinuationModel({"model_name": name}, {"next": table.union(anywhere)})


def supplied_chat_model(rows: DataFrame, name: str) -> ContinuationModel:
    """A chat model given as (token, next_token, level): a next token weighs 2 to the power of its level.

    An answer begins in the state '' and ends at ``<eot>``.
    """
    counts = rows.select(F.col("token").alias("a"), F.col("next_token").alias("b"),
                         F.pow(F.lit(2), F.col("level")).cast("bigint").alias("n"))
    return ContinuationModel({"model_name": name}, {"next": _candidates(counts)}, {"start": "", "stops": ["<eot>"]})


class ContinuationModel(ModelStage):
    """Documents → one ``document`` annotation: the prompt and its sampled continuation.

    Needs ``idCol``, a unique row key, to carry rows through the decoding rounds.
    """

    kind = "gpt2"

    def with_params(self, params: dict):
        conf = dict(self.conf)
        conf.update(params)
        return ContinuationModel(conf, self.tables, self.values)

    def _transform(self, df: DataFrame) -> DataFrame:
        key = self.conf.get("idCol")
        if not key:
            raise ValueError("the continuation stage needs idCol, a unique row key")
        doc = F.get(F.coalesce(F.col(self.input_col), empty_annotations()), 0)["result"]
        prompts = df.select(key, F.coalesce(doc, F.lit("")).alias("__prompt"))
        sample = bool(self.conf.get("doSample", False))
        out = sample_continue(prompts, self.tables["next"], key=key, text="__prompt",
                              max_new=int(self.conf.get("maxOutputLength", 50)),
                              min_new=int(self.conf.get("minOutputLength", 0)),
                              top_k=int(self.conf.get("topK", 50)) if int(self.conf.get("topK", 50)) > 0 else 1 << 20,
                              temperature=float(self.conf.get("temperature", 1.0)) if sample else 0.0,
                              no_repeat_ngram=int(self.conf.get("noRepeatNgramSize", 2)),
                              seed=int(self.conf.get("seed", 42)), stop_tokens=tuple(self.values.get("stops", ())),
                              start=self.values.get("start"))
        gen = out.select(key, F.array(annotation("document", F.lit(0), F.length("generated") - 1, F.col("generated"),
                                                 F.create_map(F.lit("new_tokens"), F.col("new_tokens").cast("string"))))
                         .alias(self.output_col))
        return df.join(gen, key, "left")


def preset_continue_small(spark: SparkSession, root: str) -> DataFrame:
    """The stored continue_small spec on all prompts, with a model counted on reviews."""
    from loomtext.plans.specs import ModelRegistry, apply_spec, load_spec
    spec = load_spec(spark, read_table(spark, root, "pipeline_specs"), "continue_small")
    for st in spec["stages"]:
        if st["name"].startswith("gpt2"):
            st["params"]["idCol"] = "prompt_id"
            top_k = int(st["params"].get("topK", 50))
    registry = ModelRegistry(spark)
    cur = load_current_reviews(spark, root, ["content"])
    registry.register("lm_small", fit_continuation(cur, "content", "lm_small", top_k))
    prompts = read_table(spark, root, "prompts").select("prompt_id", "text")
    out = apply_spec(prompts, spec, registry)
    return out.select("prompt_id", "text", F.col("generated_text")[0]["result"].alias("generated_text"),
                      F.col("generated_text")[0]["metadata"]["new_tokens"].cast("int").alias("new_tokens"))


def preset_continue_chat(spark: SparkSession, root: str) -> DataFrame:
    """The stored continue_chat spec on role-tagged chat prompts: greedy answers of up to 50 tokens by the chat model."""
    from loomtext.plans.corpus_models import chat_prompts
    from loomtext.plans.specs import ModelRegistry, apply_spec, load_spec
    spec = load_spec(spark, read_table(spark, root, "pipeline_specs"), "continue_chat")
    name = "lm_chat_int4"
    for st in spec["stages"]:
        if st["name"].startswith("llama"):
            st["params"]["idCol"] = "conv_id"
            name = st["params"].get("model_name", name)
    conversations = read_table(spark, root, "conversations")
    registry = ModelRegistry(spark)
    registry.register(name, supplied_chat_model(read_table(spark, root, "chat_model"), name))
    prompts = chat_prompts(conversations).select("conv_id", F.col("prompt").alias("text"))
    out = apply_spec(prompts, spec, registry)
    return out.select("conv_id", F.col("generation")[0]["result"].alias("generation"),
                      F.col("generation")[0]["metadata"]["new_tokens"].cast("int").alias("new_tokens"))


def beam_continue(prompts: DataFrame, table: DataFrame, key: str = "prompt_id", text: str = "text",
                  max_new: int = 50, beam_size: int = 3, top_k: int = 20, stop_tokens: tuple = (),
                  rounds: int | None = None) -> DataFrame:
    """Beam search over the word-pair model: (key, generated, new_tokens, log_prob).

    Each round expands every live hypothesis by its top-k successors, scores
    them by summed log-probability and keeps the ``beam_size`` best per
    prompt (a ranked window over at most beam_size * k rows per prompt).
    A hypothesis ends at a stop token, at ``max_new`` tokens, or at a token
    without successors; the best finished or live hypothesis is returned.
    Probabilities are shares of the table's ``total``; a table without that
    column holds all successors.
    """
    spark = prompts.sparkSession
    checkpoint_root(spark)
    p = prompts.select(key, F.btrim(F.col(text), F.lit(WHITE_SPACE)).alias("p"))
    last = F.lower(F.element_at(F.regexp_extract_all(F.col("p"), F.lit(TOKEN_PATTERN), 0), -1))
    state = p.select(key, "p", F.when(F.length("p") > 0, last).alias("cur"),
                     F.array().cast("array<string>").alias("gen"), F.lit(0.0).alias("logp"),
                     (F.length("p") > 0).alias("live"))
    total = F.col("total") if "total" in table.columns else F.aggregate(
        F.col("cands"), F.lit(0).cast("bigint"), lambda acc, c: acc + c["n"])
    succ = _checked_broadcast(table.select(F.col("a").alias("cur"), F.slice("cands", 1, top_k).alias("cands"),
                                           total.alias("tot")))
    stops = list(stop_tokens)
    rank = Window.partitionBy(key).orderBy(F.col("logp").desc(), F.array_join("gen", " "))
    for step in range(int(rounds if rounds is not None else max_new)):
        active = state.filter(F.col("live") & (F.size("gen") < max_new))
        done = state.filter(~(F.col("live") & (F.size("gen") < max_new)))
        j = active.join(succ, "cur", "left")
        grown = explode_rows(j, [key, "p", "gen", "logp", "tot"], F.col("cands"), "c")
        nxt = grown.select(key, "p", F.col("c.b").alias("cur"), F.concat("gen", F.array("c.b")).alias("gen"),
                           (F.col("logp") + F.log(F.col("c.n") / F.col("tot"))).alias("logp"),
                           (~F.col("c.b").isin(*stops) if stops else F.lit(True)).alias("live"))
        dead_ends = j.filter(F.col("cands").isNull() | (F.size("cands") == 0)).select(
            key, "p", "cur", "gen", "logp", F.lit(False).alias("live"))
        pool = nxt.unionByName(dead_ends).unionByName(done)
        state = pool.withColumn("__r", F.row_number().over(rank)).filter(F.col("__r") <= beam_size).drop("__r")
        kept = state.persist()
        state = kept.checkpoint()
        kept.unpersist()
        if state.filter(F.col("live") & (F.size("gen") < max_new)).limit(1).count() == 0:
            break
    best = state.withColumn("__r", F.row_number().over(rank)).filter(F.col("__r") == 1)
    return best.select(key, F.when(F.size("gen") > 0, F.concat_ws(" ", F.col("p"), F.array_join("gen", " ")))
                       .otherwise(F.col("p")).alias("generated"), F.size("gen").cast("int").alias("new_tokens"),
                       F.col("logp").alias("log_prob"))


def chat_generate(spark: SparkSession, root: str, mode: str = "beam", beam_size: int = 3, top_p: float = 0.9,
                  max_new: int = 30, stop_tokens: tuple = ("###",)) -> DataFrame:
    """Answer each conversation's chat prompt with a word-pair chat model counted on the turns.

    ``mode="beam"`` runs beam search; ``mode="nucleus"`` samples from the
    top-p share of successors with hashed draws. Generation stops at a stop
    token (by default the '#' that opens the next role header).
    """
    from loomtext.plans.corpus_models import chat_prompts
    conversations = read_table(spark, root, "conversations")
    prompts = chat_prompts(conversations).select("conv_id", F.col("prompt").alias("text"))
    stops = tuple(t for s in stop_tokens for t in ([s] + list(s)))
    if mode == "beam":
        # The best beam_size hypotheses never need more than beam_size successors of one token.
        k = max(20, beam_size)
        return beam_continue(prompts, next_token_table(conversations, "text", k, totals=True), key="conv_id",
                             max_new=max_new, beam_size=beam_size, top_k=k, stop_tokens=stops)
    nucleus = nucleus_table(successor_counts(conversations, "text"), top_p)
    out = sample_continue(prompts, nucleus, key="conv_id", max_new=max_new, temperature=1.0, top_k=1 << 20,
                          stop_tokens=stops)
    return out.withColumn("log_prob", F.lit(None).cast("double"))
