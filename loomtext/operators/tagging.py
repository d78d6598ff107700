"""Token taggers: one IOB tag per token from a multinomial logistic regression.

Features per token are strings hashed into a sparse vector (MLlib
``HashingTF``): the lower-cased word, its shape, 3-letter prefix and suffix,
the neighbouring words and shapes, and whether a gazetteer phrase starts at
or covers the token (with its type). Fitting is one MLlib estimator over
exploded tokens; tagging explodes tokens, scores them and regroups them in
position order, so a sentence never leaves its task as more than its tokens.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomtext.functions.arrays import explode_rows, posexplode_rows
from loomtext.operators.base import ModelStage

FEATURES = 1 << 16


def shape(word: Column) -> Column:
    s = F.regexp_replace(word, r"\p{Lu}", "X")
    s = F.regexp_replace(s, r"\p{Ll}", "x")
    s = F.regexp_replace(s, r"\p{N}", "d")
    return F.regexp_replace(s, r"(.)\1+", "$1$1")


def token_features(tokens: DataFrame, key: list[str], gaz: DataFrame | None = None, split: str = "regex") -> DataFrame:
    """(key..., pos, feats) from (key..., toks array) rows; one row per token."""
    n = F.size("toks")
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    base = tokens.select(*key, "toks", F.transform("toks", lambda t: F.coalesce(t, F.lit(""))).alias("tk"))
    if gaz is not None:
        base = gazetteer_marks(base, key, gaz, split)
    else:
        base = base.withColumn("gz", F.transform("tk", lambda t: F.lit("")))

    def feats(i):
        w = F.col("tk")[i]
        prev = F.coalesce(F.get(F.col("tk"), i - 1), F.lit("<s>"))
        nxt = F.coalesce(F.get(F.col("tk"), i + 1), F.lit("</s>"))
        return F.array(
            F.concat(F.lit("w="), F.lower(w)), F.concat(F.lit("sh="), shape(w)),
            F.concat(F.lit("p3="), F.lower(F.substring(w, 1, 3))), F.concat(F.lit("s3="), F.lower(F.substring(w, -3, 3))),
            F.concat(F.lit("pw="), F.lower(prev)), F.concat(F.lit("nw="), F.lower(nxt)),
            F.concat(F.lit("psh="), shape(prev)), F.concat(F.lit("nsh="), shape(nxt)),
            F.concat(F.lit("gz="), F.col("gz")[i]),
            F.concat(F.lit("pgz="), F.coalesce(F.get(F.col("gz"), i - 1), F.lit("<s>"))),
            F.concat(F.lit("w|sh="), F.lower(w), F.lit("|"), shape(prev)),
            F.concat(F.lit("s4="), F.lower(F.substring(w, -4, 4))),
            F.concat(F.lit("ppw="), F.lower(F.coalesce(F.get(F.col("tk"), i - 2), F.lit("<s>")))),
            F.concat(F.lit("nnw="), F.lower(F.coalesce(F.get(F.col("tk"), i + 2), F.lit("</s>")))),
            F.concat(F.lit("cap|first="), (w.rlike(r"^\p{Lu}")).cast("string"), F.lit("|"), (i == 0).cast("string")),
            F.concat(F.lit("ngz="), F.coalesce(F.get(F.col("gz"), i + 1), F.lit("</s>"))),
            F.concat(F.lit("sh|nsh="), shape(w), F.lit("|"), shape(nxt)),
            F.lit("bias"))

    rows = explode_rows(base, key, F.transform(idx, lambda i: F.struct(i.alias("pos"), feats(i).alias("feats"))), "x")
    return rows.select(*key, F.col("x.pos").alias("pos"), F.col("x.feats").alias("feats"))


def gazetteer_marks(base: DataFrame, key: list[str], gaz: DataFrame, split: str = "regex") -> DataFrame:
    """Add ``gz``: per token 'B-X'/'I-X' when a gazetteer phrase of type X covers it, else 'O'."""
    from loomtext.plans.corpus_models import phrase_table
    phrases = phrase_table(gaz, split)
    max_len = phrases.agg(F.max("plen")).first()[0] or 1
    n = F.size("tk")
    win = F.transform(F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>")),
                      lambda i: F.struct(i.alias("pos"), F.col("tk")[i].alias("first"),
                                         F.slice("tk", i + 1, max_len).alias("win")))
    windows = explode_rows(base, key, win, "w").select(*key, "w.*")
    cand = windows.join(F.broadcast(phrases) if max_len else phrases, "first") \
                  .filter(F.slice("win", 1, F.col("plen")) == F.col("ptoks"))
    best = cand.groupBy(*key, "pos").agg(F.max_by(F.struct("plen", "entity"), "plen").alias("m"))
    covered = explode_rows(best, key, F.transform(F.sequence(F.lit(0), F.col("m.plen") - 1), lambda j: F.struct(
        (F.col("pos") + j).alias("p"), F.when(j == 0, F.concat(F.lit("B-"), F.col("m.entity")))
        .otherwise(F.concat(F.lit("I-"), F.col("m.entity"))).alias("g"))), "c")
    marks = covered.groupBy(*key, F.col("c.p").alias("p")).agg(F.min("c.g").alias("g"))
    grouped = marks.groupBy(*key).agg(F.map_from_entries(F.collect_list(F.struct("p", "g"))).alias("gm"))
    joined = base.join(grouped, key, "left")
    return joined.withColumn("gz", F.transform("tk", lambda t, i: F.coalesce(F.col("gm")[i], F.lit("O")))).drop("gm")


def with_capitalised_extension(df: DataFrame, toks: str, tags: str) -> DataFrame:
    """A capitalised token tagged 'O' right after an entity token (or a run of such tokens) continues it.

    Linear: every token that is not a capitalised 'O' is an anchor; a run of
    capitalised 'O' tokens takes the type of the anchor just before it,
    found through the prefix count of anchors.
    """
    from loomtext.functions.text import prefix_offsets
    n = F.size(F.col(tags))
    idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    capo, anch, cnt = "__capo", "__anch", "__cnt"
    df = df.withColumn(capo, F.transform(idx, lambda i: F.coalesce(
        (F.col(tags)[i] == "O") & F.col(toks)[i].rlike(r"^\p{Lu}"), F.lit(False))))
    df = df.withColumn(anch, F.filter(idx, lambda i: ~F.col(capo)[i]))
    df = df.withColumn(cnt, prefix_offsets(F.transform(F.col(capo), lambda c: F.when(c, 0).otherwise(1))))

    def fix(t, i):
        k = F.col(cnt)[i]
        anchor_tag = F.get(F.col(tags), F.get(F.col(anch), k - 1))
        extend = F.col(capo)[i] & (k > 0) & F.coalesce(anchor_tag.rlike("^[BI]-"), F.lit(False))
        return F.when(extend, F.concat(F.lit("I-"), F.substr(anchor_tag, F.lit(3)))).otherwise(t)

    fixed = F.when(F.col(tags).isNull(), F.col(tags)).otherwise(F.transform(F.col(tags), fix))
    return df.withColumn(tags, fixed).drop(capo, anch, cnt)


class TokenTaggerModel(ModelStage):
    """Fitted tagger: an MLlib ``PipelineModel`` saved beside its storage reference."""

    kind = "ner_dl"

    def __init__(self, params=None, tables=None, values=None, pipeline: PipelineModel | None = None,
                 gazetteer: DataFrame | None = None):
        super().__init__(params, tables, values)
        self.pipeline = pipeline
        if gazetteer is not None:
            self.tables["gazetteer"] = gazetteer

    def copy(self, extra=None):
        return TokenTaggerModel(dict(self.conf), dict(self.tables), dict(self.values), self.pipeline)

    def with_params(self, params: dict):
        conf = dict(self.conf)
        conf.update(params)
        return TokenTaggerModel(conf, self.tables, self.values, self.pipeline)

    def save(self, path: str, mode: str = "overwrite"):
        super().save(path, mode)
        self.pipeline.write().overwrite().save(f"{path}/pipeline")

    @classmethod
    def load(cls, spark, path: str):
        base = ModelStage.load.__func__(cls, spark, path)
        base.pipeline = PipelineModel.load(f"{path}/pipeline")
        return base

    def _transform(self, df: DataFrame) -> DataFrame:
        """Token annotations → ``named_entity`` annotations (needs ``idCol``, a unique row key)."""
        from loomtext.functions.annotations import annotation, empty_annotations
        key = self.conf.get("idCol")
        if not key:
            raise ValueError("the tagger stage needs idCol, a unique row key")
        cols = self.input_cols
        tok_col = cols[1] if len(cols) > 1 else cols[0]
        if len(cols) > 2 and self.conf.get("storageRef"):
            emb = F.get(F.coalesce(F.col(cols[2]), empty_annotations()), 0)["metadata"]["storage_ref"]
            refs = [r[0] for r in df.select(emb.alias("r")).filter(F.col("r").isNotNull()).limit(1).collect()]
            if refs and refs[0] != self.conf["storageRef"]:
                raise ValueError(f"tagger storage reference {self.conf['storageRef']!r} does not match "
                                 f"the embeddings' {refs[0]!r}")
        toks = F.coalesce(F.col(tok_col), empty_annotations())
        tagged = self.tag(df.select(key, F.transform(toks, lambda a: a["result"]).alias("toks")), [key], "regex")
        joined = df.join(tagged.withColumnRenamed("predicted", "__tags"), key, "left")
        return joined.withColumn(self.output_col, F.zip_with(
            toks, F.coalesce(F.col("__tags"), F.array().cast("array<string>")),
            lambda a, t: annotation("named_entity", a["begin"], a["end"], F.coalesce(t, F.lit("O")), a["metadata"]))
        ).drop("__tags")

    def tag(self, tokens: DataFrame, key: list[str], split: str | None = None) -> DataFrame:
        """(key..., predicted array<string>) from (key..., toks array<string>).

        ``split`` says how the tokens were cut ("space" for given token lists,
        "regex" for pipeline tokens), so gazetteer phrases are cut alike.
        """
        feats = token_features(tokens, key, self.tables.get("gazetteer"), split or self.conf.get("phraseSplit", "regex"))
        scored = self.pipeline.transform(feats)
        labels = self.pipeline.stages[0].labels
        named = IndexToString(inputCol="prediction", outputCol="tag", labels=labels).transform(scored)
        grouped = named.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("pos", "tag"))).alias("pt"))
        raw = F.transform("pt", lambda x: x["tag"])
        # An inside tag that follows 'O' or another type opens its entity.
        fixed = F.transform(raw, lambda t, i: F.when(
            t.startswith("I-") & ((i == 0) | (F.substr(F.get(raw, i - 1), F.lit(3)) != F.substr(t, F.lit(3)))),
            F.concat(F.lit("B-"), F.substr(t, F.lit(3)))).otherwise(t))
        tags = grouped.select(*key, fixed.alias("predicted"))
        out = tokens.select(*key, "toks").join(tags, key, "left")
        if self.conf.get("extendCapitalised", True):
            out = with_capitalised_extension(out, "toks", "predicted")
        return out.select(*key, F.coalesce(F.col("predicted"), F.array().cast("array<string>")).alias("predicted"))


def fit_tagger(sentences: DataFrame, key: list[str], gazetteer: DataFrame | None = None,
               storage_ref: str | None = None, reg: float = 1e-3, max_iter: int = 40,
               split: str = "space") -> TokenTaggerModel:
    """Fit on (key..., toks, tags) rows with one tag per token (tokens cut as ``split`` says)."""
    feats = token_features(sentences.select(*key, "toks"), key, gazetteer, split)
    gold = posexplode_rows(sentences, key, F.col("tags"), "pos", "tag")
    data = feats.join(gold, key + ["pos"]).cache()
    pipe = Pipeline(stages=[StringIndexer(inputCol="tag", outputCol="label", stringOrderType="alphabetAsc"),
                            HashingTF(inputCol="feats", outputCol="features", numFeatures=FEATURES),
                            LogisticRegression(maxIter=max_iter, regParam=reg, family="multinomial")])
    fitted = pipe.fit(data)
    # Scoring needs no label column, so keep the indexer only for its labels.
    return TokenTaggerModel({"storageRef": storage_ref, "phraseSplit": split}, {}, {"labels": fitted.stages[0].labels},
                            PipelineModel(stages=[fitted.stages[0]] + fitted.stages[1:]), gazetteer)
