"""Spelling correction of token annotations by the words around them.

The model holds how often each word and each pair of neighbours occurs. A word it does not know may stand for any of the
closest known words, so a text becomes a lattice, and the likeliest path through it gives the corrections. Two wrong
words in a row are thus settled together.
"""

from __future__ import annotations

from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomtext.functions.annotations import results
from loomtext.functions.arrays import explode_rows
from loomtext.functions.lookup import DEFAULT_MAX_BROADCAST_ROWS, look_up
from loomtext.functions.text import TOKEN_PATTERN
from loomtext.functions.vectorised import arrow_function
from loomtext.operators.base import ModelStage
from loomtext.session import stored

OPTIONS = "array<struct<word:string,count:bigint>>"
#: How many pairs the general frequency of a word counts for, beside the pairs that were seen.
PRIOR = 1.0


def deletion_keys(word, max_deletes: int = 2):
    """The word and every string made by deleting 1..max_deletes of its code points."""
    n = F.length(word)
    one = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                      lambda i: F.concat(F.substring(word, 1, i - 1), F.substring(word, i + 1, F.length(word))))
    keys = F.array_union(F.array(word), F.when(n >= 1, one).otherwise(F.array().cast("array<string>")))
    if max_deletes >= 2:
        two = F.flatten(F.transform(one, lambda w: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(w), F.lit(1))),
            lambda i: F.concat(F.substring(w, 1, i - 1), F.substring(w, i + 1, F.length(w))))))
        keys = F.array_union(keys, F.when(n >= 2, two).otherwise(F.array().cast("array<string>")))
    return keys


def spell_candidates(counts: DataFrame, min_count: int = 3, max_distance: int = 2) -> DataFrame:
    """(word, cand, cand_count, distance) for the words below ``min_count`` of (word, count) rows.

    Candidates come from the symmetric-delete scheme: two words within edit
    distance d share a string reachable by at most d deletions from each,
    so an equi-join on deletion keys finds every candidate exactly; each
    pair is then checked with ``levenshtein``.
    """
    vocab = counts.filter(F.col("count") >= min_count)
    rare = counts.filter(F.col("count") < min_count)
    v_keys = explode_rows(vocab, [F.col("word").alias("cand"), F.col("count").alias("cand_count")],
                          deletion_keys(F.col("word"), max_distance), "key")
    r_keys = explode_rows(rare, ["word"], deletion_keys(F.col("word"), max_distance), "key")
    pairs = r_keys.join(v_keys, "key").select("word", "cand", "cand_count").dropDuplicates(["word", "cand"])
    return pairs.withColumn("distance", F.levenshtein("word", "cand")).filter(F.col("distance") <= max_distance)

def likeliest(options: list[list[tuple[str, int]] | None], seen: dict[tuple[str, str], int], total: int) -> list[str | None]:
    """One word for each place of ``options``, which lists (word, count) or is None where no known word fits.

    A word follows another with its share of that word's pairs, smoothed by its share of all ``total`` words; nothing is
    known about what follows an unknown one. Among equally likely paths, the options listed first are taken.
    """
    def step(last: str | None, times: int, word: str | None, count: int) -> float:
        return 0.0 if word is None else log((seen.get((last, word), 0) + PRIOR * count / total) / (times + PRIOR))

    before = {None: (0.0, 0)}
    trail = []
    for place in options:
        place = place or [(None, 0)]
        came_from, now = {}, {}
        for word, count in place:
            if len(before) == len(place) == 1:  # no choice, so the likelihood so far no longer matters
                came_from[word], now[word] = next(iter(before)), (0.0, count)
                continue
            value, last = max(((value + step(last, times, word, count), last) for last, (value, times) in before.items()),
                              key=lambda x: x[0])
            came_from[word], now[word] = last, (value, count)
        trail.append(came_from)
        before = now
    word = max(before, key=lambda w: before[w][0])
    path = []
    for came_from in reversed(trail):
        path.append(word)
        word = came_from[word]
    return path[::-1]


def _neighbours(options: Column) -> Column:
    """The pairs "a b" of options at neighbouring places, where there is a choice."""
    rest = F.greatest(F.size(options) - 1, F.lit(0))
    none = F.array().cast("array<string>")
    return F.flatten(F.zip_with(F.slice(options, 1, rest), F.slice(options, 2, rest), lambda a, b: F.when(
        F.size(a) * F.size(b) > 1, F.flatten(F.transform(a, lambda x: F.transform(
            b, lambda y: F.concat_ws(" ", x["word"], y["word"]))))).otherwise(none)))


class SpellingModel(ModelStage):
    """Replace each unknown word of a token column by the known word that fits best.

    Only words of letters are corrected, up to two edits away and only to the closest known words; a first capital
    stays. Known words, numbers, marks and words with nothing close stay as they are. Null tokens stay null.
    """

    kind = "spell_checker"

    def with_params(self, params: dict):
        return SpellingModel({**self.conf, **params}, self.tables, self.values)

    def options(self, tokens: DataFrame) -> DataFrame:
        """(token, options) for the known words and for those of ``tokens`` (token) that have close ones."""
        words = self.tables["words"]
        unknown = tokens.where(F.col("token").rlike(r"^\p{L}+$")).select(F.col("token").alias("word")).distinct().join(
            words, "word", "left_anti").withColumn("count", F.lit(0).cast("bigint"))
        found = spell_candidates(words.unionByName(unknown), 1, int(self.p("maxDistance", 2)))
        by_distance = found.groupBy("word", "distance").agg(F.collect_list(F.struct("cand_count", "cand")).alias("near"))
        closest = by_distance.groupBy("word").agg(F.min_by("near", "distance").alias("near"))
        ranked = F.array_sort("near", lambda x, y: F.when(x["cand_count"] != y["cand_count"], F.when(
            x["cand_count"] > y["cand_count"], -1).otherwise(1)).when(x["cand"] < y["cand"], -1).otherwise(1))
        return words.select(F.col("word").alias("token"), F.array(F.struct("word", "count")).cast(OPTIONS).alias("options")) \
            .unionByName(closest.select(F.col("word").alias("token"), F.transform(ranked, lambda x: F.struct(
                x["cand"].alias("word"), x["cand_count"].alias("count"))).cast(OPTIONS).alias("options")))

    def _transform(self, df: DataFrame) -> DataFrame:
        most = int(self.p("maxBroadcastRows", DEFAULT_MAX_BROADCAST_ROWS))
        annotations = F.col(self.input_col)
        lowered = F.transform(results(annotations), F.lower)
        options = stored(self.options(explode_rows(df, [], lowered, "token")), "spelling-options")
        df = look_up(df, lowered, options, "token", "options", "options__spelling", most)
        df = df.withColumn("pairs__spelling", _neighbours(F.col("options__spelling")))
        df = look_up(df, F.col("pairs__spelling"), self.tables["pairs"], "pair", "count", "seen__spelling", most)
        total = self.values["total"]

        def choose(places: pa.Array, pairs: pa.Array, counts: pa.Array) -> pa.Array:
            chosen = []
            for row, keys, found in zip(places.to_pylist(), pairs.to_pylist(), counts.to_pylist()):
                seen = {tuple(k.split(" ")): n for k, n in zip(keys or (), found or ()) if n}
                chosen.append(None if row is None else likeliest(
                    [place and [(o["word"], o["count"]) for o in place] for place in row], seen, total))
            return pa.array(chosen, pa.list_(pa.string()))

        df = df.withColumn("chosen__spelling", arrow_function(choose, "array<string>")(
            "options__spelling", "pairs__spelling", "seen__spelling"))

        def corrected(a: Column, word: Column) -> Column:
            first = F.substring(a["result"], 1, 1)
            capital = F.when(first != F.lower(first), F.concat(F.upper(F.substring(word, 1, 1)), F.substring(
                word, 2, F.length(word)))).otherwise(word)
            return a.withField("result", F.when(word.isNull() | (word == F.lower(a["result"])), a["result"]).otherwise(capital))

        return df.withColumn(self.output_col, F.zip_with(annotations, "chosen__spelling", corrected)).drop(
            "options__spelling", "pairs__spelling", "seen__spelling", "chosen__spelling")


def fit_spelling(texts: DataFrame, text_col: str, name: str = "spelling", min_count: int = 3) -> SpellingModel:
    """Known words are those of letters that occur at least ``min_count`` times; pairs are neighbours that are both known."""
    tokens = F.transform(F.regexp_extract_all(text_col, F.lit(TOKEN_PATTERN), F.lit(0)), F.lower)
    low = texts.select(tokens.alias("low"))
    words = explode_rows(low, [], F.col("low"), "word").where(F.col("word").rlike(r"^\p{L}+$")).groupBy("word").agg(
        F.count("*").alias("count")).where(F.col("count") >= min_count)
    words = stored(words, "spelling-words")
    rest = F.greatest(F.size("low") - 1, F.lit(0))
    beside = explode_rows(low, [], F.zip_with(F.slice("low", 1, rest), F.slice("low", 2, rest), lambda a, b: F.struct(
        a.alias("a"), b.alias("b"))), "p").groupBy("p.a", "p.b").agg(F.count("*").alias("count"))
    known = words.select("word")
    pairs = beside.join(known.withColumnRenamed("word", "a"), "a", "left_semi").join(
        known.withColumnRenamed("word", "b"), "b", "left_semi")
    total = words.agg(F.sum("count")).first()[0] or 1
    return SpellingModel({"model_name": name}, {"words": words, "pairs": pairs.select(
        F.concat_ws(" ", "a", "b").alias("pair"), "count")}, {"total": total})
