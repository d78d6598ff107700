"""Phrases whose words stand together more often than chance would have it, mined per language.

Words are numbered by frequency, so the pairs that occur most fall into few square tiles of a pair table. A tile that a
run of text fills well is counted densely, one cell for each pair; the pairs of all other tiles are sorted and counted as
they are. Frequent pairs are then numbered by frequency in their turn and take the place of the first word, which
counts phrases of three words in the same way.

What a task remembers is bounded. Words and pairs beyond the numbered ones are known by a hash, and a bitmap that never
misses a frequent one keeps most others from being counted at all.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomtext.llm.common import read, stored
from loomtext.llm.shingles import mix

#: Words, and pairs, of each language that have a number; a tile's side; and the bits of the map of frequent ones.
RANKED = 1 << 15
SIDE = 1 << 8
MAP_BITS = 26
#: A tile is counted densely if at least one in so many of its cells would be.
SPARSE = 8
#: Bytes of text cut into words at once, and words held before they are counted.
RUN = 1 << 20
HELD = 1 << 21
#: Distinct words that a Python worker remembers; beyond it they are sent on or forgotten.
WORD_CACHE = 250_000
#: A break between pieces of text: no UTF-8 text holds this byte, and no word has this code.
GAP = b"\xff"
BREAK = np.int64((1 << 63) - 1)
_SIGN = 1 << 63
_CUT = bytes(0xFF if chr(b) in ".,;:!?\n\v\f\r" else b for b in range(256))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Runs of lower-cased words of one language, with a gap after each piece of text. Columns: language, UTF-8 text."""
    texts, sizes = defaultdict(list), Counter()

    def words(lang: str) -> Iterator[tuple[str, list[bytes]]]:
        joined = GAP.join(texts.pop(lang)).lower().translate(_CUT)
        start = sizes[lang] = 0
        while start < len(joined):
            end = joined.find(GAP, start + RUN) + 1 or len(joined)
            yield lang, [*joined[start:end].replace(GAP, b" \xff ").split(), GAP]
            start = end

    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1), strict=True):
            lang, text = lang.as_py(), text.as_py()
            if text:
                texts[lang].append(text)
                sizes[lang] += len(text)
                if sizes[lang] >= RUN:
                    yield from words(lang)
    for lang in list(texts):
        yield from words(lang)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of each language's words, with the key each is known by."""
    counts = defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            del found[GAP]
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(found)), pa.array(found.keys(), pa.binary()).cast(pa.string()),
                pa.array(map(_word_key, found), pa.uint64()).view(pa.int64()), pa.array(found.values(), pa.int64())],
                ["lang", "word", "key", "count"])
        counts.clear()

    for lang, words in _runs(batches):
        counts[lang].update(words)
        if sum(map(len, counts.values())) > WORD_CACHE:
            yield from rows()
    yield from rows()


def _word_key(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit key for each pair of codes."""
    return mix(mix(first.view(np.uint64)) + second.view(np.uint64))


class Frequent:
    """Codes of one language's frequent words or pairs: a rank for the first ones, else a negative hash.

    What is certainly not frequent has the code ``BREAK``, for no frequent phrase holds it.
    """

    def __init__(self, keys: np.ndarray, ranks: np.ndarray, bitmap: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.ranks, self.bitmap = keys[order], ranks[order], bitmap

    def codes(self, keys: np.ndarray) -> np.ndarray:
        held = self.bitmap[(keys >> np.uint64(70 - MAP_BITS)).astype(np.int64)] >> (keys & np.uint64(63)) & np.uint64(1)
        codes = np.where(held == 1, (keys | np.uint64(_SIGN)).view(np.int64), BREAK)
        if len(self.keys):
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            codes = np.where(self.keys[at] == keys, self.ranks[at], codes)
        return codes


def count_tiles(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct pair of codes, the index of one occurrence and the number of all."""
    places, counts = [], []
    ranked = np.flatnonzero((first >= 0) & (second >= 0))
    # At most (RANKED / SIDE) ** 2 = 2 ** 14 tiles.
    tile = (first[ranked] // SIDE * (RANKED // SIDE) + second[ranked] // SIDE).astype(np.uint16)
    ranked = ranked[np.argsort(tile, kind="stable")]
    sizes = np.bincount(tile)
    ends = np.cumsum(sizes)
    dense = np.flatnonzero(sizes * SPARSE >= SIDE * SIDE)
    last = np.empty(SIDE * SIDE, dtype=np.int64)
    for number in dense:
        own = ranked[ends[number] - sizes[number]: ends[number]]
        cell = first[own] % SIDE * SIDE + second[own] % SIDE
        found = np.bincount(cell)
        last[cell] = own
        met = np.flatnonzero(found)
        places.append(last[met])
        counts.append(found[met])
    sparse = np.concatenate([ranked[~np.isin(np.repeat(np.arange(len(sizes)), sizes), dense)],
                             np.flatnonzero((first < 0) | (second < 0))])
    _, at, found = np.unique(pair_keys(first[sparse], second[sparse]), return_index=True, return_counts=True)
    return np.concatenate([*places, sparse[at]]), np.concatenate([*counts, found])


def _phrase_counter(words: dict[str, Frequent], pairs: dict[str, Frequent] | None
                    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Partial counts of two-word phrases as codes of their words; given the frequent pairs, of three-word ones."""
    length = 3 if pairs else 2

    def count(lang: str, codes: np.ndarray) -> pa.RecordBatch:
        prefix, last = codes, codes[1:]
        if pairs:
            prefix = np.full(len(codes) - 1, BREAK)
            at = np.flatnonzero((codes[:-1] != BREAK) & (codes[1:] != BREAK))
            prefix[at] = pairs[lang].codes(pair_keys(codes[at], codes[at + 1]))
            # The last two words must be a frequent pair as well.
            last = np.where(prefix[1:] != BREAK, codes[2:], BREAK)
        at = np.flatnonzero((prefix[:len(last)] != BREAK) & (last != BREAK))
        found, counts = count_tiles(prefix[at], last[at])
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(found), pa.string()), *[pa.array(codes[at[found] + k]) for k in range(length)],
             pa.array(counts.astype(np.int64))], ["lang", *[f"w{k + 1}" for k in range(length)], "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, dict[bytes, int]] = defaultdict(dict)
        held: dict[str, list[np.ndarray]] = defaultdict(list)
        size = 0
        for lang, found in _runs(batches):
            if lang not in words or pairs and lang not in pairs:
                continue  # no frequent ones in this language
            if sum(map(len, known.values())) > WORD_CACHE:
                known.clear()
            own = known[lang]
            new = list(set(found).difference(own))
            codes = words[lang].codes(np.fromiter(map(_word_key, new), np.uint64, len(new)))
            own.update(zip(new, codes.tolist(), strict=True))
            own[GAP] = int(BREAK)
            held[lang].append(np.fromiter(map(own.__getitem__, found), np.int64, len(found)))
            size += len(found)
            if size > HELD:
                yield from (count(name, np.concatenate(runs)) for name, runs in held.items())
                held.clear()
                size = 0
        yield from (count(name, np.concatenate(runs)) for name, runs in held.items())

    return run


def _top(rows: DataFrame) -> DataFrame:
    """The ``RANKED`` most frequent rows (lang, key, count) of each language, numbered from 0."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "key"))
    return rows.select("lang", "key", "count").withColumn("place", place).where(F.col("place") <= RANKED).select(
        "lang", "key", (F.col("place") - 1).cast("long").alias("code"))


def _frequent(rows: DataFrame) -> dict[str, Frequent]:
    """The codes of frequent words or pairs (lang, key, count). Their size is bounded, however many there are."""
    bits = rows.groupBy(F.shiftrightunsigned("key", 70 - MAP_BITS).alias("slot")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(key & 63 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (MAP_BITS - 6), dtype=np.uint64)
    bitmap[bits["slot"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    top = _top(rows).toArrow()
    langs = np.array(top["lang"].to_pylist(), dtype=object)
    keys, codes = top["key"].to_numpy().view(np.uint64), top["code"].to_numpy()
    return {lang: Frequent(keys[langs == lang], codes[langs == lang], bitmap) for lang in set(langs)}


def _counted(docs: DataFrame, words: dict[str, Frequent], pairs: dict[str, Frequent] | None, least: int) -> DataFrame:
    """Phrases (lang, w1, w2 and maybe w3, count) that occur at least ``least`` times."""
    shared = docs.sparkSession.sparkContext.broadcast((words, pairs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _phrase_counter(*shared.value)(batches)

    codes = ["w1", "w2", "w3"][:2 if pairs is None else 3]
    schema = ", ".join(["lang string", *[f"{c} bigint" for c in codes], "count bigint"])
    return docs.mapInArrow(run, schema).groupBy("lang", *codes).agg(F.sum("count").alias("count")).where(
        F.col("count") >= least)


def _keyed_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lang, first, second, count = batch.columns
        keys = pair_keys(first.to_numpy(), second.to_numpy()).view(np.int64)
        yield pa.RecordBatch.from_arrays([lang, pa.array(keys), count], ["lang", "key", "count"])


def _score(a: str, left: str, right: str) -> Column:
    """floor(1000000 * a * a / (left * right)), exact for counts of up to 15 digits."""
    a, left, right = (f"cast({c} as decimal(15, 0))" for c in (a, left, right))
    return F.expr(f"(cast(1000000 as decimal(7, 0)) * {a} * {a}) div ({left} * {right})")


def collocations(docs: DataFrame, least: int = 10, top: int = 2000) -> DataFrame:
    """Each language's best phrases of two and three words: lang, rank, phrase, a, l, r, n and score.

    ``docs`` has ``lang`` (null counts as ``und``) and ``text`` (null counts as empty). Texts end a phrase, and so do
    ``.,;:!?`` and line breaks. ``a`` counts a phrase, ``n`` all words of the language. Of the ways to cut a phrase in two
    the one with the lowest score counts, with ``l`` and ``r`` the counts of its parts. A pair goes if a frequent
    three-word phrase around it makes up half of its occurrences. Repeated rows count each time; a language without
    frequent phrases, or an empty table, gives no rows. Texts may be of any length.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    all_words = stored(docs.mapInArrow(count_words, "lang string, word string, key bigint, count bigint").groupBy(
        "lang", "word", "key").agg(F.sum("count").alias("count")), "word-counts")
    words = all_words.where(F.col("count") >= least)
    codes = _frequent(words)
    pairs = stored(_counted(docs, codes, None, least), "pair-counts")
    pair_codes = _frequent(pairs.mapInArrow(_keyed_pairs, "lang string, key bigint, count bigint"))
    triples = stored(_counted(docs, codes, pair_codes, least), "triple-counts")

    named = stored(words.join(F.broadcast(_top(words)), ["lang", "key"], "left").select(  # RANKED rows a language
        "lang", F.coalesce("code", F.col("key").bitwiseOR(F.lit(-_SIGN))).alias("code"), "word", "count"), "word-codes")

    def word(place: int) -> DataFrame:
        return named.select("lang", F.col("code").alias(f"w{place}"), F.col("word").alias(f"word{place}"),
                            F.col("count").alias(f"f{place}"))

    around = triples.select("lang", "w1", "w2", "count").union(
        triples.select("lang", F.col("w2").alias("w1"), F.col("w3").alias("w2"), "count")).groupBy(
        "lang", "w1", "w2").agg(F.max("count").alias("longer"))
    two = pairs.join(around, ["lang", "w1", "w2"], "left").where("longer is null or 100 * longer < 50 * count").join(
        word(1), ["lang", "w1"]).join(word(2), ["lang", "w2"]).select(
        "lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), F.col("count").alias("a"), F.col("f1").alias("l"),
        F.col("f2").alias("r"), _score("count", "f1", "f2").alias("score"))
    three = triples.join(pairs.withColumnRenamed("count", "f12"), ["lang", "w1", "w2"]).join(
        pairs.select("lang", F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("count").alias("f23")),
        ["lang", "w2", "w3"]).join(word(1), ["lang", "w1"]).join(word(2), ["lang", "w2"]).join(word(3), ["lang", "w3"])
    three = three.withColumn("early", _score("count", "f1", "f23")).withColumn("late", _score("count", "f12", "f3"))
    late = F.col("late") < F.col("early")
    three = three.select(
        "lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), F.col("count").alias("a"),
        F.when(late, F.col("f12")).otherwise(F.col("f1")).alias("l"),
        F.when(late, F.col("f3")).otherwise(F.col("f23")).alias("r"), F.least("early", "late").alias("score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    totals = all_words.groupBy("lang").agg(F.sum("count").alias("n"))
    return two.union(three).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(
        totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 best phrases of each language of the documents."""
    return collocations(read(spark, root, "documents"))
