"""Language identification by piece probabilities, summed over all ways to cut a word into pieces.

The pieces are those of a fixed public byte vocabulary. Each language has a probability for every piece, counted over
all its training texts. A word's likelihood is the sum over all its segmentations, found by the forward algorithm, and a
text's is the product over its words.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomtext.llm.common import read, tokenizer_file
from loomtext.llm.tokens import encoder

#: Added to every piece count.
SMOOTHING = 0.1
#: New words are scored together up to about so many bytes.
TOGETHER = 1 << 18
WORD_CACHE = 1_000_000
UNKNOWN = "und"
_BASE = np.uint64(1_099_511_628_211)


def fold(key: Column, folds: int) -> Column:
    """A row's fold by the checksum of its id written as text."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(folds))


def piece_counts(docs: DataFrame, ranks: bytes, label: str = "lang", text: str = "text") -> DataFrame:
    """How often each piece occurs in the texts of each language: (label, piece, n)."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, counts = encoder(shared.value), {}
        for batch in batches:
            for lang, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if lang not in counts:
                    counts[lang] = np.zeros(enc.n_vocab, dtype=np.int64)
                ids = enc.encode_ordinary(value.as_py())
                counts[lang] += np.bincount(ids, minlength=enc.n_vocab)
        for lang, found in counts.items():
            seen = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(found[seen])],
                ["label", "piece", "n"])

    known = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(F.col(label).cast("string"), text)
    return known.mapInArrow(run, "label string, piece int, n bigint").groupBy("label", "piece").agg(
        F.sum("n").alias("n"))


class PieceModel:
    """Piece probabilities of some languages, and the forward algorithm over them."""

    def __init__(self, ranks: bytes, langs: list[str], counts: np.ndarray):
        """``counts`` has a row per rank of the vocabulary and a column per language."""
        table = [(base64.b64decode(token), int(rank)) for token, rank in map(bytes.split, ranks.splitlines())]
        self.langs = langs
        self.share = np.log(counts + SMOOTHING) - np.log((counts + SMOOTHING).sum(axis=0))
        # By length: hashes of all beginnings of pieces, and the piece that ends there or -1.
        self.beginnings: list[tuple[np.ndarray, np.ndarray]] = []
        found: list[dict[int, int]] = [{} for _ in range(max((len(token) for token, _ in table), default=0))]
        for token, rank in table:
            value = 0
            for at, byte in enumerate(token):
                value = (value * int(_BASE) + byte + 1) % (1 << 64)
                found[at].setdefault(value, -1)
            found[len(token) - 1][value] = rank
        for pieces in found:
            hashes = np.fromiter(pieces, dtype=np.uint64, count=len(pieces))
            order = np.argsort(hashes)
            self.beginnings.append((hashes[order], np.fromiter(pieces.values(), np.int64, len(pieces))[order]))
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, len(langs)))

    def _pieces(self, content: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every piece inside the words that ``content`` joins: its first byte's place, the place after it, its rank."""
        coded = content.astype(np.uint64) + np.uint64(1)
        room = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(content))  # bytes from each place to its word's end
        at, value = np.arange(len(content)), np.zeros(len(content), dtype=np.uint64)
        starts, ends, ranks = [], [], []
        for length, (hashes, pieces) in enumerate(self.beginnings, 1):
            fits = room[at] >= length
            at, value = at[fits], value[fits]
            value = value * _BASE + coded[at + length - 1]
            found = np.minimum(np.searchsorted(hashes, value), len(hashes) - 1)
            goes_on = hashes[found] == value
            at, value, rank = at[goes_on], value[goes_on], pieces[found[goes_on]]
            whole = rank >= 0
            starts.append(at[whole])
            ends.append(at[whole] + length)
            ranks.append(rank[whole])
        return np.concatenate(starts), np.concatenate(ends), np.concatenate(ranks)

    def forward(self, words: list[bytes]) -> np.ndarray:
        """Log-likelihood of each non-empty word in each language.

        The sums are kept as logarithms, so they stay finite however long a word is and however many texts were counted.
        Where no piece bridges two neighbouring bytes, the likelihood is a product of both sides; these parts are summed
        side by side. Every single byte is a piece.
        """
        sizes = np.array([len(w) for w in words])
        content = np.frombuffer(b"".join(words), dtype=np.uint8)
        count = len(content)
        start, end, rank = self._pieces(content, sizes)
        bridged = np.cumsum(np.bincount(start + 1, minlength=count + 1) - np.bincount(end, minlength=count + 1))
        firsts = np.flatnonzero(bridged[:count] == 0)
        first = np.repeat(firsts, np.diff(firsts, append=count))[start]  # where each piece's part begins
        order = np.lexsort((end, end - first))
        start, end, rank, first = start[order], end[order], rank[order], first[order]
        before = np.where(start == first, count, start - 1)
        heads = np.flatnonzero(np.diff(end, prepend=-1))  # pieces that end at one place lie together
        steps = np.searchsorted((end - first)[heads], np.arange(1, int((end - first)[-1]) + 2))
        bounds = np.append(heads, len(end))
        sums = np.zeros((count + 1, len(self.langs)))  # up to and with each byte; the last row stands for a part's begin
        for low, high in zip(steps[:-1].tolist(), steps[1:].tolist(), strict=True):
            here = slice(bounds[low], bounds[high])
            ways, groups = sums[before[here]] + self.share[rank[here]], heads[low:high] - bounds[low]
            top = np.maximum.reduceat(ways, groups)
            ways = np.exp(ways - np.repeat(top, np.diff(bounds[low: high + 1]), axis=0))
            sums[end[heads[low:high]] - 1] = top + np.log(np.add.reduceat(ways, groups))
        parts = sums[np.append(firsts[1:], count) - 1]
        return np.add.reduceat(parts, np.searchsorted(firsts, np.cumsum(sizes) - sizes))

    def _learn(self, words: list[str]) -> None:
        raw = [(" " + word).encode() for word in words]
        places = np.cumsum([len(r) for r in raw]) // TOGETHER
        cuts = [0, *(np.flatnonzero(np.diff(places)) + 1).tolist(), len(raw)]
        scores = [self.forward(raw[a:b]) for a, b in zip(cuts, cuts[1:])]
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        self.scores = np.vstack([self.scores, *scores])

    def predict(self, texts: list[str | None], together: int = 256) -> Iterator[tuple[str, float]]:
        """The likeliest language of each text and its probability; ``und`` and 0 for a text without letters."""
        for at in range(0, len(texts), together):
            split = [(text or "").split() for text in texts[at: at + together]]
            if len(self.known) > WORD_CACHE:
                self.known, self.scores = {}, self.scores[:0]
            new = list(set().union(*split).difference(self.known))
            if new and self.langs:
                self._learn(new)
            for words in split:
                if not self.langs or not any(c.isalpha() for word in words for c in word):
                    yield UNKNOWN, 0.0
                    continue
                rows = np.fromiter(map(self.known.__getitem__, words), dtype=np.int64, count=len(words))
                total = self.scores[rows].sum(axis=0)
                best = int(total.argmax())
                yield self.langs[best], float(1 / np.exp(total - total[best]).sum())


def fit(docs: DataFrame, ranks: bytes, label: str = "lang", text: str = "text") -> PieceModel:
    """A model from all labelled texts. Only counts come to the driver: one per language and piece at most."""
    rows = piece_counts(docs, ranks, label, text).toPandas()
    langs = sorted(rows["label"].unique())
    counts = np.zeros((encoder(ranks).n_vocab, len(langs)))
    counts[rows["piece"], np.searchsorted(langs, rows["label"]) if langs else []] = rows["n"]
    return PieceModel(ranks, langs, counts)


def detect(docs: DataFrame, model: PieceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, ``lang_pred`` and ``score``. Only the text is read."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shared.value.predict(batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], ["key", "lang_pred", "score"])

    kind = dict(docs.dtypes)[key]
    return docs.select(key, text).mapInArrow(
        run, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)


def document_languages(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """The language of every document, learnt from three of four folds of the documents."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    model = fit(docs.where(F.coalesce(fold(F.col("doc_id"), 4), F.lit(0)) != 2),
                tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers))
    found = detect(docs, model)
    return found.select("doc_id", F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False)).alias("held_out"),
                        "lang_pred", "score")
