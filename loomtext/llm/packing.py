"""Best-fit packing of tokenized documents into fixed-length sequences.

How documents pack depends on their lengths alone, and there are at most ``capacity`` different lengths. The packing is
therefore planned on a histogram of lengths, in runs of equal documents, and the plan is joined back to the documents.
Pieces above a third of a sequence go at most two to a sequence and are matched greedily, longest first; shorter ones
then go where they leave the smallest gap.
"""

from __future__ import annotations

import hashlib
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loomtext.llm.common import read, stored, tokenizer_file

CAPACITY = 2048
END = (0).to_bytes(4, "little")
#: Pieces of one length are numbered in so many parts at once.
PARTS = 64
#: Distinct words whose ids a Python worker remembers; beyond it the memory is cleared.
WORD_CACHE = 1_000_000
_WORDS: dict[bytes, WordIds] = {}


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies: itself, or the next from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordIds:
    """Token ids (little-endian 32-bit) of words between spaces, for a vocabulary whose tokens never cross a space.

    The vocabulary writes its word ends into its tokens and has lower case only. Words of Latin letters are therefore
    encoded with the faster rank encoder, with the capital A as word end and the capital B between words. All others
    go through the vocabulary's own tokenizer.
    """

    PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    OTHER = regex.compile("[^\x01-\x1b\x21-\x7e\xa1-\u012f\u0131-\u024f]")

    def __init__(self, vocabulary: bytes):
        self.known: dict[str, bytes] = {"": b""}
        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        letters, ranks = _byte_letters(), {}
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            if token not in special:
                body = token.removesuffix("</w>")
                ranks[bytes(letters[c] for c in body) + b"A" * (body != token)] = number
        self.fast = tiktoken.Encoding("words", pat_str="[^AB]+A|B", mergeable_ranks=ranks, special_tokens={})
        self.between = ranks[b"B"]

    def _learn(self, words: set[str]) -> None:
        other = [w for w in words if self.OTHER.search(w)]
        for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False), strict=True):
            self.known[word] = np.array(found.ids, dtype="<u4").tobytes()
        plain = list(words.difference(other))
        if not plain:
            return
        marked = "B".join(["".join([piece + "A" for piece in self.PIECES.findall(word)]) if not word.isalpha()
                           else word + "A" for word in map(str.lower, plain)])
        ids = np.array(self.fast.encode_ordinary(marked), dtype="<u4")
        ends = np.append(np.flatnonzero(ids == self.between), len(ids)).tolist()
        raw, start = ids.tobytes(), 0
        for word, end in zip(plain, ends, strict=True):
            self.known[word] = raw[4 * start: 4 * end]
            start = end + 1

    def encode(self, texts: list[str], together: int = 64) -> Iterator[bytes]:
        """The ids of each text; the new words of some texts at a time are encoded together."""
        for at in range(0, len(texts), together):
            split = [text.replace("\n", " ").split(" ") for text in texts[at: at + together]]
            if len(self.known) > WORD_CACHE:
                self.known = {"": b""}
            self._learn(set().union(*split).difference(self.known))
            for words in split:
                yield b"".join(map(self.known.__getitem__, words))


def word_ids(vocabulary: bytes) -> WordIds:
    """The word memory of a vocabulary, one per process."""
    digest = hashlib.sha256(vocabulary).digest()
    if digest not in _WORDS:
        _WORDS[digest] = WordIds(vocabulary)
    return _WORDS[digest]


def pieces(docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY, key: str = "doc_id",
           text: str = "text") -> DataFrame:
    """One row per piece of a document: its ids, with id 0 at the document's end, cut only where they exceed
    ``capacity``. A null text counts as an empty one and is the single id 0."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, step = word_ids(shared.value), 4 * capacity
        for batch in batches:
            rows, piece, start, length, crc = [], [], [], [], []
            for row, ids in enumerate(known.encode([x or "" for x in batch.column(1).to_pylist()])):
                ids += END
                for number, at in enumerate(range(0, len(ids), step)):
                    part = ids[at: at + step]
                    rows.append(row)
                    piece.append(number)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                 *[pa.array(x, pa.int64()) for x in (start, length, crc)]],
                ["key", "piece", "start", "length", "ids_crc32"])

    kind = dict(docs.dtypes)[key]
    return docs.select(key, text).mapInArrow(
        run, f"key {kind}, piece int, start bigint, length bigint, ids_crc32 bigint").withColumnRenamed("key", key)


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Runs (length, first number, how many, first sequence, offset) that place all pieces of each length.

    Piece ``first number + i`` of that length goes to sequence ``first sequence + i`` at ``offset``.
    """
    left = {n: c for n, c in counts.items() if c}
    used = dict.fromkeys(left, 0)
    runs: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: groups (first sequence, how many)
    open_gaps: list[int] = []
    sequences = 0

    def put(length: int, many: int, sequence: int, gap: int) -> None:
        runs.append((length, used[length], many, sequence, capacity - gap))
        used[length] += many
        left[length] -= many

    def leave(gap: int, sequence: int, many: int) -> None:
        if gap not in gaps:
            gaps[gap] = []
            insort(open_gaps, gap)
        gaps[gap].append((sequence, many))

    lengths = sorted(left, reverse=True)
    large = [n for n in lengths if 3 * n > capacity]
    for first in large:
        while left[first]:
            second = next((n for n in large if n <= min(first, capacity - first) and left[n] > (n == first)), None)
            many = left[first] if second is None else left[first] // 2 if second == first else min(
                left[first], left[second])
            put(first, many, sequences, capacity)
            if second is not None:
                put(second, many, sequences, capacity - first)
            leave(capacity - first - (second or 0), sequences, many)
            sequences += many
    for length in lengths[len(large):]:
        while left[length]:
            at = bisect_left(open_gaps, length)
            if at == len(open_gaps):
                many = max(1, left[length] // (capacity // length))
                leave(capacity, sequences, many)
                sequences += many
                continue
            gap = open_gaps[at]
            sequence, room = gaps[gap].pop()
            many = min(left[length], room)
            if many < room:
                gaps[gap].append((sequence + many, room - many))
            if not gaps[gap]:
                del gaps[gap], open_gaps[at]
            put(length, many, sequence, gap)
            leave(gap - length, sequence, many)
    return runs


def pack(docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY, key: str = "doc_id",
         text: str = "text") -> DataFrame:
    """Every piece with its ``sequence_id`` and ``offset``; sequences are filled gapless from 0.

    Repeated rows are packed each for itself; an empty table gives an empty result.
    """
    cut = stored(pieces(docs, vocabulary, capacity, key, text).withColumn(
        "part", F.pmod(F.xxhash64(key, "piece"), F.lit(PARTS)).cast("int")), "pieces")
    counts = cut.groupBy("length", "part").count()  # at most capacity * PARTS rows
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = docs.sparkSession.createDataFrame(
        plan(histogram, capacity),
        "run_length bigint, first_number bigint, many bigint, first_sequence bigint, offset bigint")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_in_part"))
    place = F.row_number().over(Window.partitionBy("length", "part").orderBy(key, "piece", "ids_crc32")) - 1
    numbered = cut.withColumn("place", place).join(F.broadcast(firsts), ["length", "part"]).withColumn(
        "number", F.col("first_in_part") + F.col("place"))
    step = F.col("number") - F.col("first_number")
    return numbered.join(
        F.broadcast(runs), (F.col("length") == F.col("run_length")) & (step >= 0) & (step < F.col("many"))).select(
            key, "piece", "start", "length", "ids_crc32", (F.col("first_sequence") + step).alias("sequence_id"),
            "offset")


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack(read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json", tokenizers))
