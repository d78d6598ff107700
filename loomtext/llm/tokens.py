"""Byte-level BPE of whole texts as a tree reduction: halves are encoded apart and joined at their border.

Between a character that is no white space and a following white space every split of the text begins a new piece, so
tokens never cross that place and what stands on either side cannot change them. Two encoded halves are therefore joined
by encoding anew only the window between the nearest such places around their border; all tokens outside it stay. The
window grows outwards until it finds them, or takes in the whole half where a run has none.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from loomtext.llm.common import read, tokenizer_file

#: The public split pattern of the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts up to so many characters are encoded in one go.
LEAF = 1 << 14
#: White space after other text. Only characters that the pattern's own \s knows too.
_SEAM = re.compile(r"(?<=[^\s\x1c-\x1f\x85])[ \n\t\r]")
_ENCODERS: dict[bytes, tiktoken.Encoding] = {}


def encoder(ranks: bytes) -> tiktoken.Encoding:
    """The encoder of a rank file's content, built once per process."""
    digest = hashlib.sha256(ranks).digest()
    if digest not in _ENCODERS:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _ENCODERS[digest] = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    return _ENCODERS[digest]


def _last_seam(text: str, start: int, end: int) -> int:
    """The last place in ``text[start:end]`` where a piece must begin; ``start`` if there is none."""
    width = 64
    while True:
        low = max(start, end - width)
        found = [m.start() for m in _SEAM.finditer(text, low, end)]
        if found or low == start:
            return found[-1] if found else start
        width *= 4


def _first_seam(text: str, start: int, end: int) -> int:
    """The first place after ``start`` where a piece must begin; ``end`` if there is none."""
    found = _SEAM.search(text, start + 1, end)
    return found.start() if found else end


def encode(text: str, enc: tiktoken.Encoding, leaf: int = LEAF) -> np.ndarray:
    """The token ids of ``text``, the same as one encoding of the whole."""
    def reduce(start: int, end: int) -> np.ndarray:
        if end - start <= leaf:
            return np.array(enc.encode_ordinary(text[start:end]), dtype="<u4")
        border = (start + end) // 2
        left, right = reduce(start, border), reduce(border, end)
        low, high = _last_seam(text, start, border), _first_seam(text, border, end)
        stale_left = len(enc.encode_ordinary(text[low:border]))
        stale_right = len(enc.encode_ordinary(text[border:high]))
        window = np.array(enc.encode_ordinary(text[low:high]), dtype="<u4")
        return np.concatenate([left[:len(left) - stale_left], window, right[stale_right:]])

    return reduce(0, len(text))


def decode(ids: np.ndarray, enc: tiktoken.Encoding, leaf: int = LEAF) -> bytes:
    """The bytes of ``ids``, joined up the same kind of tree."""
    if len(ids) <= leaf:
        return enc.decode_bytes(ids.tolist())
    half = len(ids) // 2
    return decode(ids[:half], enc, leaf) + decode(ids[half:], enc, leaf)


def token_digests(docs: DataFrame, ranks: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: the number of tokens, a digest of the ids (little-endian 32-bit) and one of the decoded bytes.

    A null text counts as an empty one, which has no tokens. Repeated rows are encoded each for itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(shared.value)
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for value in batch.column(1):
                ids = encode(value.as_py() or "", enc)
                counts.append(len(ids))
                ids_sha.append(hashlib.sha256(ids.tobytes()).hexdigest())
                text_sha.append(hashlib.sha256(decode(ids, enc)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()),
                 pa.array(text_sha, pa.string())], ["key", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = dict(docs.dtypes)[key]
    return docs.select(key, text).mapInArrow(
        run, f"key {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string").withColumnRenamed("key", key)


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of all documents with the many-language byte vocabulary."""
    return token_digests(read(spark, root, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers))
