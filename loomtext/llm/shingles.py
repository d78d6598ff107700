"""Word-shingle sets as sorted 64-bit hashes, and block keys that no similar pair can avoid sharing.

Two sets with Jaccard similarity of at least ``t`` differ in at most ``d`` shingles, where ``d`` follows from their
sizes. Cut the hash range into more than ``d`` blocks: at least one block then holds the same shingles in both sets.
A hash of each block's content is therefore an exact candidate key, and unlike single shingles it stays selective when
many documents quote the same passage.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xC2B2AE3D27D4EB4F)
#: Small enough that its product with a size class stays within 64 bits.
_SALT = np.uint64(0x51F2ED3BA1C97)
_EMPTY = np.empty(0, dtype=np.uint64)
#: Distinct words remembered per Python worker; beyond it the memory is cleared.
WORD_CACHE = 500_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > WORD_CACHE:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()


def mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: near-uniform bits from any 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX2
    return values ^ (values >> np.uint64(32))


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of the ``n``-word shingles of ``text``, with A-Z lower-cased.

    Words are runs without ASCII white space. A text of fewer than ``n`` words is one shingle; no words, no shingles.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return _EMPTY
    hashes = np.fromiter(map(_HASHES.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(n, len(words))
    rolled = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        rolled = mix(rolled + hashes[k: len(hashes) - width + 1 + k])
    return np.unique(rolled)


@lru_cache(maxsize=64)
def size_classes(threshold_pct: int, largest: int) -> np.ndarray:
    """Upper set sizes of the classes: partners of a set lie in its own class or a neighbouring one."""
    tops = [1]
    while tops[-1] < largest:
        tops.append(max(tops[-1] + 1, -(-tops[-1] * 100 // threshold_pct)))
    return np.array(tops)


def _blocks(shingles: np.ndarray, blocks: int, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the shingles in each of ``blocks`` equal hash ranges, and which of them are empty."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles + _MIX))])
    starts = np.arange(blocks, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // blocks)
    edges = np.concatenate([np.searchsorted(shingles, starts), [len(shingles)]])
    content = np.diff(sums[edges]) + np.arange(blocks, dtype=np.uint64) * _MIX2 + np.uint64(salt) * _SALT
    return mix(content), np.diff(edges) == 0


def block_keys(shingles: np.ndarray, threshold_pct: int, common: np.ndarray = _EMPTY) -> np.ndarray:
    """Candidate keys of one set: any two sets at or above the threshold share at least one.

    A set gives keys for its own size class and for the next one, where it can be the smaller partner. ``common`` holds
    sorted shingles that many documents share; taking the same shingles out of two sets never makes them differ more,
    so the guarantee stands, and quoted passages no longer make keys. An empty block says nothing, so spare blocks are
    cut and the empty ones are left out. A set with too many empty blocks for that also gives the keys of its whole
    content, which it shares with its partners of the same kind.
    """
    if not len(shingles):
        return _EMPTY
    tops = size_classes(threshold_pct, 1 << (len(shingles).bit_length() + 1))
    own = int(np.searchsorted(tops, len(shingles)))
    rest = shingles
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        rest = shingles[common[at] != shingles]
    keys = []
    for size_class in (own, own + 1):
        differ = 2 * int(tops[size_class]) * (100 - threshold_pct) // (100 + threshold_pct)
        spare = 1 + (differ + 7) // 8
        for salt, content in ((2 * size_class, rest), (2 * size_class + 1, shingles)):
            found, empty = _blocks(content, differ + spare, salt)
            keys.append(found[~empty])
            if empty.sum() < spare:
                break
        else:
            keys.append(found[empty])
    return np.unique(np.concatenate(keys))
