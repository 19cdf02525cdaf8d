"""Hashes of words and of runs of words, and a filter over them.

Runs are told apart by 64-bit hashes; two different runs of one comparison
agree by chance about once in 10^19 pairs.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.text import written

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
FILTER_BITS = 2**20, 2**30  # least and most: 128 KB to 128 MB
BUCKET_BITS = 32_768  # of Spark's bitmap functions


def digest(value: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(value, digest_size=8).digest(), "little")


class WordHashes(dict):
    """64-bit hash per word, remembered while the vocabulary stays small."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = digest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the information of all bits over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Runs:
    """Hashes of any runs of one text's words, from one pass of running sums."""

    def __init__(self, words: np.ndarray) -> None:
        n = len(words)
        up = np.full(n + 1, BASE, np.uint64)
        down = np.full(n + 1, INVERSE, np.uint64)
        up[0] = down[0] = 1
        np.cumprod(up, out=up)
        self.down = np.cumprod(down)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(words * up[:n], out=self.sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of words ``start`` to ``end`` (exclusive), pair by pair."""
        length = (end - start).astype(np.uint64)
        return mix((self.sums[end] - self.sums[start]) * self.down[start] + length)

    def windows(self, length: int) -> np.ndarray:
        """Hash of every run of ``length`` words."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:n]) * self.down[:n] + np.uint64(length))


def key_filter(keys: DataFrame, bits: tuple[int, int] = FILTER_BITS) -> np.ndarray:
    """A bit field that shows the keys of a one-column table of longs.

    It has 16 bits for each key, within the bounds ``bits``.  It never misses a
    key; others pass too, the more so once the upper bound is reached, so what it
    lets through must still be joined."""
    keys = written(keys, "filter_keys")
    size = min(max(1 << (16 * keys.count()).bit_length(), bits[0]), bits[1])
    at = F.pmod(F.col(keys.columns[0]), F.lit(size)) + 1
    buckets = (keys.select(F.bitmap_bucket_number(at).alias("bucket"), F.bitmap_bit_position(at).alias("bit"))
               .repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("field")))
    field = np.zeros(size // 8, np.uint8)
    step = BUCKET_BITS // 8
    for bucket, part in buckets.toLocalIterator():
        part = np.frombuffer(bytes(part), np.uint8)
        field[(bucket - 1) * step:(bucket - 1) * step + len(part)] = part
    return field


def passes(field: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the int64 keys the filter shows."""
    at = keys.astype(np.int64) % (len(field) * 8)
    return (field[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
