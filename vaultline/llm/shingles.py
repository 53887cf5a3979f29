"""Word shingles of texts, and exact set similarity of pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest


def word_hashes(text: str) -> np.ndarray:
    """Hashes of a text's words: what white space of ASCII separates, with A-Z in lower case."""
    return np.fromiter(map(xxh3_64_intdigest, text.encode().lower().split()), np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` words, in order; fewer words are one run, and no words none."""
    if not len(words):
        return words
    width = min(width, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for place in range(width):
        runs = mixed(runs + words[place : place + len(runs)])
    return runs


def linked(pairs: DataFrame, sets: DataFrame, percent: int, kind: str = "u8") -> DataFrame:
    """Those (a, b) of ``pairs`` whose sets have 100 * intersection >= percent * union.

    ``sets`` has an id and a set: the hashes of distinct shingles, as unsigned integers of ``kind``.
    """

    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        def test(a: bytes, b: bytes) -> bool:
            if a == b:
                return True
            a, b = np.frombuffer(a, kind), np.frombuffer(b, kind)
            both = len(a) + len(b) - len(np.union1d(a, b))
            return 100 * both >= percent * (len(a) + len(b) - both)

        return pd.Series(list(map(test, a, b)), dtype=bool)

    with_sets = pairs.join(sets.selectExpr("id as a", "set as set_a"), "a").join(sets.selectExpr("id as b", "set as set_b"), "b")
    return with_sets.where(alike("set_a", "set_b")).select("a", "b")


#: Bits of a KeyFilter, 4 MB whatever the number of keys.
FILTER_BITS = 1 << 25


class KeyFilter:
    """A set of 64-bit hashes that may also say yes to others, in a table of fixed size.

    Tasks use it to leave out early what a join would drop; with more keys it
    leaves out less, and results stay the same.
    """

    def __init__(self, keys: DataFrame):
        bit = F.col(keys.columns[0]).bitwiseAND(F.lit(FILTER_BITS - 1))
        parts = keys.select(bit.alias("bit")).groupBy(F.expr("bit div 32768").cast("int").alias("part"))
        bits = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
        for part, found in parts.agg(F.expr("bitmap_construct_agg(bit % 32768)")).collect():
            bits[part] = np.frombuffer(found, np.uint8)
        self.bits = keys.sparkSession.sparkContext.broadcast(bits.reshape(-1))

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = keys.view(np.uint64) & np.uint64(FILTER_BITS - 1)
        return (self.bits.value[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
