"""Context-triggered piecewise hashing: fingerprints that stay alike when a text is edited.

A rolling hash over seven bytes decides where a chunk ends, so an edit moves
no border but those next to it.  Each chunk gives one character.  The block
size is the smallest power of two at which a text has at most 64 chunks; a
second signature, at twice that size, makes texts of neighbouring sizes
comparable.  Where text repeats itself, all its borders can vanish at one size;
chunks are joined in pairs there instead.  Likeness is the edit distance of signatures of one block size.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.sources.storage import materialize

WINDOW = 7
CHUNKS = 64
#: So many chunks in a row lose their borders at once only in text that repeats itself.
REPEATED = 16
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", "S1")


def rolling(data: bytes) -> np.ndarray:
    """A 32-bit hash of the seven bytes up to each position."""
    values = np.frombuffer(bytes(WINDOW - 1) + data, np.uint8).astype(np.uint32)
    sums = np.zeros(len(data), np.uint32)
    for back in range(WINDOW):
        sums = sums * np.uint32(0x01000193) + values[back : back + len(data)] + np.uint32(1)
    sums ^= sums >> np.uint32(15)
    sums *= np.uint32(0x2C1B3C6D)
    return sums ^ (sums >> np.uint32(13))


def fingerprint(text: str) -> str:
    """``size:signature:signature at twice the size``; an empty text has empty signatures."""
    hashes = rolling(text.encode())
    #: 2 * size - 1 for the largest block size whose chunks end here.
    ends = (hashes ^ (hashes + np.uint32(1))).astype(np.uint64)

    def chunks(size: int) -> np.ndarray:
        starts = np.concatenate(([0], np.flatnonzero(ends >= np.uint64(2 * size - 1)) + 1))
        return starts[starts < len(hashes)]

    def coarser(starts: np.ndarray, size: int) -> np.ndarray:
        """The chunks of a size, where ``starts`` are those of half of it."""
        kept = ends[starts - 1] >= np.uint64(2 * size - 1)
        kept[:1] = True
        gaps = np.diff(np.append(np.flatnonzero(kept), len(starts)))
        place = np.arange(len(starts)) - np.repeat(np.flatnonzero(kept), gaps)
        return starts[kept | (np.repeat(gaps >= REPEATED, gaps) & (place % 2 == 0))]

    def signature(starts: np.ndarray) -> str:
        if not len(starts):
            return ""
        # The windows' hashes hold the order of bytes, so their sum tells what the chunk holds.
        sums = np.add.reduceat(hashes * np.uint64(0x9E3779B97F4A7C15), starts)
        return ALPHABET[(sums >> np.uint64(58)).astype(int)].tobytes().decode()

    size = 1 if len(ends) < CHUNKS else int(np.partition(ends, -CHUNKS)[-CHUNKS]) + 1
    starts, larger = chunks(size), chunks(2 * size)
    few = size > 1 and len(starts) < CHUNKS // 8
    if few or len(larger) and np.diff(np.append(larger, len(hashes))).max() > REPEATED * 2 * size:
        size, starts = 1, chunks(1)
        while len(starts) > CHUNKS:
            size *= 2
            starts = coarser(starts, size)
        larger = coarser(starts, 2 * size)
    return f"{size}:{signature(starts)}:{signature(larger)}"


def likeness(a: str | Column, b: str | Column) -> Column:
    """0 to 1: how alike two fingerprints are, 0 where no block size is common to both."""
    a, b = ([F.split(x, ":")[i] for i in range(3)] for x in (a, b))
    size_a, size_b = a[0].cast("long"), b[0].cast("long")

    def alike(x: Column, y: Column) -> Column:
        longer = F.greatest(F.length(x), F.length(y))
        return F.when(longer == 0, 1.0).otherwise(1 - F.levenshtein(x, y) / longer)

    same = F.when((a[1] == b[1]) & (a[2] == b[2]), 1.0).otherwise(F.greatest(alike(a[1], b[1]), alike(a[2], b[2])))
    return (
        F.when(size_a == size_b, same)
        .when(size_a == 2 * size_b, alike(a[1], b[2]))
        .when(size_b == 2 * size_a, alike(a[2], b[1]))
        .otherwise(0.0)
    )


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """``docs`` with the fingerprint of its text; a null text has that of an empty one."""

    @F.pandas_udf("string")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(fingerprint)

    return docs.withColumn("fingerprint", prints(F.coalesce("text", F.lit(""))))


EDITS = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, next_fingerprint string"


def edit(text: str, following: str, print_: str, next_print: str) -> tuple:
    """The EDITS of a text: its second half gives way to the start of the following text."""
    half = len(text) // 2
    edited = text[: len(text) - half] + following[:half]
    return len(text), sha256(edited.encode()).hexdigest(), print_, fingerprint(edited), next_print


def edit_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, its successor and an edited text that ends as its successor starts.

    The successor is the next row by doc_id; the last row's is the first.  The
    edit puts the first floor(n_chars / 2) characters of the successor, or all
    it has, in place of as many at the end.  Returns one row per row of
    ``docs``: doc_id and the EDITS.

    ``docs`` needs doc_id and text; other columns are ignored.  A null text is
    empty.  Rows of equal doc_id follow each other by text, null ids come
    first, and a single row is its own successor.

    Rows are sorted in ranges of doc_id.  Each task pairs the rows of its
    range; only the first and last text of each range meet in a second step.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = texts.repartitionByRange(ranges, "doc_id").sortWithinPartitions("doc_id", "text")
    names = [field.split()[0] for field in EDITS.split(", ")]
    columns = ["part", "first", "last", "doc_id", "text", *names]

    def pair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, before = TaskContext.get().partitionId(), None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id.astype(object), batch.text):
                doc_id, print_ = None if pd.isna(doc_id) else int(doc_id), fingerprint(text)
                if before is None:
                    rows.append((part, True, False, doc_id, text, None, None, print_, None, None))
                else:
                    rows.append((part, False, False, before[0], None, *edit(before[1], text, before[2], print_)))
                before = doc_id, text, print_
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64", "n_chars": "Int64"})
        if before:
            row = (part, False, True, *before[:2], None, None, before[2], None, None)
            yield pd.DataFrame([row], columns=columns).astype({"doc_id": "Int64", "n_chars": "Int64"})

    kind = f"part int, first boolean, last boolean, doc_id long, text string, {EDITS}"
    found = materialize(in_order.mapInPandas(pair, kind), "edits")

    # One row for each range: its first text also closes the range before it.
    order = "over (order by part rows between unbounded preceding and unbounded following)"
    heads = found.where("first")
    after = heads.selectExpr("part", f"lead(part) over (order by part) as later", f"min(part) {order} as least")
    after = after.selectExpr("part", "coalesce(later, least) as next_part")
    following = heads.selectExpr("part as next_part", "text as following", "fingerprint as next_print")
    ends = found.where("last").select("part", "doc_id", "text", "fingerprint").join(after, "part").join(following, "next_part")

    @F.pandas_udf(EDITS)
    def close(text: pd.Series, following: pd.Series, print_: pd.Series, next_print: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(edit, text, following, print_, next_print)), columns=names)

    closed = ends.select("doc_id", close("text", "following", "fingerprint", "next_print").alias("edits")).select("doc_id", "edits.*")
    return found.where("not first and not last").select("doc_id", *names).unionByName(closed)
