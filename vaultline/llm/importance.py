"""Drawing documents that resemble a target text collection, by importance resampling.

Words and runs of up to three words are counted in hashed buckets, for all
documents and for the target.  A document's weight is the sum of what each of
its runs is likelier in the target than here, and a random term added to the
weight turns the highest scores into a weighted draw without replacement.

Texts share many lines.  A line's runs are therefore counted once for all its
occurrences: the distinct lines are gathered with their numbers, and only the
runs that cross from one line to the next are counted document by document.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.llm.memo import slices
from vaultline.sources.storage import materialize

#: Words in a run, at most.
LONGEST = 3
BUCKETS = 10_000

#: Digits, a-z and all bytes of characters beyond ASCII make words, A-Z become a-z, anything else is a gap.
IN_WORDS = bytes(
    code if 48 <= code < 58 or 97 <= code < 123 or code > 127 else code + 32 if 65 <= code < 91 else 32 for code in range(256)
)

LINES = T.StructType([T.StructField("line", T.StringType()), T.StructField("occurrences", T.LongType())])


def words(text: str) -> list[bytes]:
    return text.encode().translate(IN_WORDS).split()


def runs(found: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of one word, of two and so on over all lists in a row: their buckets, and the lists they begin and end in."""
    each = [word for some in found for word in some]
    spaced = [b" " + word for word in each]
    owner = np.repeat(np.arange(len(found)), [len(some) for some in found])
    sums = [*map(crc32, each)]
    for length in range(1, LONGEST + 1):
        yield np.array(sums, np.int64) % BUCKETS, owner[: len(sums)], owner[length - 1 :]
        # A run's checksum goes on from that of the run without its last word.
        sums = [*map(crc32, spaced[length:], sums)]


def line_key(line: str) -> bytes:
    return blake2b(line.encode(), digest_size=16).digest()


def line_crossings(lines: list[str]) -> tuple[int, list[int]]:
    """The number of words in a document's lines, and the buckets of the runs that cross from line to line."""
    found = [words(line) for line in lines]
    reach = LONGEST - 1
    ends = [some if len(some) <= 2 * reach else some[:reach] + some[-reach:] for some in found]
    crossing = [buckets[first != last] for buckets, first, last in runs(ends)]
    return sum(map(len, found)), np.concatenate(crossing).tolist()


def distinct_lines(docs: DataFrame) -> DataFrame:
    """Each distinct line of the texts once, with its number of occurrences."""
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).where("line <> ''")
    return lines.groupBy("line").agg(F.count("*").alias("occurrences"))


def documents_by_line(docs: DataFrame) -> DataFrame:
    """Per document: its words, the keys of its lines and the buckets of runs across lines.  ``row`` tells rows apart."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = [text.split("\n") if text else [] for text in batch.text]
            crossing = [line_crossings(own) for own in lines]
            yield pd.DataFrame(
                {
                    "row": batch.row,
                    "doc_id": batch.doc_id,
                    "n_words": [n for n, _ in crossing],
                    "lines": [[line_key(line) for line in own if line] for own in lines],
                    "crossing": [own for _, own in crossing],
                }
            )

    # As text, a null id among long ones loses no digits on its way through pandas.
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string").alias("doc_id"), "text")
    return numbered.mapInPandas(split, "row long, doc_id string, n_words long, lines array<binary>, crossing array<int>")


def bucket_counts(lines: DataFrame, by_line: DataFrame) -> np.ndarray:
    """How many runs each bucket holds: those inside lines times the lines' occurrences, and those across lines."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for some, times in in_slices(batch.line, batch.occurrences.to_numpy()):
                for buckets, first, last in runs([words(line) for line in some]):
                    inside = first == last
                    total += np.bincount(buckets[inside], times[first[inside]], BUCKETS).astype(np.int64)
        yield pd.DataFrame({"bucket": np.arange(BUCKETS), "runs": total})

    inside = lines.mapInPandas(count, "bucket int, runs long")
    across = by_line.select(F.explode("crossing").alias("bucket")).groupBy("bucket").agg(F.count("*").alias("runs"))
    counted = inside.unionByName(across).groupBy("bucket").agg(F.sum("runs").alias("runs")).toPandas()
    return np.bincount(counted.bucket, counted.runs, BUCKETS).astype(np.int64)


def in_slices(texts: Iterable[str], values: np.ndarray) -> Iterator[tuple[list[str], np.ndarray]]:
    """The texts in lists of bounded length, with their values."""
    start = 0
    for some in slices(texts):
        yield some, values[start : start + len(some)]
        start += len(some)


def bucket_gains(here: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a run in each bucket adds to a weight: 1000 times the log of how much likelier the target has it."""
    all_here, all_target = float(here.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_here / ((s + 1.0) * all_target))) for s, t in zip(here.tolist(), target.tolist())])


def line_weights(lines: DataFrame, gains: np.ndarray) -> DataFrame:
    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some, _ in in_slices(batch.line, batch.index.to_numpy()):
                weights = np.zeros(len(some))
                for buckets, first, last in runs([words(line) for line in some]):
                    inside = first == last
                    weights += np.bincount(first[inside], gains[buckets[inside]], len(some))
                yield pd.DataFrame({"line": [line_key(line) for line in some], "weight": weights.astype(np.int64)})

    return lines.select("line").mapInPandas(weigh, "line binary, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Weigh every document by its likeness to the texts of ``target`` and draw ``percent`` of them.

    Both need text, ``docs`` also doc_id; other columns are ignored.  Returns
    one row per row of ``docs``: doc_id, n_features (its runs of one to three
    words), weight, score (weight plus a random term fixed by ``seed`` and
    doc_id) and rank, from 1, for those drawn.

    Only documents with ``least_words`` can be drawn, and of these the share is
    taken.  Equal scores are ranked by doc_id.  Null and empty texts have no
    features and weight 0.  Rows without doc_id have no score and aren't drawn.
    Repeated rows count, and can be drawn, as often as they occur.  An empty
    target is as likely to hold any run, so rare ones then weigh most.
    """
    lines, by_line = materialize(distinct_lines(docs), "distinct-lines"), materialize(documents_by_line(docs), "documents-by-line")
    goal = target.select(F.lit(0).alias("doc_id"), "text")
    gains = bucket_gains(bucket_counts(lines, by_line), bucket_counts(distinct_lines(goal), documents_by_line(goal)))

    per_bucket = docs.sparkSession.createDataFrame([*enumerate(gains.tolist())], "bucket int, weight long")
    inside = by_line.select("row", F.explode("lines").alias("line")).join(line_weights(lines, gains), "line")
    across = by_line.select("row", F.explode("crossing").alias("bucket")).join(F.broadcast(per_bucket), "bucket")
    weights = inside.select("row", "weight").unionByName(across.select("row", "weight")).groupBy("row").agg(F.sum("weight").alias("weight"))

    n_features = " + ".join(f"greatest(n_words - {n}, 0)" for n in range(LONGEST))
    drawn_number = f"cast(conv(substr(sha2(concat('{int(seed)}:', doc_id), 256), 1, 8), 16, 10) as double)"
    noise = f"floor(-1000 * ln(-ln(({drawn_number} + 0.5) / 4294967296)))"
    scored = by_line.select("row", "doc_id", "n_words").join(weights, "row", "left").selectExpr(
        "row",
        f"cast(doc_id as {docs.schema['doc_id'].dataType.simpleString()}) as doc_id",
        f"{n_features} as n_features",
        "coalesce(weight, 0) as weight",
        f"coalesce(weight, 0) + {noise} as score",
        f"n_words >= {int(least_words)} and doc_id is not null as eligible",
    )
    return ranked(scored, percent).select("doc_id", "n_features", "weight", "score", "rank")


def ranked(scored: DataFrame, percent: int) -> DataFrame:
    """Rank the best ``percent`` of the eligible rows: each range of scores is numbered by itself, after those above it."""
    order = [F.desc("eligible"), F.desc("score"), F.asc("doc_id"), F.asc("row")]
    ranged = materialize(scored.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "scored")
    return ranged.sparkSession.sql(
        """
        with sizes as (select part, count_if(eligible) as own from {scored} group by part),
        before as (select part, sum(own) over (order by part) - own as above, sum(own) over () * {percent} div 100 as wanted from sizes),
        placed as (
          select s.*, wanted, above + row_number() over (partition by s.part order by eligible desc, score desc, doc_id, row) as place
          from {scored} s join before b on s.part = b.part)
        select *, if(eligible and place <= wanted, place, null) as rank from placed
        """,
        scored=ranged,
        percent=percent,
    )
