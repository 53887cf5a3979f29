"""Finding documents with nearly the same word n-grams, exactly, by prefix filtering.

All documents order their n-grams alike, rare ones first.  Two sets that are
similar enough then share an n-gram among the first few of each, so only these
prefixes are joined.  Lengths, the places of the shared n-gram and how both
sets spread over hash cells rule out most pairs before the rest are compared,
each once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.shingles import KeyFilter, linked, shingles, word_hashes
from vaultline.operators.components import components
from vaultline.sources.storage import materialize

#: Counters of how often n-grams occur; several n-grams share one.
COUNTERS = 1 << 20
#: Counters are added up in slices of this many.
SLICE = 1 << 14
#: Parts of the hash range in which two sets' sizes are compared.
CELLS = 32


def counter_of(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(44)).astype(np.int64)


def grams_of(text: str, width: int) -> np.ndarray:
    return np.unique(shingles(word_hashes(text), width))


def count_grams(texts: DataFrame, width: int) -> np.ndarray:
    """Roughly how many documents have each n-gram: counts over all documents, in a table of fixed size."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch.text:
                np.add.at(counts, counter_of(grams_of(text, width)), 1)
        parts = counts.reshape(-1, SLICE)
        used = np.flatnonzero(parts.any(axis=1))
        yield pd.DataFrame({"slice": used, "counts": [parts[i].tobytes() for i in used]})

    def add(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SLICE, np.int64)
        for part in parts:
            for counts in part.counts:
                total += np.frombuffer(counts, np.int64)
        yield pd.DataFrame({"slice": [key[0]], "counts": [total.tobytes()]})

    kind = "slice long, counts binary"
    totals = np.zeros((COUNTERS // SLICE, SLICE), np.int64)
    for part, counts in texts.select("text").mapInPandas(count, kind).groupBy("slice").applyInPandas(add, kind).collect():
        totals[part] = np.frombuffer(counts, np.int64)
    return totals.reshape(-1)


def with_prefixes(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """For each text the size of its set, a digest of it, its rarest n-grams in order, and its size by cell."""
    counts = texts.sparkSession.sparkContext.broadcast(count_grams(texts, width))

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                grams = grams_of(text, width)
                size = len(grams)
                first = size - -(-percent * size // 100) + 1 if size else 0
                order = np.lexsort((grams, counts.value[counter_of(grams)]))[:first]
                cells = np.bincount((grams & np.uint64(CELLS - 1)).astype(np.int64), minlength=CELLS)
                digest = [int(x) for x in (np.bitwise_xor.reduce(grams), grams.sum(dtype=np.uint64))] if size else [0, 0]
                rows.append((doc_id, size, *np.array(digest, np.uint64).view(np.int64), grams[order].view(np.int64), cells))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "mixed", "total", "prefix", "cells"])

    kind = "doc_id long, n_shingles long, mixed long, total long, prefix array<long>, cells array<int>"
    return texts.mapInPandas(prefixes, kind)


def candidates(prefixes: DataFrame, sets: DataFrame, percent: int, condition: str) -> DataFrame:
    """Pairs (a, b) that share an n-gram of both prefixes and may be similar enough.

    ``prefixes`` has a row for each n-gram of each prefix, ``sets`` the sizes by cell.
    """
    a, b = (prefixes.select("gram", *[F.col(c).alias(f"{c}_{x}") for c in prefixes.columns if c != "gram"]) for x in "ab")
    least = f"{percent} * (size_a + size_b)"
    # If this is the first n-gram that both share, what follows it bounds the intersection.
    may = f"""{condition} and 100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)
        and {100 + percent} * least(size_a - place_a, size_b - place_b) >= {least}"""
    pairs = a.join(b, "gram").where(may).select("id_a", "id_b", "size_a", "size_b").distinct()
    for x in "ab":
        pairs = pairs.join(sets.selectExpr(f"doc_id as id_{x}", f"cells as cells_{x}"), f"id_{x}")
    both = "aggregate(zip_with(cells_a, cells_b, (x, y) -> least(x, y)), 0, (x, y) -> x + y)"
    return pairs.where(f"{100 + percent} * {both} >= {least}").selectExpr("id_a as a", "id_b as b")


def compare(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs that are similar enough, by their whole sets; only texts that occur in pairs leave their task."""
    pairs = materialize(pairs, "pairs")
    wanted = KeyFilter(pairs.select(F.explode(F.array(F.xxhash64("a"), F.xxhash64("b")))))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[wanted.has(batch.key.to_numpy())]
            yield pd.DataFrame({"id": batch.doc_id, "set": [grams_of(text, width).tobytes() for text in batch.text]})

    found = texts.select("doc_id", "text", F.xxhash64("doc_id").alias("key")).mapInPandas(sets, "id long, set binary")
    # Stored, both sides of the pairs read them, and no task needs a second Python process to compare what a first one makes.
    return linked(pairs, materialize(found, "compared-sets"), percent)


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    One row per row of ``docs``: doc_id, n_shingles (the size of its set) and
    component_id, the smallest doc_id that links lead to, its own included.
    Words are what white space of ASCII separates, with A-Z in lower case.  A
    text of fewer words is one shingle; null and empty texts have none and
    link with nothing.

    ``docs`` needs doc_id and text; other columns are ignored.  Rows that share
    a doc_id are taken for one document with several texts, and rows without
    one get no component.

    Equal sets are joined as one.  Each set is first compared with the smallest
    doc_id that shares an n-gram of its prefix.  Groups of near copies grow
    together in this way, and only pairs between groups are left to compare.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sized = materialize(with_prefixes(texts, width, percent), "prefixes")
    same = ["n_shingles", "mixed", "total"]
    filled = sized.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy(*same).agg(F.min("doc_id").alias("id"))
    sets = materialize(filled.join(classes, same).where("doc_id = id").dropDuplicates(["doc_id"]), "sets")

    grams = sets.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), F.posexplode("prefix").alias("place", "gram"))
    shared = grams.groupBy("gram").agg(F.min("id").alias("first"), F.count("*").alias("sets")).where("sets > 1")
    grams = materialize(grams.join(shared.select("gram", "first"), "gram"), "shared")
    firsts = candidates(grams, sets, percent, "id_a = first_a and id_a < id_b")
    links = materialize(compare(firsts, texts, width, percent), "links")

    groups = components(links)
    grouped = materialize(grams.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")), "grouped")
    several = grouped.groupBy("gram").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    grouped = grouped.join(several.select("gram"), "gram")
    apart = candidates(grouped, sets, percent, "component_a < component_b and id_a <> first_a and id_b <> first_b")
    groups = components(links.union(compare(apart, texts, width, percent)))

    of_class = classes.join(groups, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    found = sized.select("doc_id", *same).join(of_class, same, "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
