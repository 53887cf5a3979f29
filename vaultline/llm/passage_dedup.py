"""Finding passages that occur in several places, by paragraphs that the words themselves mark.

Of every WINDOW word positions the one with the smallest hash starts a
paragraph of LENGTH words, so a passage has the same paragraphs wherever it
stands, also in the middle of a line.  Two passages whose 5-word shingles have
a Jaccard similarity of 0.8 have at least 24 words in a row in common: one edit
costs five shingles of each, so they must be 45 words apart on average.  Near
copies therefore share paragraphs too.  The earliest place of a paragraph stays,
and the words on both sides tell how far the passage goes, across single edits.

Lines and blocks between blank lines are also compared whole.  Those that share
a band of MinHash values with a different one are verified by exact Jaccard
similarity, and of each group that links form the earliest stays.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from vaultline.llm.shingles import KeyFilter, linked, mixed, shingles
from vaultline.operators.components import components
from vaultline.sources.storage import materialize

#: Words of a paragraph, and positions of which one starts a paragraph.
LENGTH = 20
WINDOW = 10
#: Equal words that must follow an edited one for a passage to go on.
RESUME = 3
#: Words of a shingle.
WIDTH = 5
#: Words of the lines and blocks that are compared whole.
LEAST, MOST = 25, 100
#: Four bands of two values find 98 % of pairs of similarity 0.8, and more of closer ones.
BANDS, ROWS = 4, 2
PERCENT = 80
FACTORS = np.random.default_rng(0).integers(0, 1 << 63, LENGTH, np.uint64) * np.uint64(2) + np.uint64(1)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def rolling(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """``combine`` of each run of ``width`` values, in steps that double what a value stands for."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = combine(values[:-step], values[step:])
        size += step
    return values


def word_lines(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's words, A-Z in lower case, and how many there are up to the end of each line."""
    lines = [line.split() for line in text.encode().lower().split(b"\n")]
    return np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(lines)), np.uint64), np.cumsum(list(map(len, lines)))


def paragraph_starts(runs: np.ndarray, length: int = LENGTH, window: int = WINDOW) -> np.ndarray:
    """Positions at which the paragraphs of a text start, by the hashes of its shingles."""
    starts = runs[: max(0, len(runs) - (length - WIDTH))]
    if not len(starts):
        return np.zeros(0, np.int64)
    width = min(window, len(starts))
    edge = np.zeros(width - 1, np.uint64)
    least = rolling(starts, width, np.minimum)
    # The least of some window is as large as the largest minimum of all windows around it.
    found = np.flatnonzero(starts == rolling(np.concatenate((edge, least, edge)), width, np.maximum))
    again = (runs[found[1:]] == runs[found[:-1]]) & (np.diff(found) < length)
    return thinned(found, again, length) if again.any() else found


def thinned(found: np.ndarray, again: np.ndarray, length: int) -> np.ndarray:
    """``found`` without starts that text repeating itself has too many of; paragraphs still cover all of it."""
    kept = [found[0]]
    for i in range(1, len(found)):
        if i == len(found) - 1 or not (again[i - 1] and again[i]) or found[i + 1] - kept[-1] > length:
            kept.append(found[i])
    return np.array(kept)


def around(words: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """16 bits of each of the WINDOW words before a paragraph, the nearest first, and after it; 0 where the text ends."""
    edge = np.zeros(WINDOW, np.uint16)
    padded = np.concatenate((edge, np.maximum(words >> np.uint64(48), 1).astype(np.uint16), edge))
    near = np.concatenate((WINDOW - 1 - np.arange(WINDOW), WINDOW + LENGTH + np.arange(WINDOW)))
    return [row.tobytes() for row in padded[starts[:, None] + near]]


def equal_around(a: pd.Series, b: pd.Series) -> pd.DataFrame:
    """How many words before and after two paragraphs belong to the same passage: equal ones, and edited ones between them."""
    a, b = (np.frombuffer(b"".join(x), np.uint16).reshape(-1, 2, WINDOW) for x in (a, b))
    equal = (a == b) & (a != 0)
    resumed = np.zeros_like(equal)
    resumed[:, :, : WINDOW - RESUME] = np.logical_and.reduce([equal[:, :, k : WINDOW - RESUME + k] for k in range(1, RESUME + 1)])
    size = np.logical_and.accumulate(equal | resumed, axis=2).sum(axis=2)
    return pd.DataFrame({"before": size[:, 0], "after": size[:, 1]})


def keys_of(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return mixed((words[starts[:, None] + np.arange(LENGTH)] * FACTORS).sum(axis=1, dtype=np.uint64))


def whole_passages(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the lines and blocks of a text that are compared whole start and stop, in order."""
    counts = np.diff(ends, prepend=0)
    edges = np.unique(np.concatenate(([0], ends[counts == 0], ends[-1:])))
    starts, stops = np.concatenate((ends - counts, edges[:-1])), np.concatenate((ends, edges[1:]))
    fits = (stops - starts >= LEAST) & (stops - starts <= MOST)
    spans = np.unique(starts[fits] << 32 | stops[fits])
    return spans >> 32, spans & 0xFFFFFFFF


def bands_of(runs: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash for each passage (row) and band (column)."""
    borders = np.stack((starts, stops - WIDTH + 1), axis=1).reshape(-1)
    values = np.append(runs, np.uint64(0)) * FACTORS[: BANDS * ROWS, None]
    least = np.minimum.reduceat(values, borders, axis=1)[:, ::2].T.reshape(-1, BANDS, ROWS)
    bands = np.zeros((len(starts), BANDS), np.uint64)
    for row in range(ROWS):
        bands = mixed(bands + least[:, :, row] + np.arange(BANDS, dtype=np.uint64))
    return bands


def digests_of(runs: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A hash of each passage's shingles."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(runs), dtype=np.uint64)))
    return mixed(sums[stops - WIDTH + 1] - sums[starts])


def parts_of(text: str) -> tuple[np.ndarray, ...]:
    """Word hashes, shingles, starts and keys of paragraphs, and starts, stops and bands of whole passages."""
    words, ends = word_lines(text)
    runs = shingles(words, WIDTH)
    starts = paragraph_starts(runs)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return words, runs, none, none.view(np.uint64), none, none, np.zeros((0, BANDS), np.uint64)
    first, last = whole_passages(ends)
    bands = bands_of(runs, first, last) if len(first) else np.zeros((0, BANDS), np.uint64)
    return words, runs, starts, keys_of(words, starts), first, last, bands


def in_parts(batches: Iterator[pd.DataFrame], rows: int = 1000) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch[start : start + rows]


def likely_pairs(sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets in different components, among them all that are similar enough.

    With shingles ordered alike, rare ones first, two similar sets share one of
    the first few of each.  The places of a shared one bound what follows it.
    """

    @F.pandas_udf("array<long>")
    def shingles_of(sets: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(own, "u4").astype(np.int64) for own in sets], dtype=object)

    grams = sets.select("id", "component", shingles_of("set").alias("grams"))
    grams = materialize(grams.select("id", "component", F.size("grams").alias("size"), F.explode("grams").alias("gram")), "passage-shingles")
    counted = grams.join(grams.groupBy("gram").agg(F.count("*").alias("sets")), "gram")
    place = F.row_number().over(Window.partitionBy("id").orderBy("sets", "gram")) - 1
    first = counted.withColumn("place", place).where(f"sets > 1 and 100 * (size - place) >= {PERCENT} * size")
    first = materialize(first.select("gram", "id", "component", "size", "place"), "rare-shingles")
    a, b = (first.select("gram", *[F.col(c).alias(f"{c}_{x}") for c in first.columns if c != "gram"]) for x in "ab")
    may = f"""component_a <> component_b and id_a < id_b
        and {100 + PERCENT} * least(size_a - place_a, size_b - place_b) >= {PERCENT} * (size_a + size_b)"""
    return a.join(b, "gram").where(may).selectExpr("id_a as a", "id_b as b").distinct()


def near_passages(found: DataFrame) -> DataFrame:
    """Passages that are like an earlier one, from doc_id, start, length, bands and set of those that share a band.

    Equal sets are one from the start.  Each set is first compared with the
    smallest and the largest of each band and of each two bands together, which
    ties most near copies.  Sets that share a band but are in different groups
    by then are joined exactly, by their rarest shingles.
    """
    found = found.withColumn("id", F.xxhash64("set"))
    sets = materialize(found.select("id", "bands", "set").dropDuplicates(["id"]), "sets")
    both = F.expr("transform(sequence(1, size(bands) - 1), i -> xxhash64(bands[i - 1], bands[i]))")
    bands = sets.select("id", F.explode(F.concat("bands", both)).alias("band"))
    shared = bands.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    ends = bands.join(shared, "band").select("id", F.explode(F.array("first", "last")).alias("end")).where("id <> end")
    links = materialize(linked(ends.selectExpr("least(id, end) as a", "greatest(id, end) as b").distinct(), sets, PERCENT, "u4"), "links")

    # What a band still holds in different groups can be linked as well.
    groups = bands.join(components(links), "id", "left").selectExpr("band", "id", "coalesce(component, id) as component")
    apart = groups.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    left = materialize(groups.join(apart, "band", "left_semi").select("id", "component").distinct(), "groups-apart")
    links = links.union(linked(likely_pairs(sets.join(left, "id").select("id", "component", "set")), sets, PERCENT, "u4"))

    places = found.select("doc_id", "start", "length", "id").distinct().join(components(links), "id")
    kept = places.groupBy("component").agg(F.min(F.struct("doc_id", "start", "length")).alias("kept"))
    return (
        places.join(kept, "component")
        .where("kept.doc_id <> doc_id or start >= kept.start + kept.length")
        .selectExpr("doc_id", "start", "length", "kept.doc_id as kept_doc_id", "kept.start as kept_start", "component as group_id")
    )


def equal_passages(places: DataFrame) -> DataFrame:
    """Passages that equal an earlier one, from doc_id, start, key and surroundings of paragraphs."""
    kept = places.groupBy("key").agg(F.min(F.struct("doc_id", "start", "around")).alias("kept"), F.count("*").alias("places"))
    repeats = places.join(kept.where("places > 1"), "key").where(f"kept.doc_id <> doc_id or start >= kept.start + {LENGTH}")
    repeats = repeats.withColumn("equal", F.pandas_udf(equal_around, "before long, after long")("around", "kept.around"))
    # In the kept one's own document, only what follows it is a repeat.
    before = f"if(kept.doc_id = doc_id, least(equal.before, start - kept.start - {LENGTH}), equal.before)"
    return repeats.withColumn("before", F.expr(before)).selectExpr(
        "doc_id",
        "start - before as start",
        f"before + {LENGTH} + equal.after as length",
        "kept.doc_id as kept_doc_id",
        "kept.start - before as kept_start",
        "key as group_id",
    )


def repeated_paragraphs(docs: DataFrame) -> DataFrame:
    """Passages that repeat an earlier one: doc_id, start, length, kept_doc_id, kept_start and group_id.

    A passage is ``length`` words from the word numbered ``start`` (from 0).  It
    repeats another if both have a paragraph in common, or if they are lines or
    blocks whose 5-word shingles have a Jaccard similarity of at least 0.8,
    directly or through others.  The one with the smallest doc_id, then start,
    is kept, and named in each row.  What overlaps it in its own document stays
    as well.  Passages of one document can overlap: a long one has a row for
    each of its paragraphs.

    ``docs`` needs doc_id and text; other columns are ignored.  Null, empty
    and shorter texts have no passages, and rows without doc_id are left out.
    Rows that share a doc_id are taken for one document.
    """
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            found, tags = [], []
            for doc_id, (_, runs, starts, keys, first, last, bands) in zip(batch.doc_id, map(parts_of, batch.text)):
                found += [keys, bands.reshape(-1)]
                tags += [mixed(starts.astype(np.uint64) + np.uint64(xxh3_64_intdigest(str(doc_id)))), digests_of(runs, first, last).repeat(BANDS)]
            tags = (np.concatenate(tags) >> np.uint64(33)).astype(np.int32)
            yield pd.DataFrame({"key": np.concatenate(found).view(np.int64), "tag": tags})

    # Paragraphs matter if they have several places, and bands if they have several sets.
    tagged = texts.mapInPandas(keys, "key long, tag int").groupBy("key")
    wanted = KeyFilter(tagged.agg(F.min("tag").alias("least"), F.max("tag").alias("most")).where("least < most").select("key"))

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_parts(batches):
            rows = []
            for doc_id, (words, runs, starts, keys, first, last, bands) in zip(batch.doc_id, map(parts_of, batch.text)):
                some = wanted.has(keys)
                if some.any():
                    sides = around(words, starts[some])
                    places = zip(starts[some], keys[some].view(np.int64), sides)
                    rows += [(doc_id, start, key, side, None, None, None) for start, key, side in places]
                halves = (runs >> np.uint64(32)).astype(np.uint32)
                for i in np.flatnonzero(wanted.has(bands.reshape(-1)).reshape(bands.shape).any(axis=1)):
                    own = np.unique(halves[first[i] : last[i] - WIDTH + 1]).tobytes()
                    rows.append((doc_id, first[i], None, None, last[i] - first[i], bands[i].view(np.int64), own))
            if rows:
                # As objects, large keys stay whole beside missing ones.
                yield pd.DataFrame(rows, columns=columns, dtype=object).astype({"key": "Int64", "length": "Int64"})

    columns = ["doc_id", "start", "key", "around", "length", "bands", "set"]
    kind = "doc_id long, start long, key long, around binary, length long, bands array<long>, set binary"
    found = materialize(texts.mapInPandas(members, kind), "passages")
    equal = equal_passages(found.where("key is not null").select("doc_id", "start", "key", "around"))
    return equal.union(near_passages(found.where("set is not null").select("doc_id", "start", "length", "bands", "set"))).distinct()


def without_passages(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """``docs`` without the passages that ``repeats`` lists by doc_id, start and length; documents left without words go."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, passages: pd.Series) -> pd.Series:
        def kept(text: str, passages: np.ndarray) -> str:
            words, parts, place = [word.span() for word in WORD.finditer(text)], [], 0
            for start, length in sorted((passage["start"], passage["length"]) for passage in passages):
                first, end = words[start][0], words[min(start + length, len(words)) - 1][1]
                parts.append(text[place : max(place, first)])
                place = max(place, end)
            return "".join([*parts, text[place:]])

        return pd.Series(list(map(kept, texts, passages)), dtype=object)

    lost = repeats.groupBy(F.col("doc_id").alias("_doc_id")).agg(F.collect_set(F.struct("start", "length")).alias("_passages"))
    joined = docs.join(lost, docs["doc_id"] == lost["_doc_id"], "left")
    none = F.array().cast("array<struct<start:long,length:long>>")
    text = F.when(F.col("_passages").isNull(), docs["text"]).otherwise(
        cut(F.coalesce(docs["text"], F.lit("")), F.coalesce("_passages", none))
    )
    cleaned = joined.withColumn("_text", text).where(F.col("_passages").isNull() | F.col("_text").rlike(r"\S"))
    return cleaned.select(*[F.col("_text").alias(c) if c == "text" else docs[c] for c in docs.columns])
