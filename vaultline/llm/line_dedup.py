"""Removing repeated lines, also those in which one word was changed, added or left out.

A line's deletion neighbourhood is what remains of it around each gap, where a
gap replaces one word or none.  Two lines differ by at most one word exactly
if they share a remainder with the gap at the same place.  All lines that share
one are alike, so of those still undecided only the earliest can stay.  In short
lines a word is much, so their characters take the place of words.

A line stays if no earlier line that stays is near it.  This is decided in
rounds: lines without an earlier undecided one near them stay, and what is near
those goes.

Everything here is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.sources.storage import materialize

#: Two lines may differ by one word if the longer has this many, and else by one character.
LEAST_WORDS = 10
#: Short lines of fewer characters are removed only where all words are equal.
LEAST_CHARACTERS = 20


def words_of(line: str) -> Column:
    return F.array_remove(F.split(F.lower(line), " "), "")


def units_of(words: str) -> Column:
    """What lines may differ in one of: words, or characters in short lines; none in the shortest."""
    line = F.array_join(words, " ")
    short = F.when(F.length(line) >= LEAST_CHARACTERS, F.split(line, "")).otherwise(F.array().cast("array<string>"))
    return F.when(F.size(words) >= LEAST_WORDS, F.col(words)).otherwise(short)


def all_lines(docs: DataFrame) -> DataFrame:
    """doc_id, line_no (from 0) and line, its white space as spaces, for every line that is not blank."""
    text = F.col("text")
    for space in "\t\x0b\x0c\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    lines = docs.select("doc_id", F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    return lines.where(F.length(F.trim("line")) > 0)


def half_keys(words: str, end: bool, lost: tuple[int, ...] = (0, 1)) -> Column:
    """Hashes of the first or last half, for the line's own number of words or characters and for one less.

    Of two lines that differ by one, one half of the shorter is whole in both.
    """
    size = F.size(words)
    halves = [(size - less, F.floor((size - less) / 2).cast("int")) for less in lost]
    keys = [F.xxhash64(F.lit(end), n, F.slice(words, size - half + 1 if end else F.lit(1), half)) for n, half in halves]
    return F.when(size > 0, F.array(*keys)).otherwise(F.array().cast("array<long>"))


def at_border(words: str) -> Column:
    """Whether a line is compared by characters, but by words with lines that have one more."""
    return F.size(words) == LEAST_WORDS - 1


def all_half_keys(end: bool) -> Column:
    by_word = F.when(at_border("words"), half_keys("words", end, (0,))).otherwise(F.array().cast("array<long>"))
    return F.concat(half_keys("units", end), by_word)


def sharing_halves(places: DataFrame) -> DataFrame:
    """Keys of lines that have a half in common with a different line, and which half; only these can have near lines."""
    found = None
    for half in ("starts", "ends"):
        halves = places.select("key", F.explode(half).alias("half"))
        shared = halves.groupBy("half").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least <> most")
        keys = halves.join(shared.select("half"), "half").select("key", F.lit(half == "starts").alias("start"))
        found = keys if found is None else found.union(keys)
    return found.groupBy("key").agg(F.expr("bool_or(start) as start"), F.expr("bool_or(not start) as end"))


def remainders(lines: DataFrame) -> DataFrame:
    """A row for each gap of each line, with its id and a hash of what remains around the gap.

    The remainder is hashed as the sum of its pairs of neighbouring words, so
    a gap costs two subtractions however long the line is.  If only one half of
    a line is shared, gaps lie outside it.
    """
    by_unit = lines.select("id", "start", "end", units_of("words").alias("words"), F.lit(1).alias("most")).where(F.size("words") > 0)
    lines = by_unit.union(lines.where(at_border("words")).select("id", "start", "end", "words", F.lit(0)))
    pairs = F.expr("zip_with(concat(array(''), words), concat(words, array('')), (a, b) -> xxhash64(a, b))")
    # Sums of 32-bit halves don't overflow.
    sums = (
        lines.withColumn("pairs", pairs)
        .withColumn("low", F.expr("transform(pairs, x -> x & 4294967295)"))
        .withColumn("high", F.expr("transform(pairs, x -> shiftrightunsigned(x, 32))"))
        .withColumns({f"{x}_sum": F.expr(f"aggregate({x}, 0L, (a, b) -> a + b)") for x in ("low", "high")})
        .withColumn("first", F.expr("if(end, 0, (size(words) - 1) div 2)").cast("int"))
        .withColumn("last", F.expr("if(start, size(words), size(words) - (size(words) - 1) div 2)").cast("int"))
    )
    gaps = [
        f"""if(most < {lost}, array(), transform(sequence(first, least(last, size(words) - {lost})), gap ->
            xxhash64(gap, size(words) - {lost}, {", ".join(f"{x}_sum - {x}[gap]" + f" - {x}[gap + 1]" * lost for x in ("low", "high"))})))"""
        for lost in (0, 1)
    ]
    return sums.select("id", F.explode(F.expr(f"concat({', '.join(gaps)})")).alias("remainder"))


def one_word_apart(a: str, b: str) -> Column:
    """Whether two arrays of words differ by one word changed, added or left out, or not at all."""
    same = f"coalesce(nullif(array_position(zip_with({a}, {b}, (x, y) -> x <=> y), false), 0) - 1, size({a}))"
    rest = "slice({0}, cast({1} as int) + 1 + int(size({0}) >= size({2})), size({0}))"
    return F.expr(f"abs(size({a}) - size({b})) <= 1 and {rest.format(a, same, b)} = {rest.format(b, same, a)}")


def near(a: str, b: str) -> Column:
    """Whether two arrays of words are lines that count as near copies."""
    by_word = F.greatest(F.size(a), F.size(b)) >= LEAST_WORDS
    return F.when(by_word, one_word_apart(a, b)).otherwise(one_word_apart(f"{a}_units", f"{b}_units"))


def near_lines(lines: DataFrame) -> DataFrame:
    """For each line that goes because a line that stays is near it: the places of both, as first and near.

    ``lines`` has distinct lines by their first place (doc_id, line_no), their
    words, and ids that grow with the place.
    """
    gaps = remainders(lines)
    shared = gaps.groupBy("remainder").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    undecided = materialize(gaps.join(shared.select("remainder"), "remainder").select("id", "remainder"), "undecided-lines")
    words = lines.select("id", "words", units_of("words").alias("words_units"))
    kept_words = words.toDF("kept", "kept_words", "kept_words_units")
    lost = None
    while not undecided.isEmpty():
        earliest = undecided.groupBy("remainder").agg(F.min("id").alias("kept"))
        pairs = materialize(undecided.join(earliest, "remainder").select("id", "kept").distinct(), "line-pairs")
        stay = pairs.groupBy("id").agg(F.min("kept").alias("least")).where("least = id").select(F.col("id").alias("kept"))
        # The hashes only proposed these pairs.
        proposed = pairs.where("kept < id").join(stay, "kept").join(words, "id").join(kept_words, "kept")
        gone = materialize(proposed.where(near("words", "kept_words")).groupBy("id").agg(F.min("kept").alias("kept")), "lost-lines")
        lost = gone if lost is None else lost.union(gone)
        decided = gone.select("id").union(stay)
        undecided = materialize(undecided.join(decided, "id", "left_anti"), "undecided-lines")
    place = F.struct("doc_id", "line_no")
    places = lines.select("id", place.alias("first"))
    if lost is None:
        return places.select("first", F.col("first").alias("near")).limit(0)
    return lost.join(places, "id").join(lines.select(F.col("id").alias("kept"), place.alias("near")), "kept").select("first", "near")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Every line that repeats an earlier one that stays: doc_id, line_no, kept_doc_id, kept_line_no, exact.

    Lines are compared by their words, in lower case, which white space of ASCII separates.
    Two lines are also near copies if they differ in a single word and the
    longer has at least LEAST_WORDS words, or if both are shorter, have at
    least LEAST_CHARACTERS characters and differ in a single one.  A line
    goes exactly if an earlier one that stays is near it.  Earlier means a
    smaller doc_id, then a smaller line_no (from 0).

    ``docs`` needs doc_id and text; other columns are ignored.  Null, empty
    and blank lines never repeat anything.  Rows with the same doc_id count as
    one document, and rows without one are left out.
    """
    lines = all_lines(docs.where("doc_id is not null").select("doc_id", "text"))
    split = lines.select("doc_id", "line_no", words_of("line").alias("words"))
    # 128 bits stand for the words of a line.
    keys = [F.xxhash64("words").alias("key"), F.xxhash64(F.lit(1), "words").alias("more")]
    halves = [all_half_keys(False).alias("starts"), all_half_keys(True).alias("ends")]
    places = materialize(split.withColumn("units", units_of("words")).select("doc_id", "line_no", *keys, *halves), "lines")
    first = materialize(places.groupBy("key", "more").agg(F.min(F.struct("doc_id", "line_no")).alias("first")), "first-lines")

    wanted = first.join(sharing_halves(places), "key").select("first.*", "start", "end").dropDuplicates(["doc_id", "line_no"])
    candidates = lines.join(wanted, ["doc_id", "line_no"]).dropDuplicates(["doc_id", "line_no"]).orderBy("doc_id", "line_no")
    numbered = candidates.select(
        "doc_id", "line_no", "start", "end", words_of("line").alias("words"), F.monotonically_increasing_id().alias("id")
    )
    near = near_lines(materialize(numbered, "near-lines"))

    repeats = places.select("doc_id", "line_no", "key", "more").join(first.join(near, "first", "left"), ["key", "more"])
    return (
        repeats.where("near is not null or first <> struct(doc_id, line_no)")
        .select("doc_id", "line_no", F.coalesce("near", "first").alias("kept"), F.col("near").isNull().alias("exact"))
        .selectExpr("doc_id", "line_no", "kept.doc_id as kept_doc_id", "kept.line_no as kept_line_no", "exact")
        .distinct()
    )


def without_lines(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """``docs`` without the lines that ``repeats`` lists by doc_id and line_no; documents left without any line go."""
    lost = repeats.groupBy(F.col("doc_id").alias("_doc_id")).agg(F.collect_set("line_no").alias("_lost"))
    joined = docs.join(lost, docs["doc_id"] == lost["_doc_id"], "left")
    kept = F.filter(F.split(docs["text"], "\n"), lambda line, at: ~F.array_contains("_lost", at))
    text = F.when(F.col("_lost").isNull(), docs["text"]).otherwise(F.array_join(kept, "\n"))
    cleaned = joined.withColumn("_text", text).where(F.col("_lost").isNull() | F.col("_text").rlike(r"\S"))
    return cleaned.select(*[F.col("_text").alias(c) if c == "text" else docs[c] for c in docs.columns])
