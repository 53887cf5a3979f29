"""Exact copies, importance resampling and hard negatives, against brute force on small made-up tables with odd rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaultline.llm import hard_negatives, importance
from vaultline.llm.digest_index import DigestIndex

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, digest string, line long, row long"


def docs_of(spark, rows):
    """A table of documents with further columns, whose names the operators also use."""
    return spark.createDataFrame([(i, text, "x", 1, 2) for i, text in rows], DOCS)


def decisions(found):
    return {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in found.collect()}


def test_index_keeps_the_largest_new_or_the_stored_document(spark, work_dir):
    first = [(1, "Equal"), (5, "eqUAL"), (3, "equal "), (4, None), (2, ""), (6, "É"), (7, "é"), (None, "x"), (None, "equal"), (9, "y" * 300_000)]
    added = DigestIndex(spark, work_dir, buckets=3).add(docs_of(spark, first))
    alone = {(i, i, 1, True) for i in (3, 6, 7, None, 9)}
    expected = alone | {(1, 5, 3, False), (5, 5, 3, True), (None, 5, 3, False), (4, 4, 2, True), (2, 4, 2, False)}
    assert decisions(added) == expected
    assert {bytes(r.digest).hex() for r in added.where("doc_id = 6").collect()} == {hashlib.sha256("É".encode()).hexdigest()}

    # Opened again, the index knows its texts; adding them once more changes nothing.
    index = DigestIndex(spark, work_dir)
    assert decisions(index.add(docs_of(spark, first))) == expected
    assert decisions(index.add(docs_of(spark, [(8, "EQUAL"), (10, "new"), (11, "New")]))) == {(8, 5, 1, False), (10, 11, 2, False), (11, 11, 2, True)}
    assert index.read().count() == 8
    assert decisions(index.add(docs_of(spark, []))) == set()


def test_the_stored_index_is_not_shuffled(spark, work_dir, capsys):
    index = DigestIndex(spark, work_dir, buckets=16)
    index.add(docs_of(spark, [(1, "a"), (2, "b")]))
    new = spark.range(5).select(F.unhex(F.sha2(F.col("id").cast("string"), 256)).alias("digest"))
    new.join(index.read().select("digest").hint("merge"), "digest", "left_anti").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1 and "Bucketed: true" in plan


def features(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(SMALL))
    runs = [" ".join(found[i : i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1)]
    return len(found), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def weighed(docs, target, percent, least):
    """Weights, scores and ranks by counting every run of every text."""
    own = [(i, *features(text)) for i, text in docs]
    here, there = Counter(b for *_, runs in own for b in runs), Counter(b for text in target for b in features(text)[1])
    sizes = here.total() + 10_000, there.total() + 10_000
    gain = [math.floor(1000 * math.log((there[b] + 1) * sizes[0] / ((here[b] + 1) * sizes[1]))) for b in range(10_000)]
    out = {}
    for i, n, runs in own:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in runs)
        out[i] = [len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((-out[i][2], i) for i, n, _ in own if n >= least)
    for rank, (_, i) in enumerate(able[: percent * len(able) // 100], 1):
        out[i][3] = rank
    return {i: tuple(values) for i, values in out.items()}


def test_drawn_documents_equal_brute_force(spark):
    chance = random.Random(3)
    lines = [" ".join(chance.choices(["Ab", "b2", "čaj", "d", "-", "É,é"], k=chance.randrange(6))) for _ in range(30)]
    docs = [(i, chance.choice(["\n", "\r\n", "\n\n"]).join(chance.choices(lines, k=chance.randrange(12)))) for i in range(80)]
    docs += [(100, None), (101, ""), (102, "\n \n"), (103, "one"), (104, "one\ntwo\nthree four"), (105, "ab b2\n" * 20_000)]
    target = ["ab b2 d\nčaj", None, "", "b2 b2"]
    found = importance.resample(docs_of(spark, docs), spark.createDataFrame([(t,) for t in target], "text string"), percent=30, least_words=8)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == weighed(docs, target, 30, 8)


def test_draws_from_few_rows(spark):
    target = spark.createDataFrame([("a b",)], "text string")
    assert importance.resample(docs_of(spark, []), target).count() == 0
    # Repeated rows are drawn one by one; a row without id has no score.
    rows = importance.resample(docs_of(spark, [(1, "a b"), (1, "a b"), (None, "a b")]), target.limit(0), percent=50, least_words=1).collect()
    assert sorted((r.doc_id or 0, r.n_features, r["rank"] or 0, r.score is None) for r in rows) == [(0, 3, 0, True), (1, 3, 0, False), (1, 3, 1, False)]


def mined(rows, every):
    """Hard negatives by scoring every pair."""
    out = set()
    for a, (label, vector) in rows.items():
        if a % every:
            continue
        scores = sorted((-int(np.dot(vector, other)), i, own) for i, (own, other) in rows.items() if i != a)
        for positive, p, _ in [s for s in scores if s[2] == label][:5]:
            near = [s for s in scores if s[2] != label and 80 * -positive <= 100 * -s[0] <= 100 * -positive][:5]
            out |= {(a, p, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("spread", [1, 40])
def test_hard_negatives_equal_brute_force(spark, spread, monkeypatch):
    """With a small spread, most scores are ties."""
    monkeypatch.setattr("vaultline.llm.posting_lists.BLOCK", 60)
    chance = np.random.default_rng(spread)
    vectors = chance.integers(-spread, 2 * spread, (400, 6)) / 256
    labels = np.where(chance.random(400) < 0.4, 0, chance.integers(0, 5, 400))
    rows = {i: (int(label), np.floor(256 * vector).astype(int)) for i, (label, vector) in enumerate(zip(labels, vectors))}
    table = [(i, int(labels[i]), vectors[i].tolist(), i) for i in rows]
    # Odd rows: without label, vector or id, with a null, NaN or infinite component, of another length, empty, repeated.
    table += [(900, None, [1.0] * 6, 0), (901, 1, None, 0), (None, 1, [1.0] * 6, 0), (902, 1, [None] + [1.0] * 5, 0)]
    table += [(903, 1, [float("nan")] * 6, 0), (904, 1, [float("inf")] * 6, 0), (905, 1, [9.0] * 7, 0), (906, 2, [], 0), table[0], table[20]]
    docs = spark.createDataFrame(table, "vec_id long, label int, embedding array<double>, id long")
    found = hard_negatives.mine(docs, "vec_id % 20 = 0")
    assert {tuple(r) for r in found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()} == mined(rows, 20)
    assert hard_negatives.mine(docs.limit(0), "vec_id % 20 = 0").count() == 0


def test_sorted_lists_are_left_once_nothing_better_can_follow():
    vectors = np.array([[k, k] for k in range(1_000)])
    lists = hard_negatives.SortedLists(np.arange(1_000), np.zeros(1_000), vectors)
    steps = 0

    def counted(anchor, walk=lists.walk):
        nonlocal steps
        for step in walk(anchor):
            steps += 1
            yield step

    lists.walk = counted
    [(ids, scores)] = hard_negatives.best_in_windows(lists, np.array([1, 2]), np.ones(1_000, bool), [(hard_negatives.LEAST, hard_negatives.MOST)], 3)
    assert ids.tolist() == [999, 998, 997] and scores.tolist() == [2997, 2994, 2991] and steps == 1
