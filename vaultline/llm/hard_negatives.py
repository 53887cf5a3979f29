"""Hard negatives for contrastive training, by the threshold algorithm.

For an anchor and a row of its own label, hard negatives are the rows of other
labels that score nearly as high.  Candidates are sorted by each dimension.
An anchor reads these lists side by side from the end that suits the sign of
its own component, scores each row it meets in full, and stops once no row
further down could still be among the best it looks for.

Candidates are dealt into blocks, and each block of anchors meets each block of
candidates once; the best of all blocks are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.posting_lists import in_blocks
from vaultline.sources.storage import materialize

#: Rows read from each sorted list at first; each further step reads twice as many.
FIRST_STEP = 8

LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


class SortedLists:
    """Candidates, sorted by each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.order, axis=0)

    def walk(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """In steps: the rows newly met, their scores, and the most that any row not met yet can score."""
        count, depth, step = len(self.ids), 0, FIRST_STEP
        down, seen = anchor > 0, np.zeros(len(self.ids), bool)
        while depth < count:
            to = min(count, depth + step)
            before = seen.copy()
            seen[self.order[depth:to, ~down]] = seen[self.order[count - to : count - depth, down]] = True
            met = np.flatnonzero(seen & ~before)
            reached = np.where(down, self.values[count - to], self.values[to - 1])
            yield met, self.vectors[met] @ anchor, int(reached @ anchor) if to < count else LEAST
            depth, step = to, 2 * step


def best_in_windows(lists: SortedLists, anchor: np.ndarray, usable: np.ndarray, windows: list[tuple[int, int]], count: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window of scores, the ids and scores of its ``count`` best usable candidates; smaller ids win ties."""
    best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in windows]
    for met, scores, threshold in lists.walk(anchor):
        met, scores = met[usable[met]], scores[usable[met]]
        going_on = False
        for k, (low, high) in enumerate(windows):
            inside = (scores >= low) & (scores <= high)
            ids, own = np.append(best[k][0], lists.ids[met[inside]]), np.append(best[k][1], scores[inside])
            order = np.lexsort((ids, -own))[:count]
            best[k] = ids[order], own[order]
            # A row that only equals the last one found could still win by its id.
            going_on |= low <= min(high, threshold) and (len(order) < count or threshold >= best[k][1][-1])
        if not going_on:
            break
    return best


def meet_in_blocks(anchors: DataFrame, candidates: DataFrame, columns: str, found) -> DataFrame:
    """Call ``found`` with each block of a list's anchors and each block of its candidates."""
    candidates, blocks = in_blocks(candidates, "block")
    anchors, parts = in_blocks(anchors, "part")
    candidates = candidates.join(parts, "list").withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
    anchors = anchors.join(blocks, "list").withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
    keys = ["list", "block", "part"]
    names = [column.split()[0] for column in columns.split(", ")]

    def meet(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if some.empty or others.empty:
            return pd.DataFrame(columns=names)
        lists = SortedLists(others.id.to_numpy(), others.label.to_numpy(), np.stack(others.vector))
        return pd.DataFrame([row for anchor in some.itertuples() for row in found(anchor, lists)], columns=names)

    return anchors.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(meet, columns)


def mine(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels in a window.

    ``vectors`` needs vec_id, label and embedding; other columns are ignored.
    Anchors are the rows that meet ``anchors``, a condition on vec_id.
    Components are multiplied by ``scale`` and rounded down, so that scores,
    the inner products, are integers; they must fit 64 bits.  An anchor's
    positives are its ``positives`` best other rows of the same label.  For
    each, up to ``negatives`` rows of other labels are returned, best first,
    whose score is at least ``percent`` of the positive's and at most as high.
    Equal scores are ranked by vec_id.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  Rows with a null vec_id, label or embedding, or with a
    component that is null or not finite, take no part.  Vectors of different
    length never meet.  Of rows that share a vec_id only one counts, that with
    the smallest label, then vector.  A positive with a score below zero has no
    hard negatives, as its window is empty.
    """
    usable = "vec_id is not null and label is not null and forall(embedding, x -> x is not null and abs(x) < double('inf'))"
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("long"))
    rows = vectors.where(usable).where("size(embedding) > 0").select(
        "vec_id", F.struct(F.col("label").cast("string").alias("label"), whole.alias("vector"), F.expr(anchors).alias("asks")).alias("own")
    )
    rows = rows.groupBy("vec_id").agg(F.min("own").alias("own")).select(F.col("vec_id").cast("long").alias("id"), "own.*")
    rows = materialize(rows, "whole-vectors")
    asked = materialize(rows.where("asks"), "anchors")

    def same_label(anchor, lists: SortedLists) -> Iterator[tuple]:
        [(ids, scores)] = best_in_windows(lists, anchor.vector, lists.ids != anchor.id, [(LEAST, MOST)], positives)
        return ((anchor.id, *pair) for pair in zip(ids, scores))

    def other_labels(anchor, lists: SortedLists) -> Iterator[tuple]:
        # Rounded up: the least whole score that is enough.
        windows = [(-(-percent * score // 100), score) for score in map(int, anchor.scores)]
        others = (lists.labels != anchor.label) & (lists.ids != anchor.id)
        best = best_in_windows(lists, anchor.vector, others, windows, negatives)
        return (
            (anchor.id, positive, score, *pair)
            for positive, score, found in zip(anchor.positives, anchor.scores, best)
            for pair in zip(*found)
        )

    by_label = F.concat_ws(":", F.size("vector"), "label").alias("list")
    near = meet_in_blocks(asked.select("*", by_label), rows.select("*", by_label), "id long, positive long, score long", same_label)
    order = "row_number() over (partition by {} order by {} desc, {}) as rank"
    near = near.selectExpr("*", order.format("id", "score", "positive")).where(F.col("rank") <= positives)
    near = near.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("rank", "positive", "score"))).alias("near"))
    asked = asked.join(near, "id").select("id", "label", "vector", F.col("near.positive").alias("positives"), F.col("near.score").alias("scores"))
    asked = materialize(asked, "anchors-with-positives")

    by_size = F.size("vector").alias("list")
    columns = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = meet_in_blocks(asked.select("*", by_size), rows.select("*", by_size), columns, other_labels)
    found = found.selectExpr("*", order.format("anchor_id, positive_id", "negative_score", "negative_id")).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
