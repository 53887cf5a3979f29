"""Nearest neighbours by balanced posting lists.

Vectors are listed under the centroids near them: the nearest, and others that
are hardly farther, so that a vector near a border is in several lists.
Centroids are found by walking a graph that links each to its neighbours, and a
query reads the lists whose centroids are not much farther than its nearest.
Long lists are dealt out in blocks, and each block of queries meets each block
of vectors of its lists once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.inputs import hashed_share
from vaultline.sources.storage import materialize

#: Vectors, or queries, that meet in one task at once.
BLOCK = 2_000


def balanced_centroids(vectors: np.ndarray, count: int, seed: int = 0) -> np.ndarray:
    """Means of parts of equal size: the largest part is halved, across the line between two of its means."""
    random, parts = np.random.default_rng(seed), [np.arange(len(vectors))]
    while len(parts) < min(count, len(vectors)):
        parts.sort(key=len)
        own = parts.pop()
        ends = vectors[random.choice(own, 2, replace=False)]
        for _ in range(4):
            along = vectors[own] @ (ends[1] - ends[0])
            order = own[np.argsort(along, kind="stable")]
            halves = np.array_split(order, 2)
            ends = np.array([vectors[half].mean(axis=0) for half in halves])
        parts += halves
    return np.array([vectors[part].mean(axis=0) for part in parts])


class CentroidGraph:
    """Centroids, each linked to its nearest ones and to a few random ones, so that no part is cut off."""

    def __init__(self, centroids: np.ndarray, links: int = 16, seed: int = 0):
        self.centroids = centroids.astype(np.float32)
        count = len(centroids)
        near = np.empty((count, min(links, count)), np.int64)
        for start in range(0, count, 1_000):
            near[start : start + 1_000] = np.argsort(self.distances(self.centroids[start : start + 1_000]), axis=1)[:, : near.shape[1]]
        self.links = np.hstack([near, np.random.default_rng(seed).integers(0, count, (count, 4))])
        self.entries = np.arange(0, count, max(1, count // 16))

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        return np.maximum(0, 1 + (self.centroids**2).sum(axis=1) - 2 * vectors @ self.centroids.T)

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroids found for each vector of length 1, nearest first, and their squared distances."""
        rows, squares = np.arange(len(vectors))[:, None], (self.centroids**2).sum(axis=1)

        def distance(ids: np.ndarray) -> np.ndarray:
            return np.maximum(0, 1 + squares[ids] - 2 * np.einsum("ijk,ik->ij", self.centroids[ids], vectors))

        best = np.tile(self.entries, (len(vectors), 1))
        far = distance(best)
        done = np.zeros((len(vectors), len(self.centroids)), bool)
        while True:
            order = np.argsort(far, axis=1, kind="stable")[:, :width]
            best, far = best[rows, order], far[rows, order]
            # Go on from the nearest centroid whose neighbours were not looked at.
            open_ = ~done[rows, best] & np.isfinite(far)
            if not open_.any():
                return best, far
            at = open_.argmax(axis=1)[:, None]
            moving = open_.any(axis=1)[:, None]
            done[rows, best[rows, at]] |= moving
            more = np.sort(self.links[best[rows, at][:, 0]], axis=1)
            known = (more[:, :, None] == best[:, None, :]).any(axis=2) | ~moving
            known[:, 1:] |= more[:, 1:] == more[:, :-1]
            best, far = np.hstack([best, more]), np.hstack([far, np.where(known, np.inf, distance(more))])


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def lists_near(vectors: DataFrame, graph: CentroidGraph, most: int, ratio: float) -> DataFrame:
    """``vectors`` once for each list whose centroid is at most ``ratio`` times as far as the nearest."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                some = batch.iloc[start : start + BLOCK]
                found, far = graph.search(unit(np.stack(some.vector)).astype(np.float32), max(32, 2 * most))
                near = (far <= ratio**2 * far[:, :1]) & np.isfinite(far)
                near[:, 0], near[:, most:] = True, False
                row, place = np.nonzero(near)
                yield some.iloc[row].assign(list=found[row, place])

    return vectors.mapInPandas(assign, "id long, ids array<long>, vector array<double>, list long")


def in_blocks(listed: DataFrame, block: str) -> tuple[DataFrame, DataFrame]:
    """Deal each list into blocks of about BLOCK rows; also returns each list's number of blocks."""
    sizes = listed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).alias(f"{block}s"))
    dealt = listed.join(sizes, "list").withColumn(block, F.pmod(F.xxhash64("id", F.lit(block)), F.col(f"{block}s")))
    return dealt.drop(f"{block}s"), sizes


def nearest(
    vectors: DataFrame,
    queries: str,
    neighbours: int = 5,
    list_size: int = 200,
    sample_rows: int = 50_000,
    most_lists: int = 20_000,
    copies: int = 4,
    copy_ratio: float = 1.1,
    probes: int = 24,
    probe_ratio: float = 1.4,
) -> DataFrame:
    """The nearest rows by cosine for each row that meets ``queries``, a condition on vec_id.

    Returns query_id, rank (from 1), vec_id and score, the cosine of the given
    vectors in double precision; equal scores are ranked by vec_id.  A row is
    never its own neighbour.  With fewer other rows, there are fewer ranks.

    ``vectors`` needs vec_id and embedding; other columns are ignored.
    Embeddings that are null, all zero, or hold a null or a value that is not
    finite take no part, neither do rows without vec_id.  All must have one length.

    Centroids, one for about ``list_size`` vectors and at most ``most_lists``,
    are fitted on about ``sample_rows`` vectors; every vector is indexed.
    Equal vectors are indexed once, with the ids that can be among the results.
    """
    usable = "vec_id is not null and embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('inf')) and exists(embedding, x -> x <> 0)"
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(usable)
    # Of equal vectors, only the first few ids can be near enough in the order of results.
    placed = rows.selectExpr("vec_id", "embedding", "row_number() over (partition by embedding order by vec_id) as place")
    first = placed.where(F.col("place") <= neighbours + 1).groupBy("embedding")
    distinct = first.agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    distinct = materialize(distinct.selectExpr("ids[0] as id", "ids", "embedding as vector"), "vectors")

    count = distinct.count()
    sample = distinct.where(hashed_share("id", min(1.0, sample_rows / max(1, count)))).orderBy("id").select("vector").toPandas()
    if sample.empty:
        return rows.selectExpr("vec_id as query_id", "1 as rank", "vec_id", "0D as score").limit(0)
    centroids = balanced_centroids(unit(np.stack(sample.vector)), max(1, min(most_lists, count // list_size)))
    graph = CentroidGraph(centroids)

    asked = rows.where(queries).select("vec_id", "embedding")
    wanted = asked.groupBy("embedding").agg(F.min("vec_id").alias("id")).selectExpr("id", "array(id) as ids", "embedding as vector")
    listed, list_blocks = in_blocks(lists_near(distinct, graph, copies, copy_ratio), "block")
    probing, probe_blocks = in_blocks(lists_near(wanted, graph, probes, probe_ratio), "part")
    # Every block of a list's vectors meets every block of its queries.
    listed = listed.join(probe_blocks, "list").withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
    probing = probing.join(list_blocks, "list").withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))

    def meet(asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        columns = ["query", "id", "ids", "score"]
        if asked.empty or found.empty:
            return pd.DataFrame(columns=columns)
        a, b = np.stack(asked.vector), np.stack(found.vector)
        most = min(len(b), neighbours + 1)
        near = np.argpartition(-(unit(a) @ unit(b).T), most - 1, axis=1)[:, :most]
        # The chosen ones are scored by one formula in one order, so equal vectors have equal scores anywhere.
        norms = np.sqrt((b**2).sum(axis=1))[near] * np.sqrt((a**2).sum(axis=1))[:, None]
        scores = (b[near] * a[:, None, :]).sum(axis=2) / norms
        ids = found.ids.to_numpy()
        return pd.DataFrame(
            {"query": np.repeat(asked.id.to_numpy(), most), "id": found.id.to_numpy()[near].ravel(), "ids": ids[near].ravel(), "score": scores.ravel()}
        )

    keys = ["list", "block", "part"]
    met = probing.groupBy(*keys).cogroup(listed.groupBy(*keys)).applyInPandas(meet, "query long, id long, ids array<long>, score double")
    once = met.groupBy("query", "id").agg(F.max("score").alias("score"), F.first("ids").alias("ids"))
    each = once.select("query", "score", F.explode("ids").alias("vec_id"))
    order = "row_number() over (partition by {} order by score desc, vec_id) as rank"
    best = each.selectExpr("*", order.format("query")).where(F.col("rank") <= neighbours + 1).drop("rank")

    # Rows with equal vectors share what was found, each without itself.
    members = asked.join(wanted.selectExpr("id as query", "vector as embedding"), "embedding").selectExpr("vec_id as query_id", "query")
    ranked = members.join(best, "query").where("query_id <> vec_id").selectExpr("*", order.format("query_id"))
    return ranked.where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
