"""Groups that links form: which ids are tied together, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.sources.storage import materialize


def components(links: DataFrame) -> DataFrame:
    """For every id that links (a, b) name: the smallest id that they lead to, as (id, component).

    Each round ties larger neighbours, then smaller ones, to the smallest known
    so far.  Rounds grow with the logarithm of the longest chain, and each is
    written to shared storage.
    """
    edges = materialize(links.selectExpr("greatest(a, b) as a", "least(a, b) as b").where("a <> b").distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.selectExpr("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) as m")
        larger = both.join(least, "a").where("b > a").selectExpr("b as a", "m as b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").selectExpr("b as a", "m as b")
        edges = materialize(smaller.union(least.selectExpr("a", "m")).distinct(), "components")
        before, state = state, edges.selectExpr("count(*)", "sum(cast(xxhash64(a, b) as decimal(38)))").first()
        if state == before or not state[0]:
            break
    return edges.selectExpr("a as id", "b as component").union(edges.selectExpr("b", "b").distinct())
