"""Exact dedup against a persistent index of text digests.

The index holds one row for each distinct text ever added: its digest and the
document that stays.  It is a Parquet table bucketed and sorted by digest, so
new digests meet it in a merge join that never shuffles the index, and only
those it lacks are appended.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.sources.storage import Warehouse, materialize

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def folded(text: str | Column) -> Column:
    """The text with A-Z in lower case and all other characters as they are; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # lower() is the faster way, and does the same where every character is ASCII.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, CAPITALS, SMALL))


class DigestIndex:
    """An index of digests in the shared folder ``path``.

    ``buckets`` counts when the index is created; a stored one keeps its number.
    About one for each 256 MB of digests that it will hold serves well, and no
    fewer than Spark's shuffle partitions.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 256):
        self.spark, folder = spark, Warehouse(spark, path)
        if not (stored := folder.read("layout", "buckets int").head()):
            folder.overwrite("layout", spark.range(1).select(F.lit(buckets).cast("int").alias("buckets")))
        location = folder.path("digests").replace("\\", "\\\\").replace("'", "\\'")
        self.table = f"digests_{spark.range(1).select(F.md5(F.lit(location))).head()[0]}"
        spark.sql(
            f"create table if not exists {self.table} (digest binary, doc_id bigint) using parquet"
            f" clustered by (digest) sorted by (digest) into {stored.buckets if stored else buckets} buckets location '{location}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Add documents; returns, for each row, which document stays of those with its text.

        Texts are equal if they are identical once A-Z are in lower case; a
        null text counts as empty.  The document that the index already holds
        for a text stays; of new ones, that with the largest doc_id.  Adding
        documents again changes neither the index nor the answers.

        Returns doc_id, digest (SHA-256 of the text in lower case), keep_id,
        group_size (rows added now with that text) and kept, in as many rows as
        ``docs`` has; its other columns are ignored.  Rows that share doc_id and
        text share the answer.  A row without doc_id stays only if its text has
        no row with one.
        """
        digests = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2(folded("text"), 256)).alias("digest"))
        digests = materialize(digests, "digests")
        # Stored too, or Spark would join the documents first and only then combine a text's copies.
        groups = materialize(digests.groupBy("digest").agg(F.max("doc_id").alias("doc_id"), F.count("*").alias("group_size")), "distinct-digests")

        new = groups.join(self.read().select("digest").hint("merge"), "digest", "left_anti")
        new.select("digest", "doc_id").write.insertInto(self.table)
        # Stored, so that Spark can split the rows of a text with very many copies in the join below.
        stay = self.read().withColumnRenamed("doc_id", "keep_id").hint("merge")
        stay = materialize(groups.drop("doc_id").join(stay, "digest"), "kept-documents")
        kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
        return digests.join(stay, "digest").select("doc_id", "digest", "keep_id", "group_size", kept)
