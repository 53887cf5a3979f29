"""From raw documents to packed training sequences, in five stages that each work on all the one before kept.

Every stage takes (spark, docs, sf_dir), docs being what the stage before
returned, and its result is written before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm import line_dedup, packing, passage_dedup, quality, shingle_join
from vaultline.llm.inputs import table, vocabulary_file
from vaultline.sources.storage import materialize


def with_own_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a network trained on the labelled ones takes for bad."""
    labels = table(spark, sf_dir, "labels").select("doc_id", "quality")
    network = quality.train(docs.select("doc_id", "text").join(labels, "doc_id"))
    return quality.score(docs, network, "_score").where("_score >= 0.5").drop("_score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of equal or nearly equal lines; a document goes if all its lines are kept elsewhere."""
    return with_own_length(line_dedup.without_lines(docs, line_dedup.repeated_lines(docs)))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = shingle_join.similar_documents(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too."""
    return with_own_length(passage_dedup.without_passages(docs, passage_dedup.repeated_paragraphs(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 4096 tokens."""
    return packing.pack(docs, vocabulary_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
