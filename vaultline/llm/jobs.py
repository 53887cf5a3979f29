"""Jobs over the tables of a folder, each a function of (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.llm import (
    byte_pairs,
    hard_negatives,
    importance,
    language_id,
    line_dedup,
    packing,
    passage_dedup,
    piecewise_hash,
    posting_lists,
    quality,
    shingle_join,
    token_counts,
)
from vaultline.llm.digest_index import DigestIndex
from vaultline.llm.inputs import table, vocabulary_file
from vaultline.sources.storage import new_work_root


def hashed_fold(folds: int) -> Column:
    """A fixed fold of each document, from the checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document's quality, learning from two thirds of the labelled ones."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(hashed_fold(3) == 1, F.lit(False))
    labelled = docs.where(~held_out).join(table(spark, base_dir, "labels").select("doc_id", "quality"), "doc_id")
    scored = quality.score(docs, quality.train(labelled))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encode_byte_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document by byte pairs and decode the ids again, as digests to compare with other encoders."""
    ranks = byte_pairs.read_ranks(vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_pairs.encode_documents(table(spark, base_dir, "documents"), ranks)
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def count_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count every document's tokens and mark those over a context of 4096."""
    return token_counts.count_tokens(table(spark, base_dir, "documents"), vocabulary_file("piece_bpe_32k.model"))


def fingerprint_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint every document and a half-replaced copy, with their likeness and that of the next document."""
    found = piecewise_hash.edit_with_next(table(spark, base_dir, "documents"))
    return found.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        piecewise_hash.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        piecewise_hash.likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack every document into sequences of 4096 tokens, with a checksum of each piece's ids."""
    packed = packing.pack(table(spark, base_dir, "documents"), vocabulary_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language, learning from three quarters of the documents that name theirs."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(hashed_fold(4) == 2, F.lit(False))
    model = language_id.train(docs.where(~held_out), language_id.vocabulary(vocabulary_file("piece_bpe_32k.model")))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def find_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """List every line of the documents that repeats an earlier line, with the line to keep."""
    return line_dedup.repeated_lines(table(spark, base_dir, "documents"))


def group_similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all documents that share nine tenths of their three-word shingles."""
    return shingle_join.similar_documents(table(spark, base_dir, "documents"), width=3, percent=90)


def find_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """List the paragraphs of all documents that repeat an earlier paragraph, with the one to keep."""
    return passage_dedup.repeated_paragraphs(table(spark, base_dir, "documents"))


def find_nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one."""
    return posting_lists.nearest(table(spark, base_dir, "embeddings"), "vec_id % 50 = 0")


def find_exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add all documents to a new digest index; which one stays of those with the same text."""
    decided = DigestIndex(spark, new_work_root(spark, "digest-index")).add(table(spark, base_dir, "documents"))
    return decided.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def draw_like_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weigh all documents by their likeness to the benchmark's texts, and draw a twentieth of the longer ones."""
    return importance.resample(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def mine_hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, a seventh of the labels being moved on to the next."""
    moved = F.expr("if(vec_id % 7 = 0, (label + 1) % 10, label)")
    return hard_negatives.mine(table(spark, base_dir, "embeddings").withColumn("label", moved), "vec_id % 100 = 0")
