"""Counting the tokens of whole texts with a SentencePiece BPE model.

No piece of such a vocabulary continues past a space, so a text's tokens are
those of its pre-tokens: a space, further spaces, and the characters up to the
next space.  Each task looks its pre-tokens up in two tiers: a broadcast table
of frequent ones, then a cache that encodes what it has not met.  Pre-tokens
are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.inputs import hashed_share
from vaultline.llm.memo import Memo, by_parts

SPACE = "▁"
PRE_TOKEN = re.compile(r" ( *[^ ]*)")


class PieceCounter:
    """Counts pieces of pre-tokens and texts; ``known`` holds pre-tokens counted before."""

    def __init__(self, model: bytes, known: dict[str, int] | None = None):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        if any(SPACE in self.model.id_to_piece(i).lstrip(SPACE) for i in range(self.model.get_piece_size())):
            raise ValueError("the vocabulary has pieces that continue past a space")
        self.counts = Memo(self.pre_tokens, known)

    def pre_tokens(self, texts: list[str]) -> list[int]:
        # The model adds the leading space itself, except to an empty text.
        return [len(ids) if text else 1 for text, ids in zip(texts, self.model.encode(texts, num_threads=1))]

    @staticmethod
    def split(text: str) -> list[str]:
        text = text.replace(SPACE, " ")
        # Without runs of spaces the plain split finds the same pre-tokens faster.
        return PRE_TOKEN.findall(" " + text) if "  " in text or text[:1] == " " else text.split(" ")

    def texts(self, texts: Iterable[str]) -> list[int]:
        counts = by_parts(texts, self.split, self.counts, sum)
        return [count if text else 0 for text, count in zip(texts, counts)]


def frequent_pre_tokens(texts: DataFrame, size: int, sample_rows: int) -> list[str]:
    """The most frequent pre-tokens of about ``sample_rows`` documents taken from the whole table.

    They only warm the lookup: counts are the same whatever this returns.
    """
    share = min(1.0, sample_rows / max(1, texts.count()))
    words = texts.where(hashed_share("doc_id", share)).select(F.explode(F.split("text", " ")).alias("word"))
    ranked = words.where("length(word) between 1 and 32").groupBy("word").count().orderBy(F.desc("count"), "word")
    return [row.word for row in ranked.limit(size).collect()]


def count_tokens(
    docs: DataFrame, model: bytes, token_limit: int = 4096, table_size: int = 20_000, sample_rows: int = 5_000
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens and over_limit.

    ``docs`` needs doc_id and text; other columns are ignored.  A null text
    counts as empty: no bytes, no tokens.  Repeated rows are counted each.
    ``table_size`` bounds the broadcast table, ``sample_rows`` the documents
    it is chosen from.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counter = PieceCounter(model)
    frequent = frequent_pre_tokens(texts, table_size, sample_rows)
    known = docs.sparkSession.sparkContext.broadcast(dict(zip(frequent, counter.pre_tokens(frequent))))

    @F.pandas_udf("long")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(model, known.value)
        for batch in batches:
            yield pd.Series(counter.texts(batch), dtype="int64")

    counted = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), pieces("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > token_limit)
