"""Language identification with segmentation-marginalised unigrams.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, found by
a forward pass; a text's is the product over its words.  Piece probabilities
are learned by expectation maximisation over the same cuts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.inputs import hashed_share
from vaultline.llm.memo import Memo, by_parts

START = "▁"
#: Longer runs of letters are cut into words of this many characters.
LONGEST_WORD = 31
WORD = re.compile(rf"[^\W\d_]{{1,{LONGEST_WORD}}}")


def vocabulary(model: bytes) -> list[str]:
    """The pieces of a SentencePiece model."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]


class Segmentations:
    """All ways to cut words into pieces of a vocabulary; a character outside it is a piece of its own."""

    def __init__(self, pieces: list[str]):
        self.ids = {piece: i for i, piece in enumerate(pieces)}
        self.longest = max(map(len, pieces), default=1)
        self.other, self.none = len(pieces), len(pieces) + 1

    def ending(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids by word, end and length of the pieces that end there, and the words' lengths."""
        lengths = np.array([len(word) + 1 for word in words])
        ids = np.full((len(words), lengths.max() + 1, self.longest + 1), self.none)
        for row, word in enumerate(words):
            text = START + word
            for end in range(1, len(text) + 1):
                ids[row, end, 1] = self.other
                for length in range(1, min(end, self.longest) + 1):
                    if (piece := self.ids.get(text[end - length : end])) is not None:
                        ids[row, end, length] = piece
        return ids, lengths

    def forward(self, ids: np.ndarray, odds: np.ndarray) -> np.ndarray:
        """By word, end and language: the summed probability of all cuts up to that end."""
        sums = np.zeros((*ids.shape[:2], odds.shape[1]))
        sums[:, 0] = 1
        for end in range(1, ids.shape[1]):
            for length in range(1, min(end, self.longest) + 1):
                some = np.flatnonzero(ids[:, end, length] != self.none)
                sums[some, end] += sums[some, end - length] * odds[ids[some, end, length]]
        return sums

    def expected(self, words: list[str], counts: np.ndarray, odds: np.ndarray) -> np.ndarray:
        """How often each language uses each piece, if words occur as in ``counts`` and pieces as in ``odds``."""
        ids, lengths = self.ending(words)
        before, rows = self.forward(ids, odds), np.arange(len(words))
        after = np.zeros_like(before)
        after[rows, lengths] = counts / before[rows, lengths]
        uses = np.zeros_like(odds)
        for end in range(ids.shape[1] - 1, 0, -1):
            for length in range(1, min(end, self.longest) + 1):
                some = np.flatnonzero(ids[:, end, length] != self.none)
                through = after[some, end] * odds[ids[some, end, length]]
                np.add.at(uses, ids[some, end, length], before[some, end - length] * through)
                after[some, end - length] += through
        return uses


class LanguageModel:
    """Piece probabilities by language."""

    def __init__(self, pieces: list[str], languages: list[str], odds: np.ndarray):
        self.pieces, self.languages, self.odds = pieces, languages, odds

    @classmethod
    def fit(cls, pieces: list[str], counts: pd.DataFrame, rounds: int = 3, prior: float = 0.01) -> LanguageModel:
        """Learn from a table of words (rows) by language (columns); ``prior`` is added to each piece's count."""
        cuts, languages = Segmentations(pieces), list(counts.columns)
        odds = np.full((len(pieces) + 2, len(languages)), 1 / (len(pieces) + 1))
        odds[-1] = 0
        for _ in range(rounds):
            uses = np.full_like(odds, prior)
            for start in range(0, len(counts), 5_000):
                part = counts.iloc[start : start + 5_000]
                uses += cuts.expected(list(part.index), part.to_numpy(float), odds)
            uses[-1] = 0
            odds = uses / uses.sum(axis=0, keepdims=True)
        return cls(pieces, languages, odds)

    def scorer(self):
        """A function from texts to their log-probabilities, one array with a column for each language."""
        cuts, width = Segmentations(self.pieces), len(self.languages)

        def words(found: list[str]) -> Iterator[bytes]:
            for start in range(0, len(found), 5_000):
                some = found[start : start + 5_000]
                ids, lengths = cuts.ending(some)
                yield from map(np.ndarray.tobytes, np.log(cuts.forward(ids, self.odds)[np.arange(len(some)), lengths]))

        known = Memo(words)
        total = lambda parts: np.frombuffer(b"".join(parts)).reshape(-1, width).sum(axis=0)
        return lambda texts: np.array(by_parts(texts, lambda text: WORD.findall(text.lower()), known, total)).reshape(-1, width)


def count_words(labelled: DataFrame, rows_per_language: int, words_per_language: int) -> pd.DataFrame:
    """The most frequent words of each language in a bounded sample of its documents, as a table of counts."""
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    rows = {row.lang: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not rows:
        return pd.DataFrame()
    share = F.create_map(*[F.lit(x) for lang, n in rows.items() for x in (lang, rows_per_language / n)])[F.col("lang")]
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(rf"(\p{{L}}{{1,{LONGEST_WORD}}})")))
    counts = labelled.where(hashed_share("doc_id", share)).select("lang", words.alias("word")).groupBy("lang", "word").count()
    top = counts.selectExpr("*", "row_number() over (partition by lang order by count desc, word) as place")
    found = top.where(F.col("place") <= words_per_language).drop("place").toPandas()
    return found.pivot(index="word", columns="lang", values="count").fillna(0).sort_index()


def train(
    labelled: DataFrame, pieces: list[str], rows_per_language: int = 2_000, words_per_language: int = 4_000
) -> LanguageModel:
    """Learn from the text and lang of ``labelled``; both bounds limit what reaches the driver, not what is scored."""
    return LanguageModel.fit(pieces, count_words(labelled, rows_per_language, words_per_language))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs``: doc_id, lang_pred and score, the probability of that language among those learned.

    ``docs`` needs doc_id and text; other columns are ignored.  A null text,
    one without letters, and any text when no language was learned get
    ``und`` and 0.  Equally likely languages: the first by name.
    """
    languages = np.array([*model.languages, "und"], dtype=object)

    @F.pandas_udf("lang_pred string, score double")
    def best(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        score = model.scorer() if model.languages else None
        for batch in batches:
            if score is None:
                yield pd.DataFrame({"lang_pred": "und", "score": 0.0}, index=batch.index)
                continue
            logs = score(batch)
            chosen = logs.argmax(axis=1)
            odds = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
            yield pd.DataFrame({"lang_pred": languages[chosen], "score": odds})

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    found = docs.select("doc_id", has_letter.alias("letters"), best(F.coalesce("text", F.lit(""))).alias("found"))
    return found.select(
        "doc_id",
        F.when(F.col("letters"), F.col("found.lang_pred")).otherwise("und").alias("lang_pred"),
        F.when(F.col("letters"), F.col("found.score")).otherwise(0.0).alias("score"),
    )
