"""A byte-level convolutional network, in numpy, that tells good documents from bad ones.

Learned filters look at overlapping chunks of eight bytes over the whole text.
Each filter's largest response anywhere in the text is kept, and a weighted sum
of these gives one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.llm.inputs import hashed_share

WIDTH = 8
STEP = 4
#: Stands for what lies after the end of a text.
BLANK = 256
#: Chunks whose responses are in memory at once.
BLOCK = 1 << 16


class ByteNetwork:
    """``filters`` has a weight for each place in a chunk, byte value and filter."""

    def __init__(self, filters: int = 24, seed: int = 0):
        random = np.random.default_rng(seed)
        self.filters = random.normal(0, 0.1, (WIDTH, 257, filters)).astype(np.float32)
        self.shift = np.zeros(filters, np.float32)
        self.weights = random.normal(0, 0.1, filters).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def pooled(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest response, and the bytes of the chunk that gave it."""
        chunks = max(1, -(-(len(text) - WIDTH) // STEP) + 1)
        values = np.full((chunks - 1) * STEP + WIDTH, BLANK, np.int64)
        values[: len(text)] = np.frombuffer(text, np.uint8)
        best, at = np.full(len(self.shift), -np.inf, np.float32), np.zeros(len(self.shift), np.int64)
        for first in range(0, chunks, BLOCK):
            count = min(BLOCK, chunks - first)
            sums = np.zeros((count, len(self.shift)), np.float32)
            for place in range(WIDTH):
                start = first * STEP + place
                sums += self.filters[place].take(values[start : start + count * STEP : STEP][:count], axis=0)
            highest = sums.argmax(axis=0)
            found = sums[highest, range(len(highest))]
            at = np.where(found > best, highest + first, at)
            best = np.maximum(best, found)
        return best + self.shift, values[at * STEP + np.arange(WIDTH)[:, None]]

    def score(self, text: str) -> float:
        responses = np.maximum(self.pooled(text.encode())[0], 0)
        return float(1 / (1 + np.exp(-np.clip(responses @ self.weights + self.bias[0], -30, 30))))

    def fit(self, texts: list[str], labels: np.ndarray, rounds: int = 4, batch: int = 32, rate: float = 0.01, seed: int = 0):
        """Minimise the log loss with Adam; only the chunks with the largest responses have a gradient."""
        random, data = np.random.default_rng(seed), [text.encode() for text in texts]
        values = [self.filters, self.shift, self.weights, self.bias]
        means, squares, step = [np.zeros_like(x) for x in values], [np.zeros_like(x) for x in values], 0
        places, own = np.arange(WIDTH)[:, None], np.arange(len(self.shift))
        for _ in range(rounds):
            order = random.permutation(len(data))
            for start in range(0, len(order), batch):
                slopes = [np.zeros_like(x) for x in values]
                some = order[start : start + batch]
                for i in some:
                    responses, chunk = self.pooled(data[i])
                    kept = np.maximum(responses, 0)
                    error = (1 / (1 + np.exp(-np.clip(kept @ self.weights + self.bias[0], -30, 30))) - labels[i]) / len(some)
                    back = error * self.weights * (responses > 0)
                    slopes[0][places, chunk, own] += back
                    slopes[1] += back
                    slopes[2] += error * kept
                    slopes[3] += error
                step += 1
                for value, slope, mean, square in zip(values, slopes, means, squares):
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope * slope - square)
                    value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        return self


def train(labelled: DataFrame, rows: int = 6_000, longest: int = 50_000) -> ByteNetwork:
    """Learn from the text and quality (0 or 1) of about ``rows`` labelled documents.

    Both bounds limit only what the network learns from: the number of texts,
    spread over the whole table, and their characters.  Without labels every
    text scores about one half.
    """
    known = labelled.where("quality is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "quality")
    known = known.where(F.length("text") <= longest)
    share = min(1.0, rows / max(1, known.count()))
    sample = known.where(hashed_share("doc_id", share)).orderBy("doc_id", "text").toPandas()
    return ByteNetwork().fit(list(sample.text), sample.quality.to_numpy(float))


def score(docs: DataFrame, network: ByteNetwork, column: str = "score") -> DataFrame:
    """``docs`` with the probability from 0 to 1 that the document is good, in a new or replaced column.

    Only text is read, whole; a null text scores as an empty one.
    """

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(network.score).astype(float)

    return docs.withColumn(column, scores(F.coalesce("text", F.lit(""))))
