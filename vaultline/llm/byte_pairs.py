"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

For every prefix of a byte string exactly one token can end its encoding.  It
is the token that fits the end of the prefix and that merging would leave next
to the last token of the shorter prefix before it.  Storing that token for
each prefix encodes the string in one pass, lets bytes be appended exactly, and
limits re-encoding after an edit to the bytes near it.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from os.path import commonprefix
from struct import pack

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.memo import Memo, by_parts

#: How texts are split before encoding, as published with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White spaces and what follows them up to the next ones.  Pieces end before white space, so none crosses these parts.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACED = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")


def read_ranks(file: bytes) -> dict[bytes, int]:
    """Ranks of a ``.tiktoken`` file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}


class BytePairs:
    """A vocabulary whose ranks give both the ids and the order of merges."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        #: The two tokens that each longer token is merged from, at last.
        self.halves = {rank: halves for token, rank in ranks.items() if len(halves := self.merged(token, rank)) == 2}
        #: Without tokens that merging never makes; those only stand for a whole piece.
        self.made = {token: rank for token, rank in ranks.items() if len(token) == 1 or rank in self.halves}
        self.adjacent: dict[tuple[int, int], bool] = {}

    def merged(self, data: bytes, below: int) -> list[int]:
        """Merge the leftmost pair of lowest rank, as long as that is under ``below``."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, below) for a, b in zip(parts, parts[1:])]
            if (lowest := min(ranks)) >= below:
                break
            at = ranks.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def fits(self, before: int, token: int) -> bool:
        """Whether merging leaves a border between the two tokens.

        Their merges are undone at the border, latest first.  If the two parts
        that then face each other had merged earlier, there is no such border.
        """
        left, right, undone = before, token, len(self.ranks) + 1
        fits = True
        while fits:
            fits = self.ranks.get(self.tokens[left] + self.tokens[right], undone) >= undone
            if left in self.halves and (left > right or right not in self.halves):
                left, undone = self.halves[left][1], left
            elif right in self.halves:
                right, undone = self.halves[right][0], right + 1
            else:
                break
        if len(self.adjacent) > 600_000:
            self.adjacent.clear()
        self.adjacent[before, token] = fits
        return fits

    def extend(self, last: list[int], data: bytes, stop: int | None = None) -> None:
        """Append to ``last``, which has the last token of some prefixes of ``data``, those of the next, up to ``stop``."""
        rank, known, longest = self.made.get, self.adjacent.get, self.longest
        for end in range(len(last) + 1, (len(data) if stop is None else stop) + 1):
            for start in range(end - 1, max(0, end - longest) - 1, -1):
                if (token := rank(data[start:end])) is not None:
                    if not start or (fits := known((last[start - 1], token))) or fits is None and self.fits(last[start - 1], token):
                        last.append(token)
                        break
            else:
                raise ValueError("the vocabulary lacks single bytes")

    def ids(self, last: list[int]) -> list[int]:
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))

    def encode(self, pieces: list[bytes]) -> Iterator[list[int]]:
        """Ids of each piece; what a piece shares with the start of the one before is not encoded again."""
        data, last = b"", []
        for piece in pieces:
            if (whole := self.ranks.get(piece)) is not None:
                yield [whole]
                continue
            del last[len(commonprefix((data, piece))) :]
            self.extend(last, data := piece)
            yield self.ids(last)


class PrefixEncoding:
    """The encoding of one byte string, kept as the last token of each of its prefixes."""

    def __init__(self, vocabulary: BytePairs, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def append(self, more: bytes) -> None:
        self.data += more
        self.vocabulary.extend(self.last, self.data)

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of ``data[start:stop]``; returns how many prefixes were encoded again."""
        old, moved = self.last, start + len(new) - stop
        self.data = self.data[:start] + new + self.data[stop:]
        self.last = old[:start]
        same = 0
        for end in range(start + 1, len(self.data) + 1):
            self.vocabulary.extend(self.last, self.data, end)
            behind = end - start - len(new)
            same = same + 1 if behind > 0 and old[end - moved - 1] == self.last[-1] else 0
            if same >= self.vocabulary.longest:
                # A last token depends on no prefix further back than the longest token.
                self.last += old[end - moved :]
                return end - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        return self.vocabulary.ids(self.last)


class TextEncoder:
    """Packs the ids of texts; what stands between white spaces is split and encoded once."""

    def __init__(self, vocabulary: BytePairs, split: str = SPLIT):
        pieces = regex.compile(split)
        ids = Memo(lambda found: [pack(f"<{len(x)}I", *x) for x in vocabulary.encode([piece.encode() for piece in found])], size=80_000_000)
        self.packed = Memo(lambda found: by_parts(found, pieces.findall, ids, b"".join), size=80_000_000)

    def __call__(self, texts: Iterable[str]) -> list[bytes]:
        return by_parts(texts, SPACED.findall, self.packed, b"".join)


def encoded(text: str | Column, vocabulary: BytePairs) -> Column:
    """A text column's token ids, as little-endian unsigned 32-bit integers, and the bytes these stand for; a null text is empty."""

    # One function gives both, so that each core has one Python process with one vocabulary.
    @F.pandas_udf("ids binary, decoded binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = TextEncoder(vocabulary)
        for batch in batches:
            ids = encoder(batch)
            yield pd.DataFrame({"ids": ids, "decoded": [vocabulary.decode(own) for own in ids]}, dtype=object)

    return encode(F.coalesce(text, F.lit("")))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """One row per row of ``docs``: doc_id, ids (little-endian 32-bit) and decoded (the bytes they stand for).

    ``docs`` needs doc_id and text; other columns are ignored.  Null and empty
    texts have no ids.  Special tokens are never produced.
    """
    return docs.select("doc_id", encoded("text", BytePairs(ranks)).alias("both")).select("doc_id", "both.ids", "both.decoded")
