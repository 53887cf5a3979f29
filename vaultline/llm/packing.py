"""Packing tokenised documents into sequences of a fixed length with little padding.

A document is cut into full sequences and a rest.  The rests are packed by
their histogram of lengths alone: longest first, each into the shortest pack
that there is, where a pack is a pattern of lengths with a count.  The ranks of
rests among those of equal length then tell which place of which pack is whose.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vaultline.llm.byte_pairs import WHITE
from vaultline.llm.memo import Memo, by_parts
from vaultline.sources.storage import materialize

#: Packs with more padding than this share of a sequence are laid end to end and cut anew.
MOST_PADDING = 1 / 128


def pack_lengths(histogram: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns of lengths that add up to at most ``size``, each with how many packs have it."""
    by_space: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left, filled = histogram[length], []
        while left:
            space = max((space for space, packs in by_space.items() if packs), default=0)
            count, lengths = by_space[space].pop() if space >= length else (left, ())
            taken = min(left, count)
            if taken < count:
                by_space[space].append((count - taken, lengths))
            filled.append((taken, (*lengths, length)))
            left -= taken
        for count, lengths in filled:
            by_space[size - sum(lengths)].append((count, lengths))
    return [pack for packs in by_space.values() for pack in packs]


class Places:
    """Where each rest goes, by its length and its rank among the rests of that length.

    Well-filled packs are sequences as they are.  The others follow each other
    in one stream that is cut into full sequences; what is left at its end is
    cut at powers of two, which need no padding.
    """

    def __init__(self, histogram: dict[int, int], size: int, first_sequence: int):
        self.size, self.ranks, self.found = size, defaultdict(list), defaultdict(list)
        placed: dict[int, int] = defaultdict(int)
        sequence, stream = first_sequence, 0
        for count, lengths in pack_lengths(histogram, size):
            total = sum(lengths)
            streamed = size - total > size * MOST_PADDING
            for end, length in zip(accumulate(lengths), lengths):
                self.ranks[length].append(placed[length])
                #: Position of the place in the first of these packs, and the way to the next pack's.
                place = (stream + end - length, total) if streamed else (end - length, 0)
                self.found[length].append((None if streamed else sequence, *place))
                placed[length] += count
            sequence, stream = (sequence, stream + count * total) if streamed else (sequence + count, stream)
        self.streamed, tail = sequence, stream % size
        parts = [1 << bit for bit in range(tail.bit_length(), -1, -1) if tail >> bit & 1]
        self.tail = list(accumulate(parts, initial=stream - tail))

    def __call__(self, length: int, rank: int) -> Iterator[tuple[int, int, int, int]]:
        """Start, length, sequence and offset of each piece of a rest."""
        at = bisect_right(self.ranks[length], rank) - 1
        sequence, position, step = self.found[length][at]
        nth = rank - self.ranks[length][at]
        if sequence is not None:
            yield 0, length, sequence + nth, position
            return
        start, position = 0, position + nth * step
        while start < length:
            if position < self.tail[0]:
                number, offset = divmod(position, self.size)
                end = position - offset + self.size
            else:
                part = bisect_right(self.tail, position) - 1
                number, offset, end = self.tail[0] // self.size + part, position - self.tail[part], self.tail[part + 1]
            taken = min(length - start, end - position)
            yield start, taken, self.streamed + number, offset
            start, position = start + taken, position + taken


#: How vocabularies with word ends split a word, once it is in lower case.
WORD_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: Letters beyond ASCII that are one character in any normal form and have one in lower case.
LATIN = "\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f"


class WordTokenizer:
    """Packs the ids of texts as unsigned integers; white space only separates words for this kind of vocabulary.

    Words are split into their parts here, so that each part is encoded once
    for all words that hold it.  Words with unusual characters, and all words if
    the vocabulary splits them otherwise, are left to the library.
    """

    def __init__(self, file: bytes, end: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.model = Tokenizer.from_str(file.decode())
        tokens = self.model.get_vocab()
        self.kind = "<u2" if max(tokens.values()) < 1 << 16 else "<u4"
        self.end = np.array([end], self.kind).tobytes()
        self.ends_word = np.zeros(max(tokens.values()) + 1, bool)
        self.ends_word[[i for token, i in tokens.items() if token.endswith("</w>")]] = True

        self.special = [token.content for token in self.model.get_added_tokens_decoder().values()]
        known = json.dumps(WORD_PARTS).encode() in file
        self.words = re.compile(f"[^{WHITE}]+")
        self.plain = re.compile(f"[{WHITE}!-~{LATIN}]*" if known else "")
        self.parts = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[a-z{LATIN}]+|[0-9]|[^{WHITE}a-z0-9{LATIN}]+")
        self.ids = Memo(self.encode, size=80_000_000)

    def split(self, text: str) -> list[str]:
        """The parts of a text; a word that the library has to split begins with a space."""
        if self.is_plain(text):
            return self.parts.findall(text.lower())
        words = self.words.findall(text)
        return [part for word in words for part in (self.parts.findall(word.lower()) if self.is_plain(word) else [" " + word])]

    def is_plain(self, text: str) -> bool:
        return self.plain.fullmatch(text) is not None and not any(token in text for token in self.special)

    def encode(self, parts: list[str]) -> Iterator[bytes]:
        """The ids of sorted parts, those of whole words first."""
        whole = bisect_left(parts, "!")
        for start in range(0, whole, 1000):
            for found in self.model.encode_batch_fast(parts[start : min(whole, start + 1000)], add_special_tokens=False):
                yield np.array(found.ids, self.kind).tobytes()
        for start in range(whole, len(parts), 5000):
            # One text for many parts: each gives one token that ends a word.
            ids = np.array(self.model.encode(" ".join(parts[start : start + 5000]), add_special_tokens=False).ids, self.kind)
            ends = ((np.flatnonzero(self.ends_word[ids]) + 1) * ids.itemsize).tolist()
            packed = ids.tobytes()
            yield from (packed[a:b] for a, b in zip([0, *ends], ends))

    def __call__(self, texts: pd.Series) -> list[bytes]:
        return [ids + self.end for ids in by_parts(texts, self.split, self.ids, b"".join)]


def tokenize(docs: DataFrame, tokenizer: bytes, end: int, size: int) -> DataFrame:
    """Ids of each document, with its rank in its task among documents with a rest of equal length."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = WordTokenizer(tokenizer, end), TaskContext.get().partitionId()
        width, rests, fulls = np.dtype(encoder.kind).itemsize, defaultdict(int), defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.doc_id, encoder(batch.text)):
                full, rest = divmod(len(ids) // width, size)
                rows.append((part, doc_id, ids, width, full, rest, rests[rest], fulls[rest]))
                rests[rest] += 1
                fulls[rest] += full
            frame = pd.DataFrame(rows, columns=["part", "doc_id", "ids", "width", "full", "rest", "rest_rank", "full_rank"])
            yield frame.astype({"doc_id": "Int64"})

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = "part int, doc_id long, ids binary, width int, full long, rest int, rest_rank long, full_rank long"
    return texts.mapInPandas(encode, kind)


def pack(docs: DataFrame, tokenizer: bytes, size: int = 4096, end: int = 2) -> DataFrame:
    """Pack all documents, each followed by the id ``end``, into sequences of at most ``size`` tokens.

    One row for each piece: doc_id, start (the document's ids before it),
    length, ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and
    offset (its place in the sequence).  Every id lies in exactly one piece,
    and the pieces of a sequence follow each other without gaps.

    ``docs`` needs doc_id and text; other columns are ignored.  A null or
    empty text is the one id ``end``.  Repeated rows are packed each.

    Only the histogram of lengths, at most ``size`` rows, reaches the driver.
    """
    tokens = materialize(tokenize(docs, tokenizer, end, size), "tokens")
    counts = tokens.groupBy("part", "rest").agg(F.count("*").alias("rests"), F.sum("full").alias("fulls"))
    before = "over (partition by rest order by part rows between unbounded preceding and 1 preceding)"
    shifts = counts.selectExpr(
        "part", "rest", f"coalesce(sum(rests) {before}, 0) as rests_before", f"coalesce(sum(fulls) {before}, 0) as fulls_before"
    )
    histogram = counts.groupBy("rest").agg(F.sum("rests").alias("rests"), F.sum("fulls").alias("fulls")).orderBy("rest").collect()
    ends = list(accumulate((row.fulls for row in histogram), initial=0))
    full_sequences = {row.rest: first for row, first in zip(histogram, ends)}
    places = Places({row.rest: row.rests for row in histogram if row.rest}, size, ends[-1])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                ids = np.frombuffer(row.ids, f"<u{row.width}").astype("<u4")
                first = full_sequences[row.rest] + row.fulls_before + row.full_rank
                pieces = [(i * size, size, first + i, 0) for i in range(row.full)]
                if row.rest:
                    rest = places(row.rest, row.rests_before + row.rest_rank)
                    pieces += [(row.full * size + start, *others) for start, *others in rest]
                for start, length, sequence, offset in pieces:
                    own = ids[start : start + length].tobytes()
                    rows.append((row.doc_id, start, length, own, len(ids), sequence, offset))
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    kind = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return tokens.join(shifts, ["part", "rest"]).mapInPandas(cut, kind)
