"""Operators on single texts: exact against the tokenizer libraries, and defined for odd rows."""

import os
import random
import struct
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vaultline.llm import byte_pairs, language_id, packing, piecewise_hash, quality, token_counts
from vaultline.llm.inputs import vocabulary_file

# Made-up texts: empty, blank, special strings, mixed scripts, one very long word, runs of white space.
TEXTS = [None, "", " ", "a", "Hello  world\n\n ok", "x </s> <|endoftext|> y", "ß日本語 é́ 🙂 ²Ⅷ", "ab" * 20_000, "to be " * 9_000, "\t\r\n x▁y "]


@pytest.fixture(scope="module")
def docs(spark):
    """Repeated rows, and further columns named like those that operators use."""
    rows = [(i, text, "en", 1) for i, text in enumerate(TEXTS)] + [(3, "a", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, ids int").selectExpr("*", "ids as length", "lang as fingerprint")


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.BytePairs(byte_pairs.read_ranks(vocabulary_file("byte_bpe_multi_50k.tiktoken")))


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_byte_pairs_encode_like_the_library_and_decode_back(docs, vocabulary):
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})
    found = by_id(byte_pairs.encode_documents(docs, vocabulary.ranks))
    for doc_id, text in enumerate(TEXTS):
        ids = found[doc_id].ids
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == library.encode_ordinary(text or "")
        assert bytes(found[doc_id].decoded).decode() == (text or "")


def test_appending_and_editing_equal_encoding_anew(vocabulary):
    chance = random.Random(1)
    for _ in range(50):
        data = bytes(chance.choices(b"abethingou", k=300))
        encoding = byte_pairs.PrefixEncoding(vocabulary, data[:100])
        encoding.append(data[100:])
        start = chance.randrange(250)
        again = encoding.replace(start, start + 3, b"the")
        assert encoding.ids() == byte_pairs.PrefixEncoding(vocabulary, data[:start] + b"the" + data[start + 3 :]).ids()
        assert again <= 300 - start


def test_token_counts_equal_the_library(docs):
    model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary_file("piece_bpe_32k.model"))
    found = by_id(token_counts.count_tokens(docs, vocabulary_file("piece_bpe_32k.model")))
    for doc_id, text in enumerate(TEXTS):
        tokens = len(model.encode(text or ""))
        assert tuple(found[doc_id]) == (doc_id, len((text or "").encode()), tokens, tokens > 4096)


def test_packed_pieces_hold_every_token_once_with_little_padding(docs):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    size = 512
    rows = packing.pack(docs, vocabulary_file("word_bpe_49k.json"), size).orderBy("doc_id", "start").collect()
    for doc_id, text in enumerate(TEXTS):
        want = model.encode(text or "", add_special_tokens=False).ids + [2]
        own = [row for row in rows if row.doc_id == doc_id]
        ids = [x for row in own for x in struct.unpack(f"<{row.length}I", row.ids)]
        assert ids == want * (2 if doc_id == 3 else 1) or sorted(ids) == sorted(want * 2)
    sequences = {}
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert sequences.get(row.sequence_id, 0) == row.offset
        sequences[row.sequence_id] = row.offset + row.length
    padding = sum(size - n for n in sequences.values() if n & (n - 1))
    assert max(sequences.values()) <= size and padding <= sum(sequences.values()) / 100


def test_words_are_encoded_like_the_library_does():
    """Random made-up texts of characters that lower case, normal forms and special tokens make difficult."""
    file, chance = vocabulary_file("word_bpe_49k.json"), random.Random(4)
    texts = ["", " ", "<|endoftext|>", "a<|startoftext|>b", "ΣΑΣ σας", "한국어 中文字 😀😀's", "don't 'S x'RE !!'s '' 'll"]
    texts += ["".join(chance.choices("aB'sStTdD9 .!É×ñ́İĿŉſ_\t\n\xad\xa0", k=30)) for _ in range(500)]
    library = Tokenizer.from_str(file.decode())
    expected = [np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u2").tobytes() for text in texts]
    assert packing.WordTokenizer(file, 2)(texts) == expected


def test_packing_plans_fill_every_place_once():
    chance = random.Random(2)
    histogram = {length: chance.randrange(1, 9) for length in range(1, 64, 3)}
    places, taken = packing.Places(histogram, 64, 0), []
    for length, count in histogram.items():
        for rank in range(count):
            pieces = list(places(length, rank))
            assert [start for start, *_ in pieces] == [0, *accumulate(size for _, size, _, _ in pieces)][:-1]
            taken += [(sequence, offset + i) for _, size, sequence, offset in pieces for i in range(size)]
    assert len(taken) == len(set(taken)) == sum(length * count for length, count in histogram.items())


def test_edits_take_the_start_of_the_next_text(spark):
    rows = [(5, "abcdef"), (1, "xyz"), (9, None), (7, "12")]
    found = by_id(piecewise_hash.edit_with_next(spark.createDataFrame(rows, "doc_id long, text string")))
    digest = lambda text: spark.range(1).select(F.sha2(F.lit(text), 256)).first()[0]
    assert {i: row.edited_sha256 for i, row in found.items()} == {1: digest("xya"), 5: digest("abc12"), 7: digest("1"), 9: digest("")}


def test_fingerprints_of_edited_texts_are_nearer_than_of_others(spark):
    chance = random.Random(3)
    word = lambda: "".join(chance.choices("abcdefghij", k=5))
    texts = [" ".join(word() for _ in range(400)) for _ in range(2)]
    edited = texts[0][:1000] + "something else" + texts[0][1010:]
    prints = [piecewise_hash.fingerprint(text) for text in (texts[0], edited, texts[1], "", "a" * 5000)]
    frame = spark.createDataFrame([(prints[0], x) for x in prints], "a string, b string")
    near = [row[0] for row in frame.select(piecewise_hash.likeness("a", "b")).collect()]
    assert near[0] == 1 and near[1] > 0.8 and max(near[2:]) < 0.3


def test_fingerprints_of_repeated_lines_keep_enough_chunks(spark):
    chance = random.Random(12)
    other = " ".join("".join(chance.choices("abcdefgh", k=4)) for _ in range(2000))
    rows = []
    for count in (64, 100, 1000):
        text = "one line that is said again\n" * count
        half = len(text) // 2
        edited = text[:half] + (other * 10)[: len(text) - half]
        rows.append((piecewise_hash.fingerprint(text), piecewise_hash.fingerprint(edited)))
    assert all(len(part) >= 8 for row in rows for prints in row for part in prints.split(":")[1:])
    near = spark.createDataFrame(rows, "a string, b string").select(piecewise_hash.likeness("a", "b")).collect()
    assert all(0.2 <= row[0] < 1 for row in near), near


def test_languages_are_told_apart_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    pieces = language_id.vocabulary(vocabulary_file("piece_bpe_32k.model"))
    model = language_id.train(docs.where("doc_id % 2 = 0"), pieces, words_per_language=1_000)
    found = language_id.identify(docs.where("doc_id % 2 = 1"), model).join(docs, "doc_id").where("lang is not null")
    assert found.where("lang = lang_pred").count() >= 0.95 * found.count()
    odd = by_id(language_id.identify(spark.createDataFrame([(1, None), (2, "12 ²!"), (3, "the")], "doc_id long, text string"), model))
    assert odd[1].lang_pred == odd[2].lang_pred == "und" and odd[3].lang_pred != "und"


def test_quality_network_learns_what_texts_look_like():
    chance = random.Random(4)
    good = [" ".join(chance.choices(["the", "of", "and", "house", "river"], k=40)) for _ in range(200)]
    bad = [text.upper().replace(" ", "!! ") for text in good]
    network = quality.ByteNetwork().fit(good[:150] + bad[:150], [1] * 150 + [0] * 150)
    assert min(map(network.score, good[150:])) > 0.5 > max(map(network.score, bad[150:]))
    assert 0 <= network.score("") <= 1 and 0 <= network.score("x" * 1_000_000) <= 1


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, quality int")
    model = language_id.train(none, ["a"])
    results = [
        byte_pairs.encode_documents(none, {bytes([i]): i for i in range(256)}),
        token_counts.count_tokens(none, vocabulary_file("piece_bpe_32k.model")),
        packing.pack(none, vocabulary_file("word_bpe_49k.json")),
        piecewise_hash.edit_with_next(none),
        language_id.identify(none, model),
        quality.score(none, quality.train(none)),
    ]
    assert [df.count() for df in results] == [0] * len(results)
