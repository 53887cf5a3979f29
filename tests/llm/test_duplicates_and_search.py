"""Operators that compare rows, against brute force on small made-up tables with odd rows."""

import random

import numpy as np
import pytest

from vaultline.llm import line_dedup, passage_dedup, posting_lists, shingle_join


def words(chance, count):
    return ["".join(chance.choices("abcdefgh", k=4)) for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, copies with some words changed, short, empty and null ones."""
    chance = random.Random(5)
    found = [None, "", " \n", "one", "one", "One two", "one two"]
    for _ in range(12):
        base = words(chance, chance.randrange(30, 90))
        for _ in range(6):
            own = list(base)
            for _ in range(chance.randrange(4)):
                own[chance.randrange(len(own))] = "changed"
            found.append(" ".join(own))
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    return table.selectExpr("*", "doc_id as id", "text as key", "1 as size", "2 as start")


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_similar_documents_equal_brute_force(docs, texts, width, percent):
    sets = {}
    for i, text in texts.items():
        own = (text or "").lower().split()
        sets[i] = {tuple(own[k : k + width]) for k in range(max(1, len(own) - width + 1))} if own else set()
    group = {i: i for i in sets}
    for _ in range(len(sets)):
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in shingle_join.similar_documents(docs, width, percent).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}


def test_repeated_lines_equal_brute_force(spark):
    chance = random.Random(6)
    base = [words(chance, n) for n in (3, 9, 10, 14, 40)]
    rows = []
    for i in range(30):
        lines = []
        for own in chance.sample(base, 3):
            own, at = list(own), chance.randrange(len(own))
            own[at : at + chance.randrange(2)] = words(chance, chance.randrange(2))
            if i % 3 == 0:
                # A made-up typing error.
                own = list(base[chance.randrange(2)])
                own[1] = chance.choice(["x", ""]) + own[1][1:]
            lines.append(chance.choice([" ", "\t", " \t"]).join(own))
        rows.append((i, "\n".join([*lines, "", " ", "\t"])))
    rows += [(98, None), (99, "")]

    def near(a, b):
        if a == b:
            return True
        if max(len(a), len(b)) < line_dedup.LEAST_WORDS:
            a, b = " ".join(a), " ".join(b)
            if min(len(a), len(b)) < line_dedup.LEAST_CHARACTERS:
                return False
        if abs(len(a) - len(b)) > 1:
            return False
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        return a[same + (len(a) >= len(b)) :] == b[same + (len(b) >= len(a)) :]

    lines = [(i, k, line.lower().split()) for i, text in rows for k, line in enumerate((text or "").split("\n")) if line.strip()]
    want, stay = set(), []
    for i, k, own in lines:
        if any(near(own, other) for other in stay):
            want.add((i, k))
        else:
            stay.append(own)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "doc_id as first", "text as words")
    repeats = line_dedup.repeated_lines(docs)
    found = repeats.collect()
    assert {(row.doc_id, row.line_no) for row in found} == want
    assert not want & {(row.kept_doc_id, row.kept_line_no) for row in found}
    left = {row.doc_id: row.text for row in line_dedup.without_lines(docs, repeats).collect()}
    assert left[98] is None and left[99] == ""
    assert sum(len([x for x in (text or "").split("\n") if x.strip()]) for text in left.values()) == len(lines) - len(want)


def test_line_goes_only_if_a_line_that_stays_is_near_it(spark):
    """Made-up lines: each differs in one word from the one before, and the last lacks the first one's last word."""
    base = [f"word{k}" for k in range(10)]
    rows = [base, ["x", *base[1:]], ["x", "y", *base[2:]], ["x", "y", "z", *base[3:]], base[:9]]
    docs = spark.createDataFrame([(i, " ".join(own)) for i, own in enumerate(rows)], "doc_id long, text string")
    found = {(row.doc_id, row.kept_doc_id) for row in line_dedup.repeated_lines(docs).collect()}
    assert found == {(1, 0), (3, 2), (4, 0)}


def test_shared_passages_are_found_anywhere_and_other_texts_left_alone(spark):
    chance = random.Random(7)
    texts = [words(chance, 200) for _ in range(60)]
    for i in range(0, 40, 2):
        passage = words(chance, 55)
        for own in texts[i : i + 2]:
            at = chance.randrange(200)
            own[at:at] = passage
    rows = [(i, " ".join(own)) for i, own in enumerate(texts)] + [(97, None), (98, ""), (99, "few words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "doc_id as id", "1 as start")
    repeats = passage_dedup.repeated_paragraphs(docs)
    assert {(row.kept_doc_id, row.doc_id) for row in repeats.collect()} == {(i, i + 1) for i in range(0, 40, 2)}
    left = {row.doc_id: row.text for row in passage_dedup.without_passages(docs, repeats).collect()}
    assert all(left[i] == text for i, text in rows if i >= 40 or i % 2 == 0)
    assert all(len(left[i].split()) <= 200 for i in range(1, 40, 2))


def test_text_that_repeats_itself_is_cut_whole(spark):
    """Made-up texts with one phrase said over and over."""
    chance = random.Random(10)
    passage = words(chance, 7) * 40
    rows = [(i, " ".join([*words(chance, 90), *passage, *words(chance, 90)])) for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = passage_dedup.without_passages(docs, passage_dedup.repeated_paragraphs(docs))
    assert {row.doc_id: len(row.text.split()) for row in left.collect()}[1] <= 180


def test_equal_passages_are_found_among_many_variants(spark):
    """A made-up form letter whose changing names leave its variants alike, but not alike enough."""
    chance = random.Random(9)
    form = words(chance, 60)
    rows = []
    for i in range(300):
        own = list(form)
        own[7::15] = words(chance, 4)
        rows += [(i, " ".join(own)), (1000 + i, " ".join(own))]
    repeats = passage_dedup.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(row.kept_doc_id, row.doc_id) for row in repeats.collect()} >= {(i, 1000 + i) for i in range(300)}


def test_near_copies_are_found_among_many_variants_of_one_form(spark):
    """Made-up lines that fill a form of 40 words with 8 of their own; each has one near copy, and others are too different."""
    chance, rows = random.Random(9), []
    form = words(chance, 40)
    for i in range(300):
        own = [*form[:20], *words(chance, 8), *form[20:]]
        rows += [(i, " ".join(own)), (1000 + i, " ".join([*own[:-1], "changed"]))]
    found = passage_dedup.near_passages(passage_sets(spark, rows)).select("doc_id", "group_id").collect()
    groups = {row.doc_id: row.group_id for row in found}
    assert len({groups.get(1000 + i) for i in range(300)} - {None}) == 300


def passage_sets(spark, rows):
    """Whole lines as passages that all share their bands."""
    sets = []
    for doc_id, text in rows:
        runs = passage_dedup.shingles(passage_dedup.word_lines(text)[0], passage_dedup.WIDTH)
        own = np.unique((runs >> np.uint64(32)).astype(np.uint32)).tobytes()
        sets.append((doc_id, 0, len(text.split()), [1, 2, 3, 4], bytearray(own)))
    return spark.createDataFrame(sets, "doc_id long, start long, length long, bands array<long>, set binary")


def test_near_copies_of_whole_lines_are_found(spark):
    """Made-up lines of 50 to 100 words, copied with one or two words changed."""
    chance = random.Random(11)
    rows, near = [], set()
    for i in range(200):
        line = words(chance, chance.randrange(50, 101))
        own = list(line)
        for at in chance.sample(range(len(own)), chance.randrange(1, 3)):
            own[at] = "changed"
        a, b = ({tuple(x[k : k + 5]) for k in range(len(x) - 4)} for x in (line, own))
        if len(a & b) >= 0.8 * len(a | b):
            near.add((i, 1000 + i, len(own)))
        rows += [(key, "\n".join(" ".join(x) for x in (words(chance, 40), text, words(chance, 40)))) for key, text in ((i, line), (1000 + i, own))]
    repeats = passage_dedup.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {(row.kept_doc_id, row.doc_id, row.length) for row in repeats if row.start == 40}
    assert len(near) > 100 and len(near & found) >= 0.95 * len(near)
    assert all(row.doc_id == row.kept_doc_id + 1000 for row in repeats)


def test_neighbours_equal_brute_force_with_copies_and_unusable_vectors(spark):
    chance = np.random.default_rng(8)
    vectors = chance.normal(size=(600, 8))
    vectors[100:200] = vectors[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1050, [0.0] * 8), (1100, [float("nan")] * 8), (1150, [None] + [1.0] * 7)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as list", "2 as score")
    found = {}
    for row in posting_lists.nearest(table, "vec_id % 50 = 0", list_size=50).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 50):
        scores = np.round(units @ units[query], 12)
        scores[query] = -2
        want = np.lexsort((np.arange(600), -scores))[:5]
        hits += len(set(want) & set(found[query]))
    assert set(found) == set(range(0, 600, 50)) and hits >= 0.9 * 60
    assert found[150] == [0, 100, 101, 102, 103]


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert shingle_join.similar_documents(docs).count() == 0
    assert line_dedup.repeated_lines(docs).count() == 0
    assert passage_dedup.repeated_paragraphs(docs).count() == 0
    assert posting_lists.nearest(vectors, "true").count() == 0


def test_near_copies_inside_long_lines_are_found(spark):
    """Made-up passages of 50 to 100 words with one or two words changed, in the middle of lines of 300 others."""
    chance = random.Random(12)
    rows, near = [], set()
    for i in range(300):
        passage = words(chance, chance.randrange(50, 101))
        own = list(passage)
        for at in chance.sample(range(len(own)), chance.randrange(1, 3)):
            own[at] = "changed"
        a, b = ({tuple(x[k : k + 5]) for k in range(len(x) - 4)} for x in (passage, own))
        if len(a & b) >= 0.8 * len(a | b):
            near.add((i, 1000 + i))
        rows += [(key, " ".join([*words(chance, 150), *text, *words(chance, 150)])) for key, text in ((i, passage), (1000 + i, own))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    repeats = passage_dedup.repeated_paragraphs(docs)
    found = {(row.kept_doc_id, row.doc_id) for row in repeats.collect()}
    assert len(near) > 150 and len(near & found) >= 0.95 * len(near)
    assert found <= {(i, 1000 + i) for i in range(300)}
