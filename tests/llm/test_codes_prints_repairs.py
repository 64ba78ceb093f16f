"""Vector codes, order fingerprints and conversation repair against plain Python versions.

All rows are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from adtide.llm import conversation_repair, order_fingerprints, vector_codes


def lloyd(points, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    cut = np.split(points, parts, axis=1)
    books = [p[:entries].copy() for p in cut]
    for done in range(rounds + 1):
        apart = [((p[:, None] - b) ** 2).sum(axis=2) for p, b in zip(cut, books)]
        codes = [d.argmin(axis=1) for d in apart]
        if done < rounds:
            for part, book, code in zip(cut, books, codes):
                for entry in set(code):
                    book[entry] = part[code == entry].sum(axis=0) // (code == entry).sum()
    return np.stack(codes, axis=1), sum(d.min(axis=1) for d in apart), np.stack(books)


def test_codes_equal_full_comparison(spark):
    draw = np.random.default_rng(5)
    points = np.round(draw.normal(size=(300, 8)) * 4) / 4  # many ties
    points[40:60] = points[3]
    rows = [(i, p.tolist(), "own") for i, p in enumerate(points)]
    odd = [(900, None, "x"), (901, [None] + [1.0] * 7, "x"), (902, [float("nan")] * 8, "x"), (903, [], "x"),
           (904, [1.0] * 4, "x"), (905, [float("inf")] * 8, None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, codes string")
    coded, books = vector_codes.encode_vectors(table, keep=(), entries=20)
    codes, errors, expected = lloyd(np.floor(points * 1024).astype(np.int64), 4, 20, 4)
    found = {r.vec_id: (r.codes, r.error) for r in coded.collect()}
    assert found == {i: (c.tolist(), e) for i, (c, e) in enumerate(zip(codes, errors))}
    assert (books == expected).all()


def test_codes_of_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5] * 4), (2, [0.5] * 4)], "vec_id long, embedding array<float>")
    coded, books = vector_codes.encode_vectors(table)
    assert sorted(tuple(r) for r in coded.collect()) == [(1, [0] * 4, 0), (2, [0] * 4, 0)]
    assert books.shape == (4, 2, 1)
    assert vector_codes.encode_vectors(table.limit(0))[0].count() == 0


def prints(spark, texts, **settings):
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, fingerprint string")
    return [r.fingerprint for r in order_fingerprints.with_fingerprint(docs, **settings).orderBy("doc_id").collect()]


def alike(spark, a, b):
    row = spark.createDataFrame([(a, b)], "a array<long>, b array<long>")
    return row.select(order_fingerprints.likeness("a", "b")).first()[0]


def test_fingerprints_feel_edits_order_and_repeats(spark):
    draw = random.Random(4)
    words = [f"w{draw.randrange(500)}" for _ in range(2000)]
    text, edited = " ".join(words), " ".join(words[:1000] + ["new"] + words[1001:])
    moved = " ".join(words[1000:] + words[:1000])
    a, b, c, d, e = prints(spark, [text, edited, moved, text.replace(" ", "\n\t"), " ".join(words[::-1])])
    assert a == d and len(a) == 64
    assert alike(spark, a, b) > 0.9 > alike(spark, a, c) > 0.2 and alike(spark, a, e) < 0.1
    once, twice = prints(spark, ["a b c d", "a b c d a b c d a b c d"])
    assert alike(spark, once, twice) < 1


def test_fingerprints_number_repeated_runs(spark):
    # With one word per run and room for all, each occurrence is a value of its own.
    sizes = [len(p) for p in prints(spark, ["x " * 3, "x " * 40_000], run_words=1, bins=4096, chosen=1)]
    assert sizes[0] == 3 and sizes[1] > 4000


def test_fingerprints_of_odd_texts(spark):
    none, empty, blank, one, two = prints(spark, [None, "", " \n", "word", "word two"])
    assert none == empty == blank == [] and len(one) == len(two) == 1 and one != two
    assert alike(spark, none, empty) == 1 and alike(spark, none, one) == 0


def cheapest(kinds):
    """The least (cost, audit) over all edits with up to two insertions at each place."""
    gaps = ["", "u", "a", "ua", "au"]
    options = []
    for kind in kinds:
        late = 3 * kind.isupper()
        options.append([("D", 4, "")] + ([] if kind == "-" else [("K", late, kind.lower())] + [
            ("R", 3 + late, r) for r in "ua"]))
    best = None
    for edits in itertools.product(*options):
        for added in itertools.product(gaps, repeat=len(kinds) + 1):
            roles = added[0] + "".join(e[2] + g for e, g in zip(edits, added[1:]))
            if re.fullmatch("(s?(ua)+)?", roles):
                audit = "I" * len(added[0]) + "".join(e[0] + "I" * len(g) for e, g in zip(edits, added[1:]))
                found = (sum(e[1] for e in edits) + 3 * audit.count("I"), audit)
                best = min(best or found, found)
    return best


@pytest.mark.parametrize("length", [1, 2, 3])
def test_parsing_finds_the_cheapest_edits(length):
    for kinds in itertools.product("suaxA-", repeat=length):
        cell = conversation_repair.parse("".join(kinds))
        ends = [cell[0, q] for q in conversation_repair.ENDS if (0, q) in cell]
        assert min(ends) == cheapest(kinds), kinds


TURNS = "conv_id long, turn long, role string, text string, place string"


def repaired(spark, rows):
    turns, summary = conversation_repair.repair(spark.createDataFrame([(*r, "own") for r in rows], TURNS))
    said = {}
    for r in turns.orderBy("conv_id", "place").collect():
        said.setdefault(r.conv_id, []).append((r.role, r.text))
    return said, {r.conv_id: tuple(r)[1:] for r in summary.collect()}


def test_repaired_conversations(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "So?"),
            (2, None, None, None), (2, None, "user", "cut off"),
            (None, 1, "user", "A."), (None, 2, "assistant", "B.")]
    said, summary = repaired(spark, rows)
    assert said[1] == [("user", "Hi."), ("assistant", "Yes."), ("user", "So?"), ("assistant", "")]
    assert summary[1] == (2, 0, 1, 0, 1, 7, "KKDKI")
    assert 2 not in said and summary[2] == (0, 1, 0, 1, 1, 8, "DD")
    assert summary[None] == (0, 0, 0, 0, 0, 0, "KK")
    assert repaired(spark, []) == ({}, {})


def test_a_long_conversation_is_repaired_in_spans(spark):
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(5000) if i != 2501]
    rows += [(7, 10, "user", "Line 10.")] * 3000
    said, summary = repaired(spark, rows)
    assert len(said[7]) == 5000 and said[7][2501] == ("assistant", "")
    assert summary[7] == (1, 0, 3000, 0, 3001, 4 * 3000 + 3, "K" * 11 + "D" * 3000 + "K" * 2490 + "I" + "K" * 2498)
