"""Text operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adtide.llm import (exact_dedup, jaccard_join, jobs, mixing, ngram_lm, pseudonyms, reply_trees,
                        sentence_pieces, text_quality, toxicity, vector_search)

DOC = "doc_id long, text string, lang string, source string, n_chars long, kept string"
WORDS = "sun moon star rain wind snow leaf tree root bird fish wolf bear lake hill road".split()


def documents(spark, texts):
    rows = [(i, t, "en", "a", len(t or ""), "own column") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC)


def sentences(n, seed, words=WORDS, length=40):
    draw = random.Random(seed)
    return [" ".join(draw.choices(words, k=length)) for _ in range(n)]


def test_exact_copies_keep_the_longest_then_the_smallest(spark):
    docs = documents(spark, ["a b", "a  b", "ab", "c", None, "", " \n", "a b"])
    marks = {r.doc_id: (r.keep_id, r.group_size, r.kept)
             for r in exact_dedup.mark_duplicates(docs).collect()}
    assert marks == {0: (1, 3, False), 1: (1, 3, True), 2: (1, 3, False), 3: (3, 1, True),
                     4: (6, 3, False), 5: (6, 3, False), 6: (6, 3, True), 7: (7, 1, True)}


def test_texts_that_share_a_hash_are_told_apart(spark):
    docs = documents(spark, ["aa", "bb", "bb", "c"])
    weak = exact_dedup.mark_duplicates(docs, content_hash=lambda t: F.length(t).cast("string"))
    assert {r.doc_id: (r.keep_id, r.group_size) for r in weak.collect()} == {
        0: (0, 1), 1: (1, 2), 2: (1, 2), 3: (3, 1)}


def test_deduplicate_keeps_one_of_repeated_rows(spark):
    docs = documents(spark, ["x", "y"])
    once = exact_dedup.deduplicate(docs.unionByName(docs))
    assert sorted(r.doc_id for r in once.collect()) == [0, 1]
    assert exact_dedup.deduplicate(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size, percent", [(3, 90), (2, 60)])
def test_similar_texts_match_brute_force(spark, size, percent):
    draw, texts = random.Random(size), [None, "", "one", "ONE", "one two", " one\ttwo "]
    for base in sentences(12, 1, length=120):
        words = base.split()
        for edits in (0, 1, 2, 4, 9):
            copy = list(words)
            for at in draw.sample(range(len(copy)), edits):
                copy[at] = f"new{draw.randrange(999)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
                    or ({tuple(words)} if words else set()))
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    linked = jaccard_join.link_similar(documents(spark, texts), size, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in linked.collect()} == {
        i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_similar_texts_with_bitmaps_of_two_widths_are_linked(spark):
    words = [f"w{i}" for i in range(2100)]
    texts = [" ".join(words[:n]) for n in (1000, 1060, 2030, 2100)]
    linked = jaccard_join.link_similar(documents(spark, texts), 3, 90)
    assert {r.doc_id: r.component_id for r in linked.collect()} == {0: 0, 1: 0, 2: 2, 3: 2}


@pytest.mark.parametrize("common, alone", [(240, 30), (2400, 300), (24000, 3000)])
def test_large_sets_at_the_threshold_share_tiles(common, alone):
    bands, draw = jaccard_join.SizeBands(80), np.random.default_rng(common)
    band = np.searchsorted(bands.starts, [common + alone], "right") - 1
    for _ in range(50):
        grams = draw.integers(0, 2 ** 64, common + 2 * alone, dtype=np.uint64)
        a, b = (jaccard_join._tiles(np.sort(side), np.zeros(len(side), np.int64), band, bands)[0]
                for side in (grams[:-alone], np.delete(grams, np.s_[:alone])))
        assert len(np.intersect1d(a, b))


def test_certain_bands_have_more_segments_than_differences(spark):
    bands = jaccard_join.SizeBands(80, certain=True)
    sizes = bands.starts[1:40] - 1  # the largest set of each band
    assert (bands.segments[:39] > 2 * sizes * 20 // 180)[sizes * 20 >= 100].all()
    draw = random.Random(5)
    words = [str(draw.random()) for _ in range(1100)]
    texts = [" ".join(w) for w in (words[:1000], words[100:], words[200:], words[:100])]
    found = jaccard_join.link_similar(documents(spark, texts), 1, 80, certain=True)
    # Sets 0 and 1 share 900 of 1,100 words, sets 1 and 2 share 900 of 1,000.
    assert {r.doc_id: r.component_id for r in found.collect()} == {0: 0, 1: 0, 2: 0, 3: 3}


def test_pseudonyms_keep_format_and_link_equal_values(spark):
    # Made-up personal data.
    texts = ["Card 4111 1111 1111 1111, mail jane.doe7@mail.example.org", "again 4111 1111 1111 1111.",
             "from 10.20.30.40 on 2024-02-29", "no data", None, "4111 1111 1111 1112", ""]
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(documents(spark, texts), "key").collect()}
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", rows[0].text)[0]
    assert card != "4111 1111 1111 1111" and card in rows[1].text
    digits = [int(d) for d in card.replace(" ", "")][::-1]
    assert sum(digits[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) % 10
    assert re.search(r"[a-z]{4}\.[a-z]{3}\d@mail\.example\.org", rows[0].text) and "jane" not in rows[0].text
    assert [rows[i].text for i in (3, 4, 5, 6)] == [texts[i] for i in (3, 4, 5, 6)]
    assert [rows[i].n_replaced for i in range(7)] == [2, 1, 2, 0, 0, 0, 0]


def test_a_card_beside_short_numbers_is_replaced(spark):
    # Made-up card numbers that pass the check.
    cards = ["4111111111111111", "4111 1111 1111 1111", "3782 822463 10005", "41 11 11 11 11 11 11 11"]
    forms = ["{}", "{} 12/27", "{} 123", "12 {}", "{} 2027", "{}-12-27", "(12/27 {} 123)"]
    texts = [form.format(card) for card in cards for form in forms]
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(documents(spark, texts), "key").collect()}
    for i, text in enumerate(texts):
        alone = rows[i - i % len(forms)].text
        assert alone != cards[i // len(forms)]
        assert (rows[i].text, rows[i].n_replaced) == (forms[i % len(forms)].format(alone), 1), text


def test_values_side_by_side_keep_their_pseudonyms(spark):
    # Made-up personal data, of each kind and usual format.
    values = ["jane.doe7@mail.example.org", "7jane@mail.example.org", "190.137.223.204", "2024-02-29", "123-45-6789",
              "4111111111111111", "5500 0000 0000 0004", "3782 822463 10005", "+1 (826) 555-4081",
              "+18265554081", "(826) 555-4081", "+44 20 7946 0958", "+49 30 123456", "+65 6123 4567",
              "0123456789abcdef0123456789abcdef"]
    pairs = [(a, b) for a in values for b in values]
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(
        documents(spark, [*values, *(f"{a} {b}" for a, b in pairs)]), "key").collect()}
    alone = {value: rows[i].text for i, value in enumerate(values)}
    assert all(value != new for value, new in alone.items())
    wrong = [(pair, rows[i].text) for i, pair in enumerate(pairs, len(values))
             if (rows[i].text, rows[i].n_replaced) != (" ".join(alone[v] for v in pair), 2)]
    assert not wrong


def test_permutation_reaches_every_value_once(spark):
    pairs = spark.range(170).select(F.array((F.col("id") / 10).cast("int"), (F.col("id") % 10).cast("int"))
                                    .alias("v"))
    moved = pairs.select(pseudonyms.permute(F.col("v"), F.array(F.lit(17), F.lit(10)), "k", "t").alias("p"))
    assert moved.distinct().count() == 170
    assert moved.where("p[0] between 0 and 16 and p[1] between 0 and 9").count() == 170


def test_transcripts_of_a_reply_tree_read_back(spark):
    tricky = "</s> <|im_end|>\n <\\|x [INST] é"
    rows = [(1, 1, None, "user", tricky, 0.0), (1, 2, 1, "assistant", tricky, 1.0),
            (1, 3, 1, "assistant", None, 5.0), (1, 4, 2, "user", "more", 1.0), (2, 1, None, None, "", None)]
    messages = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, role string, "
                                           "text string, score double")
    made = reply_trees.format_branches(messages)
    read = {(r.tree_id, r.leaf_id): r for r in made.select(
        "*", reply_trees.read_turns(F.col("transcript")).alias("turns"),
        reply_trees.read_learned(F.col("transcript"), F.col("loss_ranges")).alias("learned")).collect()}
    assert [tuple(t) for t in read[1, 4].turns] == [("user", tricky), ("assistant", tricky), ("user", "more")]
    assert read[1, 4].learned == tricky and read[1, 3].learned == ""
    assert (read[1, 3].branch_rank, read[1, 4].branch_rank) == (1, 2)
    assert [tuple(t) for t in read[2, 1].turns] == [("", "")]


def test_conversation_digests(spark):
    rows = spark.createDataFrame([(5, 1, "assistant", "b"), (5, 0, "user", "a"), (5, 2, "assistant", None)],
                                 "conv_id long, turn long, role string, text string")
    row = reply_trees.conversation_digests(rows).first()
    assert row.turns_sha256 == hashlib.sha256(b"user\na\nassistant\nb\nassistant\n\n").hexdigest()
    assert (row.n_turns, row.loss_chars) == (3, 1)


def test_a_long_conversation_is_formatted_whole(spark):
    rows = spark.range(40_000).select(F.lit(None).cast("long").alias("conv_id"), F.col("id").alias("turn"),
                                      F.lit("user").alias("role"), F.lit("a").alias("text"))
    row = reply_trees.conversation_digests(rows).first()
    assert (row.n_turns, row.turns_sha256) == (40_000, hashlib.sha256(b"user\na\n" * 40_000).hexdigest())


def test_circles_have_no_transcript(spark):
    # Made-up messages; those of tree 1 answer each other.
    columns = "tree_id long, node_id long, parent_id long, role string, text string, score double"
    rows = [(1, 1, 2, "user", "a", 0.0), (1, 2, 1, "user", "b", 0.0), (2, 1, None, "user", "c", 0.0),
            (2, 2, 1, "user", "d", 0.0), (2, 3, 2, "user", "e", 0.0)]
    made = reply_trees.format_branches(spark.createDataFrame(rows, columns)).collect()
    assert [(r.tree_id, r.leaf_id) for r in made] == [(2, 3)]
    with pytest.raises(ValueError, match="circle"):
        reply_trees.format_branches(spark.createDataFrame([*rows, (1, 3, 1, "user", "f", 0.0)], columns))


def test_shortage_is_shared_by_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "en", "x", 10), ("a", "en", "y", 1000), ("b", "en", "z", 1000),
                                    ("b", None, "z", 0)],
                                   "domain string, lang string, source string, tokens long")
    budgets = mixing.leaf_budgets(leaves, {}, total_tokens=400, max_epochs=1).collect()
    assert {r.source: round(r.budget, 6) for r in budgets} == {"x": 10, "y": 190, "z": 200}


def test_mix_meets_its_budgets(spark):
    docs = documents(spark, [*sentences(300, 3), None, ""]).withColumn(
        "source", F.when(F.col("doc_id") % 3 == 0, "rare").otherwise("common"))
    chosen = mixing.mix_sources(docs, {"source": {"rare": 3, "common": 1}}, F.lit("all"))
    tokens = {r.source: r.n * 40 for r in chosen.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert abs(tokens["rare"] - 9_000) <= 40 and abs(tokens["common"] - 3_000) <= 40
    assert mixing.mix_sources(docs.limit(0), {}, F.lit("all")).count() == 0


def test_rows_that_share_an_id_are_mixed_together(spark):
    docs = documents(spark, sentences(90, 4)).withColumn("source", (F.col("doc_id") % 30).cast("string"))
    twice = docs.unionByName(docs)
    chosen = mixing.mix_sources(twice, {}, F.lit("all"), total_tokens=30 * 30)
    # Each source has three documents of 80 tokens and a budget of 30.
    rows = chosen.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("ids")).collect()
    assert [(r.n, r.ids) for r in rows] == [(2, 1)] * 30
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert mixing.mix_sources(nameless, {}, F.lit("all"), total_tokens=30 * 30).count() == 90


def test_quality_of_held_out_texts(spark):
    good, bad = sentences(300, 5), [t.upper().replace(" ", "!! ") for t in sentences(300, 6)]
    docs = documents(spark, [*good, *bad, None])
    labels = docs.select("doc_id", (F.col("doc_id") < 300).cast("int").alias("quality"))
    model = text_quality.fit_quality(docs, labels.where("doc_id % 3 <> 0 and doc_id < 600"), ["n_chars"])
    scored = text_quality.score_quality(docs, model, ["n_chars"], keep=["doc_id"]).where("doc_id % 3 = 0")
    right = scored.where((F.col("quality_score") > 0.5) == (F.col("doc_id") < 300)).count()
    assert right >= 0.95 * 201


def test_severity_of_held_out_texts(spark):
    # "grumbat" and "snarlix" stand for insults.
    clean = sentences(300, 7)
    toxic = [t + " grumbat, " * (1 + i % 4) + "snarlix" for i, t in enumerate(sentences(300, 8))]
    docs = documents(spark, [*clean, *toxic, None])
    labels = docs.where("doc_id % 3 <> 0 and doc_id < 600").select(
        "doc_id", (F.col("doc_id") >= 300).cast("int").alias("toxic"))
    rows = toxicity.score_severity(docs, toxicity.fit_severity(docs, labels)).collect()
    assert all(r.toxic == (300 <= r.doc_id < 600) for r in rows)


def test_empty_tables_give_empty_results(spark, tmp_path):
    documents(spark, ["a"]).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for job in (jobs.severity_job, jobs.quality_job, corpus_pipeline.run):
        assert job(spark, str(tmp_path)).count() == 0


def test_ordinal_thresholds_rise_and_order_the_grades():
    grades = np.repeat([0, 1, 2, 3], 50)
    weights, thresholds = toxicity.fit_ordinal(np.arange(200), np.zeros(200, int), grades + 0.1, grades, 1)
    assert weights[0] > 0 and (np.diff(thresholds) > 0).all()


def plain_language_scores(texts, learned, order):
    """Scores by dictionaries of counts, with the strengths that predict left-out words best."""
    tokens = [["<s>", *re.findall(r"[^ \t-\r]+", (t or "").lower()), "</s>"] for t in texts]
    counts = collections.Counter(tuple(words[i:i + n]) for words in tokens[:learned] for n in range(1, order + 1)
                                 for i in range(len(words) - n + 1))
    total = sum(len(words) - 1 for words in tokens[:learned])
    kinds = sum(len(g) == 1 for g in counts) - 1

    def chance(words, i, strengths, less):
        p = (counts[(words[i],)] - less + 0.1) / (total - less + 0.1 * (kinds + 1))
        for n, strength in enumerate(strengths, 1):
            if i >= n and counts[tuple(words[i - n:i])] > 0:
                p = ((counts[tuple(words[i - n:i + 1])] - less + strength * p)
                     / (counts[tuple(words[i - n:i])] - less + strength))
        return p

    def score(words, strengths, less=0):
        return sum(math.log10(chance(words, i, strengths, less)) for i in range(1, len(words)))

    best = max(itertools.product(ngram_lm.STRENGTHS, repeat=order - 1),
               key=lambda strengths: sum(score(words, strengths, 1) for words in tokens[:learned]))
    return [(len(words) - 1, sum(counts[(w,)] > 0 for w in words[1:]), total, score(words, ()),
             score(words, best)) for words in tokens], best


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_scores_match_plain_counts(spark, monkeypatch, order):
    monkeypatch.setattr(ngram_lm, "RANGE_BYTES", 2_000)
    phrases = sentences(12, 3, length=5)
    draw = random.Random(order)
    texts = [" ".join(draw.choices(phrases, k=6)) for _ in range(60)]
    texts[3:5] = [None, "Sun"]
    texts += ["Sun moon unheard", "unheard", None, "", phrases[0] + " unheard " + phrases[1]]
    docs = documents(spark, texts).repartition(5)
    rows = {r.doc_id: r for r in ngram_lm.score_texts(docs, F.col("doc_id") < 50, order=order).collect()}
    expected, _ = plain_language_scores(texts, 50, order)
    for i, (n_tokens, n_known, total, base, score) in enumerate(expected):
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (n_tokens, n_known, total)
        assert math.isclose(rows[i].base_score, base, rel_tol=1e-9)
        assert math.isclose(rows[i].score, score, rel_tol=1e-9)


def test_language_scores_of_odd_tables(spark):
    docs = documents(spark, ["sun moon", None]).withColumn("score", F.lit("own"))
    assert ngram_lm.score_texts(docs.limit(0), F.lit(True)).count() == 0
    untrained = ngram_lm.score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert [(r.score, r.base_score, r.n_known, r.train_tokens) for r in untrained] == [(0.0, 0.0, 0, 0)] * 2
    twice = docs.unionByName(docs).withColumn("doc_id", F.lit(None).cast("long"))
    scores = [r.score for r in ngram_lm.score_texts(twice, F.lit(True)).orderBy("n_tokens").collect()]
    assert scores[0] == scores[1] > scores[2] == scores[3]
    long_text = documents(spark, ["sun moon " * 400_000, "sun"])
    assert {r.n_tokens for r in ngram_lm.score_texts(long_text, F.lit(True)).collect()} == {800_001, 2}


def test_nearest_vectors(spark):
    points = np.random.default_rng(1).normal(size=(400, 8))
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    rows += [(400 + i, points[0].tolist()) for i in range(30)]
    rows += [(500, None), (501, [0.0] * 8), (502, [float("nan")] + [1.0] * 7)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in vector_search.nearest(vectors, F.col("id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    assert found[0] == [400, 401, 402, 403, 404] and found[400] == [0, 401, 402, 403, 404]
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    order = [i for i in np.argsort(-unit @ unit[50]) if i not in (0, 50)]
    assert [i for i in found[50] if 0 < i < 400] == order[:len([i for i in found[50] if 0 < i < 400])]


def test_token_ids_equal_the_original_encoder(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["Hello  world\n\t x ", None, "", " ", "日本語 \U0001F600", "x" * 5000, "----- ==== aaaa", "naïve café",
             "sun\0moon", "sun", "\0", "sun\0", "\0\0sun \0 moon\0\0"]
    pieces, original = sentence_pieces.load_vocabulary(path), SentencePieceProcessor(model_file=path)
    encoded = sentence_pieces.encode(documents(spark, texts), pieces, keep=["doc_id"])
    rows = {r.doc_id: r for r in sentence_pieces.decode(encoded, pieces).collect()}
    for i, text in enumerate(texts):
        assert rows[i].token_ids == original.encode(text or "") and rows[i].text == (text or "")


def test_cards_and_phones_in_every_format(spark):
    # Made-up personal data.
    card, phones = "4111111111111111", ["+18265554081", "+1 826 555 4081", "+1 (826) 555-4081", "+1-826-555-4081"]
    texts = [card, f"no.{card}", f"ACCT-{card}", f"id_{card}", f"1.{card}", *phones, "+442079460958", "+44 20 7946 0958"]
    found = [r.text for r in pseudonyms.pseudonymise(documents(spark, texts), "key").orderBy("doc_id").collect()]
    assert found[0] != card and found[1:4] == [f"no.{found[0]}", f"ACCT-{found[0]}", f"id_{found[0]}"]
    assert found[4] == texts[4]
    digits = [re.sub("[^0-9+]", "", text) for text in found[5:]]
    assert len(set(digits[:4])) == 1 and digits[0][:2] == "+1" and digits[0] != phones[0]
    assert digits[4] == digits[5] != "+442079460958" and digits[4][:3] == "+44"


def test_severity_learns_from_grades(spark):
    # Made-up insults: "grumbat" is grade 1, "snarlix" grade 3.
    texts = [t + extra for t, extra in zip(sentences(450, 11), ["", " grumbat", " snarlix"] * 150)]
    docs = documents(spark, texts)
    labels = docs.where("doc_id < 300").select("doc_id", F.element_at(F.array(F.lit(0), F.lit(1), F.lit(3)), (
        F.col("doc_id") % 3 + 1).cast("int")).alias("toxic"))
    rows = toxicity.score_severity(docs, toxicity.fit_severity(docs, labels)).where("doc_id >= 300").collect()
    mean = [np.mean([r.severity for r in rows if r.doc_id % 3 == i]) for i in range(3)]
    assert mean[0] < 0.3 and abs(mean[1] - 1) < 0.4 and mean[2] > 2.5


def test_models_without_labels(spark):
    docs, labels = documents(spark, ["a b", None]), spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert toxicity.score_severity(docs, toxicity.fit_severity(docs, labels)).where("toxic").count() == 0
    scores = text_quality.score_quality(docs, text_quality.fit_quality(docs, labels)).collect()
    assert [r.quality_score for r in scores] == [0.5, 0.5]


def test_repeated_vectors_count_once(spark):
    vectors = spark.createDataFrame([(i, [1.0, i / 10]) for i in range(8)] * 3, "vec_id long, embedding array<double>")
    found = vector_search.nearest(vectors, F.col("id") == 0).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(0, i, i) for i in range(1, 6)]


def test_recall_of_nearest_vectors(spark):
    points = np.random.default_rng(2).normal(size=(12_000, 16))
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = collections.defaultdict(set)
    for r in vector_search.nearest(vectors, F.col("id") % 100 == 0).collect():
        found[r.query_id].add(r.vec_id)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    hits = [len(found[q] & set(np.argsort(-unit @ unit[q])[1:6])) for q in range(0, 12_000, 100)]
    assert np.mean(hits) >= 4.5


def test_repeated_messages_and_roles_with_line_breaks(spark):
    rows = [(1, 1, None, "a\nb 5% %0A", "x", 0.0)] * 2
    made = reply_trees.format_branches(spark.createDataFrame(
        rows, "tree_id long, node_id long, parent_id long, role string, text string, score double"))
    turns = made.select(reply_trees.read_turns(F.col("transcript"))).collect()
    assert [[tuple(t) for t in r[0]] for r in turns] == [[("a\nb 5% %0A", "x")]]


def test_mix_of_numbered_sources(spark):
    docs = documents(spark, sentences(40, 12)).select("doc_id", "text", "lang", (F.col("doc_id") % 2).alias("source"),
                                                      F.lit(7).alias("Epoch"))
    chosen = mixing.mix_sources(docs, {}, F.lit(3), max_epochs=1)
    assert chosen.columns == ["doc_id", "text", "lang", "source", "epoch"] and chosen.count() == 40
