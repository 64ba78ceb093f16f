"""Log-probabilities of texts under an n-gram model of the corpus.

The model is a backoff automaton over words.  Its states are the sequences of up to
``order - 1`` words seen in training, and a root.  A state has an arc for each word that
followed its sequence, and a failure arc to the state of the sequence without its first
word.  Reading a word takes the first arc for it on the way of failure arcs to the root,
and leads to the state of the longest known sequence that ends with that word.  With
context h, its failure state h', word w, counts c and a strength K for each length of h,

    arc      p(w | h) = (c(h w) + K * p(w | h')) / (c(h) + K)
    failure  K / (c(h) + K)

so the chances of all words add up to 1 in every state.  The root holds the smoothed
frequencies of single words.  The strengths are those that best predict each training
word with its own occurrence left out, over all training texts.

Counts cover the whole corpus and are never held in one place.  Texts are packed to
blocks; each block asks for the counts of its distinct n-grams, by hash range.  A range
sums what all blocks counted and answers each, so a common word costs one entry per
block however often it occurs.  Each block then holds just the arcs that its texts can
take and follows them from left to right, in all its texts at once.

Defined results for odd input: a null or empty text is the end token alone; a null id
is like any other value; rows that repeat an id are scored one by one; with no training
text at all every score is 0; an empty table gives an empty result; other input columns
are ignored.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.llm.staging import staged
from adtide.llm.words import as_text, find_words, mix, slices, text_bytes

#: Bytes of text in one block (one longer text is a block), and in those that a hash range serves.
BLOCK_BYTES, RANGE_BYTES = 6_000_000, 24_000_000
SMOOTHING = 0.1
#: Strengths to choose from, for each length of context.
STRENGTHS = (1.0, 10.0, 100.0, 1_000.0, 10_000.0)

_END = np.uint64(0x2545F4914F6CDD1D)
_START = np.uint64(0x9FB21C651E98DF25)
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_BLOCK = "texts binary, size long, learned long"
_QUESTION = "n int, part long, block long, asked long, keys binary, times binary"
_ANSWER = "n int, part long, block long, totals binary, types long, tokens long"


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers as bytes, all lowest bytes first, so that high zeros take no room."""
    planes = numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.uint64).ravel()


def _block(pieces: list[pa.Table]) -> pa.RecordBatch:
    table, sink = pa.concat_tables(pieces), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(table)
    return pa.record_batch({
        "texts": pa.array([sink.getvalue().to_pybytes()], pa.binary()),
        "size": pa.array([sum(int(text_bytes(as_text(p["text"]))[1][-1]) + len(p) for p in pieces)], pa.int64()),
        "learned": pa.array([int(np.sum(np.array(table["learn"])))], pa.int64())})


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the texts of a partition, in their order."""
    held, size = [], 0
    for batch in batches:
        texts = as_text(batch["text"])
        table = pa.table({"id": batch["id"], "learn": batch["learn"], "text": texts})
        for a, b in slices(texts):
            length = int(text_bytes(texts.slice(a, b - a))[1][-1])
            if held and size + length > BLOCK_BYTES:
                yield _block(held)
                held, size = [], 0
            held.append(table.slice(a, b - a))
            size += length
    if held:
        yield _block(held)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text followed by the end token, and lengths."""
    hashes, counts = [], []
    for a, b in slices(texts):
        words = find_words(texts.slice(a, b - a))
        hashes.append(np.insert(words.hashes, np.cumsum(words.counts), _END))
        counts.append(words.counts + 1)
    return np.concatenate(hashes), np.concatenate(counts)


def _ngrams(tokens: np.ndarray, counts: np.ndarray, order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length n, the hash of the n tokens that end at each place, and whether there are so many.

    The start of a text counts as one token before its first.
    """
    first = np.cumsum(counts) - counts
    before = np.arange(len(tokens)) - np.repeat(first, counts) + 1
    keys = tokens
    yield 1, keys, before > 0
    for n in range(2, order + 1):
        keys = np.roll(keys, 1)
        keys[first] = _START
        keys = mix(keys * _MULTIPLIER + tokens)
        yield n, keys, before >= n - 1


def _parts(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash range of each key, and where the key lies in it (40 bits)."""
    scaled = (keys >> np.uint64(32)) * np.uint64(parts)
    inside = ((scaled & np.uint64(0xFFFFFFFF)) << np.uint64(8)) | (
        (keys >> np.uint64(24)) & np.uint64(0xFF))
    return (scaled >> np.uint64(32)).astype(np.int64), inside


def _ask(batches: Iterator[pa.RecordBatch], parts: int, order: int) -> Iterator[pa.RecordBatch]:
    """The distinct n-grams of each block, and how often its training texts hold them.

    Words keep their 64-bit hash.  Longer n-grams are sent as their 40-bit place in the
    hash range, whose number grows with the corpus, so few of them ever coincide.
    """
    for batch in batches:
        for block, packed in zip(batch["block"].to_pylist(), batch["texts"]):
            table = pa.ipc.open_stream(packed.as_buffer()).read_all()
            tokens, counts = _tokens(as_text(table["text"]))
            learned = np.repeat(np.array(table["learn"]), counts)
            rows = []
            for n, keys, there in _ngrams(tokens, counts, order):
                distinct, place = np.unique(keys[there], return_inverse=True)
                times = np.bincount(place[learned[there]], minlength=len(distinct))
                part, inside = _parts(distinct, parts)
                sent = distinct if n == 1 else inside
                at = np.flatnonzero(np.diff(part, prepend=-1))
                rows += [(n, int(part[a]), block, int(b - a), _packed(sent[a:b]), _packed(times[a:b]))
                         for a, b in zip(at, [*at[1:], len(part)])]
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                  names=["n", "part", "block", "asked", "keys", "times"])


def _answer(table: pa.Table) -> pa.Table:
    """Sum the counts of one hash range and give each block those that it asked for."""
    asked = table["asked"].to_pylist()
    keys, times = (np.concatenate([_unpacked(d, n) for d, n in zip(table[c].to_pylist(), asked)])
                   for c in ("keys", "times"))
    distinct, place = np.unique(keys, return_inverse=True)
    totals = np.bincount(place, times, minlength=len(distinct)).astype(np.int64)
    replies = np.split(totals[place], np.cumsum(asked)[:-1])
    rest = [0] * (len(asked) - 1)
    return pa.table({"n": table["n"].cast(pa.int32()), "part": table["part"], "block": table["block"],
                     "totals": pa.array([_packed(r) for r in replies], pa.binary()),
                     "types": pa.array([int(np.count_nonzero(totals)), *rest], pa.int64()),
                     "tokens": pa.array([int(totals.sum()), *rest], pa.int64())})


def _counts(answers: dict[int, bytes], keys: np.ndarray, there: np.ndarray, parts: int) -> np.ndarray:
    """Corpus count of the n-gram at each place, from the answers to the block."""
    found = np.zeros(len(keys), np.int64)
    if there.any():
        distinct, place = np.unique(keys[there], return_inverse=True)
        asked = np.bincount(_parts(distinct, parts)[0])
        totals = np.concatenate([_unpacked(answers[p], int(asked[p])) for p in np.flatnonzero(asked)])
        found[there] = totals[place]
    return found


def _chances(words: np.ndarray, follows: list[np.ndarray],
             contexts: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Chance of each word in its state, for each choice of strengths (shortest context first).

    Where a context was never seen, the state is that of a shorter one.
    """
    def deeper(chance: np.ndarray, level: int) -> Iterator[np.ndarray]:
        if level == len(follows):
            yield chance
            return
        for strength in STRENGTHS:
            yield from deeper((follows[level] + strength * chance) / (contexts[level] + strength), level + 1)

    yield from deeper(words, 0)


def _traverse(texts: pa.Table, answers: pa.Table, parts: int, order: int, types: int, tokens_in_all: int,
              starts: int) -> pa.Table:
    """Follow each text of a block and sum its log-probabilities.

    Sums are kept for each choice of strengths, for the text as it is (``options``) and,
    over all training texts, with each word's own count left out (``left_out``).
    """
    table = pa.ipc.open_stream(texts["texts"][0].as_buffer()).read_all()
    tokens, counts = _tokens(as_text(table["text"]))
    first = np.cumsum(counts) - counts
    replies = {n: {} for n in range(1, order + 1)}
    for n, part, totals in zip(*(answers[c].to_pylist() for c in ("n", "part", "totals"))):
        replies[n][part] = totals
    learned = np.repeat(np.array(table["learn"]), counts)
    follows, contexts, own = [], [], []
    for n, keys, there in _ngrams(tokens, counts, order):
        seen = _counts(replies[n], keys, there, parts)
        if n > 1:  # the word before led to this state
            state = np.roll(follows[-1], 1)
            state[first] = starts if n == 2 else 0
            contexts.append(state)
        follows.append(seen)
        own.append((learned & there).astype(np.int64))
    single = follows[0]
    root = (single + SMOOTHING) / (tokens_in_all + SMOOTHING * (types + 1))
    options = [np.add.reduceat(np.log(c), first) for c in _chances(root, follows[1:], contexts)]
    left_out = [0.0] * len(options)
    if learned.any():
        root_less = (single[learned] - 1 + SMOOTHING) / (tokens_in_all - 1 + SMOOTHING * (types + 1))
        less = [[(c - o)[learned] for c, o in zip(cs, own[1:])] for cs in (follows[1:], contexts)]
        left_out = [float(np.log(c).sum()) for c in _chances(root_less, *less)]
    return pa.table({
        "id": table["id"], "n_tokens": pa.array(counts, pa.int64()),
        "n_known": pa.array(np.add.reduceat((single > 0).astype(np.int64), first)),
        "base_score": pa.array(np.add.reduceat(np.log10(root), first)),
        "options": pa.array(list(np.stack(options, axis=1) / np.log(10)), pa.list_(pa.float64())),
        "left_out": pa.array([left_out] + [None] * (len(counts) - 1), pa.list_(pa.float64()))})


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                order: int = 3) -> DataFrame:
    """Score every text by a model of those for which ``learn`` holds.

    A word's chance depends on up to ``order - 1`` words before it.  Returns the id,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (single words alone) and ``score``, both log10.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                        F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = staged(texts.mapInArrow(_blocks, _BLOCK).withColumn("block", F.monotonically_increasing_id()),
                    "blocks")
    size, starts = blocks.agg(F.sum("size"), F.sum("learned")).first()
    parts = int((size or 0) // RANGE_BYTES) + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _ask(batches, parts, order)

    questions = blocks.select("block", "texts").mapInArrow(ask, _QUESTION)
    answers = staged(questions.groupBy("n", "part").applyInArrow(_answer, _ANSWER), "counts")
    types, tokens = answers.where("n = 1").agg(F.sum("types"), F.sum("tokens")).first()

    def traverse(block: pa.Table, arcs: pa.Table) -> pa.Table:
        return _traverse(block, arcs, parts, order, types, tokens, starts)

    scored = staged(
        blocks.select("block", "texts").groupBy("block").cogroup(
            answers.select("block", "n", "part", "totals").groupBy("block")).applyInArrow(
            traverse, f"id {kind}, n_tokens long, n_known long, base_score double, options array<double>, "
            "left_out array<double>"), "scores")
    choices = range(len(list(itertools.product(STRENGTHS, repeat=order - 1))))
    sums = scored.where("left_out is not null").agg(*[F.sum(F.col("left_out")[i]) for i in choices]).first()
    best = max(choices, key=lambda i: sums[i] or 0.0) if sums[0] else 0
    return scored.select(F.col("id").alias(id_col), "n_tokens", "n_known",
                         F.lit(tokens or 0).cast("long").alias("train_tokens"), "base_score",
                         F.col("options")[best].alias("score"))
