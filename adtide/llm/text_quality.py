"""Text quality by a factorisation machine.

A text is described by its hashed words, by statistics of its structure and by
numeric metadata columns.  The machine learns a weight for each of them and, by a
short vector each, a weight for each pair.  The sum over all pairs needs one pass:
for each vector entry it is half of the squared sum less the sum of squares.

Training runs on the driver over a bounded number of labelled rows; scoring runs
in the tasks that read the texts and shuffles nothing.

Defined results for odd input: null and empty texts get a score from their empty
statistics; missing metadata counts as 0; rows without a label, and labelled ids
without a text, do not train; without any labelled text, all scores are 0.5; an empty table gives an empty result; input columns
beyond those named are ignored in scores, and one named like the score is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from adtide.llm.words import as_text, find_words, ragged, slices, text_bytes

WORD_BUCKETS = 1 << 16
#: Labelled rows that train a model, chosen by the hash of their id.
MAX_TRAINING_ROWS = 8_000
_FACTORS = 8

#: Kind of each byte: lower case, upper case, digit, space, line break, sentence
#: mark, other symbol, part of a non-ASCII character.
_KIND = np.full(256, 6, np.uint8)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[32], _KIND[10], _KIND[128:] = 0, 1, 2, 3, 4, 7
_KIND[[ord(c) for c in ".,;:'\"()-?"]] = 5


@dataclass
class QualityModel:
    """Weights of the words, then of the statistics, which are scaled first."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray


def _describe(texts: pa.Array, metadata: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, bucket and weight of each distinct word, and statistics of each text."""
    data, bounds = text_bytes(texts)
    rows, sizes = len(texts), np.diff(bounds)
    kinds = np.bincount(np.repeat(np.arange(rows) * 8, sizes) + _KIND[data],
                        minlength=rows * 8).reshape(rows, 8)
    words = find_words(texts)
    keys, times = np.unique(words.text * WORD_BUCKETS
                            + (words.hashes & np.uint64(WORD_BUCKETS - 1)).astype(np.int64),
                            return_counts=True)
    owner, bucket = keys // WORD_BUCKETS, keys % WORD_BUCKETS
    norm = np.sqrt(np.bincount(owner, times.astype(float) ** 2, minlength=rows))
    some = np.maximum(words.counts, 1)
    letters = np.bincount(words.text, words.ends - words.starts, minlength=rows)
    stats = np.column_stack([
        kinds / np.maximum(sizes, 1)[:, None], np.log1p(words.counts), letters / some,
        np.bincount(owner, minlength=rows) / some, np.log1p(words.counts / (kinds[:, 4] + 1)),
        np.log1p(np.maximum(metadata, 0))])
    return owner, bucket, times / norm[owner], stats


def _metadata(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    values = [np.nan_to_num(np.array(batch.column(batch.schema.get_field_index(c)).cast(
        pa.float64()).to_numpy(zero_copy_only=False))) for c in columns]
    return np.column_stack(values) if values else np.zeros((len(batch), 0))


def _examples(batches: Iterator[pa.RecordBatch], columns: Sequence[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, metadata = as_text(batch.column(1)), _metadata(batch, columns)
        for a, b in slices(texts):
            owner, bucket, value, stats = _describe(texts.slice(a, b - a), metadata[a:b])
            n = np.bincount(owner, minlength=b - a)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(a, b - a), ragged(bucket, n, pa.int32()),
                ragged(value, n, pa.float32()),
                ragged(stats.ravel(), np.full(b - a, stats.shape[1]), pa.float64())],
                ["label", "buckets", "weights", "stats"])


def _raw_score(model: QualityModel, rows: int, owner: np.ndarray, bucket: np.ndarray,
               value: np.ndarray, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each text, and its sums of factors (which training needs)."""
    linear = model.bias + np.bincount(owner, model.weights[bucket] * value, minlength=rows)
    linear = linear + stats @ model.weights[WORD_BUCKETS:]
    sums = stats @ model.factors[WORD_BUCKETS:]
    squares = stats ** 2 @ model.factors[WORD_BUCKETS:] ** 2
    for f in range(model.factors.shape[1]):
        part = model.factors[bucket, f] * value
        sums[:, f] += np.bincount(owner, part, minlength=rows)
        squares[:, f] += np.bincount(owner, part ** 2, minlength=rows)
    return linear + 0.5 * (sums ** 2 - squares).sum(axis=1), sums


def _scaled(model: QualityModel, stats: np.ndarray) -> np.ndarray:
    return np.clip((stats - model.mean) / model.scale, -5, 5)


def train(examples: pa.Table, epochs: int = 10, batch_rows: int = 200, rate: float = 0.02,
          decay: float = 1e-5, seed: int = 5) -> QualityModel:
    """Fit a model to rows of ``label``, ``buckets``, ``weights`` and ``stats``."""
    label = np.array(examples["label"].to_numpy(), float)
    rows, draw = len(label), np.random.default_rng(seed)
    stats = examples["stats"].combine_chunks().flatten().to_numpy().reshape(rows, -1)
    lists = examples["buckets"].combine_chunks()
    at = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    bucket = lists.flatten().to_numpy()
    value = examples["weights"].combine_chunks().flatten().to_numpy()
    size = WORD_BUCKETS + stats.shape[1]
    share = np.clip(label.mean(), 0.01, 0.99)
    model = QualityModel(float(np.log(share / (1 - share))), np.zeros(size),
                         draw.normal(0, 0.02, (size, _FACTORS)), stats.mean(axis=0),
                         stats.std(axis=0) + 1e-6)
    stats = _scaled(model, stats)
    params = np.column_stack([model.weights, model.factors])
    first, second, step = np.zeros_like(params), np.zeros_like(params), 0
    for _ in range(epochs):
        order = draw.permutation(rows)
        for start in range(0, rows, batch_rows):
            chosen = order[start:start + batch_rows]
            n = at[chosen + 1] - at[chosen]
            entry = np.repeat(at[chosen] - np.cumsum(n) + n, n) + np.arange(n.sum())
            owner, b, x, z = np.repeat(np.arange(len(chosen)), n), bucket[entry], value[entry], stats[chosen]
            model.weights, model.factors = params[:, 0], params[:, 1:]
            score, sums = _raw_score(model, len(chosen), owner, b, x, z)
            error = (1 / (1 + np.exp(-score)) - label[chosen]) / len(chosen)
            slope = decay * params
            slope[:WORD_BUCKETS, 0] += np.bincount(b, error[owner] * x, minlength=WORD_BUCKETS)
            slope[WORD_BUCKETS:, 0] += error @ z
            for f in range(_FACTORS):
                factor = model.factors[:, f]
                slope[:WORD_BUCKETS, f + 1] += np.bincount(
                    b, error[owner] * x * (sums[owner, f] - factor[b] * x), minlength=WORD_BUCKETS)
                slope[WORD_BUCKETS:, f + 1] += (error * sums[:, f]) @ z - (error @ z ** 2) * factor[WORD_BUCKETS:]
            model.bias -= rate * error.sum()
            step += 1
            first += 0.1 * (slope - first)
            second += 0.001 * (slope ** 2 - second)
            params = params - rate * (first / (1 - 0.9 ** step)) / (
                np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    model.weights, model.factors = params[:, 0].copy(), params[:, 1:].copy()
    return model


def _untrained(n_metadata: int) -> QualityModel:
    """The model without labelled texts, which gives every text an even chance."""
    n_stats = _describe(as_text(pa.array([""])), np.zeros((1, n_metadata)))[-1].shape[1]
    size = WORD_BUCKETS + n_stats
    return QualityModel(0.0, np.zeros(size), np.zeros((size, _FACTORS)), np.zeros(n_stats), np.ones(n_stats))


def fit_quality(docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = (),
                id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Learn from up to ``max_rows`` labelled documents (label 1 is good, 0 is not)."""
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .groupBy(F.col(id_col).alias("__id")).agg(F.max(label_col).cast("int").alias("__label"))
              .orderBy(F.xxhash64("__id"), "__id").limit(max_rows))
    rows = (docs.join(F.broadcast(chosen), F.col(id_col) == F.col("__id"))
            .select("__label", text_col, *metadata))
    examples = rows.mapInArrow(partial(_examples, columns=tuple(metadata)),
                               "label int, buckets array<int>, weights array<float>, stats array<double>")
    table = examples.toArrow()
    return train(table) if len(table) else _untrained(len(metadata))


def _scores(batches: Iterator[pa.RecordBatch], model, text_col: str, columns: Sequence[str],
            names: Sequence[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = as_text(batch.column(batch.schema.get_field_index(text_col)))
        metadata, scores = _metadata(batch, columns), []
        for a, b in slices(texts):
            owner, bucket, value, stats = _describe(texts.slice(a, b - a), metadata[a:b])
            raw, _ = _raw_score(model.value, b - a, owner, bucket, value,
                                _scaled(model.value, stats))
            scores.append(1 / (1 + np.exp(-np.clip(raw, -50, 50))))
        kept = [batch.column(batch.schema.get_field_index(c)) for c in names[:-1]]
        yield pa.RecordBatch.from_arrays(
            [*kept, pa.array(np.concatenate(scores or [np.zeros(0)]))], list(names))


def score_quality(docs: DataFrame, model: QualityModel, metadata: Sequence[str] = (),
                  text_col: str = "text", keep: Sequence[str] | None = None,
                  score_col: str = "quality_score") -> DataFrame:
    """Add the probability that a text is good; ``keep`` names the columns to return."""
    names = [c for c in (docs.columns if keep is None else keep) if c != score_col]
    needed = list(dict.fromkeys([*names, text_col, *metadata]))
    schema = StructType([docs.schema[c] for c in names]).add(score_col, DoubleType())
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(*needed).mapInArrow(
        partial(_scores, model=shared, text_col=text_col, columns=tuple(metadata),
                names=(*names, score_col)), schema)
