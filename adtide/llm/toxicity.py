"""Severity of toxic language by ordinal regression.

A text's severity is a grade from 0 (clean) upwards.  The model is a cumulative
link: one weight per word or word stem and one threshold per grade, so that the
chance of at least grade g is the logistic function of the text's sum of weights
less the g-th threshold.  The sum of these chances is the expected severity.

Labels may be grades.  Where they say only whether a text is toxic, :func:`fit_severity` grades
the toxic ones by how many markers they hold: words and stems at least twenty times as common
in toxic texts.  Training runs on the driver over a bounded number of labelled rows,
scoring in the tasks that read the texts.

Defined results for odd input: null and empty texts have no words and the severity
of the lowest threshold; unlabelled rows do not train; without any labelled text, all have one low severity; an empty table gives an empty
result; other input columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtide.llm.words import NOT_LETTERS, as_text, find_words, mix, ragged, slices

#: Labelled rows of each label that train a model, chosen by the hash of their id.
MAX_ROWS_PER_LABEL = 4_000
#: Chance of grade 1 or more from which a text counts as toxic.
FLAG_CHANCE = 0.15
_VOCABULARY = 2_048
_STEMS = (4, 6)
#: Markers from which a toxic text has the grades 2 and 3.
_GRADE_MARKERS = (6, 15)


@dataclass
class SeverityModel:
    """Sorted hashes of the vocabulary, their weights, and rising thresholds."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each word, and of the stems of longer words.

    A stem is the word's first 4 or 6 bytes: insults are inflected and compounded.
    """
    words = find_words(texts, NOT_LETTERS)
    owners, hashes = [words.text], [words.hashes]
    for size in _STEMS:
        longer = words.ends - words.starts > size
        starts = words.starts[longer]
        owners.append(words.text[longer])
        hashes.append(mix(words.part_hashes(starts, starts + size)))
    return np.concatenate(owners), np.concatenate(hashes)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray,
                n_columns: int, steps: int = 400, rate: float = 0.05,
                decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds for sparse features and integer grades from 0.

    Thresholds stay in order because each is the one before plus a positive gap.
    """
    levels = np.arange(1, max(int(grades.max()), 1) + 1)
    target = grades[:, None] >= levels
    params = np.zeros(n_columns + len(levels))
    params[n_columns] = 2.0
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        gaps = np.exp(params[n_columns + 1:])
        thresholds = params[n_columns] + np.concatenate([[0], np.cumsum(gaps)])
        score = np.bincount(rows, values * params[columns], minlength=len(grades))
        error = (_sigmoid(score[:, None] - thresholds) - target) / len(grades)
        slope = np.empty_like(params)
        slope[:n_columns] = np.bincount(columns, values * error.sum(axis=1)[rows],
                                        minlength=n_columns) + decay * params[:n_columns] / len(levels)
        onward = np.cumsum(-error.sum(axis=0)[::-1])[::-1]
        slope[n_columns], slope[n_columns + 1:] = onward[0], onward[1:] * gaps
        first += 0.1 * (slope - first)
        second += 0.01 * (slope ** 2 - second)
        params -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-9)
    gaps = np.exp(params[n_columns + 1:])
    return params[:n_columns], params[n_columns] + np.concatenate([[0], np.cumsum(gaps)])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = as_text(batch.column(1))
        for a, b in slices(texts):
            owner, hashes = _features(texts.slice(a, b - a))
            hashes = hashes[np.argsort(owner, kind="stable")]
            found = [np.unique(part, return_counts=True) for part in np.split(
                hashes, np.cumsum(np.bincount(owner, minlength=b - a))[:-1])]
            n = np.array([len(w) for w, _ in found])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(a, b - a),
                ragged(np.concatenate([w for w, _ in found]).view(np.int64), n, pa.int64()),
                ragged(np.concatenate([c for _, c in found]), n, pa.int32())],
                ["toxic", "words", "times"])


def _train(table: pa.Table) -> SeverityModel:
    given = table["toxic"].to_numpy()
    toxic = given > 0
    lists = table["words"].combine_chunks()
    rows = np.repeat(np.arange(len(toxic)), lists.value_lengths().to_numpy())
    hashes = lists.flatten().to_numpy().view(np.uint64)
    times = table["times"].combine_chunks().flatten().to_numpy()
    words, column = np.unique(hashes, return_inverse=True)
    in_toxic = np.bincount(column, toxic[rows], minlength=len(words))
    in_clean = np.bincount(column, ~toxic[rows], minlength=len(words))
    odds = np.log((in_toxic + 0.5) / (toxic.sum() + 1)) - np.log((in_clean + 0.5) / ((~toxic).sum() + 1))
    certainty = np.abs(odds) / np.sqrt(1 / (in_toxic + 0.5) + 1 / (in_clean + 0.5))
    certainty[in_toxic + in_clean < 3] = 0
    chosen = np.sort(np.argsort(-certainty, kind="stable")[:_VOCABULARY])
    chosen = chosen[certainty[chosen] > 3]
    marker = (odds > np.log(20)) & (certainty > 3)
    markers = np.bincount(rows, times * marker[column], minlength=len(toxic))
    grades = given if given.max() > 1 else np.where(
        toxic, 1 + np.searchsorted(_GRADE_MARKERS, markers, "right"), 0)
    place = np.full(len(words), -1)
    place[chosen] = np.arange(len(chosen))
    used = place[column] >= 0
    weights, thresholds = fit_ordinal(rows[used], place[column][used], np.log1p(times[used]),
                                      grades, len(chosen))
    return SeverityModel(words[chosen], weights, thresholds)


def fit_severity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic",
                 max_rows: int = MAX_ROWS_PER_LABEL) -> SeverityModel:
    """Learn from up to ``max_rows`` documents labelled 1 or more (toxic) and as many labelled 0."""
    known = (labels.where((F.col(label_col) >= 0) & F.col(id_col).isNotNull())
             .groupBy(F.col(id_col).alias("__id")).agg(F.max(label_col).cast("int").alias("__label")))
    order = [F.xxhash64("__id"), F.col("__id")]
    chosen = (known.where("__label > 0").orderBy(*order).limit(max_rows)
              .unionByName(known.where("__label = 0").orderBy(*order).limit(max_rows)))
    rows = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("__id")).select("__label", text_col)
    table = rows.mapInArrow(_word_counts, "toxic int, words array<long>, times array<int>").toArrow()
    if not len(table):
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([2.0]))
    return _train(table)


def _severities(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    model = model.value
    for batch in batches:
        texts = as_text(batch.column(1))
        for a, b in slices(texts):
            owner, hashes = _features(texts.slice(a, b - a))
            score = np.zeros(b - a)
            if len(model.words):
                at = np.minimum(np.searchsorted(model.words, hashes), len(model.words) - 1)
                known = model.words[at] == hashes
                pairs, times = np.unique(owner[known] * len(model.words) + at[known],
                                         return_counts=True)
                score = np.bincount(pairs // len(model.words), np.log1p(times)
                                    * model.weights[pairs % len(model.words)], minlength=b - a)
            chances = _sigmoid(score[:, None] - model.thresholds)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(a, b - a), pa.array(chances.sum(axis=1)),
                pa.array((chances >= 0.5).sum(axis=1), pa.int32()),
                pa.array(chances[:, 0] >= FLAG_CHANCE)], ["id", "severity", "grade", "toxic"])


def score_severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Expected ``severity``, likeliest ``grade`` and ``toxic`` flag of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col), F.col(text_col))
            .mapInArrow(partial(_severities, model=shared),
                        f"id {kind}, severity double, grade int, toxic boolean")
            .withColumnRenamed("id", id_col))
