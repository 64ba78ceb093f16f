"""Nearest vectors by cosine with an inverted multi-index.

Unit vectors are cut in two halves, and each half is quantised by centroids of its
own.  A pair of centroids is a cell.  A query visits cells in the order of the summed
distance of its halves to the two centroids, taken from a heap, until they hold enough
vectors; those are ranked by their exact cosine.

Centroids are fitted on a bounded sample; every vector is indexed.  Equal vectors are
one entry with its smallest ids.  Cells are stored in parts of even size, several for a
crowded cell, so neither a common vector nor a crowded cell meets in one task.

Defined results for odd input: vectors that are null or zero, or hold a null or a
non-finite component, take no part, nor do rows without an id; a query with fewer
candidates than asked for gets all that were found; ties go to the smaller id; an empty
table gives an empty result; other input columns are ignored; a repeated row counts once.
Different vectors must have different ids.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtide.llm.staging import staged

#: Vectors on which centroids are fitted, chosen by the hash of their id.
SAMPLE_ROWS = 20_000
#: A query looks at this many entries and this share of them, at least.  The share
#: finds nine of ten neighbours even among vectors without any clusters, the hardest
#: case for an index; clustered vectors need a small fraction of it.
MIN_CANDIDATES, MIN_SHARE = 4_000, 0.45
#: Entries that are ranked together.
PART_ENTRIES = 4_096


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 2))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points ** 2).sum(axis=1)[:, None] - 2 * points @ centroids.T
            + (centroids ** 2).sum(axis=1))


def fit_centroids(points: np.ndarray, count: int, rounds: int = 12, seed: int = 3) -> np.ndarray:
    """Centroids by k-means; a centroid that loses all points stays where it is."""
    draw = np.random.default_rng(seed)
    centroids = points[draw.choice(len(points), min(count, len(points)), replace=False)].copy()
    for _ in range(rounds):
        nearest = _distances(points, centroids).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centroids))
        for d in range(points.shape[1]):
            sums = np.bincount(nearest, points[:, d], minlength=len(centroids))
            centroids[sizes > 0, d] = sums[sizes > 0] / sizes[sizes > 0]
    return centroids


def _halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = vectors.shape[1] // 2
    return vectors[:, :middle], vectors[:, middle:]


def _assign(batches: Iterator[pa.RecordBatch], centroids) -> Iterator[pa.RecordBatch]:
    """Add the cell of each vector."""
    for batch in batches:
        if len(batch):
            left, right = (_distances(half, c).argmin(axis=1) for half, c in zip(
                _halves(_unit(_matrix(batch.column(1)))), centroids))
            cells = pa.array(left * len(centroids[1]) + right, pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, cells], [*batch.schema.names, "cell"])


def nearest_cells(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Cells in the order of summed distance, until they hold ``wanted`` entries.

    ``left`` and ``right`` are a query's distances to the centroids of each half,
    ``sizes`` the number of entries of each cell.
    """
    rows, columns = np.argsort(left), np.argsort(right)
    heap, found, held = [(left[rows[0]] + right[columns[0]], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = int(rows[i] * len(right) + columns[j])
        if sizes[cell]:
            found.append(cell)
            held += sizes[cell]
        if j + 1 < len(columns):
            heapq.heappush(heap, (left[rows[i]] + right[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (left[rows[i + 1]] + right[columns[0]], i + 1, 0))
    return found


def _probe(batches: Iterator[pa.RecordBatch], centroids, sizes: np.ndarray, firsts: np.ndarray,
           parts: np.ndarray, wanted: float) -> Iterator[pa.RecordBatch]:
    """The parts that each query visits, and its cells in each."""
    for batch in batches:
        if not len(batch):
            continue
        left, right = (_distances(half, c) for half, c in zip(
            _halves(_unit(_matrix(batch.column(1)))), centroids))
        rows, places, visited = [], [], []
        for row, (a, b) in enumerate(zip(left, right)):
            cells = np.sort(np.array(nearest_cells(a, b, sizes, wanted)))
            place = np.repeat(firsts[cells], parts[cells])
            place += np.arange(len(place)) - np.repeat(np.cumsum(parts[cells]) - parts[cells], parts[cells])
            cells = np.repeat(cells, parts[cells])
            order = np.argsort(place, kind="stable")
            at = np.flatnonzero(np.diff(place[order], prepend=-1))
            rows += [row] * len(at)
            places += place[order][at].tolist()
            visited += np.split(cells[order], at[1:])
        yield pa.RecordBatch.from_arrays(
            [*batch.take(pa.array(rows)).columns, pa.array(places, pa.int32()),
             pa.array(visited, pa.list_(pa.int32()))], ["entry", "vector", "part", "cells"])


def _rank(entries: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` best entries of one part for each query, among the cells it visits."""
    found = {"query": [np.zeros(0, np.int64)], "entry": [np.zeros(0, np.int64)],
             "score": [np.zeros(0)]}
    if len(entries) and len(queries):
        order = np.argsort(entries["entry"].to_numpy())
        points, ids = _matrix(entries["vector"])[order], entries["entry"].to_numpy()[order]
        cells = entries["cell"].to_numpy()[order]
        lengths = np.sqrt(np.einsum("ij,ij->i", points, points))
        for start in range(0, len(queries), 256):
            part = queries.slice(start, 256)
            asked = _matrix(part["vector"])
            scores = (asked @ points.T) / (
                np.sqrt(np.einsum("ij,ij->i", asked, asked))[:, None] * lengths)
            for row, visited in enumerate(part["cells"]):
                scores[row, ~np.isin(cells, visited.values.to_numpy())] = -np.inf
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            score = np.take_along_axis(scores, best, axis=1).ravel()
            real = score > -np.inf
            found["query"].append(np.repeat(part["entry"].to_numpy(), best.shape[1])[real])
            found["entry"].append(ids[best].ravel()[real])
            found["score"].append(score[real])
    return pa.table({name: np.concatenate(values) for name, values in found.items()})


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Ids and vectors, in double precision, that can be compared."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
            .select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))
            .withColumn("key", F.md5(F.array_join(F.transform(
                "vector", lambda x: x.cast("string")), ","))))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding", min_candidates: int = MIN_CANDIDATES,
            min_share: float = MIN_SHARE) -> DataFrame:
    """The ``k`` nearest other vectors of each row for which ``is_query`` holds.

    ``is_query`` is a condition on ``id``.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score`` (cosine).
    """
    spark = vectors.sparkSession
    usable = _usable(vectors, id_col, vector_col)
    smallest = Window.partitionBy("key").orderBy("id")
    kept = usable.withColumn("place", F.dense_rank().over(smallest)).where(F.col("place") <= k + 1)
    entries = staged(kept.groupBy("key").agg(
        F.min("id").alias("entry"), F.sort_array(F.collect_set("id")).alias("ids"),
        F.first("vector").alias("vector")), "vectors")
    sample = entries.orderBy(F.xxhash64("entry"), "entry").limit(SAMPLE_ROWS).select("vector").toArrow()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not len(sample):
        return empty
    points, total = _unit(_matrix(sample["vector"])), entries.count()
    count = int(np.clip(np.sqrt(total / 6), 4, 256))
    centroids = tuple(fit_centroids(half, count) for half in _halves(points))
    placed = staged(entries.select("entry", "vector").mapInArrow(
        partial(_assign, centroids=centroids), "entry long, vector array<double>, cell int"), "cells")
    sizes = np.zeros(len(centroids[0]) * len(centroids[1]), np.int64)
    for row in placed.groupBy("cell").count().collect():  # one row per pair of centroids
        sizes[row["cell"]] = row["count"]
    asked = usable.where(is_query).select(F.col("id").alias("query_id"), "key").distinct()
    asked = staged(asked.join(entries.select("key", "entry"), "key"), "queries")
    # Cells lie next to each other in parts of even size; a crowded cell has several.
    firsts = ((np.cumsum(sizes) - sizes) // PART_ENTRIES).astype(np.int32)
    parts = -(-sizes // PART_ENTRIES)
    layout = spark.createDataFrame([(int(c), int(firsts[c]), int(parts[c]))
                                    for c in np.flatnonzero(sizes)], "cell int, first int, parts int")
    visits = (entries.join(asked.select("entry").distinct(), "entry", "left_semi")
              .select("entry", "vector").mapInArrow(
                  partial(_probe, centroids=centroids, sizes=sizes, firsts=firsts, parts=parts,
                          wanted=max(min_candidates, min_share * total)),
                  "entry long, vector array<double>, part int, cells array<int>"))
    stored = placed.join(F.broadcast(layout), "cell").select(
        (F.col("first") + F.pmod(F.xxhash64("entry"), "parts")).cast("int").alias("part"),
        "entry", "vector", "cell")

    def rank(held: pa.Table, queries: pa.Table) -> pa.Table:
        return _rank(held, queries, k + 1)

    found = stored.groupBy("part").cogroup(visits.groupBy("part")).applyInArrow(
        rank, "query long, entry long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    matches = (found.join(entries.select("entry", "ids"), "entry")
               .select("query", "score", F.explode("ids").alias("id"))
               .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1))
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (asked.join(matches, F.col("entry") == F.col("query")).where("id != query_id")
            .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))
