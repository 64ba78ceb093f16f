"""Short codes for vectors: product quantisation by ball k-means in whole numbers.

Each vector is cut into equal parts, and each part is written as the number of the
nearest entry of that part's codebook.  Codebooks are fitted by rounds of assignment and
averaging over all vectors.  Components are scaled to whole numbers first, so sums and
distances are exact and the result does not depend on how rows are spread.

The parts that an entry holds form a ball around it.  A part at distance d from its entry
can only move to entries within 2 d of that entry.  So the radius of a ball (its largest d)
names its neighbours, parts closer than half the way to the nearest neighbour stay without
any further look, and the rings beyond are compared with as many neighbours as reach them.
The first round starts with all parts in the ball of entry 0.

Vectors are assigned in the tasks that read them; only sums per entry travel.  The state of
each round is written to the shared folder, so a lost executor costs its own tasks.

Defined results for odd input: vectors that are null, empty, or hold a null or a non-finite
component take no part, nor do vectors of another length than the one with the smallest id;
rows that repeat an id are coded one by one; with fewer vectors than entries the codebooks
are shorter; an empty table gives an empty result.  Components of 2**16 or more raise an
error, as their squares might not fit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtide.llm.staging import staged
from adtide.llm.words import ragged

SCALE = 1024
LARGEST = 2 ** 16


def whole_numbers(vector: Column) -> Column:
    """Components scaled and rounded down; null for vectors that take no part."""
    exact = vector.cast("array<double>")
    usable = (F.size(exact) > 0) & F.forall(
        exact, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fits = F.forall(exact, lambda x: F.abs(x) < LARGEST)
    scaled = F.transform(exact, lambda x: F.floor(x * SCALE).cast("int"))
    return F.when(usable, F.when(fits, scaled).otherwise(
        F.raise_error(F.lit(f"a vector component is {LARGEST} or more")).cast("array<int>")))


def _rows(column: pa.Array) -> np.ndarray:
    """A list column as a matrix of 64-bit numbers."""
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


def squares(difference: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", difference, difference)


def reassign(points: np.ndarray, codes: np.ndarray, entries: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point (ties: lower index) and the squared distance.

    ``codes`` is the entry that holds each point now; any entry gives the right result, a
    near one saves work.
    """
    own = squares(points - entries[codes])
    codes, best = codes.copy(), own.copy()
    order = np.argsort(codes, kind="stable")
    held, first = np.unique(codes[order], return_index=True)
    for ball, members in zip(held, np.split(order, first[1:])):
        apart = squares(entries - entries[ball])
        apart[ball] = -1
        nearest = np.argsort(apart, kind="stable")[1:]
        reach = -(-apart[nearest] // 4)  # half the way, squared and rounded up
        # The ball's radius bounds its neighbours, each point's distance its own share.
        neighbours = np.searchsorted(reach, own[members].max(), "right")
        ring = np.searchsorted(reach[:neighbours], own[members], "right")
        members = members[ring > 0]
        width = 2 ** np.ceil(np.log2(ring[ring > 0])).astype(np.int64)
        for reached in np.unique(width):
            moving = members[width == reached]
            rivals = np.sort(np.append(nearest[:min(reached, neighbours)], ball))
            for part in np.array_split(moving, len(moving) * len(rivals) // 2 ** 18 + 1):
                distances = squares(points[part][:, None] - entries[rivals])
                at = distances.argmin(axis=1)
                codes[part] = rivals[at]
                best[part] = distances[np.arange(len(part)), at]
    return codes, best


def _assign(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Move each part of each vector to its nearest entry."""
    for batch in batches:
        if not len(batch):
            continue
        points, codes = _rows(batch["vector"]), _rows(batch["codes"])
        error = np.zeros(len(points), np.int64)
        for i, part in enumerate(np.split(points, len(codebooks), axis=1)):
            codes[:, i], distances = reassign(part, codes[:, i], codebooks[i])
            error += distances
        columns = dict(zip(batch.schema.names, batch.columns))
        columns["codes"] = ragged(codes.ravel(), np.full(len(codes), codes.shape[1]), pa.int32())
        columns["error"] = pa.array(error)
        yield pa.RecordBatch.from_pydict(columns)


def _sums(batches: Iterator[pa.RecordBatch], entries: int) -> Iterator[pa.RecordBatch]:
    """Number and componentwise sum of the parts that each entry holds in one task."""
    total = None
    for batch in batches:
        if not len(batch):
            continue
        points, codes = _rows(batch["vector"]), _rows(batch["codes"])
        width = points.shape[1] // codes.shape[1]
        if total is None:
            total = np.zeros((codes.shape[1], entries, width + 1), np.int64)
        for i in range(codes.shape[1]):
            order = np.argsort(codes[:, i], kind="stable")
            held, first, counts = np.unique(codes[order, i], return_index=True, return_counts=True)
            total[i, held, 0] += counts
            total[i, held, 1:] += np.add.reduceat(points[order, i * width:(i + 1) * width], first)
    if total is not None:
        part, entry = np.nonzero(total[:, :, 0])
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()),
            "sums": pa.array(list(total[part, entry]), pa.list_(pa.int64()))})


def _averaged(assigned: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the average of its parts, rounded down."""
    _, entries, width = codebooks.shape
    sums = assigned.select("vector", "codes").mapInArrow(
        partial(_sums, entries=entries), "part int, entry int, sums array<long>")
    moved = codebooks.copy()
    totals = sums.groupBy("part", "entry").agg(
        *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width + 1)])
    for part, entry, count, *total in totals.collect():  # one row per codebook entry
        moved[part, entry] = np.array(total) // count
    return moved


def encode_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   keep: tuple[str, ...] = (), parts: int = 4, entries: int = 256,
                   rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks (part, entry, component).

    Codebooks start from the vectors with the smallest ids.  The table has the id, the columns
    ``keep``, ``codes`` (an entry number for each part) and ``error`` (the squared distance
    between a vector and what its code stands for, in scaled units).
    """
    usable = vectors.select(
        F.col(id_col).alias("id"), F.struct(*keep, F.lit(0).alias("_")).alias("kept"),
        whole_numbers(F.col(vector_col)).alias("vector")).where("vector is not null")
    usable = staged(usable, "whole-vectors")
    first = usable.orderBy(F.col("id").asc_nulls_last(), "vector").limit(1).select(F.size("vector")).first()
    columns = [F.col("id").alias(id_col), *[F.col("kept")[c].alias(c) for c in keep], "codes", "error"]
    if first is None:
        empty = usable.withColumns({"codes": F.array().cast("array<int>"), "error": F.lit(0).cast("long")})
        return empty.select(*columns), np.zeros((parts, 0, 0), np.int64)
    if first[0] % parts:
        raise ValueError(f"vectors of {first[0]} components can't be cut into {parts} equal parts")
    same = usable.where(F.size("vector") == first[0])
    start = same.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    codebooks = np.stack(np.split(np.array([r[0] for r in start], np.int64), parts, axis=1))
    state = same.withColumn("codes", F.array_repeat(F.lit(0), parts))
    schema = T.StructType([*state.schema.fields, T.StructField("error", T.LongType())])
    for done in range(rounds + 1):
        state = staged(state.select("id", "kept", "vector", "codes").mapInArrow(
            partial(_assign, codebooks=codebooks), schema), "vector-codes")
        if done < rounds:
            codebooks = _averaged(state, codebooks)
    return state.select(*columns), codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, as text joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
