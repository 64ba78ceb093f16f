"""Exact join of texts whose sets of word n-grams are similar.

Two texts link when the Jaccard similarity of their sets of hashed n-grams is at
least a given percentage.  The result is the connected components of all links; links
within a component that is already connected are not looked for:

1. Texts with one set are one node; its smallest id stands for all of them.
2. Sets meet in tiles.  A tile belongs to a band of set sizes, and holds the sets
   that agree on one segment of the hash range.  Similar sets differ in at most k
   n-grams, so when a band has more than k segments, two similar sets agree on one
   of them at least.  Large sets need fewer: hashing spreads the k differences
   evenly, so that many of them fall in one segment.  There the number of segments
   leaves a chance of about 1 in 10^9 to miss a pair that is only just similar;
   ``certain`` keeps more segments than differences there too, at the cost of more tiles.
   Unrelated texts hardly ever share a tile, whatever single passages they have in
   common.
3. Each set is compared with one set of its tiles, the hub, a few times over.  That
   connects most near copies at a cost that grows with the number of texts, even in a
   huge group.
4. Only where a tile still holds several components are further pairs made,
   between components.  Hashed bitmaps bound their overlap from above, and pairs
   that pass are settled by intersecting the sorted sets.

Defined results for odd input: a null or empty text has no n-grams and links with
nothing; a text with fewer than n words has its whole sequence as one n-gram; a
row without an id can only be found as a copy of another set; rows that share an
id are one node; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.llm.components import connected_components
from adtide.llm.staging import staged
from adtide.llm.words import Words, as_text, find_words, mix, ragged, slices

_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_LARGEST_SET = 2 ** 40
#: Segments on which two similar large sets agree on average, at least; the chance of
#: none is e to the power of minus this.
_MEAN_AGREED = 20
#: Times that each set is compared with one set of its tiles before all others are.
_HUB_ROUNDS = 2
#: Smallest bitmap, in 64-bit words.  Few n-grams of an ordinary text share a bit in it, so
#: that the bound also tells apart sets just below the threshold.
_LEAST_WORDS = 16


class SizeBands:
    """Bands of set sizes and the segments of the hash range in each.

    ``starts`` are the smallest sizes of the bands.  Similar sets lie in one band
    or in two neighbours, and then meet in the upper one's tiles.
    """

    def __init__(self, percent: int, certain: bool = False):
        starts, segments, spare = [1], [], []
        while starts[-1] < _LARGEST_SET:
            low = starts[-1]
            high = max(low + 1, -(-low * 7 // 5), -(-low * 100 // percent))
            differ = 2 * (high - 1) * (100 - percent) // (100 + percent)
            empty = (differ + 1) * np.exp(-low / (differ + 1))
            spare.append(int(2 * empty) + 1)
            segments.append(differ + 1 + spare[-1] if differ else 0)
            fewer = _segments_by_chance(differ, low * percent // 100)
            if differ and fewer < segments[-1] and not certain:
                segments[-1] = spare[-1] = fewer
            starts.append(high)
        self.percent = percent
        self.starts = np.array(starts)
        self.segments = np.array(segments + [0])
        self.spare = np.array(spare + [0])


def _segments_by_chance(differ: int, common: int) -> int:
    """Fewest segments of which enough hold common n-grams and no difference."""
    low, high = 1, differ + common + 2
    while low < high:
        n = (low + high) // 2
        agreed = n * np.exp(differ * np.log1p(-1 / n) if n > 1 else -np.inf)
        if agreed * -np.expm1(-common / n) >= _MEAN_AGREED:
            high = n
        else:
            low = n + 1
    return low


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct hashes of ``size``-word shingles, and the text of each."""
    n, counts = len(words.hashes), words.counts
    firsts = np.cumsum(counts) - counts
    rolled = mix(words.hashes + np.uint64(1))
    short_hashes, short_texts = [], []
    for length in range(1, size):
        short = np.flatnonzero(counts == length)
        short_hashes.append(rolled[firsts[short]])
        short_texts.append(short)
        rolled = rolled[:max(n - length, 0)]
        rolled = mix(rolled * _MULTIPLIER + words.hashes[length:][:len(rolled)])
    whole = words.text[:len(rolled)] == words.text[size - 1:][:len(rolled)]
    hashes = np.concatenate([rolled[whole], *short_hashes])
    texts = np.concatenate([words.text[:len(rolled)][whole], *short_texts])
    order = np.argsort(hashes)
    small = texts[order].astype(np.uint16 if len(counts) < 2 ** 16 else np.int64)
    order = order[np.argsort(small, kind="stable")]
    hashes, texts = hashes[order], texts[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    return hashes[new], texts[new]


def _tiles(hashes: np.ndarray, texts: np.ndarray, band: np.ndarray,
           bands: SizeBands) -> tuple[np.ndarray, np.ndarray]:
    """Tile keys of sets in the given band each (-1: none), and their texts."""
    used = (band >= 0) & (bands.segments[band] > 0)
    chosen = used[texts]
    hashes, texts = hashes[chosen], texts[chosen]
    if not len(hashes):
        return np.zeros(0, np.uint64), texts
    segments = bands.segments[band].astype(np.uint64)
    part = ((hashes >> np.uint64(32)) * segments[texts]) >> np.uint64(32)
    new = np.ones(len(hashes), bool)
    new[1:] = (part[1:] != part[:-1]) | (texts[1:] != texts[:-1])
    at = np.flatnonzero(new)
    content = np.add.reduceat(mix(hashes), at)
    part, owner = part[at], texts[at]
    filled = np.bincount(owner, minlength=len(band))
    # A set with many empty segments could agree with another one on those alone.
    sparse = np.flatnonzero(used & (bands.segments[band] - filled > bands.spare[band]))
    for text in sparse:
        empty = np.setdiff1d(np.arange(segments[text], dtype=np.uint64), part[owner == text])
        part = np.concatenate([part, empty])
        owner = np.concatenate([owner, np.full(len(empty), text)])
        content = np.concatenate([content, np.zeros(len(empty), np.uint64)])
    place = part * _MULTIPLIER + band[owner].astype(np.uint64)
    return mix(content + mix(place)), owner


def _describe(batches: Iterator[pa.RecordBatch], size: int,
              bands: SizeBands) -> Iterator[pa.RecordBatch]:
    """Size, 128-bit digest and tiles of each text's set."""
    for batch in batches:
        texts = as_text(batch.column(1))
        for first, last in slices(texts):
            hashes, owner = shingle_sets(find_words(texts.slice(first, last - first)), size)
            n = np.bincount(owner, minlength=last - first)
            digest = np.zeros((2, last - first), np.uint64)
            held = np.flatnonzero(n)
            if len(held):
                at = (np.cumsum(n) - n)[held]
                digest[0, held] = np.add.reduceat(mix(hashes), at)
                digest[1, held] = np.add.reduceat(mix(hashes ^ _MULTIPLIER), at)
            band = np.searchsorted(bands.starts, n, "right") - 1
            above = np.where(n * 100 // bands.percent >= bands.starts[band + 1], band + 1, -1)
            above[n == 0] = -1
            tiles, owners = zip(*(_tiles(hashes, owner, b, bands) for b in (band, above)))
            tiles, owners = np.concatenate(tiles), np.concatenate(owners)
            order = np.argsort(owners, kind="stable")
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, last - first), pa.array(n, pa.int64()),
                pa.array(digest[0].view(np.int64)), pa.array(digest[1].view(np.int64)),
                ragged(tiles[order].view(np.int64), np.bincount(owners, minlength=last - first),
                       pa.int64())], ["id", "n", "digest_a", "digest_b", "tiles"])


def _signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Sorted set of each text and a bitmap with at least one bit per n-gram."""
    for batch in batches:
        texts = as_text(batch.column(1))
        for first, last in slices(texts):
            hashes, owner = shingle_sets(find_words(texts.slice(first, last - first)), size)
            n = np.bincount(owner, minlength=last - first)
            width = 2 ** np.ceil(np.log2(np.maximum(n / 64, _LEAST_WORDS))).astype(np.int64)
            base = np.cumsum(width) - width
            bits = np.zeros(width.sum(), np.uint64)
            # The bit does not depend on the width, so that bitmaps can be folded.
            word = base[owner] + (hashes & (width[owner] - 1).astype(np.uint64)).astype(np.int64)
            np.bitwise_or.at(bits, word, np.uint64(1) << (hashes >> np.uint64(58)))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, last - first), pa.array(n, pa.int64()),
                ragged(bits.view(np.int64), width, pa.int64()),
                ragged(hashes.view(np.int64), n, pa.int64())], ["id", "n", "bits", "grams"])


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose sorted sets overlap enough."""
    for batch in batches:
        sides = []
        for name in ("a_grams", "b_grams"):
            column = batch.column(batch.schema.get_field_index(name))
            sides.append((column.offsets.to_numpy(), column.values.to_numpy().view(np.uint64)))
        (a_at, a_all), (b_at, b_all) = sides
        keep = np.zeros(len(batch), bool)
        for i in range(len(batch)):
            a, b = a_all[a_at[i]:a_at[i + 1]], b_all[b_at[i]:b_at[i + 1]]
            found = np.searchsorted(b, a)
            shared = np.count_nonzero(b[np.minimum(found, len(b) - 1)] == a)
            keep[i] = 100 * shared >= percent * (len(a) + len(b) - shared)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(keep))


def _may_link(percent: int) -> Column:
    """Whether sizes and bitmaps of ``a`` and ``b`` allow for a link.

    Each bit that is set for one side alone stands for an n-gram that the other
    side lacks.  The wider bitmap is folded to the width of the other first.
    """
    def folded(bits: Column, other: Column) -> Column:
        half = F.size(other)
        return F.when(F.size(bits) > half, F.zip_with(
            F.slice(bits, F.lit(1), half), F.slice(bits, half + 1, half),
            lambda x, y: x.bitwiseOR(y))).otherwise(bits)

    def alone(side: str, other: str) -> Column:
        bits, others = F.col(f"{side}_bits"), F.col(f"{other}_bits")
        short = sum(F.bit_count(F.get(bits, F.lit(i)).bitwiseAND(F.bitwise_not(F.get(others, F.lit(i)))))
                    for i in range(_LEAST_WORDS))
        long = F.aggregate(
            F.zip_with(folded(bits, others), folded(others, bits),
                       lambda x, y: F.bit_count(x.bitwiseAND(F.bitwise_not(y)))),
            F.lit(0), lambda s, x: s + x)
        return F.when(F.size(bits) + F.size(others) == 2 * _LEAST_WORDS, short).otherwise(long)

    n_a, n_b = F.col("a_n"), F.col("b_n")
    most = F.least(n_a - alone("a", "b"), n_b - alone("b", "a"))
    return _similar_size(percent) & ((100 + percent) * most >= percent * (n_a + n_b))


def _similar_size(percent: int) -> Column:
    return (100 * F.least("a_n", "b_n")) >= (percent * F.greatest("a_n", "b_n"))


def _side(sets: DataFrame, side: str, *columns: str) -> DataFrame:
    return sets.select(F.col("id").alias(side), *[F.col(c).alias(f"{side}_{c}") for c in columns])


def _settled(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that link."""
    full = (pairs.select("a", "b").join(_side(sets, "a", "grams"), "a")
            .join(_side(sets, "b", "grams"), "b").select("a", "b", "a_grams", "b_grams"))
    kinds = dict(pairs.dtypes)
    return full.mapInArrow(partial(_linked, percent=percent), f"a {kinds['a']}, b {kinds['b']}")


def link_similar(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                 id_col: str = "doc_id", text_col: str = "text", certain: bool = False) -> DataFrame:
    """Components of texts that links connect.

    Returns one row per input row: the id column, ``n_shingles`` (size of its set)
    and ``component_id`` (smallest id reachable by links, its own included).
    """
    bands = SizeBands(percent, certain)
    kind = dict(docs.dtypes)[id_col]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = staged(texts.mapInArrow(
        partial(_describe, size=shingle_words, bands=bands),
        f"id {kind}, n long, digest_a long, digest_b long, tiles array<long>"), "sets")
    digest = ["digest_a", "digest_b", "n"]
    groups = staged(described.where("n > 0").groupBy(*digest).agg(F.min("id").alias("id")), "groups")
    leaders = described.join(groups, ["id", *digest], "left_semi")
    tiles = leaders.select("id", F.explode("tiles").alias("tile"))
    shared = tiles.groupBy("tile").count().where("count > 1").select("tile")
    met = staged(tiles.join(shared, "tile"), "tiles")
    links = _links(texts, leaders, met, shingle_words, percent, kind)
    component = connected_components(links)
    owner = groups.withColumnRenamed("id", "leader")
    return (described.select("id", *digest).join(owner, digest, "left")
            .join(component, F.col("leader") == F.col("node"), "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "leader", "id").alias("component_id")))


def _links(texts: DataFrame, leaders: DataFrame, met: DataFrame, shingle_words: int,
           percent: int, kind: str) -> DataFrame:
    """Enough links between the sets of shared tiles to connect all that link."""
    sets = staged(texts.join(met.select("id").distinct(), "id", "left_semi").mapInArrow(
        partial(_signatures, size=shingle_words),
        f"id {kind}, n long, bits array<long>, grams array<long>"), "signatures")
    links = None
    placed = met.select("tile", "id", F.col("id").alias("component"))
    for turn in range(_HUB_ROUNDS):
        found = staged(_settled(_hub_pairs(placed, sets, percent, turn), sets, percent), "near-links")
        links = found if links is None else links.unionByName(found)
        placed = _open_tiles(met, connected_components(links))
    before = F.concat(F.array("digest_a"), F.slice("tiles", F.lit(1), F.size("tiles") - 1))
    follows = (leaders.join(placed.select("id").distinct(), "id", "left_semi")
               .select("id", F.explode(F.arrays_zip("tiles", before.alias("before"))).alias("at"))
               .select("id", F.col("at.tiles").alias("tile"), "at.before"))
    rest = staged(placed.join(follows, ["id", "tile"]).join(sets.select("id", "n", "bits"), "id"),
                  "open-sets")
    a, b = (rest.select("tile", *[F.col(c).alias(f"{side}_{c}") for c in (
        "id", "component", "before", "n", "bits")]) for side in "ab")
    # Similar sets share runs of neighbouring tiles and are paired where a run begins.
    pairs = (a.join(b, "tile").where(F.col("a_component") < F.col("b_component"))
             .where("a_before <> b_before").where(_may_link(percent))
             .select(F.col("a_id").alias("a"), F.col("b_id").alias("b")).distinct())
    return links.unionByName(staged(_settled(pairs, sets, percent), "far-links"))


def _open_tiles(met: DataFrame, component: DataFrame) -> DataFrame:
    """The rows of tiles that hold several components, with the component of each."""
    placed = (met.join(component, F.col("id") == F.col("node"), "left")
              .select("tile", "id", F.coalesce("component", "id").alias("component")))
    several = (placed.groupBy("tile")
               .agg(F.min("component").alias("x"), F.max("component").alias("y"))
               .where("x < y").select("tile"))
    return staged(placed.join(several, "tile"), "open-tiles")


def _hub_pairs(placed: DataFrame, sets: DataFrame, percent: int, turn: int) -> DataFrame:
    """Pair each set with the hub of one of its tiles that it is not connected with.

    The hub is the smallest id at first, and then another set in each turn.
    """
    order = F.struct(F.xxhash64("id", F.lit(turn)) if turn else F.lit(0), "id", "component")
    hubs = placed.groupBy("tile").agg(F.min(order).alias("hub"))
    chosen = (placed.join(hubs, "tile").where("component <> hub.component")
              .groupBy(F.col("id").alias("b")).agg(F.min("hub.id").alias("a")))
    return (chosen.join(_side(sets, "a", "n", "bits"), "a")
            .join(_side(sets, "b", "n", "bits"), "b").where(_may_link(percent)))
