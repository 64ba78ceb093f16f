"""Encoding and decoding with a public SentencePiece vocabulary (BPE, byte fallback).

A batch of texts is cut at word starts, and its distinct words are joined to one string.
A suffix array of that string, sorted as far as the longest piece reaches, turns the
search for pieces inside out: a binary search for each piece gives every place where it
occurs.  Each occurrence is an edge between two positions.  The edges are sorted by
position and relaxed from left to right.

A plain relaxation would keep the edge with the best sum of scores.  The vocabulary was
made by merging pairs, though, and a merge order is not a sum.  An edge is therefore
kept if the merges would leave its piece next to the piece that ends where it starts;
that holds for exactly one edge into each position, and gives the ids of the original
encoder.

Defined results for odd input: a null or empty text has no tokens; characters without a
piece become their UTF-8 bytes; the vocabulary's word mark (U+2581) inside a text reads
back as a space; ids that are null or unknown decode to nothing, and bytes that are not
UTF-8 to replacement characters; an empty table gives an empty result; other columns pass
through, but for one named like the result, which is replaced.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructType

from adtide.llm.words import as_text, mix, ragged, running_sums, slices, span_hashes, text_bytes

_SPACE, _MARK = ord(" "), 0x2581
#: Stands between words; no character has this code.
_BREAK = 0x110000
_SLICE_BYTES = 1 << 20
_DECODED_TOKENS = 200_000
#: Words up to this length are relaxed together; single longer ones are merged directly.
_LONGEST_WORD = 2_048
_NEVER = np.iinfo(np.int32).max
_CACHE_BITS = 21
#: Distinct words whose tokens a task remembers (some 40 bytes each).
_KNOWN_WORDS = 400_000


@dataclass(eq=False)
class Vocabulary:
    """Pieces and what the merge order says about neighbours.

    ``pieces`` maps text to id, ``rank`` orders merges (lower is earlier), ``usable``
    are ids that merging can produce.  ``right`` and ``left`` hold the symbols that stand
    at a piece's right and left edge while it is built, ``right_until`` and ``left_until``
    the rank of the merge that replaces each.
    """

    pieces: dict[str, int]
    rank: np.ndarray
    usable: np.ndarray
    output: list[bytes]
    first_byte: int
    right: np.ndarray
    right_until: np.ndarray
    left: np.ndarray
    left_until: np.ndarray
    merge_keys: np.ndarray
    merge_ranks: np.ndarray


def merge_word(word: str, pieces: dict[str, int], rank: np.ndarray,
               tree: dict[int, tuple[int, int]] | None = None) -> list[str]:
    """Merge the characters of one word, best rank first, then leftmost.

    ``tree`` collects how each merged piece was put together.
    """
    parts: list[str | None] = list(word)
    after = [*range(1, len(parts)), -1]
    before = list(range(-1, len(parts) - 1))
    queue: list[tuple[int, int, str]] = []

    def offer(i: int) -> None:
        if i >= 0 and after[i] >= 0:
            joined = parts[i] + parts[after[i]]
            if (piece := pieces.get(joined)) is not None:
                heapq.heappush(queue, (int(rank[piece]), i, joined))

    for i in range(len(parts)):
        offer(i)
    while queue:
        _, i, joined = heapq.heappop(queue)
        j = after[i] if parts[i] is not None else -1
        if j < 0 or parts[i] + parts[j] != joined:
            continue
        if tree is not None:
            tree.setdefault(pieces[joined], (pieces.get(parts[i], -1), pieces.get(parts[j], -1)))
        parts[i], parts[j], after[i] = joined, None, after[j]
        if after[j] >= 0:
            before[after[j]] = i
        offer(before[i])
        offer(i)
    return [p for p in parts if p is not None]


def _edges_of_pieces(size: int, tree: dict[int, tuple[int, int]], rank: np.ndarray,
                     side: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols at one edge of each piece while it is built, outermost last to first."""
    rows = []
    for piece in range(size):
        chain, until = [(piece, _NEVER)], piece
        while until in tree:
            chain.append((tree[until][side], int(rank[until])))
            until = tree[until][side]
        rows.append(chain)
    width = max(map(len, rows))
    symbols, ends = np.full((size + 1, width), -1, np.int64), np.zeros((size + 1, width), np.int64)
    for piece, chain in enumerate(rows):
        symbols[piece, :len(chain)], ends[piece, :len(chain)] = zip(*chain)
    return symbols, ends


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a model file on the driver; the result is sent to the tasks."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    if model.normalize(" AÅ  ﬁ ") != "▁▁AÅ▁▁ﬁ▁":
        raise ValueError("only vocabularies that keep texts as they are can be used")
    size = model.vocab_size()
    names = [model.id_to_piece(i) for i in range(size)]
    plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
             for i in range(size)]
    pieces = {name: i for i, name in enumerate(names) if plain[i]}
    if any("▁" in name.lstrip("▁") for name in pieces):
        raise ValueError("pieces that go on after a word's end can't be used")
    scores = np.array([model.get_score(i) for i in range(size)])
    rank = np.unique(-scores, return_inverse=True)[1]
    usable, tree = np.zeros(size, bool), {}
    for name, i in pieces.items():
        own: dict[int, tuple[int, int]] = {}
        usable[i] = merge_word(name, pieces, rank, own) == [name]
        if usable[i] and i in own:
            tree[i] = own[i]
    right, right_until = _edges_of_pieces(size, tree, rank, 1)
    left, left_until = _edges_of_pieces(size, tree, rank, 0)
    merges = sorted((pieces[name[:cut]] * (size + 1) + pieces[name[cut:]], int(rank[i]))
                    for name, i in pieces.items() for cut in range(1, len(name))
                    if name[:cut] in pieces and name[cut:] in pieces)
    keys, ranks = (np.array(x, np.int64) for x in zip(*merges))
    output = [name.replace("▁", " ").encode() if plain[i] else
              bytes([int(name[1:-1], 16)]) if model.is_byte(i) else b"" for i, name in enumerate(names)]
    return Vocabulary(pieces, rank, usable, output, names.index("<0x00>"), right, right_until,
                      left, left_until, keys, ranks)


class _Neighbours:
    """Whether merging leaves two pieces side by side, with a table of past answers."""

    def __init__(self, vocabulary: Vocabulary):
        self.v, self.size = vocabulary, len(vocabulary.rank)
        self.asked = np.full(1 << _CACHE_BITS, -1, np.int64)
        self.answers = np.zeros(1 << _CACHE_BITS, bool)

    def _stay(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        v, stay = self.v, np.ones(len(first), bool)
        for i in range(v.right.shape[1]):
            for j in range(v.left.shape[1]):
                a, b = v.right[first, i], v.left[second, j]
                key = a * (self.size + 1) + b
                at = np.minimum(np.searchsorted(v.merge_keys, key), len(v.merge_keys) - 1)
                merge = v.merge_ranks[at]
                # Of equal merges the left one comes first.
                stay &= ~((a >= 0) & (b >= 0) & (v.merge_keys[at] == key)
                          & (merge < v.right_until[first, i]) & (merge <= v.left_until[second, j]))
        return stay

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        key = first.astype(np.int64) * (self.size + 1) + second
        slot = (mix(key.view(np.uint64)) >> np.uint64(64 - _CACHE_BITS)).astype(np.int64)
        answers, new = self.answers[slot], self.asked[slot] != key
        if new.any():
            fresh, place = np.unique(key[new], return_inverse=True)
            found = self._stay(fresh // (self.size + 1), fresh % (self.size + 1))
            answers[new] = found[place]
            slots = slot[new]
            self.asked[slots] = key[new]
            # Where two new keys share a slot, the one that was written last counts.
            same = self.asked[slots] == key[new]
            self.answers[slots[same]] = answers[new][same]
        return answers


def find_pieces(codes: np.ndarray, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Start of every occurrence of every piece in ``codes``, and the piece's index.

    Characters are numbered by the string's alphabet, so that one 64-bit key holds
    several.  Sorting by keys, then by pairs of ranks, doubles the sorted length until it
    covers the longest piece; a piece's own key range is narrowed down the same way.
    """
    alphabet, letters = np.unique(codes, return_inverse=True)
    bits = int(len(alphabet)).bit_length()
    longest = max(map(len, pieces))
    span = min(64 // bits, longest)
    n = len(codes)
    keys = np.zeros(n, np.uint64)
    for offset in range(min(span, n)):
        keys[:n - offset] |= (letters[offset:] + 1).astype(np.uint64) << np.uint64(64 - bits * (offset + 1))

    chunks = -(-longest // span)
    chunks = 1 << (chunks - 1).bit_length()
    lengths = np.array([len(p) for p in pieces])
    text = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
    row, column = np.repeat(np.arange(len(pieces)), lengths), np.arange(len(text)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths)
    number = np.searchsorted(alphabet, text)
    known = alphabet[np.minimum(number, len(alphabet) - 1)] == text
    possible = np.bincount(row, ~known, minlength=len(pieces)) == 0
    low = np.zeros((len(pieces), chunks), np.uint64)
    shift = (64 - bits * (column % span + 1)).astype(np.uint64)
    np.bitwise_or.at(low, (row[known], column[known] // span), (number[known] + 1).astype(np.uint64) << shift[known])
    used = np.clip(lengths[:, None] - np.arange(chunks) * span, 0, span)
    free = (64 - bits * used).astype(np.uint64)
    high = low | np.where(used > 0, (np.uint64(1) << np.minimum(free, np.uint64(63))) - np.uint64(1), np.uint64(2 ** 64 - 1))

    reach = span
    while True:
        order = np.argsort(keys)
        ordered = keys[order]
        if chunks == 1:
            first = np.searchsorted(ordered, low[:, 0], "left")
            last = np.searchsorted(ordered, high[:, 0], "right")
            break
        new = np.concatenate([[True], ordered[1:] != ordered[:-1]])
        distinct, rank = ordered[new], np.empty(n, np.uint64)
        rank[order] = np.cumsum(new)
        begins = np.searchsorted(distinct, low, "left").astype(np.uint64) + np.uint64(1)
        ends = np.searchsorted(distinct, high, "right").astype(np.uint64)  # inclusive
        missing = begins > ends
        following = np.zeros(n, np.uint64)
        following[:max(n - reach, 0)] = rank[reach:]
        keys = (rank << np.uint64(32)) | following
        a_low, b_low = begins[:, 0::2], begins[:, 1::2]
        a_high, b_high = ends[:, 0::2], ends[:, 1::2]
        halves = used.reshape(len(pieces), -1, 2)
        more = halves[:, :, 1] > 0
        low = (a_low << np.uint64(32)) | np.where(more, b_low, np.uint64(0))
        high = (a_high << np.uint64(32)) | np.where(more, b_high, np.uint64(2 ** 32 - 1))
        nothing = halves[:, :, 0] == 0
        low[nothing], high[nothing] = 0, np.uint64(2 ** 64 - 1)
        possible &= ~((missing & (used > 0)).any(axis=1))
        used, chunks, reach = halves.sum(axis=2), chunks // 2, reach * 2
    count = np.where(possible, last - first, 0)
    count = np.maximum(count, 0)
    piece = np.repeat(np.arange(len(pieces)), count)
    place = np.arange(len(piece)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
    return order[place].astype(np.int32), piece.astype(np.int32)


class Encoder:
    """Encodes slices of texts, and remembers the words of earlier ones."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.names = [name for name, i in vocabulary.pieces.items() if vocabulary.usable[i]]
        self.ids = np.array([vocabulary.pieces[name] for name in self.names])
        self.lengths = np.array([len(name) for name in self.names])
        self.neighbours = _Neighbours(vocabulary)
        self._forget()

    def _direct(self, word: str) -> list[int]:
        """Token ids of one word by direct merging."""
        ids = []
        for part in merge_word(word, self.v.pieces, self.v.rank):
            piece = self.v.pieces.get(part)
            ids += [piece] if piece is not None else [self.v.first_byte + b for b in part.encode()]
        return ids

    def _relax(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of words in ``codes``, each followed by a break, and tokens per word."""
        unknown = len(self.v.rank)
        begin, piece = find_pieces(codes, self.names)
        token, size = self.ids[piece].astype(np.int32), self.lengths[piece].astype(np.int32)
        single = np.zeros(len(codes), bool)
        single[begin[size == 1]] = True
        bare = np.flatnonzero(~single & (codes != _BREAK))
        begin, token = np.concatenate([begin, bare.astype(np.int32)]), np.concatenate(
            [token, np.full(len(bare), unknown, np.int32)])
        end = begin + np.concatenate([size, np.ones(len(bare), np.int32)])
        # Positions are relaxed in the order of their distance from the word's start.
        depth = np.zeros(len(codes) + 1, np.int16)
        inside = np.repeat(starts, lengths) + np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        depth[inside + 1] = inside + 1 - np.repeat(starts, lengths)
        step = depth[end]
        order = np.argsort(step, kind="stable")
        begin, end, token = begin[order], end[order], token[order]
        bounds = np.searchsorted(step[order], np.arange(1, int(lengths.max()) + 2))
        last = np.full(len(codes) + 1, -1, np.int64)
        came = np.zeros(len(codes) + 1, np.int64)
        at_start = np.zeros(len(codes) + 1, bool)
        at_start[starts] = True
        for a, b in zip(bounds[:-1], bounds[1:]):
            s, t, e = begin[a:b], token[a:b], end[a:b]
            before = last[s]
            fits = at_start[s]
            inner = np.flatnonzero(before >= 0)
            fits[inner] = self.neighbours(before[inner], t[inner])
            last[e[fits]], came[e[fits]] = t[fits], s[fits]
        position, word = starts + lengths, np.arange(len(starts))
        found, owner = [], []
        while len(position):
            found.append(np.where(last[position] == unknown, -1 - codes[came[position]].astype(np.int64), last[position]))
            owner.append(word)
            position = came[position]
            going = position > starts[word]
            position, word = position[going], word[going]
        found, owner = np.concatenate(found[::-1]), np.concatenate(owner[::-1])
        found = found[np.argsort(owner, kind="stable")]
        return self._with_bytes(found, np.bincount(owner, minlength=len(starts)))

    def _with_bytes(self, tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece (negative codes) by their bytes."""
        bare = np.flatnonzero(tokens < 0)
        if not len(bare):
            return tokens, counts
        spelled = [chr(-1 - c).encode("utf-8") for c in tokens[bare].tolist()]
        times = np.ones(len(tokens), np.int64)
        times[bare] = [len(b) for b in spelled]
        owner = np.repeat(np.repeat(np.arange(len(counts)), counts), times)
        result = np.repeat(tokens, times)
        result[result < 0] = np.frombuffer(b"".join(spelled), np.uint8).astype(np.int64) + self.v.first_byte
        return result, np.bincount(owner, minlength=len(counts))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and tokens per text."""
        rows = len(texts)
        some = pc.not_equal(texts, "").to_numpy(zero_copy_only=False)
        sizes = pc.utf8_length(texts).to_numpy() + some
        if not some.any():
            return np.zeros(0, np.int64), np.zeros(rows, np.int64)
        marked = pc.binary_join_element_wise(pa.scalar("▁", pa.large_string()),
                                             texts.filter(pa.array(some)), pa.scalar("", pa.large_string()))
        raw = bytes(memoryview(text_bytes(marked)[0])).decode("utf-8").encode("utf-32-le")
        codes = np.frombuffer(raw, np.uint32).copy()
        codes[codes == _SPACE] = _MARK
        mark = codes == _MARK
        new = mark.copy()
        new[1:] &= ~mark[:-1]
        new[(np.cumsum(sizes) - sizes)[some]] = True
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(codes))
        sums = running_sums(mix(codes.astype(np.uint64)))
        distinct, sample, place = np.unique(span_hashes(sums, starts, ends), return_index=True,
                                            return_inverse=True)
        self._learn(distinct, codes, starts[sample], ends[sample])
        word = np.searchsorted(self.known, distinct)[place]
        n = self.known_counts[word]
        entry = np.repeat(self.known_at[word] - np.cumsum(n) + n, n) + np.arange(n.sum())
        text = np.searchsorted(np.cumsum(sizes), starts, "right")
        return self.known_tokens[entry], np.bincount(text, n, minlength=rows).astype(np.int64)

    def _learn(self, distinct: np.ndarray, codes: np.ndarray, starts: np.ndarray,
               ends: np.ndarray) -> None:
        """Encode the distinct words that no earlier slice held, and keep their tokens."""
        if len(self.known) > _KNOWN_WORDS:
            self._forget()
        slot = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        if len(self.known):
            new = self.known[np.minimum(slot, len(self.known) - 1)] != distinct
        if new.any():
            tokens, counts = self._words(codes, starts[new], ends[new])
            at = len(self.known_tokens) + np.cumsum(counts) - counts
            self.known_tokens = np.concatenate([self.known_tokens, tokens.astype(np.int32)])
            self.known_at = np.insert(self.known_at, slot[new], at)
            self.known_counts = np.insert(self.known_counts, slot[new], counts)
            self.known = np.insert(self.known, slot[new], distinct[new])

    def _forget(self) -> None:
        self.known, self.known_tokens = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.known_at, self.known_counts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _words(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the distinct words.

        Runs of word marks have merges of equal rank and are merged directly, as are
        words of extreme length.
        """
        lengths = ends - starts
        spaced = np.zeros(len(starts), bool)
        long_enough = lengths > 1
        spaced[long_enough] = codes[starts[long_enough] + 1] == _MARK
        direct = spaced | (lengths > _LONGEST_WORD)
        counts = np.zeros(len(starts), np.int64)
        owners, values = [], []
        for i in np.flatnonzero(direct).tolist():
            ids = self._direct(codes[starts[i]:ends[i]].tobytes().decode("utf-32-le"))
            owners.append(np.full(len(ids), i))
            values.append(np.array(ids, np.int64))
        rest = np.flatnonzero(~direct)
        if len(rest):
            n = lengths[rest]
            packed = np.cumsum(n + 1) - n - 1
            joined = np.full(int(n.sum()) + len(rest), _BREAK, np.uint32)
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            joined[np.repeat(packed, n) + step] = codes[np.repeat(starts[rest], n) + step]
            ids, per_word = self._relax(joined, packed, n)
            owners.append(np.repeat(rest, per_word))
            values.append(ids)
        owner, value = np.concatenate(owners), np.concatenate(values)
        counts = np.bincount(owner, minlength=len(starts))
        return value[np.argsort(owner, kind="stable")], counts


@lru_cache(maxsize=1)
def _encoder(vocabulary: Vocabulary) -> Encoder:
    """The worker's encoder, which later tasks go on using."""
    return Encoder(vocabulary)


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary, text_col: str,
             names: list[str]) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(vocabulary.value)
    for batch in batches:
        texts = as_text(batch.column(batch.schema.get_field_index(text_col)))
        for a, b in slices(texts, _SLICE_BYTES):
            tokens, counts = encoder.encode(texts.slice(a, b - a))
            kept = [batch.column(batch.schema.get_field_index(c)).slice(a, b - a) for c in names[:-1]]
            yield pa.RecordBatch.from_arrays([*kept, ragged(tokens, counts, pa.int32())], names)


def _decoded(batches: Iterator[pa.RecordBatch], vocabulary, ids_col: str,
             names: list[str]) -> Iterator[pa.RecordBatch]:
    output = vocabulary.value.output
    sizes = np.array([len(b) for b in output] + [0])
    pool, at = np.frombuffer(b"".join(output), np.uint8), np.cumsum(sizes) - sizes
    for batch in batches:
        lists = batch.column(batch.schema.get_field_index(ids_col))
        counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        ids = pc.fill_null(lists.flatten(), -1).to_numpy()
        bounds, texts, row = np.concatenate([[0], np.cumsum(counts)]), [], 0
        while row < len(batch):  # a bounded run of tokens at a time
            last = max(int(np.searchsorted(bounds, bounds[row] + _DECODED_TOKENS, "right")) - 1, row + 1)
            part = ids[bounds[row]:bounds[last]]
            part = np.where((part < 0) | (part >= len(output)), len(output), part)
            n = sizes[part]
            data = pool[np.repeat(at[part] - np.cumsum(n) + n, n) + np.arange(n.sum())].tobytes()
            ends = np.concatenate([[0], np.cumsum(n)])[bounds[row:last + 1] - bounds[row]]
            texts += [data[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]
            row = last
        texts = [t[1:] if t.startswith(" ") else t for t in texts]
        kept = [batch.column(batch.schema.get_field_index(c)) for c in names[:-1]]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string())], names)


def _extended(df: DataFrame, function, vocabulary: Vocabulary, source: str, result: str,
              kind: DataType, keep: list[str] | None) -> DataFrame:
    names = [c for c in (df.columns if keep is None else keep) if c != result]
    schema = StructType([df.schema[c] for c in names]).add(result, kind)
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    return df.select(*dict.fromkeys([*names, source])).mapInArrow(
        partial(function, vocabulary=shared, names=[*names, result],
                **{"text_col" if function is _encoded else "ids_col": source}), schema)


def encode(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text",
           ids_col: str = "token_ids", keep: list[str] | None = None) -> DataFrame:
    """Add the token ids of each text; ``keep`` names the input columns to return."""
    return _extended(docs, _encoded, vocabulary, text_col, ids_col, ArrayType(IntegerType()), keep)


def decode(docs: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids",
           text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the text that token ids stand for."""
    return _extended(docs, _decoded, vocabulary, ids_col, text_col, StringType(), keep)
