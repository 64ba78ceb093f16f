"""Repair of conversations whose turns are out of order, missing, repeated or cut off.

A proper conversation is an optional system turn and then pairs of a user and an assistant
turn.  Turns can be kept, given another role, deleted, or inserted without text, each at a
cost; the cheapest set of edits that gives a proper conversation is found by weighted CYK
parsing.  The grammar is in Chomsky normal form: its symbol for the states p and q of a
conversation derives the spans that lead from p to q, by one turn or as p-to-r and r-to-q.
The cell of a span holds the cheapest (cost, audit) of each symbol, closed under insertions,
where the audit spells the edits by their initials.  As a symbol can be split at every state,
any cut of a span gives the same cell; so spans are combined bottom-up by length, doubling it
each time, and a conversation of n turns takes n steps instead of their cube.

Rows are sorted over all tasks and parsed in spans of bounded length, and only cells meet per
conversation, so a conversation of any length is parsed in many places.

Defined results for odd input: a null role or text counts as one space; null turns come
first; rows that share a turn are ordered by role, then by a hash of the text; equal rows of
one turn are copies, of which the first is no duplicate; a role that starts with none of the
letters s, u and a can't be kept; rows without a conversation id are one conversation; an
empty table gives empty results; other input columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from adtide.llm.staging import staged

#: States of a conversation: nothing yet, after a system, a user, an assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
MOVES = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT,
         (ASSISTANT, "u"): USER}
ENDS = (START, ASSISTANT)
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: Rows that are parsed in one piece.
SPAN_ROWS = 1024

#: Cheapest (cost, audit) for each pair of states, where there is one.
Cell = dict[tuple[int, int], tuple[int, str]]


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    best: Cell = {}
    for (p, q), (cost, audit) in left.items():
        for r in STATES:
            if (q, r) in right:
                more, rest = right[q, r]
                found = (cost + more, audit + rest)
                if (p, r) not in best or found < best[p, r]:
                    best[p, r] = found
    return best


def _insertions() -> Cell:
    stay = {(p, p): (0, "") for p in STATES}
    insert = {(p, q): (INSERT_COST, "I") for (p, role), q in MOVES.items() if role != "s"}
    return combine(stay | insert, stay | insert)  # two turns lead anywhere


INSERTIONS = _insertions()


@lru_cache(None)
def turn_cell(kind: str) -> Cell:
    """The cell of one turn: its role's initial (upper case: truncated), or - for one to delete."""
    cell = {(p, p): (DELETE_COST, "D") for p in STATES}
    if kind != "-":
        extra = TRUNCATED_COST if kind.isupper() else 0
        for (p, role), q in MOVES.items():
            if role == kind.lower():
                cell[p, q] = (extra, "K")
            elif role != "s":
                cell[p, q] = (RENAME_COST + extra, "R")
    return combine(combine(INSERTIONS, cell), INSERTIONS)


def copies_cell(count: int) -> Cell:
    """The cell of many turns that are all to be deleted."""
    if count == 1:
        return turn_cell("-")
    half = copies_cell(count // 2)
    both = combine(half, half)
    return combine(both, turn_cell("-")) if count % 2 else both


@lru_cache(100_000)
def parse(kinds: str) -> Cell:
    """The cell of a span, from those of its turns, by spans of doubling length."""
    return join_cells([turn_cell(kind) for kind in kinds])


def join_cells(cells: list[Cell]) -> Cell:
    while len(cells) > 1:
        cells = [combine(*cells[i:i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0]


def _illegal(before: str, after: str) -> bool:
    return before + after not in ("su", "ua", "au")


def _span(rows: list[dict], number: int) -> dict:
    cells, kinds, illegal = [], "", sum(r["copies"] - 1 for r in rows)
    for row in rows:
        kinds += row["kind"]
        if row["copies"] > 1:
            cells += [parse(kinds), copies_cell(row["copies"] - 1)]
            kinds = ""
    cell = join_cells(cells + ([parse(kinds)] if kinds else []))
    initials = [r["role"][:1] for r in rows]
    illegal += sum(_illegal(a, b) for a, b in zip(initials, initials[1:]))
    return {"conversation": rows[0]["conversation"], "task": rows[0]["task"], "span": number,
            "cell": [{"p": p, "q": q, "cost": c, "audit": a} for (p, q), (c, a) in cell.items()],
            "illegal": illegal, "first": initials[0], "last": initials[-1],
            "turns": [{k: r[k] for k in ("turn", "role", "code", "copies")} for r in rows]}


def _spans(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Parse the sorted rows of one task, in spans that each lie in one conversation."""
    held, number = [], 0
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            if held and (row["conversation"] != held[0]["conversation"] or len(held) == SPAN_ROWS):
                found.append(_span(held, number))
                held, number = [], number + 1
            held.append(row)
        yield pa.RecordBatch.from_pylist(found, schema)
    if held:
        yield pa.RecordBatch.from_pylist([_span(held, number)], schema)


def _choose(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The cheapest edits of each conversation, cut into those of its spans."""
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            spans, illegal = row["spans"], sum(s["illegal"] for s in row["spans"])
            illegal += sum(_illegal(a["last"], b["first"]) for a, b in zip(spans, spans[1:]))
            ways = {START: (0, "", ())}  # cheapest way to each state, and the states between spans
            for span in spans:
                onward = {}
                for c in span["cell"]:
                    if c["p"] in ways:
                        cost, audit, passed = ways[c["p"]]
                        way = (cost + c["cost"], audit + c["audit"], (*passed, (c["p"], c["audit"])))
                        if c["q"] not in onward or way < onward[c["q"]]:
                            onward[c["q"]] = way
                ways = onward
            cost, audit, passed = min(ways[q] for q in ENDS if q in ways)
            found.append({"conversation": row["conversation"], "cost": cost, "audit": audit, "illegal": illegal,
                          "edits": [{"task": s["task"], "span": s["span"], "state": p, "audit": part}
                                    for s, (p, part) in zip(spans, passed)]})
        yield pa.RecordBatch.from_pylist(found, schema)


def _apply(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The turns that each span has after its edits."""
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            state, turns = row["state"], ((t, i) for t in row["turns"] for i in range(t["copies"]))
            for at, edit in enumerate(row["audit"]):
                turn = {} if edit == "I" else next(turns)[0]
                if edit == "D":
                    continue
                role = turn["role"] if edit == "K" else "assistant" if state == USER else "user"
                state = MOVES[state, role[0]]
                found.append({"conversation": row["conversation"], "task": row["task"], "span": row["span"],
                              "at": at, "new_role": role, "turn": turn.get("turn"), "role": turn.get("role"),
                              "code": turn.get("code")})
        yield pa.RecordBatch.from_pylist(found, schema)


def _mapped(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` for functions that build rows of the given layout."""
    layout = df.sparkSession.createDataFrame([], schema).schema
    arrow = to_arrow_schema(layout)
    return df.mapInArrow(lambda batches: function(batches, arrow), layout)


def _same_turn(a: DataFrame, b: DataFrame, *columns: str) -> Column:
    test = F.lit(True)
    for c in columns:
        test &= a[c].eqNullSafe(b[c])
    return test


def repair(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair all conversations.  ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns the repaired turns (``conv_id``, ``place`` to sort them by, ``role``, ``text``) and a
    row for each conversation: ``gaps`` (missing turn numbers), the turns that are ``blank``, a
    ``duplicate`` of an earlier one or ``truncated`` (the first that applies), ``illegal`` pairs
    of neighbouring roles, and the ``cost`` and ``audit`` of its edits.
    """
    conv_type, turn_type = (rows.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))
    text = F.coalesce("text", F.lit(" "))
    said = rows.select(F.col("conv_id").alias("conversation"), "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                       text.alias("text"), F.xxhash64(text).alias("code"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    turns = said.withColumn("last", last).groupBy(
        "conversation", "turn", "role", "code", (F.col("last") == "").alias("blank"),
        (~F.col("last").isin(".", "!", "?")).alias("truncated")).agg(F.count("*").alias("copies"))
    turns = staged(turns, "turns")
    when = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    repeated = turns.groupBy("conversation", "role", "code").agg(
        F.min(when).alias("earliest"), F.count("*").alias("n")).where("n > 1")
    known = turns.join(repeated, _same_turn(turns, repeated, "conversation", "role", "code"), "left").select(
        turns["*"], F.coalesce(when != F.col("earliest"), F.lit(False)).alias("again"))
    initial = F.substring("role", 1, 1)
    kind = (F.when(F.col("blank") | F.col("again"), "-").when(~initial.isin("s", "u", "a"), "x").otherwise(initial))
    known = staged(known.withColumn("kind", F.when(F.col("truncated"), F.upper(kind)).otherwise(kind)), "known-turns")

    order = [F.col("conversation").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "code"]
    ordered = (known.select("conversation", "turn", "role", "code", "kind", "copies").repartitionByRange(*order)
               .sortWithinPartitions(*order).withColumn("task", F.spark_partition_id()))
    spans = staged(_mapped(ordered, _spans, f"""
        conversation {conv_type}, task int, span int, illegal long, first string, last string,
        cell array<struct<p int, q int, cost long, audit string>>,
        turns array<struct<turn {turn_type}, role string, code long, copies long>>"""), "spans")
    chosen = staged(_mapped(spans.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct(
        "task", "span", "illegal", "first", "last", "cell"))).alias("spans")), _choose, f"""
        conversation {conv_type}, cost long, audit string, illegal long,
        edits array<struct<task int, span int, state int, audit string>>"""), "edits")
    edits = spans.select("conversation", "task", "span", "turns").join(
        chosen.select(F.inline("edits")), ["task", "span"])
    placed = _mapped(edits, _apply, f"""
        conversation {conv_type}, task int, span int, at int, new_role string, turn {turn_type},
        role string, code long""")
    texts = said.groupBy("conversation", "turn", "role", "code").agg(F.first("text").alias("text"))
    repaired = placed.join(texts, _same_turn(placed, texts, "conversation", "turn", "role", "code"), "left").select(
        placed["conversation"].alias("conv_id"), F.struct("task", "span", "at").alias("place"),
        F.col("new_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))

    fresh = ~F.col("blank") & ~F.col("again")
    faults = known.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        F.sum(F.when(F.col("blank"), F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(~F.col("blank"), F.col("copies") - fresh.cast("int")).otherwise(0)).alias("duplicate"),
        F.sum((fresh & F.col("truncated")).cast("long")).alias("truncated"))
    summary = chosen.join(faults, _same_turn(chosen, faults, "conversation")).select(
        chosen["conversation"].alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return repaired, summary
