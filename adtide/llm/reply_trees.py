"""Chat transcripts from reply trees.

Messages point to the message they answer.  Every root-to-leaf path is one
conversation.  Paths are found by self-joins that double the reach of each step,
so a thread of n messages takes log2(n) of them.  The branches of a tree are
ranked by their mean score, then by length, then by the id of their last message.

A transcript marks each turn as ``<|im_start|>role``, a line break, the text and
``<|im_end|>``, and records the character ranges of the assistant's texts, which
alone count for the training loss.  Control strings inside a text get a backslash
after their first character; reading a transcript takes that backslash out again.

Defined results for odd input: a null text or role is empty; a null score is 0; a
message whose parent is missing starts a tree; messages that only answer each
other in a circle have no leaf and no transcript, and a leaf that hangs on such a
circle raises an error; an empty table gives an empty result; input columns beyond
the six named ones are ignored; a repeated row counts once.  Different messages of a tree must
have different ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtide.llm.staging import staged

#: Control strings of common chat formats: an opening character and what follows.
_CONTROL = r"(\||/?s>|/?INST\]|<SYS>>|</SYS>>)"
_TURN_END = "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Break up control strings with a backslash after their first character."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, r"$1$2$3")


def _one_line(role: Column) -> Column:
    """A role without line breaks, which are written as %0A (and % as %25)."""
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _with_lines(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _paths(messages: DataFrame) -> DataFrame:
    """One row per leaf and message above it (``hops`` away), itself included."""
    nodes = messages.select("tree_id", "node_id", "parent_id")
    parents = nodes.select(F.col("tree_id").alias("t"), F.col("node_id").alias("n"))
    linked = (nodes.where("parent_id is not null")
              .join(parents, F.col("tree_id").eqNullSafe(F.col("t"))
                    & (F.col("parent_id") == F.col("n")), "left_semi"))
    jumps = staged(linked.select(F.col("tree_id").alias("t"), F.col("node_id").alias("n"),
                                 F.col("parent_id").alias("up")), "replies")
    answered = F.col("tree_id").eqNullSafe(F.col("t")) & (F.col("node_id") == F.col("up"))
    paths = (nodes.join(jumps, answered, "left_anti")
             .select("tree_id", F.col("node_id").alias("leaf_id"), "node_id",
                     F.lit(0).alias("hops")))
    doubling, left, before = 0, jumps.count(), None
    # As long as a jump can lead to a root, each round leaves fewer of them; where all
    # jumps stay, they go round in circles.
    while left and left != before:
        above = paths.join(jumps, F.col("tree_id").eqNullSafe(F.col("t"))
                           & (F.col("node_id") == F.col("n")))
        paths = staged(paths.unionByName(above.select(
            "tree_id", "leaf_id", F.col("up").alias("node_id"),
            (F.col("hops") + 2 ** doubling).alias("hops"))), "reply-paths")
        onward = jumps.select(F.col("t").alias("t2"), F.col("n").alias("n2"),
                              F.col("up").alias("up2"))
        jumps = staged(jumps.join(onward, F.col("t").eqNullSafe(F.col("t2"))
                                  & (F.col("up") == F.col("n2")))
                       .select("t", "n", F.col("up2").alias("up")), "replies")
        doubling, left, before = doubling + 1, jumps.count(), left
    if left and not jumps.join(paths.where("hops = 0"), F.col("tree_id").eqNullSafe(F.col("t"))
                               & (F.col("leaf_id") == F.col("n")), "left_semi").isEmpty():
        raise ValueError("a thread hangs on messages that answer each other in a circle")
    return paths


def format_branches(messages: DataFrame, max_branches: int | None = None) -> DataFrame:
    """Format each tree's best branches as transcripts.

    ``messages`` has ``tree_id``, ``node_id``, ``parent_id``, ``role``, ``text``
    and ``score``.  Returns ``tree_id``, ``leaf_id``, ``branch_rank``,
    ``branch_score``, ``transcript`` and ``loss_ranges`` (start from 1, and
    length, in characters).  Without ``max_branches`` every branch returns.
    """
    columns = ["tree_id", "node_id", "parent_id", "role", "text", "score"]
    return _format(messages.select(*columns).distinct(), max_branches)


def _format(messages: DataFrame, max_branches: int | None = None) -> DataFrame:
    """Format messages with distinct ids."""
    text = escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit("<|im_start|>"),
                    escape(_one_line(F.coalesce("role", F.lit("")))),
                    F.lit("\n"))
    turns = messages.select(
        F.col("tree_id").alias("t"), F.col("node_id").alias("n"), head.alias("head"),
        text.alias("body"), (F.coalesce("role", F.lit("")) == "assistant").alias("learned"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    paths = _paths(messages)
    branch = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("hops"))
    before = F.coalesce(F.sum(F.char_length("head") + F.char_length("body") + len(_TURN_END))
                        .over(branch.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    turn = F.struct((-F.col("hops")).alias("at"), F.col("learned"),
                    F.concat("head", "body", F.lit(_TURN_END)).alias("piece"),
                    (before + F.char_length("head") + 1).cast("int").alias("start"),
                    F.char_length("body").alias("length"))
    branches = (paths.join(turns, F.col("tree_id").eqNullSafe(F.col("t"))
                           & (F.col("node_id") == F.col("n")))
                .withColumn("turn", turn)
                .groupBy("tree_id", "leaf_id")
                .agg(F.array_sort(F.collect_list("turn")).alias("turns"),
                     F.avg("score").alias("branch_score")))
    best = Window.partitionBy("tree_id").orderBy(
        F.desc("branch_score"), F.desc(F.size("turns")), "leaf_id")
    ranked = branches.withColumn("branch_rank", F.row_number().over(best))
    if max_branches is not None:
        ranked = ranked.where(F.col("branch_rank") <= max_branches)
    return ranked.select(
        "tree_id", "leaf_id", "branch_rank", "branch_score",
        F.array_join(F.transform("turns", lambda t: t["piece"]), "").alias("transcript"),
        F.transform(F.filter("turns", lambda t: t["learned"]),
                    lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
        .alias("loss_ranges"))


def read_turns(transcript: Column) -> Column:
    """The turns of a transcript as an array of ``role`` and ``text``."""
    pieces = F.filter(F.split(transcript, r"<\|im_end\|>\n", -1), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        _with_lines(unescape(F.regexp_extract(p, r"^<\|im_start\|>([^\n]*)\n", 1))).alias("role"),
        unescape(F.regexp_replace(p, r"^<\|im_start\|>[^\n]*\n", "")).alias("text")))


def read_learned(transcript: Column, loss_ranges: Column) -> Column:
    """All text that counts for the loss, joined in order."""
    return F.array_join(F.transform(loss_ranges, lambda r: unescape(
        F.substring(transcript, r["start"], r["length"]))), "")


def thread_messages(rows: DataFrame) -> DataFrame:
    """Link the rows of each conversation (``conv_id``, ``turn``) to the row before."""
    order = Window.partitionBy("conv_id").orderBy(
        F.col("turn").asc_nulls_last(), "role", "text")
    return (rows.withColumn("node_id", F.row_number().over(order))
            .select(F.col("conv_id").alias("tree_id"), "node_id",
                    F.when(F.col("node_id") > 1, F.col("node_id") - 1).alias("parent_id"),
                    "role", "text", F.lit(0.0).alias("score")))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and summarise each transcript as read back.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role and text of each
    turn, each followed by a line break), ``loss_chars`` and ``loss_sha256`` (of
    the text that counts for the loss) and ``formatted_chars``.
    """
    turns = read_turns(F.col("transcript"))
    learned = read_learned(F.col("transcript"), F.col("loss_ranges"))
    return (_format(thread_messages(rows))
            .select("tree_id", "transcript", turns.alias("turns"), learned.alias("learned"))
            .select(F.col("tree_id").alias("conv_id"),
                    F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
                        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256)
                    .alias("turns_sha256"),
                    F.char_length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.char_length("transcript").cast("long").alias("formatted_chars")))
