"""Mixing sources to target weights under one token budget.

The budget flows down a tree of domain, language and source.  Siblings share
their parent's budget by weight; a node that holds too few tokens gets all it
has, and its siblings share the shortage before it reaches the parent's own
siblings.  Each source then supplies its budget as whole passes over its
documents plus a prefix of one more pass, in an order drawn from a seed.

Nothing orders a whole source in one task: token sums of 65,536 hash ranges show
in which range the prefix ends, and only that range is sorted.

Defined results for odd input: null domains, languages and sources are leaves of
their own; a null or empty text holds no tokens and is never chosen; rows that
repeat an id, or have none, are chosen together in each leaf; an empty table gives an
empty result; an input column named ``epoch``, in any case of letters, is replaced.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtide.llm.staging import staged

LEVELS = ("domain", "lang", "source")
#: Leaves up to this number (a few MB) are sent to every executor.
BROADCAST_LEAVES = 50_000
_RANGE_BITS = 16


def count_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    """Configured weight of a node by its name, 1 where none is named."""
    named = weights.get(level) or {}
    value = F.lit(1.0)
    for name, weight in named.items():
        value = F.when(F.col(level) == name, F.lit(float(weight))).otherwise(value)
    return value


def _share(nodes: DataFrame, parent: list[str], level: str) -> DataFrame:
    """Split ``budget`` of each parent among its nodes by ``weight``, up to ``room``.

    Nodes fill in the order of room per weight, so the nodes that fill up are a
    prefix, and the rest share what is left by weight.
    """
    family = Window.partitionBy(*(parent or [F.lit(0)]))
    ordered = family.orderBy(F.col("room") / F.col("weight"), level)
    before = F.coalesce(F.sum("room").over(ordered.rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0.0))
    onward = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    nodes = nodes.where("weight > 0").withColumn(
        "full", F.col("room") * onward <= F.col("weight") * (F.col("budget") - before))
    held = F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(family), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(family)
    return nodes.withColumn("budget", F.when(F.col("full"), F.col("room")).otherwise(
        F.col("weight") * (F.col("budget") - held) / open_weight)).drop("full")


def leaf_budgets(leaves: DataFrame, weights: Mapping[str, Mapping[str, float]],
                 total_tokens: float | None = None, max_epochs: float = 4.0) -> DataFrame:
    """Token budget of each leaf.

    ``leaves`` has ``domain``, ``lang``, ``source`` and ``tokens``.  ``weights``
    maps a level to weights by name; a weight of 0 leaves a branch out.  Without
    ``total_tokens`` the budget equals all tokens there are.  No leaf supplies
    more than ``max_epochs`` passes.  Adds ``budget`` to each leaf with tokens.
    """
    weighted = leaves.where("tokens > 0")
    usable = F.lit(True)
    for level in LEVELS:
        weighted = weighted.withColumn(f"{level}_weight", _weight(level, weights))
        usable = usable & (F.col(f"{level}_weight") > 0)
    weighted = weighted.withColumn(
        "room", F.when(usable, F.col("tokens") * F.lit(float(max_epochs))).otherwise(0.0))
    total = (F.lit(float(total_tokens)) if total_tokens is not None
             else F.sum("tokens").over(Window.partitionBy(F.lit(0))).cast("double"))
    result = weighted.withColumn("budget", total)
    for depth, level in enumerate(LEVELS):
        parent, node = list(LEVELS[:depth]), list(LEVELS[:depth + 1])
        nodes = result.groupBy(*node).agg(
            F.sum("room").alias("room"), F.first(f"{level}_weight").alias("weight"),
            F.first("budget").alias("budget"))
        shared = _share(nodes, parent, level).select(
            *[F.col(c).alias(f"_{c}") for c in node], F.col("budget").alias("_budget"))
        match = F.lit(True)
        for c in node:
            match = match & F.col(c).eqNullSafe(F.col(f"_{c}"))
        result = (result.join(shared, match).withColumn("budget", F.col("_budget"))
                  .drop("_budget", *[f"_{c}" for c in node]))
    return result.select(*LEVELS, "tokens", "budget")


def _cuts(rows: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Each leaf's whole passes and the last order value of its partial pass."""
    plan = budgets.select(
        "leaf", F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int").alias("passes"),
        (F.col("budget") % F.col("tokens")).alias("rest"), "tokens")
    plan = plan.withColumn("rest", F.when(
        F.col("rest") > F.col("tokens") * (1 - 1e-9), 0.0).otherwise(F.col("rest"))).drop("tokens")
    # Rows meet the plan by leaf; a hot leaf's rows are split by the skewed join.
    placed = rows.join(_bounded(plan), "leaf").where("rest > 0").withColumn(
        "place", _place(F.col("id"), F.col("passes"), seed))
    ranges = (placed.groupBy("leaf", F.shiftright("place", 64 - _RANGE_BITS).alias("range"))
              .agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest")))
    upto = Window.partitionBy("leaf").orderBy("range")
    ends = (ranges.withColumn("before", F.sum("tokens").over(upto) - F.col("tokens"))
            .where("before < rest and before + tokens >= rest")
            .select("leaf", "range", "before"))
    within = Window.partitionBy("leaf").orderBy("place")
    last = (placed.join(_bounded(ends), (placed["leaf"] == ends["leaf"])
                        & (F.shiftright(placed["place"], 64 - _RANGE_BITS) == ends["range"]))
            .drop(ends["leaf"])
            # Rows that share an id share a place, and count as one document.
            .groupBy("leaf", "place").agg(F.sum("tokens").alias("tokens"), F.first("before").alias("before"),
                                          F.first("rest").alias("rest"))
            .withColumn("reached", F.col("before") + F.sum("tokens").over(within)
                        - F.col("tokens"))
            .where("reached < rest").groupBy("leaf").agg(F.max("place").alias("last")))
    return plan.join(last, "leaf", "left").select("leaf", "passes", "last")


def _place(doc_id: Column, epoch: Column, seed: int) -> Column:
    """Position of a document in the order of one pass."""
    return F.xxhash64(F.lit(seed), epoch, doc_id)


def _bounded(leaves: DataFrame) -> DataFrame:
    """Send a table with a row per leaf to every executor if it is small."""
    small = leaves.limit(BROADCAST_LEAVES + 1).count() <= BROADCAST_LEAVES
    return F.broadcast(leaves) if small else leaves


def mix_sources(docs: DataFrame, weights: Mapping[str, Mapping[str, float]],
                domain: Column, total_tokens: float | None = None,
                max_epochs: float = 4.0, seed: int = 17, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Documents chosen to fill each leaf's budget, with the pass as ``epoch``.

    A document that is used in several passes returns once for each.  A leaf's
    prefix ends with the document in which its budget is reached.
    """
    leaf = F.to_json(F.struct(*[value.cast("string").alias(level) for level, value in zip(
        LEVELS, (domain, F.col("lang"), F.col("source")))]))
    rows = staged(docs.select(
        F.col(id_col).alias("id"), leaf.alias("leaf"), domain.cast("string").alias("domain"),
        F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"),
        count_words(F.col(text_col)).cast("long").alias("tokens")).where("tokens > 0"),
        "mix-rows")
    leaves = rows.groupBy("leaf", *LEVELS).agg(F.sum("tokens").alias("tokens"))
    budgets = leaf_budgets(leaves.drop("leaf"), weights, total_tokens, max_epochs)
    budgets = staged(budgets.withColumn("leaf", F.to_json(F.struct(*LEVELS))), "mix-budgets")
    cuts = staged(_cuts(rows.select("id", "leaf", "tokens"), budgets, seed), "mix-cuts")
    cuts = cuts.select(F.col("leaf").alias("__leaf"), F.col("passes").alias("__passes"),
                       F.col("last").alias("__last"))
    columns = [c for c in docs.columns if c.lower() != "epoch"]
    extra = F.col("__last").isNotNull() & (
        _place(F.col(id_col), F.col("__passes"), seed) <= F.col("__last"))
    times = F.col("__passes") + F.when(extra, 1).otherwise(0)
    has_text = F.coalesce(F.col(text_col), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    return (docs.drop("epoch").where(has_text).withColumn("__leaf", leaf)
            .join(_bounded(cuts), "__leaf")
            .withColumn("__times", times).where("__times > 0")
            .select(*columns, F.explode(F.sequence(F.lit(0), F.col("__times") - 1))
                    .alias("epoch")))
