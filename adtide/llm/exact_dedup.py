"""Exact duplicates: texts that are equal once white space is removed.

Rows are grouped by a 128-bit hash of the squeezed text.  Counting and choosing
the row that stays are plain aggregates, so a group of any size is combined
before the shuffle.  Every other row is then compared byte for byte with the
text that stays; if two different texts ever share a hash, the rows of that hash
are grouped again by the text itself.

Defined results for odd input: a null text is an empty text; a null id sorts
after every other id; an empty table gives an empty result; input columns named
like one of ``MARKS`` are replaced.  Rows that repeat one id with one text carry
the same marks, and :func:`deduplicate` keeps one of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtide.llm.staging import staged

#: Columns that :func:`mark_duplicates` adds.
MARKS = ("keep_id", "group_size", "kept")


def squeezed(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _leaders(keyed: DataFrame) -> DataFrame:
    """One row per key held by several rows: its size, first row and text."""
    groups = (keyed.groupBy("__key")
              .agg(F.count("*").alias("__size"), F.min("__order").alias("__order"))
              .where("__size > 1"))
    # The order holds the row's id, so a large group does not meet in one task.
    return (keyed.join(groups, ["__key", "__order"])
            .groupBy("__key").agg(F.first("__size").alias("__size"),
                                  F.first("__order").alias("__first"),
                                  F.min("__text").alias("__leader")))


def _marked(keyed: DataFrame, columns: list[str], id_col: str) -> DataFrame:
    alone = F.col("__first").isNull()
    # Written first, so that the join can split the rows of a large group.
    return (keyed.join(staged(_leaders(keyed), "exact-leaders"), "__key", "left")
            .select(*columns,
                    F.when(alone, F.col(id_col)).otherwise(F.col("__first.id"))
                    .alias("keep_id"),
                    F.coalesce("__size", F.lit(1)).cast("long").alias("group_size"),
                    (alone | (F.col("__order") == F.col("__first"))).alias("kept"),
                    "__key",
                    (~alone & (F.col("__text") != F.col("__leader"))).alias("__differs")))


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    carry: list[str] | None = None,
                    content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """Mark each row with the row of its group that stays.

    Of equal texts the row with the most characters in the original text stays,
    then the smallest id.  Returns the columns ``carry`` (all input columns by
    default) and ``keep_id``, ``group_size`` and ``kept``.
    """
    docs = docs.drop(*MARKS)
    columns = docs.columns if carry is None else carry
    text = F.coalesce(text_col, F.lit(""))
    keyed = docs.select(
        "*", squeezed(F.col(text_col)).alias("__text"),
        F.struct((-F.char_length(text)).alias("shortness"),
                 F.col(id_col).isNull().alias("unnamed"),
                 F.col(id_col).alias("id")).alias("__order"),
    ).withColumn("__key", content_hash(F.col("__text")))
    marked = staged(_marked(keyed, columns, id_col), "exact-marks")
    result = marked.drop("__key", "__differs")
    collided = marked.where("__differs").select("__key").distinct()
    if collided.isEmpty():
        return result
    by_text = (keyed.join(collided, "__key", "left_semi")
               .withColumn("__key", F.col("__text")))
    return (marked.join(collided, "__key", "left_anti").select(*result.columns)
            .unionByName(_marked(by_text, columns, id_col).select(*result.columns)))


def deduplicate(docs: DataFrame, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """One row of each group of equal texts, with the input's columns."""
    columns = docs.drop(*MARKS).columns
    kept = mark_duplicates(docs, id_col, text_col).where("kept")
    repeated = (kept.groupBy(id_col).count().where("count > 1")
                .select(F.col(id_col).alias("__id")))
    if repeated.isEmpty():
        return kept.select(*columns)
    same = kept[id_col].eqNullSafe(repeated["__id"])
    once = (kept.join(repeated, same, "left_semi")
            .withColumn("__text", squeezed(F.col(text_col)))
            .dropDuplicates([id_col, "__text"]))
    return (kept.join(repeated, same, "left_anti").select(*columns)
            .unionByName(once.select(*columns)))
