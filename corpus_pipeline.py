"""From raw documents to token ids: the text-preparation pipeline.

Each stage takes the session, the documents that the stage before kept and the folder
of landed tables.  Its result is written before the next stage reads it, so a stage that
fails can start again from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.llm import exact_dedup, jaccard_join, jobs, mixing, sentence_pieces, text_quality
from adtide.llm.staging import staged
from adtide.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality model rejects; without labels, none."""
    model = text_quality.fit_quality(docs, read_table(spark, root, "labels"), ["n_chars"])
    if not model.weights.any():
        return docs
    scored = text_quality.score_quality(docs, model, ["n_chars"])
    return scored.where(F.col("quality_score") >= jobs.GOOD_SCORE).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.deduplicate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the smallest id of each group of similar texts."""
    linked = jaccard_join.link_similar(docs, shingle_words=5, percent=80)
    dropped = linked.where("component_id <> doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Choose documents to the target weights; one used in several passes repeats."""
    chosen = mixing.mix_sources(docs, jobs.MIX_WEIGHTS, jobs.text_form(F.col("text")))
    return chosen.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of each chosen document."""
    return sentence_pieces.encode(docs, jobs.vocabulary(), keep=["doc_id", "lang", "source"])


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.lower().replace(" ", "-"))
    return docs
