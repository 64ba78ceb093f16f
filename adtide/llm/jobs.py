"""The text operators applied to landed tables with production settings.

Each job takes the session and a folder of landed tables (``documents``, ``labels``,
``embeddings``) and returns its whole result, one row per document unless its
docstring says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtide.llm import (exact_dedup, jaccard_join, mixing, ngram_lm, pseudonyms, sentence_pieces,
                        text_quality, toxicity, vector_codes, vector_search)
from adtide.llm.staging import staged
from adtide.sources.tables import read_table

#: Key of the pseudonyms where the environment variable PSEUDONYM_KEY names none.
DEFAULT_KEY = "corpus-pseudonyms-1"
#: Share of good texts that the quality model needs to see to call a text good.
GOOD_SCORE = 0.7
#: Weights of the text mix: by length of text, then by language; sources count alike.
MIX_WEIGHTS = {"domain": {"note": 1.0, "article": 2.0, "longread": 1.5},
               "lang": {"en": 3.0, "de": 1.0, "fr": 1.0, "es": 1.0}}
VOCABULARY_FILE = "piece_bpe_32k.model"


def id_remainder(doc_id: str, divisor: int) -> Column:
    """A stable number below ``divisor`` for each id, which deals rows to folds."""
    return F.crc32(F.col(doc_id).cast("string")) % divisor


def text_form(text: Column) -> Column:
    """Domain of a text by its length in characters."""
    length = F.char_length(F.coalesce(text, F.lit("")))
    return F.when(length < 1_000, "note").when(length < 5_000, "article").otherwise("longread")


def vocabulary(folder: str | None = None) -> sentence_pieces.Vocabulary:
    """The public vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return sentence_pieces.load_vocabulary(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def pseudonyms_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents with personal data replaced, and the number of replaced values."""
    docs = read_table(spark, root, "documents")
    key = os.environ.get("PSEUDONYM_KEY", DEFAULT_KEY)
    return pseudonyms.pseudonymise(docs, key).select("doc_id", "text", "n_replaced")


def similar_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share 90 % of their 3-word shingles."""
    return jaccard_join.link_similar(read_table(spark, root, "documents"), shingle_words=3, percent=90)


def severity_job(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of toxic language; a fourth of the labels is held out."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").where(id_remainder("doc_id", 4) != 2)
    return toxicity.score_severity(docs, toxicity.fit_severity(docs, labels))


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest vectors of every 50th one, a row for each."""
    return vector_search.nearest(read_table(spark, root, "embeddings"), F.col("id") % 50 == 0)


def vector_codes_job(spark: SparkSession, root: str) -> DataFrame:
    """Code and error of each vector, and the summed error of all vectors with its label."""
    coded, codebooks = vector_codes.encode_vectors(read_table(spark, root, "embeddings"), keep=("label",))
    # Written first, so that the join can split the rows of a common label.
    labels = staged(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    digits = F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    return coded.join(labels, coded["label"].eqNullSafe(labels["label"])).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error",
        F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256"))


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document; a fourth of the labels is held out."""
    docs = read_table(spark, root, "documents")
    held_out = id_remainder("doc_id", 4) == 2
    model = text_quality.fit_quality(docs, read_table(spark, root, "labels").where(~held_out),
                                     ["n_chars"])
    return text_quality.score_quality(docs, model, ["n_chars"], keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= GOOD_SCORE).cast("int").alias("predicted"))


def token_ids_job(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    pieces = vocabulary()
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", F.md5(F.coalesce("text", F.lit(""))).alias("digest"))
    ids = sentence_pieces.encode(docs, pieces, keep=["doc_id", "digest"])
    return sentence_pieces.decode(ids, pieces).select(
        "doc_id", F.size("token_ids").alias("n_tokens"), "token_ids",
        (F.md5("text") == F.col("digest")).alias("round_trip"))


def exact_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """The row that stays for each document, and the digest of its squeezed text."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", "text", F.sha2(exact_dedup.squeezed(F.col("text")), 256).alias("text_sha256"))
    return exact_dedup.mark_duplicates(docs, carry=["doc_id", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def language_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of each document; a tenth of them is held out of the model."""
    held_out = id_remainder("doc_id", 10) == 0
    scores = ngram_lm.score_texts(read_table(spark, root, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Documents chosen for the text mix, a row for each pass that uses one."""
    docs = read_table(spark, root, "documents")
    return mixing.mix_sources(docs, MIX_WEIGHTS, text_form(F.col("text"))).select(
        "doc_id", text_form(F.col("text")).alias("domain"), "lang", "source", "epoch")
