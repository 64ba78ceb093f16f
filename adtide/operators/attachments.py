"""Attachment bodies: URL-safe base64 to report text.

CSV bodies decode entirely in Spark expressions.  ZIP bodies need an archive
reader, which Spark lacks, so they are opened by a vectorised pandas UDF on
the executors, one Arrow batch at a time; only the first member is read.
"""

from __future__ import annotations

import base64
import binascii
import io
import sys
import zipfile
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtide.functions.parsing import strip_text

try:
    from pyspark import cloudpickle
except ImportError:
    cloudpickle = None
if cloudpickle is not None:
    # Ship this module's code with the UDF, so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

CSV_MIME = "text/csv"
ZIP_MIME = "application/zip"

MEMBER_TYPE = T.StructType([
    T.StructField("member_name", T.StringType()),
    T.StructField("members", T.IntegerType()),
    T.StructField("text", T.StringType()),
])


def url_safe_bytes(data: Column | str) -> Column:
    """Bytes of URL-safe base64 text (padding optional); NULL if malformed."""
    data = F.col(data) if isinstance(data, str) else data
    return F.try_to_binary(F.translate(data, "-_", "+/"), F.lit("base64"))


def utf8_text(raw: Column) -> tuple[Column, Column]:
    """``(text, valid)`` of bytes read as UTF-8; text NULL when invalid."""
    as_text = raw.cast("string")
    valid = F.is_valid_utf8(as_text)
    return F.when(valid, strip_text(as_text)), valid


def bodies(env: DataFrame, attachments: DataFrame) -> DataFrame:
    """Bodies of the attachments that ``env`` names, a repeated row counted once.

    Other bodies are dropped first, so that only wanted ones are deduplicated.
    """
    body = attachments.select(F.col("message_id").alias("id"), "att_id", "data")
    return (body.join(env.select("id", "att_id"), ["id", "att_id"], "left_semi")
            .dropDuplicates(["id", "att_id"]))


def decode_csv(env: DataFrame, attachments: DataFrame) -> DataFrame:
    """Text of non-ZIP attachments, with an error for each failure.

    ``unknown_mime`` for MIME types other than CSV, ``no_body`` when the body
    is missing, ``invalid_utf8`` when the bytes are not UTF-8.
    """
    joined = env.join(bodies(env, attachments), ["id", "att_id"], "left")
    raw = url_safe_bytes("data")
    text, valid = utf8_text(raw)
    is_csv = F.col("mime_type") == CSV_MIME
    error = (F.when(~F.coalesce(is_csv, F.lit(False)), F.lit("unknown_mime"))
             .when(F.col("data").isNull(), F.lit("no_body"))
             .when(raw.isNull() | ~valid, F.lit("invalid_utf8")))
    return joined.select(
        "id", "att_id", F.when(error.isNull(), text).alias("text"),
        error.alias("error"))


def _open_first_member(data: str | None) -> tuple[str | None, int | None, str | None]:
    if data is None:
        return None, None, None
    try:
        raw = base64.b64decode(data.translate(str.maketrans("-_", "+/"))
                               + "=" * (-len(data) % 4))
        with zipfile.ZipFile(io.BytesIO(raw)) as archive:
            infos = archive.infolist()
            if not infos:
                return None, 0, None
            first = infos[0]
            content = archive.read(first)
    except (binascii.Error, zipfile.BadZipFile, ValueError, OSError,
            EOFError, NotImplementedError, RuntimeError, zlib.error):
        return None, None, None
    try:
        text = content.decode("utf-8").strip()
    except UnicodeDecodeError:
        text = None
    return first.filename, len(infos), text


@F.pandas_udf(MEMBER_TYPE)
def first_zip_member(data: pd.Series) -> pd.DataFrame:
    """Name, member count and UTF-8 text of the first member of each archive."""
    rows = [_open_first_member(d) for d in data]
    return pd.DataFrame(rows, columns=["member_name", "members", "text"])


def unzip(env: DataFrame, attachments: DataFrame) -> DataFrame:
    """Text of the first member of each ZIP attachment (NULL when unreadable)."""
    joined = env.join(bodies(env, attachments), ["id", "att_id"], "left")
    opened = joined.withColumn("_m", first_zip_member(F.col("data")))
    return opened.select(
        "id", F.col("_m.member_name").alias("member_name"),
        F.col("_m.members").alias("members"), F.col("_m.text").alias("text"),
        F.when(F.col("data").isNull(), F.lit("no_body"))
        .when(F.col("_m.members").isNull(), F.lit("bad_archive"))
        .when(F.col("_m.text").isNull(), F.lit("invalid_utf8")).alias("error"))


def decoded_texts(env: DataFrame, attachments: DataFrame) -> DataFrame:
    """Report text and decode error of every message, CSV or ZIP."""
    zipped = F.col("mime_type") == ZIP_MIME
    csv = decode_csv(env.filter(~F.coalesce(zipped, F.lit(False))), attachments) \
        .select("id", "text", "error")
    zips = unzip(env.filter(zipped), attachments).select("id", "text", "error")
    return csv.unionByName(zips)
