"""Reading fetched report documents from the files in which they were saved.

A landed ``report_files`` table holds the text of each document.  Where only the files
were kept, with an index of their paths, :func:`with_file_texts` gives the same rows.
"""

from __future__ import annotations

import codecs
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "﻿"


def _decode(data: bytes, encoding: str) -> str | None:
    try:
        return bytes(data).decode(encoding)
    except UnicodeDecodeError:
        return None


def _decoded(content: Column, encoding: str) -> Column:
    """Bytes as text, NULL where they do not fit the encoding."""
    if codecs.lookup(encoding).name == "utf-8":
        text = content.cast("string")
        return F.when(F.is_valid_utf8(text), text)

    # Spark's own decoder knows few encodings, and one bad file would end the read.
    @F.pandas_udf("string")
    def decoded(contents: pd.Series) -> pd.Series:
        return contents.map(lambda data: _decode(data, encoding))

    return decoded(content)


def read_report_folder(spark: SparkSession, folder: str, encoding: str = "utf-8",
                       pattern: str = "*.csv") -> DataFrame:
    """Every file below ``folder`` whose name matches ``pattern``, whole, one row each.

    Returns ``path`` (below the folder), ``text`` without a byte-order mark, ``bytes``,
    ``modified`` and ``error``: ``invalid_text`` where the bytes do not fit the encoding,
    with a NULL text.  Line ends stay as they are.  Spark leaves out files of no bytes.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", pattern).load(folder))
    root = re.sub(r"^\w+:(//[^/]*)?", "", folder).rstrip("/") + "/"
    text = _decoded(F.col("content"), encoding)
    return files.select(
        F.substring("path", F.locate(root, F.col("path")) + len(root), F.length("path")).alias("path"),
        text.alias("text"), F.col("length").alias("bytes"), F.col("modificationTime").alias("modified"),
    ).withColumns({"text": F.regexp_replace("text", f"^{_BYTE_ORDER_MARK}", ""),
                   "error": F.when(F.col("text").isNull(), "invalid_text")})


def with_file_texts(index: DataFrame, files: DataFrame) -> DataFrame:
    """The rows of ``index`` with the ``text`` of the file that their ``path`` names.

    A document whose file is missing, empty or not readable has a NULL text.
    """
    joined = index.drop("text").join(files.select("path", "text"), "path", "left")
    return joined.select(*[c for c in index.columns if c != "text"], "text")
