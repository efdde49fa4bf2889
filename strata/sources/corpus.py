"""Text corpora: one document per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """Every file below ``path`` as one row: path, modification time, size and content."""
    raw = spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(path)
    return raw.select(F.col("_metadata.file_path").alias("path"),
                      F.col("_metadata.file_modification_time").alias("modification_time"),
                      F.col("_metadata.file_size").alias("length"),
                      F.col("value").alias("content"))


def universal_newlines(text) -> "F.Column":
    """Line ends as text mode reads them: CR LF and a lone CR become LF."""
    return F.regexp_replace(text, "\r\n?", "\n")


def corpus_documents(files: DataFrame) -> DataFrame:
    """``(doc, text, n_chars)``: one document per file, empty files included."""
    text = universal_newlines(F.col("content"))
    return files.select(F.col("path").alias("doc"), text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))
