"""Flattening published dump files, whose pages span many lines, into text with one page per line.

Spark's text reader cuts the files at the closing page tags instead of at line breaks.  It finishes a record that began
in its split, wherever the next split starts, so a page never has to be put together from several tasks and large files
are read by many of them, compressed by bzip2 or not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.checkpoint import new_work_dir, reliable_checkpoint
from linkrank.operators.order import small_side
from linkrank.sources.text_lines import read_records, relative_path
from linkrank.sources.text_sinks import path_exists

OPEN, CLOSE = "<page>", "</page>"


def flatten_dump(
    spark: SparkSession, paths: str | Sequence[str], output_path: str, roots: Sequence[str] | None = None
) -> DataFrame:
    """Write every page of the dump files as one line into a new folder; returns ``file_path, value``.

    A page runs from a ``<page>`` tag to the next ``</page>`` of its file, both included; each line break in it (``\\r\\n``,
    ``\\n`` or ``\\r``) becomes a space.  Text outside pages is left out, and so is a page that is never closed.  (A tag
    that merely starts with ``</page`` would close a page too; text in XML can't hold one.)  With ``roots``, file paths
    are relative to the first of these folders that holds them.

    The output has a folder for each input file and, in it, one for each split, so that names in order give pages in
    order: ``rank_corpus`` reads it as it is.  The input is never changed.
    """
    if path_exists(spark, output_path):
        raise FileExistsError(f"output folder already exists: {output_path}")
    # The record after a closed page starts with the rest of the tag, so only the last record of a file is left open.
    records = read_records(spark, paths, CLOSE[:-1])
    start = F.instr("value", OPEN)
    page = F.concat(F.substring(F.col("value"), start, F.length("value")), F.lit(CLOSE))
    if roots:
        records = records.withColumn("file_path", relative_path(F.col("file_path"), roots))
    staged = new_work_dir(spark, "dump-pages")
    records.select(
        "file_path", "block_start", "row_id", F.when(start > 0, F.regexp_replace(page, r"\r\n|\n|\r", " ")).alias("value")
    ).write.parquet(staged)
    pages = spark.read.parquet(staged)
    place = F.struct("block_start", "row_id")
    last = pages.groupBy("file_path").agg(F.max(place).alias("last"), F.max_by("value", place).alias("open"))
    # Few files end inside a page, if any.
    unclosed = reliable_checkpoint(last.where("open is not null").select("file_path", "last.block_start", "last.row_id"))
    whole = pages.where("value is not null").join(
        small_side(unclosed), ["file_path", "block_start", "row_id"], "left_anti"
    )
    (
        whole.select("value", F.col("file_path").alias("file"), F.lpad("block_start", 16, "0").alias("start"), "row_id")
        .sortWithinPartitions("file", "start", "row_id")
        .drop("row_id")
        .write.partitionBy("file", "start")
        .text(output_path)
    )
    return read_flat_pages(spark, output_path)


def read_flat_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder that ``flatten_dump`` wrote: ``file_path, value``."""
    written = spark.read.schema("value string, file string, start string").text(path)
    return written.select(F.col("file").alias("file_path"), "value")
