"""Scanning dump files as text, one record per line.

Spark's text source does the heavy lifting: it takes files, folders and
globs, decompresses by file suffix (``.bz2``, ``.gz``, ...), splits large
splittable files across tasks, accepts ``\\n``, ``\\r\\n`` and ``\\r`` line
endings, and skips ``_SUCCESS`` and hidden files.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.operators.checkpoint import reliable_checkpoint
from linkrank.operators.order import small_side


def input_paths(paths: str | Sequence[str]) -> list[str]:
    """Paths from a list or from one string with commas; ``{a,b}`` stays one glob."""
    return re.split(r",(?![^{]*\})", paths) if isinstance(paths, str) else list(paths)


def _plain(path: Column) -> Column:
    """A file's path as it was given: Spark reports it as an encoded URI."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def read_records(spark: SparkSession, paths: str | Sequence[str], separator: str | None = None) -> DataFrame:
    """``file_path, block_start, row_id, value`` of every line, or of every record that ends in ``separator``.

    ``block_start`` is where the record's split starts in the file; within it, ``row_id`` grows with the place.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if separator:
        reader = reader.option("lineSep", separator)
    return (
        reader.text(input_paths(paths))
        .select(
            _plain(F.col("_metadata.file_path")).alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
            "value",
        )
    )


def read_positioned_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text lines with an orderable position and no extra pass.

    Returns ``file_path, pos, value`` where ``pos`` orders lines by file path
    and then by their place in the file.  This is enough for jobs that only
    need "which line is later", such as picking the latest page record.
    """
    raw = read_records(spark, paths)
    return raw.select(
        "file_path",
        F.struct("file_path", "block_start", "row_id").alias("pos"),
        "value",
    )


def scan_page_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    roots: Sequence[str] | None = None,
) -> DataFrame:
    """Read text files as ``file_path, line_no, value``.

    ``line_no`` is the 1-based number of the line within its file, even when a
    large file is read by several tasks.  Each task's split is counted in a
    small side table (one row per split), the counts are turned into
    per-file offsets, and every line adds its offset to its index within the
    split.  If ``roots`` is given, ``file_path`` is made relative to the first
    root that prefixes it.
    """
    raw = read_records(spark, paths)
    splits = raw.groupBy("file_path", "block_start").agg(
        F.min("row_id").alias("first_row"), F.count("*").alias("lines")
    )
    # Offsets are cumulative counts over a file's splits in file order.  The
    # window sorts only this one-row-per-split table.
    w = Window.partitionBy("file_path").orderBy("block_start")
    splits = splits.select(
        "file_path",
        "block_start",
        "first_row",
        (F.sum("lines").over(w) - F.col("lines")).alias("offset"),
    )
    # One small row for each split: the lines themselves stay where they are read.
    lines = raw.join(small_side(reliable_checkpoint(splits)), ["file_path", "block_start"]).select(
        "file_path",
        (F.col("offset") + F.col("row_id") - F.col("first_row") + 1).alias("line_no"),
        "value",
    )
    if roots:
        lines = lines.withColumn("file_path", relative_path(F.col("file_path"), roots))
    return lines


def _root_prefixes(root: str) -> list[str]:
    """The spellings a root folder can take at the start of a file URI."""
    r = root.rstrip("/")
    if "://" in r or r.startswith("file:"):
        return [r + "/"]
    return ["file:" + r + "/", "file://" + r + "/", r + "/"]


def relative_path(path, roots: Sequence[str]):
    """Strip the first matching root folder from a file path column."""
    expr = path
    for root in reversed(list(roots)):
        for prefix in reversed(_root_prefixes(root)):
            expr = F.when(path.startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))).otherwise(expr)
    return expr
