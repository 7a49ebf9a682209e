"""Removing lines that many sites share.

Each line's sites are counted by a HyperLogLog sketch per line hash; sketches merge as the aggregation goes, so a line on
millions of pages costs one small row per task.  Lines whose estimate lies near the threshold are counted exactly.  All
steps are built-in DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.checkpoint import reliable_checkpoint


def shared_lines(docs: DataFrame, min_sites: int = 10, lg_k: int = 10) -> DataFrame:
    """Lines of ``docs`` (``doc_id, text, source``) on at least ``min_sites`` distinct sources: ``line long, first long``.

    ``line`` is the line's hash and ``first`` the smallest id of a document that holds it.  Blank lines are left
    out.  A null source is no site.  ``lg_k`` is the logarithm of the sketch's size.
    """
    lines = _lines(docs).select("line", "source", "doc_id")
    sketches = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("source", F.lit(lg_k))).alias("sites"), F.min("doc_id").alias("first")
    )
    # Estimates of small counts are exact or nearly so; beyond, three standard errors of the sketch.
    margin = 1 + 3 * 1.04 * min_sites / 2 ** (lg_k / 2)
    wide = reliable_checkpoint(sketches.filter(F.col("sites") >= min_sites - margin))
    near = wide.filter(F.col("sites") <= min_sites + margin)
    counted = (
        lines.join(near.select("line"), "line", "left_semi")
        .select("line", "source")
        .distinct()
        .groupBy("line")
        .agg(F.count("source").alias("exact"))
    )
    checked = near.join(counted, "line").filter(F.col("exact") >= min_sites)
    return wide.filter(F.col("sites") > min_sites + margin).select("line", "first").union(
        checked.select("line", "first")
    )


def _lines(docs: DataFrame) -> DataFrame:
    line = F.explode(F.filter(F.split("text", "\n"), lambda x: x.rlike(r"\S")))
    return docs.select(
        "doc_id", F.coalesce("doc_id", F.xxhash64("text")).alias("key"), F.col("source").cast("string"), line.alias("l")
    ).withColumn("line", F.xxhash64("l")).drop("l")


def remove_shared_lines(docs: DataFrame, min_sites: int = 10) -> DataFrame:
    """Remove lines on at least ``min_sites`` sources from all documents but the first that holds them.

    ``docs`` has columns ``doc_id, text, source``; all columns are kept, with what is left in ``text``, and
    ``lines_removed long`` is added (replacing one of that name).  The document with the smallest id keeps the line, so
    no text is lost altogether.  Short lines count like long ones; blank lines stay.  Repeated rows are treated alike.
    Null and empty texts stay as they are.
    """
    shared = reliable_checkpoint(shared_lines(docs, min_sites))
    hits = (
        _lines(docs)
        .join(shared, "line")
        .filter(~F.col("doc_id").eqNullSafe(F.col("first")))
        .groupBy("key")
        .agg(F.collect_set("line").alias("_shared"))
        .withColumnRenamed("key", "_key")
    )
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains("_shared", F.xxhash64(x)))
    touched = F.col("_shared").isNotNull() & F.col("text").isNotNull()
    return (
        docs.drop("lines_removed")
        .withColumn("_key", F.coalesce("doc_id", F.xxhash64("text")))
        .join(hits, "_key", "left")
        .withColumn("_kept", F.when(touched, kept))
        .withColumn("lines_removed", F.when(touched, F.size(lines) - F.size("_kept")).otherwise(0).cast("long"))
        .withColumn("text", F.when(touched, F.array_join("_kept", "\n")).otherwise(F.col("text")))
        .drop("_key", "_shared", "_kept")
    )
