"""Ordering pages by rank, with global positions and top-k.

Ranks order descending with nulls last, then titles ascending by code point
(Spark compares strings by their UTF-8 bytes, which is code-point order).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.checkpoint import reliable_checkpoint


def rank_order(rank: str = "rank", title: str = "title") -> list[Column]:
    return [F.col(rank).desc_nulls_last(), F.col(title).asc()]


#: Ranks that come from summing shares tie within this part of their value: their last digits depend on the order of
#: summing.
TOLERANCE = 1e-12

#: Rows up to which a counted table may be broadcast.
BROADCAST_ROWS = 200_000


def small_side(df: DataFrame) -> DataFrame:
    """Mark a materialised join side for broadcasting if it is small; Spark shuffles larger ones as usual."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def near_ties(ranks: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``rank, tied_rank`` for every rank that ties with a greater one that is not equal to it.

    Going down the distinct ranks, a new group starts wherever the gap to the rank before exceeds ``tolerance``;
    ``tied_rank`` is the greatest of the group.  Infinite ranks tie with equal ones only.  Groups are found inside the partitions of a range-partitioned sort,
    and a table with one row per partition carries them over its edges.
    """
    sorted_ranks = reliable_checkpoint(
        ranks.where(F.abs("rank") < float("inf")).select("rank").distinct().orderBy(F.desc("rank"))
        .select("rank", F.spark_partition_id().alias("part"))
    )
    down = Window.partitionBy("part").orderBy(F.desc("rank"))
    parts = Window.orderBy("part")

    def starts(above: str) -> Column:
        return F.col(above).isNull() | (F.col(above) - F.col("rank") > F.abs(above) * tolerance)

    ends = sorted_ranks.groupBy("part").agg(F.min("rank").alias("least"))
    ends = ends.select("part", F.lag("least").over(parts).alias("above_part"))
    grouped = (
        sorted_ranks.join(F.broadcast(ends), "part")
        .withColumn("above", F.coalesce(F.lag("rank").over(down), F.col("above_part")))
        .withColumn("head", F.last(F.when(starts("above"), F.col("rank")), ignorenulls=True).over(down))
    )
    # A group that began in an earlier partition has no head here: take the last one found before.
    heads = grouped.groupBy("part").agg(F.min("head").alias("last_head"))
    before = parts.rowsBetween(Window.unboundedPreceding, -1)
    heads = heads.select("part", F.last("last_head", ignorenulls=True).over(before).alias("carried"))
    found = grouped.join(F.broadcast(heads), "part").select("rank", F.coalesce("head", "carried").alias("tied_rank"))
    return found.where("tied_rank != rank")


def with_tied_rank(ranked: DataFrame) -> DataFrame:
    """Add ``tied_rank``, which is equal for all ranks that tie, so that ``rank_order("tied_rank")`` compares titles."""
    ties = reliable_checkpoint(near_ties(ranked))
    return ranked.join(small_side(ties), "rank", "left").withColumn("tied_rank", F.coalesce("tied_rank", "rank"))


def with_position(df: DataFrame, order: list[Column], pos_col: str = "pos") -> DataFrame:
    """Sort ``df`` globally and number its rows 1, 2, ... in that order.

    The sort is Spark's range-partitioned sort.  Rows are tagged with their
    partition and a within-partition counter, the sorted copy is
    checkpointed, and a table with one row per partition turns the tags into
    offsets; that table is bounded by the partition count, so broadcasting it
    is safe.  No step moves all rows into one task.  The result keeps the
    sorted partition order, so writing it produces part files that are
    globally sorted in name order.
    """
    tagged = reliable_checkpoint(
        df.orderBy(*order).select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_row"),
        )
    )
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    cols = [c for c in df.columns]
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("long").alias(pos_col),
        *cols,
    )


def sort_ranking(ranked: DataFrame, computed: bool = False) -> DataFrame:
    """All pages as ``pos, title, rank``, highest rank first, ties kept.

    With ``computed``, ranks within ``TOLERANCE`` tie.
    """
    pages = ranked.select("title", "rank")
    if computed:
        return with_position(with_tied_rank(pages), rank_order("tied_rank")).select("pos", "title", "rank")
    return with_position(pages, rank_order())


def top_pages(ranked: DataFrame, k: int = 100, computed: bool = False) -> DataFrame:
    """The first ``k`` pages in rank order: ``pos, title, rank``.

    Planned as a per-task top-k followed by a merge of at most ``k`` rows per
    task; the numbering runs over those ``k`` rows only.  With ``computed``, ranks within ``TOLERANCE`` tie.
    """
    pages = ranked.select("title", "rank")
    pages, order = (with_tied_rank(pages), rank_order("tied_rank")) if computed else (pages, rank_order())
    top = pages.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), "title", "rank")
