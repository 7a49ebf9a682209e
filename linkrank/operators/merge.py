"""Merging a batch of new pages into an existing page table by title."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_pages(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Replace the links of known titles and insert new titles.

    ``table`` holds ``title, links, rank``; ``batch`` holds ``title, links``
    with unique titles.  Returns ``title, links, rank, source`` with one row
    per title of either: the batch's links where it has the title, else the
    table's; the table's rank where the table has the title, else null;
    ``source`` says where the links came from.  Applying the same batch twice
    gives the same table.  A full outer join on the unique title key.
    """
    t = table.select("title", F.col("links").alias("t_links"), "rank", F.lit(True).alias("_in_table"))
    b = batch.select("title", F.col("links").alias("b_links"), F.lit(True).alias("_in_batch"))
    merged = t.join(b, "title", "full_outer")
    from_batch = F.col("_in_batch").isNotNull()
    return merged.select(
        "title",
        F.when(from_batch, F.col("b_links")).otherwise(F.col("t_links")).alias("links"),
        F.col("rank"),
        F.when(from_batch, F.lit("batch")).otherwise(F.lit("table")).alias("source"),
    )
