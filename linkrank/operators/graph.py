"""Building the link graph from page records, and per-page graph columns.

Page records carry an orderable position (``line_id`` for dump tables, a
``(file, offset, row)`` struct for scanned files).  De-duplication keeps the
record with the greatest position per title and never merges link lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_pages(records: DataFrame) -> DataFrame:
    """One row ``n``: the number of page records before de-duplication."""
    return records.agg(F.count(F.lit(1)).cast("long").alias("n"))


def dedupe_pages(records: DataFrame, pos_col: str = "line_id", with_records: bool = False) -> DataFrame:
    """One row per distinct title: ``title, <pos_col>, links``.

    The record with the greatest position wins; records of one title on the
    same line carry the same links, so that tie is harmless.  Grouping is a
    partial-then-final aggregation, so a title with millions of revisions is
    first reduced inside each map task and does not skew the shuffle.  With
    ``with_records`` a ``records`` count per title is added; its sum is the
    record count ``N``.
    """
    aggs = [
        F.max(pos_col).alias(pos_col),
        F.max_by("links", pos_col).alias("links"),
    ]
    if with_records:
        aggs.append(F.count(F.lit(1)).alias("records"))
    return records.groupBy("title").agg(*aggs)


def duplicate_titles(records: DataFrame, pos_col: str = "line_id") -> DataFrame:
    """Titles with two or more records: ``title, records, lines, last_<pos>``.

    ``lines`` counts distinct positions holding the title; repeated identical
    lines count separately since their positions differ.
    """
    # Two levels, so that a title with millions of records is spread over
    # all tasks by (title, position) before its counts are combined.
    per_line = records.groupBy("title", pos_col).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_line.groupBy("title")
        .agg(
            F.sum("n").alias("records"),
            F.count(F.lit(1)).alias("lines"),
            F.max(pos_col).alias(f"last_{pos_col}"),
        )
        .where(F.col("records") >= 2)
    )


def out_degree(graph: DataFrame) -> DataFrame:
    """``title, out_degree``: link occurrences per page, repeats included."""
    return graph.select("title", F.size("links").cast("int").alias("out_degree"))


def link_edges(graph: DataFrame) -> DataFrame:
    """One edge per link occurrence: ``src, dst, out_degree``.

    ``out_degree`` is the length of the source's whole list.  Pages without
    links give no rows; targets that are no page stay.
    """
    return graph.select(
        F.col("title").alias("src"),
        F.explode("links").alias("dst"),
        F.size("links").cast("int").alias("out_degree"),
    )


def resolved_edges(graph: DataFrame) -> DataFrame:
    """Edges whose target is a page, with the out-degree taken before the filter.

    The filter is a left-semi join on the target.  Adaptive execution splits
    a hub target's oversized partition of the edge side.
    """
    pages = graph.select(F.col("title").alias("dst"))
    return link_edges(graph).join(pages, "dst", "left_semi").select("src", "dst", "out_degree")


def initial_ranks(graph: DataFrame, n: int | None = None) -> DataFrame:
    """Seed every page with rank ``1/N``; ``N`` defaults to the page count.

    ``N`` is a single number, so it is computed once and folded into the plan
    as a literal; any rank the graph already had is replaced.
    """
    if n is None:
        n = graph.count()
    seed = F.lit(1.0 / n) if n else F.lit(None).cast("double")
    cols = [c for c in graph.columns if c != "rank"]
    return graph.select(*cols, seed.alias("rank"))


def self_link_count(title: Column | str, links: Column | str) -> Column:
    """How often a page's list names the page itself."""
    t = F.col(title) if isinstance(title, str) else title
    lk = F.col(links) if isinstance(links, str) else links
    return F.size(F.filter(lk, lambda x: x == t)).cast("int")
