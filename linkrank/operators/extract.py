"""Extracting titles and links from raw lines.

Every operator is a single projection or generator over the lines, so it runs
map-side in the scan's stage with no shuffle.  Patterns are parameters; the
defaults read wiki markup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.wiki import LINK_PATTERN, TITLE_PATTERN, drop_trailing_empty, find_all


def extract_titles(
    lines: DataFrame,
    id_col: str = "line_id",
    text_col: str = "value",
    pattern: str = TITLE_PATTERN,
) -> DataFrame:
    """One row per title match: ``id_col, n, title``.

    ``n`` is the 1-based number of the match within its line.  Lines without
    a match give no rows.
    """
    return lines.select(
        id_col, F.posexplode(find_all(text_col, pattern)).alias("n", "title")
    ).select(id_col, (F.col("n") + 1).cast("int").alias("n"), "title")


def extract_links(
    lines: DataFrame,
    id_col: str = "line_id",
    text_col: str = "value",
    pattern: str = LINK_PATTERN,
) -> DataFrame:
    """One row per line: ``id_col, links``, every link body in order.

    Bodies are kept verbatim, empty ones included; a line without links gets
    an empty list.
    """
    return lines.select(id_col, find_all(text_col, pattern).alias("links"))


def parse_pages(
    lines: DataFrame,
    id_col: str = "line_id",
    text_col: str = "value",
    title_pattern: str = TITLE_PATTERN,
    link_pattern: str = LINK_PATTERN,
    drop_trailing_empty_links: bool = True,
) -> DataFrame:
    """Page records: one row per title match with all links of its line.

    Returns ``id_col, n, title, links``.  A line with two titles gives two
    records with the same links; repeated records stay.  By default empty
    link bodies at the end of the list are dropped (earlier ones kept), as a
    saved link list loses them.
    """
    # Each pattern runs once per line: the raw link list is projected first
    # and trimmed in a second projection (Spark keeps the two apart rather
    # than repeat the regex).  The outer explode plus a null filter drops
    # lines without a title; a plain explode would make the optimizer add a
    # "has titles" filter that runs the title pattern a second time.
    found = lines.select(
        id_col,
        find_all(text_col, title_pattern).alias("_titles"),
        find_all(text_col, link_pattern).alias("_links"),
    )
    links = drop_trailing_empty("_links") if drop_trailing_empty_links else F.col("_links")
    parsed = found.select(id_col, "_titles", links.alias("links"))
    return (
        parsed.select(id_col, F.posexplode_outer("_titles").alias("n", "title"), "links")
        .where(F.col("title").isNotNull())
        .select(id_col, (F.col("n") + 1).cast("int").alias("n"), "title", "links")
    )


def lines_without_title(
    lines: DataFrame,
    text_col: str = "value",
    title_pattern: str = TITLE_PATTERN,
    link_pattern: str = LINK_PATTERN,
) -> DataFrame:
    """The lines that hold no title, with ``lost_links``.

    Ranking drops such lines, links included; ``lost_links`` counts their
    link matches, empty ones included.  All input columns are kept.
    """
    return lines.where(~F.col(text_col).rlike(title_pattern)).withColumn(
        "lost_links", F.size(find_all(text_col, link_pattern)).cast("int")
    )
