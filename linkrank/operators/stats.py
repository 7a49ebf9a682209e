"""Link statistics of a page graph ``title, links``.

Every count over link targets is aggregated per target first (partial, then
final) and only then joined to the page list, so a hub target that receives
a large share of all links is reduced inside each map task instead of
skewing a join.  Joins then match unique keys on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import link_edges, self_link_count


def target_counts(graph: DataFrame) -> DataFrame:
    """``dst, occurrences, linking_pages`` over all link occurrences.

    ``graph`` has one row per title.  Repeats are told apart inside each
    page's own list, so every target needs one aggregation only, partial
    before its shuffle.
    """
    every = F.transform("links", lambda x: F.struct(x.alias("dst"), F.lit(1).alias("n"), F.lit(0).alias("page")))
    once = F.transform(
        F.array_distinct("links"), lambda x: F.struct(x.alias("dst"), F.lit(0).alias("n"), F.lit(1).alias("page"))
    )
    counted = graph.select(F.explode(F.concat(every, once)).alias("c"))
    return counted.groupBy("c.dst").agg(F.sum("c.n").alias("occurrences"), F.sum("c.page").alias("linking_pages"))


def in_degree(graph: DataFrame) -> DataFrame:
    """``title, in_links, linking_pages`` for every page, 0 if none."""
    counts = target_counts(graph).withColumnRenamed("dst", "title")
    return graph.select("title").join(counts, "title", "left").select(
        "title",
        F.coalesce("occurrences", F.lit(0)).cast("long").alias("in_links"),
        F.coalesce("linking_pages", F.lit(0)).cast("long").alias("linking_pages"),
    )


def missing_targets(graph: DataFrame) -> DataFrame:
    """Red links: ``target, occurrences, linking_pages`` for non-page targets."""
    pages = graph.select(F.col("title").alias("dst"))
    return (
        target_counts(graph)
        .join(pages, "dst", "left_anti")
        .select(F.col("dst").alias("target"), F.col("occurrences").cast("long"), F.col("linking_pages").cast("long"))
    )


def top_in_degree(graph: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` pages with most inbound occurrences: ``pos, title, in_links``."""
    from pyspark.sql import Window

    order = [F.col("in_links").desc(), F.col("title").asc()]
    top = in_degree(graph).select("title", "in_links").orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), "title", "in_links")


def out_degree_histogram(graph: DataFrame) -> DataFrame:
    """``out_degree, pages``: how many pages have each list length."""
    return graph.groupBy(F.size("links").cast("int").alias("out_degree")).agg(
        F.count(F.lit(1)).alias("pages")
    )


def in_degree_histogram(graph: DataFrame) -> DataFrame:
    """``in_links, pages``: how many pages receive each number of links."""
    return in_degree(graph).groupBy("in_links").agg(F.count(F.lit(1)).alias("pages"))


def dangling_pages(graph: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Pages with an empty link list; their rank is not passed on."""
    return graph.where(F.size("links") == 0).select("title", *(keep or []))


def linked_titles(graph: DataFrame) -> DataFrame:
    """Distinct link targets (one row each), self-links counting."""
    return link_edges(graph).select("dst").distinct()


def orphan_pages(graph: DataFrame) -> DataFrame:
    """Pages no link points to: ``title, out_degree``.

    Their rank is exactly the base after any step.
    """
    targets = linked_titles(graph).withColumnRenamed("dst", "title")
    return graph.join(targets, "title", "left_anti").select(
        "title", F.size("links").cast("int").alias("out_degree")
    )


def self_linked_pages(graph: DataFrame) -> DataFrame:
    """Pages that link to themselves: ``title, self_links, out_degree``.

    Counted inside each page's own list, without a shuffle.
    """
    return (
        graph.select(
            "title",
            self_link_count("title", "links").alias("self_links"),
            F.size("links").cast("int").alias("out_degree"),
        )
        .where(F.col("self_links") > 0)
    )


def repeated_links(graph: DataFrame) -> DataFrame:
    """Page-target pairs listed more than once: ``src, dst, occurrences``."""
    return (
        link_edges(graph)
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).cast("int").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def _metric_row(df: DataFrame, **metrics) -> DataFrame:
    return df.agg(*[F.coalesce(expr, F.lit(0)).cast("long").alias(name) for name, expr in metrics.items()])


GRAPH_PROFILE_COLUMNS = [
    "pages",
    "links",
    "links_to_missing",
    "repeated_links",
    "self_links",
    "pages_without_links",
    "pages_not_linked_to",
]


def combine_metric_rows(parts: list[DataFrame], columns: list[str]) -> DataFrame:
    """Merge one-row metric tables into a single row.

    Each part fills some columns; they are stacked and summed, so no join
    or cross product is needed.
    """
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in columns])


def graph_profile(graph: DataFrame) -> DataFrame:
    """One row of link statistics of a page graph.

    ``pages``; ``links`` (occurrences); ``links_to_missing``;
    ``repeated_links`` (occurrences minus distinct page-target pairs);
    ``self_links``; ``pages_without_links``; ``pages_not_linked_to``.
    """
    page_part = _metric_row(
        graph,
        pages=F.count(F.lit(1)),
        links=F.sum(F.size("links")),
        repeated_links=F.sum(F.size("links") - F.size(F.array_distinct("links"))),
        self_links=F.sum(self_link_count("title", "links")),
        pages_without_links=F.sum(F.when(F.size("links") == 0, 1).otherwise(0)),
    )
    pages = graph.select(F.col("title").alias("dst"))
    per_target = link_edges(graph).groupBy("dst").agg(F.count(F.lit(1)).alias("occ"))
    missing_part = _metric_row(per_target.join(pages, "dst", "left_anti"), links_to_missing=F.sum("occ"))
    targets = per_target.select(F.col("dst").alias("title"))
    orphan_part = _metric_row(
        graph.select("title").join(targets, "title", "left_anti"), pages_not_linked_to=F.count(F.lit(1))
    )
    return combine_metric_rows([page_part, missing_part, orphan_part], GRAPH_PROFILE_COLUMNS)
