"""Pages that are linked from largely the same pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.checkpoint import reliable_checkpoint


def related_pages(graph: DataFrame, least_similarity: float = 0.2, kept: int = 32) -> DataFrame:
    """Pairs of pages of ``graph`` (``title, links``) with common linkers: ``page_a, page_b, shared, similarity``.

    ``shared`` counts the pages that link to both, ``similarity`` divides it by the number that link to either.  Pairs
    share at least two linkers and reach ``least_similarity``; ``page_a`` is the smaller title.

    Candidates are pages that two linkers have in common, so a page that links to thousands pairs none of them by itself.
    A page with more than ``kept`` linkers only looks at those with the lowest hashes, about ``kept`` of them; since all
    pages choose by the same hashes, two related pages choose common ones.  Between pages with at most ``kept`` linkers no
    pair is missed.  Beyond that, a pair that just reaches the similarity shares ``kept * least_similarity`` chosen
    linkers on average, and at the defaults one in eighty such pairs is missed.  Every candidate is then checked exactly.
    """
    pages = reliable_checkpoint(graph.select("title", F.monotonically_increasing_id().alias("page")))
    named = graph.select("title", F.explode(F.array_distinct("links")).alias("link"))
    linked = reliable_checkpoint(
        named.join(pages.select("title", F.col("page").alias("linker")), "title")
        .join(pages.withColumnRenamed("title", "link"), "link")
        .select("page", "linker")
    )
    sizes = reliable_checkpoint(linked.groupBy("page").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))

    span = 1 << 40
    low = F.pmod(F.xxhash64("linker"), F.lit(span)) * F.col("n") < F.lit(span) * F.lit(float(kept))
    chosen = linked.join(sizes, "page").where(low).groupBy("page", "n").agg(F.sort_array(F.collect_list("linker")).alias("by"))
    first = chosen.select("page", "n", "by", F.posexplode("by").alias("i", "one"))
    # All pairs of a page's chosen linkers, each a key under which it meets the pages that share both.
    keys = reliable_checkpoint(
        first.select("page", "n", "one", F.explode(F.slice("by", F.col("i") + 2, F.size("by"))).alias("two"))
    )
    a = keys.select("one", "two", F.struct("n", "page").alias("a"))
    b = keys.select("one", "two", F.struct("n", "page").alias("b"))
    # The page with fewer linkers comes first: its linkers are the ones to look up.
    close = F.col("a.n") >= F.lit(least_similarity) * F.col("b.n")
    candidates = (
        a.join(b, ["one", "two"])
        .where((F.col("a") < F.col("b")) & close)
        .select(F.col("a.page").alias("a"), F.col("b.page").alias("b"), (F.col("a.n") + F.col("b.n")).alias("n"))
        .distinct()
    )
    shared = (
        candidates.join(linked.withColumnRenamed("page", "a"), "a")
        .join(linked.withColumnRenamed("page", "b"), ["b", "linker"])
        .groupBy("a", "b", "n")
        .agg(F.count(F.lit(1)).alias("shared"))
        .withColumn("similarity", F.col("shared") / (F.col("n") - F.col("shared")))
        .where((F.col("shared") > 1) & (F.col("similarity") >= F.lit(least_similarity)))
    )
    return (
        shared.join(pages.select(F.col("page").alias("a"), F.col("title").alias("title_a")), "a")
        .join(pages.select(F.col("page").alias("b"), F.col("title").alias("title_b")), "b")
        .select(
            F.least("title_a", "title_b").alias("page_a"), F.greatest("title_a", "title_b").alias("page_b"), "shared", "similarity"
        )
    )
