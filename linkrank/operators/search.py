"""The word index of a wiki search."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.functions.wiki import find_all
from linkrank.operators.checkpoint import reliable_checkpoint

# Letters, combining marks and decimal digits of any script.
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"

# Words that one task sorts, so that its memory doesn't grow with the dump.
WORDS_PER_PARTITION = 2_000_000


def word_index(
    pages: DataFrame,
    ranks: DataFrame,
    k: int = 10,
    pattern: str = WORD_PATTERN,
    per_partition: int = WORDS_PER_PARTITION,
) -> DataFrame:
    """For every word the ``k`` highest-ranked pages that hold it: ``word, place, title, rank, pages``.

    ``pages`` has ``title, text`` and ``ranks`` has ``title, rank``, both with unique titles.  Words come from title and
    text, in lower case; ``pages`` counts all pages that hold the word.  A missing or non-finite rank is null and comes
    last; equal ranks go by title.  Each task keeps only its own best pages of a word before they are shuffled, so a word
    that is on every page costs no more than others.
    """
    words = F.transform(find_all(F.concat_ws(" ", "title", "text"), pattern, 0), F.lower)
    finite = ranks.select("title", F.when(F.abs("rank") < F.lit(float("inf")), F.col("rank")).alias("rank"))
    held = reliable_checkpoint(
        pages.select("title", F.array_distinct(words).alias("words")).join(finite, "title", "left")
    )
    parts = math.ceil((held.agg(F.sum(F.size("words"))).first()[0] or 0) / per_partition)
    if parts > held.rdd.getNumPartitions():
        held = held.repartition(parts, "title")
    found = held.select(F.explode("words").alias("word"), "title", "rank")
    best = Window.partitionBy("word").orderBy(F.desc_nulls_last("rank"), "title")
    top = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
    counts = found.groupBy("word").agg(F.count(F.lit(1)).alias("pages"))
    return top.join(counts, "word").select("word", "place", "title", "rank", "pages")
