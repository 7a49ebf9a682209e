"""A wiki as it stood at the end of each month, from the revisions of a full-history dump."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.functions.wiki import find_all
from linkrank.operators.checkpoint import reliable_checkpoint
from linkrank.operators.extract import parse_pages
from linkrank.operators.rank import BASE, DAMPING, ITERATIONS, RankLoop, numbered_pages

# The body of a revision time such as 2026-05-10T12:34:56Z.
TIME_FORM = r"^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ$"


def revision_time(text: str) -> Column:
    """The first ``<timestamp>`` body of a line, which sorts by time as it is; null if there is none or it is no time."""
    body = F.try_element_at(find_all(text, r"(?s)<timestamp>(.*?)</timestamp>"), F.lit(1))
    return F.when(body.rlike(TIME_FORM) & F.substring(body, 1, 10).try_cast("date").isNotNull(), body)


def monthly_graphs(lines: DataFrame) -> DataFrame:
    """Pages at the end of every month with revisions: ``month date, title, links, n``.

    ``lines`` has ``line_id, value``.  A page has the links of its latest revision so far (of equal times, that with the
    greatest ``line_id``), and stays in all later months.  ``n`` counts the page records up to the month's end.  Lines
    without a title or a valid time are left out.
    """
    timed = lines.select(F.struct(revision_time("value").alias("time"), "line_id").alias("at"), "value")
    records = parse_pages(timed.where("at.time is not null"), "at")
    month = F.trunc(F.substring("at.time", 1, 10).cast("date"), "month")
    latest = reliable_checkpoint(
        records.withColumn("month", month).groupBy("title", "month").agg(
            F.max_by("links", "at").alias("links"), F.count(F.lit(1)).alias("records")
        )
    )
    # One row for each month of the wiki's life.
    per_month = latest.groupBy("month").agg(F.sum("records").alias("records")).orderBy("month").collect()
    ends, n = [], 0
    for row in per_month:
        n += row.records
        ends.append(F.struct(F.lit(row.month).alias("month"), F.lit(n).cast("long").alias("n")))
    if not ends:
        return latest.select("month", "title", "links", F.col("records").alias("n"))
    following = F.lead("month").over(Window.partitionBy("title").orderBy("month"))
    lasting = latest.withColumn("following", following)
    current = F.filter(
        F.array(*ends),
        lambda end: (end.month >= F.col("month")) & (F.col("following").isNull() | (end.month < F.col("following"))),
    )
    return lasting.select("title", "links", F.explode(current).alias("end")).select("end.month", "title", "links", "end.n")


def rank_by_month(
    lines: DataFrame, iterations: int = ITERATIONS, damping: float = DAMPING, base: float = BASE
) -> DataFrame:
    """Every page's rank at the end of every month: ``month, title, rank``.

    Each month is a ranking of its own, seeded with ``1 / n``.  All months take their steps together, as one graph whose
    titles begin with their month, so the number of jobs doesn't grow with the months.
    """
    months = numbered_pages(monthly_graphs(lines))
    prefix = F.date_format("month", "yyyy-MM ")
    graph = months.select(
        "id",
        F.concat(prefix, "title").alias("title"),
        F.transform("links", lambda link: F.concat(prefix, link)).alias("links"),
        (F.lit(1.0) / F.col("n")).alias("rank"),
    )
    loop = RankLoop(graph.select("id", "title", "links"), damping, base)
    seeds = graph.select(F.col("id").alias("title"), "rank")
    ranks = loop.run(reliable_checkpoint(loop.start(ranks=seeds)), iterations)
    loop.release()
    ranks = ranks.select(F.col("title").alias("id"), "rank")
    return months.select("id", "month", "title").join(ranks, "id").select("month", "title", "rank")
