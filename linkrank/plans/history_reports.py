"""Reports that need the whole text or all revisions of a dump, over ``dump_lines`` and ``link_graph``.

The ``*_SQL`` constants state the same results in DuckDB SQL; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.wiki import find_all, page_titles
from linkrank.operators.history import rank_by_month
from linkrank.operators.search import word_index
from linkrank.sources.tables import dump_lines, link_graph

# The body of a page's text; the opening tag may have attributes, but an empty <text/> has no body.
TEXT_PATTERN = r"(?s)<text(?:\s[^>]*)?(?<!/)>(.*?)</text>"


def month_ranks_of_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``month, title, rank``: every page's rank as the wiki stood at the end of each month."""
    return rank_by_month(dump_lines(spark, tables_dir).select("line_id", "value"))


def word_index_of_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, place, title, rank, pages``: for every word of the dump, the ten highest-ranked pages that hold it.

    A page has the text of its latest line, and its rank comes from the saved page table.
    """
    lines = dump_lines(spark, tables_dir).select(
        "line_id", page_titles("value").alias("titles"), F.concat_ws(" ", find_all("value", TEXT_PATTERN)).alias("text")
    )
    records = lines.select("line_id", F.explode("titles").alias("title"), "text")
    pages = records.groupBy("title").agg(F.max_by("text", "line_id").alias("text"))
    return word_index(pages, link_graph(spark, tables_dir).select("title", "rank"))


WORD_INDEX_OF_DUMP_SQL = r"""
WITH records AS (
  SELECT line_id, unnest(regexp_extract_all(value, '(?s)<title>(.*?)</title>', 1)) AS title,
         array_to_string(regexp_extract_all(value, '(?s)<text(?:\s[^>]*)?>(.*?)</text>', 1), ' ') AS text
  FROM dump_lines
), pages AS (
  SELECT title, arg_max(text, line_id) AS text FROM records GROUP BY title
), words AS (
  SELECT DISTINCT title, lower(unnest(regexp_extract_all(title || ' ' || text, '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM pages
), placed AS (
  SELECT word, w.title, CASE WHEN isfinite(g.rank) THEN g.rank END AS rank, count(*) OVER (PARTITION BY word) AS pages,
         row_number() OVER (
           PARTITION BY word ORDER BY CASE WHEN isfinite(g.rank) THEN g.rank END DESC NULLS LAST, encode(w.title)
         )::INT AS place
  FROM words w LEFT JOIN link_graph g ON g.title = w.title
)
SELECT word, place, title, rank, pages FROM placed WHERE place <= 10
"""

# Ten damped steps for each month from its own seed, as a recursive query.
MONTH_RANKS_OF_DUMP_SQL = r"""
WITH RECURSIVE timed AS (
  SELECT line_id, value, regexp_extract(value, '(?s)<timestamp>(.*?)</timestamp>', 1) AS time FROM dump_lines
), parsed AS (
  SELECT line_id, time, regexp_extract_all(value, '(?s)<title>(.*?)</title>', 1) AS titles,
         regexp_extract_all(value, '(?s)\[\[(.*?)\]\]', 1) AS found
  FROM timed WHERE try_strptime(time, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
), records AS (
  SELECT line_id, time, date_trunc('month', time[1:10]::DATE)::DATE AS at_month, unnest(titles) AS title,
         coalesce(found[1 : len(found) + 1
                  - list_position(list_reverse(list_transform(found, lambda x: x <> '')), true)], []::VARCHAR[]) AS links
  FROM parsed
), months AS (
  SELECT DISTINCT at_month AS month FROM records
), pages AS (
  SELECT month, title, arg_max(links, (time, line_id)) AS links FROM months JOIN records ON at_month <= month GROUP BY ALL
), seeds AS (
  SELECT month, count(*) AS n FROM months JOIN records ON at_month <= month GROUP BY month
), edges AS (
  SELECT month, title AS src, unnest(links) AS dst, len(links) AS d FROM pages
), steps(step, month, title, rank) AS (
  SELECT 0, month, title, 1.0::DOUBLE / n FROM pages JOIN seeds USING (month)
  UNION ALL
  SELECT p.step + 1, p.month, p.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(s.inbound, 0)
  FROM steps p LEFT JOIN (
    SELECT e.month, dst, sum(rank / d) AS inbound FROM steps r JOIN edges e ON e.month = r.month AND title = src GROUP BY ALL
  ) s ON s.month = p.month AND s.dst = p.title
  WHERE p.step < 10
)
SELECT month, title, rank FROM steps WHERE step = 10
"""
