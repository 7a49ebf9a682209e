"""Merging a new dump into a typed page table, and re-ranking after it.

The existing table is ``link_graph(title, links, rank)``; the batch is the
de-duplicated pages of ``dump_lines``.  The merged table is written as one
new folder, then read back, so readers see either the old or the new table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators.checkpoint import new_work_dir
from linkrank.operators.merge import upsert_pages
from linkrank.operators.rank import pagerank
from linkrank.plans.dump_reports import DUMP_PAGES_SQL, dump_graph
from linkrank.sources.tables import link_graph


def merged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, links, rank, source`` after upserting the dump's pages."""
    table = link_graph(spark, tables_dir).select("title", "links", "rank")
    batch = dump_graph(spark, tables_dir).select("title", "links")
    return upsert_pages(table, batch)


def write_merged_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the merged page table to a new folder and read it back.

    The folder appears only when Spark's job commit succeeds, which makes
    the replace atomic for readers that open the new folder.  Merging the
    same batch again gives the same rows.
    """
    target = out_dir or new_work_dir(spark, "merged-pages")
    merged_pages(spark, tables_dir).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def rerank_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten steps over the merged pages from the ranks they already held."""
    merged = write_merged_pages(spark, tables_dir)
    return pagerank(merged.select("title", "links", "rank"))


# The dump's pages upserted into link_graph, in DuckDB.
MERGED_PAGES_SQL = DUMP_PAGES_SQL + """,
merged AS (
  SELECT coalesce(b.title, t.title) AS title,
         CASE WHEN b.title IS NOT NULL THEN b.links ELSE t.links END AS links,
         t.rank AS rank,
         CASE WHEN b.title IS NOT NULL THEN 'batch' ELSE 'table' END AS source
  FROM link_graph t FULL OUTER JOIN pages b ON b.title = t.title)
"""

WRITE_MERGED_PAGES_SQL = "WITH " + MERGED_PAGES_SQL + "SELECT title, links, rank, source FROM merged"

RERANK_MERGED_SQL = "WITH RECURSIVE " + MERGED_PAGES_SQL + """,
m_edges AS (SELECT title AS src, unnest(links) AS dst, len(links) AS d FROM merged),
m_live AS (SELECT * FROM m_edges WHERE dst IN (SELECT title FROM merged)),
r(step, title, rank) AS (
  SELECT 0, title, rank FROM merged
  UNION ALL
  SELECT p.step + 1, p.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(s.inbound, 0)
  FROM r p LEFT JOIN (SELECT dst, sum(rank / d) AS inbound FROM r JOIN m_live ON title = src
                      WHERE rank IS NOT NULL GROUP BY dst) s ON s.dst = p.title
  WHERE p.step < 10)
SELECT title, rank FROM r WHERE step = 10"""
