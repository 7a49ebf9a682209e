"""Jobs over a typed link graph table ``link_graph(title, links, rank)``.

Titles are unique; every element of ``links`` is one link occurrence, with
repeats, self-links, ``''`` and targets that are no page all kept.  A null
rank means unknown: such a page sends nothing in the first step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import rank as rk
from linkrank.operators.checkpoint import new_work_dir
from linkrank.operators.graph import initial_ranks, link_edges, out_degree, resolved_edges
from linkrank.operators.order import sort_ranking, top_pages
from linkrank.sources.tables import link_graph
from linkrank.sources.text_sinks import write_graph_state, write_ranking


def _graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return link_graph(spark, tables_dir).select("title", "links", "rank")


def out_degree_of_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, out_degree``: list length of every page."""
    return out_degree(_graph(spark, tables_dir))


def edges_of_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, dst, out_degree``: one row per link occurrence."""
    return link_edges(_graph(spark, tables_dir))


def resolved_edges_of_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, dst, out_degree`` for links whose target is a page."""
    return resolved_edges(_graph(spark, tables_dir))


def seeded_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with rank ``1/N``, ``N`` the number of pages."""
    return initial_ranks(_graph(spark, tables_dir))


def shares_of_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, dst, share``: rank / out-degree along every link of a ranked page."""
    return rk.rank_shares(_graph(spark, tables_dir))


def inbound_of_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``dst, inbound``: summed shares per target, pages or not."""
    return rk.inbound_rank(rk.rank_shares(_graph(spark, tables_dir)))


def page_inbound_of_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, inbound``: summed shares of targets that are pages."""
    g = _graph(spark, tables_dir)
    return rk.drop_missing_targets(rk.inbound_rank(rk.rank_shares(g)), g)


def attached_inbound_of_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, links, inbound`` for every page, 0.0 where nothing arrives."""
    g = _graph(spark, tables_dir)
    return rk.attach_inbound(g, rk.inbound_rank(rk.rank_shares(g)))


def one_step_of_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, rank`` after one step from the given ranks."""
    return rk.pagerank_step(_graph(spark, tables_dir)).select("title", "rank")


def ten_steps_of_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, rank`` after ten steps from the given ranks."""
    return rk.pagerank(_graph(spark, tables_dir))


def custom_steps_of_graph(
    spark: SparkSession,
    tables_dir: str,
    iterations: int = 30,
    damping: float = 0.9,
    base: float = 0.1,
) -> DataFrame:
    """Rank steps with a chosen iteration count, damping and base."""
    return rk.pagerank(_graph(spark, tables_dir), iterations, damping, base)


def fresh_ranking_of_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed ``1/N``, ten steps, then ``pos, title, rank`` in rank order."""
    ranks = rk.pagerank(initial_ranks(_graph(spark, tables_dir)))
    return sort_ranking(ranks, computed=True)


def history_of_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, step, rank`` for steps 0 (given ranks) to 10."""
    return rk.rank_history(_graph(spark, tables_dir))


def rank_totals_of_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``step, pages, total``: pages with a rank and their rank sum per step."""
    hist = rk.rank_history(_graph(spark, tables_dir))
    return hist.groupBy(F.col("step").cast("int").alias("step")).agg(
        F.count("rank").alias("pages"), F.sum("rank").alias("total")
    )


def sorted_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``pos, title, rank``: all pages by given rank, nulls last, then title."""
    return sort_ranking(_graph(spark, tables_dir))


def top_pages_of_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``pos, title, rank``: the hundred highest given ranks."""
    return top_pages(_graph(spark, tables_dir), 100)


def export_graph_state(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the graph as saved-state lines; returns ``title, value``."""
    target = out_dir or new_work_dir(spark, "graph-state")
    return write_graph_state(_graph(spark, tables_dir), target)


def export_ranking(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the given ranks as a ranking file; returns ``pos, title, value``."""
    target = out_dir or new_work_dir(spark, "ranking")
    written = write_ranking(_graph(spark, tables_dir).select("title", "rank"), target)
    return written.select("pos", "title", "value")


# ------------------------------------------------------------ DuckDB oracles

OUT_DEGREE_OF_GRAPH_SQL = "SELECT title, CAST(len(links) AS INTEGER) AS out_degree FROM link_graph"

EDGES_OF_GRAPH_SQL = """
SELECT title AS src, unnest(links) AS dst, CAST(len(links) AS INTEGER) AS out_degree FROM link_graph"""

RESOLVED_EDGES_OF_GRAPH_SQL = """
SELECT * FROM (""" + EDGES_OF_GRAPH_SQL + """) WHERE dst IN (SELECT title FROM link_graph)"""

SEEDED_GRAPH_SQL = """
SELECT title, links, 1.0::DOUBLE / (SELECT count(*) FROM link_graph) AS rank FROM link_graph"""

SHARES_OF_GRAPH_SQL = """
SELECT title AS src, unnest(links) AS dst, rank / len(links) AS share
FROM link_graph WHERE rank IS NOT NULL AND len(links) > 0"""

INBOUND_OF_GRAPH_SQL = "SELECT dst, sum(share) AS inbound FROM (" + SHARES_OF_GRAPH_SQL + ") GROUP BY dst"

PAGE_INBOUND_OF_GRAPH_SQL = """
SELECT dst AS title, inbound FROM (""" + INBOUND_OF_GRAPH_SQL + """) WHERE dst IN (SELECT title FROM link_graph)"""

ATTACHED_INBOUND_OF_GRAPH_SQL = """
SELECT g.title, g.links, coalesce(i.inbound, 0.0)::DOUBLE AS inbound
FROM link_graph g LEFT JOIN (""" + INBOUND_OF_GRAPH_SQL + """) i ON i.dst = g.title"""


def _steps_sql(start: str, iterations: int, damping: float, base: float) -> str:
    """Recursive DuckDB query of ``title, step, rank`` from a start rank expression."""
    return f"""
WITH RECURSIVE
edges AS (SELECT title AS src, unnest(links) AS dst, len(links) AS d FROM link_graph),
live AS (SELECT * FROM edges WHERE dst IN (SELECT title FROM link_graph)),
r(step, title, rank) AS (
  SELECT 0, title, {start} FROM link_graph
  UNION ALL
  SELECT p.step + 1, p.title, {base!r}::DOUBLE + {damping!r}::DOUBLE * coalesce(s.inbound, 0)
  FROM r p LEFT JOIN (SELECT dst, sum(rank / d) AS inbound FROM r JOIN live ON title = src
                      WHERE rank IS NOT NULL GROUP BY dst) s ON s.dst = p.title
  WHERE p.step < {iterations})
SELECT title, CAST(step AS INTEGER) AS step, rank FROM r"""


HISTORY_OF_GRAPH_SQL = _steps_sql("rank", 10, 0.85, 0.15)

ONE_STEP_OF_GRAPH_SQL = "SELECT title, rank FROM (" + HISTORY_OF_GRAPH_SQL + ") WHERE step = 1"

TEN_STEPS_OF_GRAPH_SQL = "SELECT title, rank FROM (" + HISTORY_OF_GRAPH_SQL + ") WHERE step = 10"

CUSTOM_STEPS_OF_GRAPH_SQL = (
    "SELECT title, rank FROM (" + _steps_sql("rank", 30, 0.9, 0.1) + ") WHERE step = 30"
)

FRESH_RANKING_OF_GRAPH_SQL = """
SELECT row_number() OVER (ORDER BY rank DESC, title)::BIGINT AS pos, title, rank FROM (
  SELECT title, rank FROM (""" + _steps_sql("1.0::DOUBLE / (SELECT count(*) FROM link_graph)", 10, 0.85, 0.15) + """)
  WHERE step = 10)"""

RANK_TOTALS_OF_GRAPH_SQL = """
SELECT step, count(rank)::BIGINT AS pages, sum(rank) AS total FROM (""" + HISTORY_OF_GRAPH_SQL + """) GROUP BY step"""

SORTED_GRAPH_SQL = """
SELECT row_number() OVER (ORDER BY rank DESC NULLS LAST, title)::BIGINT AS pos, title, rank FROM link_graph"""

TOP_PAGES_OF_GRAPH_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rank DESC NULLS LAST, title) AS INTEGER) AS pos, title, rank
FROM link_graph ORDER BY rank DESC NULLS LAST, title LIMIT 100"""
