"""Reports over a table of wiki dump lines.

Each ``*_of_dump(spark, tables_dir)`` reads the ``dump_lines`` table of a
table folder and returns a DataFrame.  Pages follow the ranking job: each
``<title>`` match is a record carrying all links of its line (minus empty
ones at the end), and a title's record with the greatest ``line_id`` gives
its links.

The ``*_SQL`` constants state the same results in DuckDB SQL over a view
named ``dump_lines``; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import approx, stats
from linkrank.operators.checkpoint import new_work_dir, reliable_checkpoint
from linkrank.operators.extract import extract_links, extract_titles, lines_without_title, parse_pages
from linkrank.operators.graph import count_pages, dedupe_pages, duplicate_titles
from linkrank.operators.order import top_pages
from linkrank.operators.rank import RankLoop, numbered_pages, with_titles
from linkrank.operators.stats import combine_metric_rows, graph_profile
from linkrank.functions.wiki import page_titles
from linkrank.plans.corpus import page_graph, rank_lines, record_count
from linkrank.sources.tables import dump_lines


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dump_lines(spark, tables_dir).select("line_id", "value")


def dump_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page records ``line_id, n, title, links`` before de-duplication."""
    return parse_pages(_lines(spark, tables_dir))


def dump_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The de-duplicated pages ``title, line_id, links``."""
    return dedupe_pages(dump_records(spark, tables_dir), "line_id")


def parsed_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``dump_graph``, parsed once and kept for reports that read it repeatedly."""
    return reliable_checkpoint(dump_graph(spark, tables_dir))


# ------------------------------------------------------------ extraction


def titles_of_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, n, title``: every title match of every dump line."""
    return extract_titles(_lines(spark, tables_dir))


def links_of_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, links``: every link body of every dump line, verbatim."""
    return extract_links(_lines(spark, tables_dir))


def records_of_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``line_id, n, title, links``: page records before de-duplication."""
    return dump_records(spark, tables_dir)


def record_count_of_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n``: title matches over the whole dump, the record count that seeds 1/N."""
    return count_pages(extract_titles(_lines(spark, tables_dir)))


def pages_of_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, line_id, links``: one page per title, the latest record winning."""
    return dump_graph(spark, tables_dir).select("title", "line_id", "links")


def duplicate_titles_of_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, records, lines, last_line_id`` for titles with several records."""
    return duplicate_titles(extract_titles(_lines(spark, tables_dir)), "line_id")


def untitled_lines_of_dump(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Lines without a title, written to a quarantine folder and read back.

    Ranking drops these lines with their links; the quarantine keeps them
    for inspection.
    """
    target = quarantine_dir or new_work_dir(spark, "untitled-lines")
    rows = lines_without_title(dump_lines(spark, tables_dir).select("line_id", "file_path", "value"))
    rows.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# ------------------------------------------------------------ statistics


def profile_of_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: line, record and page counts plus the graph's link statistics."""
    lines = dump_lines(spark, tables_dir)
    titles = page_titles("value")
    line_part = lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.size(titles) == 0, 1).otherwise(0)).alias("lines_without_title"),
        F.sum(F.size(titles)).alias("records"),
    )
    graph = parsed_graph(spark, tables_dir)
    profile = graph_profile(graph)
    cols = ["lines", "lines_without_title", "records", "pages", *[c for c in stats.GRAPH_PROFILE_COLUMNS if c != "pages"]]
    merged = combine_metric_rows([line_part, profile], cols)
    return merged.select(
        "lines",
        "lines_without_title",
        "records",
        "pages",
        (F.col("records") - F.col("pages")).alias("duplicate_records"),
        "links",
        "links_to_missing",
        "self_links",
        "repeated_links",
        "pages_without_links",
        "pages_not_linked_to",
    )


def missing_targets_of_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``target, occurrences, linking_pages`` for link targets that are no page."""
    return stats.missing_targets(parsed_graph(spark, tables_dir))


def in_degree_of_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, in_links, linking_pages`` for every page."""
    return stats.in_degree(parsed_graph(spark, tables_dir))


def top_in_degree_of_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``pos, title, in_links``: the hundred most linked-to pages."""
    return stats.top_in_degree(parsed_graph(spark, tables_dir), 100)


def out_degree_histogram_of_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``out_degree, pages``: pages per link-list length."""
    return stats.out_degree_histogram(dump_graph(spark, tables_dir))


def in_degree_histogram_of_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``in_links, pages``: pages per inbound occurrence count, 0 included."""
    return stats.in_degree_histogram(parsed_graph(spark, tables_dir))


def dangling_pages_of_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, line_id`` of pages whose latest record has no links."""
    return stats.dangling_pages(dump_graph(spark, tables_dir), keep=["line_id"])


def orphan_pages_of_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, out_degree`` of pages no link points to."""
    return stats.orphan_pages(parsed_graph(spark, tables_dir))


def self_linked_pages_of_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, self_links, out_degree`` of pages linking to themselves."""
    return stats.self_linked_pages(dump_graph(spark, tables_dir))


def repeated_links_of_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, dst, occurrences`` for pairs listed more than once."""
    return stats.repeated_links(dump_graph(spark, tables_dir))


def distinct_targets_of_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``distinct_targets``: HyperLogLog estimate of distinct link targets."""
    return approx.approx_distinct_targets(dump_graph(spark, tables_dir))


def hub_targets_of_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``target, share`` for targets with at least 1% of all link occurrences."""
    return approx.hub_targets(dump_graph(spark, tables_dir), 0.01)


# ------------------------------------------------------------ ranking


def ranking_of_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, rank`` after ten steps from the ``1/N`` seed."""
    return rank_lines(_lines(spark, tables_dir)).ranking()


def rank_quantiles_of_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``q, rank`` at the 0.5, 0.9, 0.99 and 0.999 quantiles of the final ranks."""
    return approx.rank_quantiles(ranking_of_dump(spark, tables_dir))


def top_ranked_of_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``pos, title, rank``: the hundred highest-ranked pages after ten steps."""
    return top_pages(ranking_of_dump(spark, tables_dir), 100, computed=True)


def rank_steps_of_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, step, rank`` for steps 0..10, read from the run's step folders."""
    return rank_lines(_lines(spark, tables_dir)).steps()


def settled_ranking_of_dump(
    spark: SparkSession, tables_dir: str, tolerance: float = 1e-4, least_steps: int = 10
) -> DataFrame:
    """``title, rank_ten, rank, steps``: ranks after ten steps and once they have settled.

    Stops after the first step, from ``least_steps`` on, in which every rank
    changes by less than ``tolerance`` of its new value.  The damping makes
    that certain: the sum of all changes shrinks by that factor each step.
    """
    graph = numbered_pages(page_graph(_lines(spark, tables_dir)))
    n = record_count(graph)
    loop = RankLoop(graph.select("id", "title", "links"))
    state = reliable_checkpoint(loop.start(seed=1.0 / n if n else 0.0))
    ten, step = state, 0
    while True:
        step += 1
        new = reliable_checkpoint(loop.step(state))
        if step == 10:
            ten = new
        if step >= least_steps:
            old = state.select("title", F.col("rank").alias("old"))
            moved = F.abs(F.col("rank") - F.col("old")) >= tolerance * F.col("rank")
            if not new.join(old, "title").filter(moved).limit(1).count():
                break
        state = new
    loop.release()
    both = ten.select("title", F.col("rank").alias("rank_ten")).join(
        new.select("title", "rank", F.lit(step).alias("steps")), "title"
    )
    return with_titles(both, graph)


def namespace_ranks_of_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``namespace, pages, rank_total``: how pages and rank divide among title namespaces."""
    prefix = F.regexp_extract("title", "^(Category|Template|File|Help):", 1)
    return (
        ranking_of_dump(spark, tables_dir)
        .groupBy(F.when(prefix == "", "main").otherwise(prefix).alias("namespace"))
        .agg(F.count(F.lit(1)).alias("pages"), F.sum("rank").alias("rank_total"))
    )


# ------------------------------------------------------------ DuckDB oracles

# Pages of the dump in DuckDB: records, trailing empty links dropped, the
# greatest line_id winning.
DUMP_PAGES_SQL = r"""
parsed AS (
  SELECT line_id,
         regexp_extract_all(value, '(?s)<title>(.*?)</title>', 1) AS titles,
         regexp_extract_all(value, '(?s)\[\[(.*?)\]\]', 1) AS all_links
  FROM dump_lines),
trimmed AS (
  SELECT line_id, titles, all_links,
         coalesce(all_links[1 : len(all_links) + 1
                  - list_position(list_reverse(list_transform(all_links, lambda x: x <> '')), true)],
                  []::VARCHAR[]) AS links
  FROM parsed),
records AS (
  SELECT line_id, CAST(u.n AS INTEGER) AS n, u.title, links
  FROM trimmed, LATERAL (SELECT unnest(titles) AS title, unnest(generate_series(1, len(titles))) AS n) u),
pages AS (
  SELECT title, max(line_id) AS line_id, arg_max(links, line_id) AS links FROM records GROUP BY title),
edges AS (SELECT title AS src, unnest(links) AS dst, len(links) AS d FROM pages)
"""

TITLES_OF_DUMP_SQL = "WITH " + DUMP_PAGES_SQL + "SELECT line_id, n, title FROM records"

LINKS_OF_DUMP_SQL = "WITH " + DUMP_PAGES_SQL + "SELECT line_id, all_links AS links FROM parsed"

RECORDS_OF_DUMP_SQL = "WITH " + DUMP_PAGES_SQL + "SELECT line_id, n, title, links FROM records"

RECORD_COUNT_OF_DUMP_SQL = "WITH " + DUMP_PAGES_SQL + "SELECT count(*)::BIGINT AS n FROM records"

PAGES_OF_DUMP_SQL = "WITH " + DUMP_PAGES_SQL + "SELECT title, line_id, links FROM pages"

DUPLICATE_TITLES_OF_DUMP_SQL = "WITH " + DUMP_PAGES_SQL + """
SELECT title, count(*)::BIGINT AS records, count(DISTINCT line_id)::BIGINT AS lines, max(line_id) AS last_line_id
FROM records GROUP BY title HAVING count(*) >= 2"""

UNTITLED_LINES_OF_DUMP_SQL = r"""
SELECT line_id, file_path, value,
       CAST(len(regexp_extract_all(value, '(?s)\[\[(.*?)\]\]', 1)) AS INTEGER) AS lost_links
FROM dump_lines WHERE len(regexp_extract_all(value, '(?s)<title>(.*?)</title>', 1)) = 0"""

IN_DEGREE_OF_DUMP_SQL = "WITH " + DUMP_PAGES_SQL + """
SELECT p.title, coalesce(count(e.dst), 0)::BIGINT AS in_links, count(DISTINCT e.src)::BIGINT AS linking_pages
FROM pages p LEFT JOIN edges e ON e.dst = p.title GROUP BY p.title"""

MISSING_TARGETS_OF_DUMP_SQL = "WITH " + DUMP_PAGES_SQL + """
SELECT dst AS target, count(*)::BIGINT AS occurrences, count(DISTINCT src)::BIGINT AS linking_pages
FROM edges WHERE dst NOT IN (SELECT title FROM pages) GROUP BY dst"""

TOP_IN_DEGREE_OF_DUMP_SQL = "WITH " + DUMP_PAGES_SQL + """,
deg AS (SELECT p.title, count(e.dst)::BIGINT AS in_links FROM pages p LEFT JOIN edges e ON e.dst = p.title GROUP BY p.title)
SELECT CAST(row_number() OVER (ORDER BY in_links DESC, title) AS INTEGER) AS pos, title, in_links
FROM deg ORDER BY in_links DESC, title LIMIT 100"""

OUT_DEGREE_HISTOGRAM_OF_DUMP_SQL = "WITH " + DUMP_PAGES_SQL + """
SELECT CAST(len(links) AS INTEGER) AS out_degree, count(*)::BIGINT AS pages FROM pages GROUP BY 1"""

IN_DEGREE_HISTOGRAM_OF_DUMP_SQL = "WITH " + DUMP_PAGES_SQL + """,
deg AS (SELECT p.title, count(e.dst)::BIGINT AS in_links FROM pages p LEFT JOIN edges e ON e.dst = p.title GROUP BY p.title)
SELECT in_links, count(*)::BIGINT AS pages FROM deg GROUP BY in_links"""

DANGLING_PAGES_OF_DUMP_SQL = "WITH " + DUMP_PAGES_SQL + "SELECT title, line_id FROM pages WHERE len(links) = 0"

ORPHAN_PAGES_OF_DUMP_SQL = "WITH " + DUMP_PAGES_SQL + """
SELECT title, CAST(len(links) AS INTEGER) AS out_degree FROM pages
WHERE title NOT IN (SELECT dst FROM edges)"""

SELF_LINKED_PAGES_OF_DUMP_SQL = "WITH " + DUMP_PAGES_SQL + """
SELECT src AS title, CAST(count(*) AS INTEGER) AS self_links, CAST(any_value(d) AS INTEGER) AS out_degree
FROM edges WHERE src = dst GROUP BY src"""

REPEATED_LINKS_OF_DUMP_SQL = "WITH " + DUMP_PAGES_SQL + """
SELECT src, dst, CAST(count(*) AS INTEGER) AS occurrences FROM edges GROUP BY src, dst HAVING count(*) > 1"""

PROFILE_OF_DUMP_SQL = "WITH " + DUMP_PAGES_SQL + """
SELECT
  (SELECT count(*) FROM dump_lines)::BIGINT AS lines,
  (SELECT count(*) FROM parsed WHERE len(titles) = 0)::BIGINT AS lines_without_title,
  (SELECT count(*) FROM records)::BIGINT AS records,
  (SELECT count(*) FROM pages)::BIGINT AS pages,
  ((SELECT count(*) FROM records) - (SELECT count(*) FROM pages))::BIGINT AS duplicate_records,
  (SELECT count(*) FROM edges)::BIGINT AS links,
  (SELECT count(*) FROM edges WHERE dst NOT IN (SELECT title FROM pages))::BIGINT AS links_to_missing,
  (SELECT count(*) FROM edges WHERE src = dst)::BIGINT AS self_links,
  ((SELECT count(*) FROM edges) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM edges)))::BIGINT AS repeated_links,
  (SELECT count(*) FROM pages WHERE len(links) = 0)::BIGINT AS pages_without_links,
  (SELECT count(*) FROM pages WHERE title NOT IN (SELECT dst FROM edges))::BIGINT AS pages_not_linked_to
"""

# Ten damped steps from the 1/N seed, as a recursive query.
RANK_STEPS_OF_DUMP_SQL = "WITH RECURSIVE " + DUMP_PAGES_SQL + """,
live AS (SELECT * FROM edges WHERE dst IN (SELECT title FROM pages)),
r(step, title, rank) AS (
  SELECT 0, title, 1.0::DOUBLE / (SELECT count(*) FROM records) FROM pages
  UNION ALL
  SELECT p.step + 1, p.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(s.inbound, 0)
  FROM r p LEFT JOIN (SELECT dst, sum(rank / d) AS inbound FROM r JOIN live ON title = src GROUP BY dst) s
       ON s.dst = p.title
  WHERE p.step < 10)
SELECT title, CAST(step AS INTEGER) AS step, rank FROM r"""

RANKING_OF_DUMP_SQL = "SELECT title, rank FROM (" + RANK_STEPS_OF_DUMP_SQL + ") WHERE step = 10"

TOP_RANKED_OF_DUMP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rank DESC, title) AS INTEGER) AS pos, title, rank
FROM (""" + RANKING_OF_DUMP_SQL + """) ORDER BY rank DESC, title LIMIT 100"""

SAVED_GRAPH_OF_DUMP_SQL = "WITH " + DUMP_PAGES_SQL + """
SELECT title, links, 1.0::DOUBLE / (SELECT count(*) FROM records) AS rank FROM pages"""

NAMESPACE_RANKS_OF_DUMP_SQL = """
SELECT coalesce(nullif(regexp_extract(title, '^(Category|Template|File|Help):', 1), ''), 'main') AS namespace,
       count(*)::BIGINT AS pages, sum(rank) AS rank_total
FROM (""" + RANKING_OF_DUMP_SQL + """) GROUP BY 1"""
