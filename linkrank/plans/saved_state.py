"""Jobs over a saved ranked-graph state: validate, sort, and continue ranking.

A saved state is the text a ranking run leaves behind, one page per line
(``title<#l1&&l2<TAB>rank``).  Lines may repeat (a retried task), ranks may
be unreadable, and a title may appear on several lines.  Continuing from
such a state works like the classic job: the first step sends shares per
line, so a repeated line sends twice; later steps use one link list per
title (the greatest by its ``&&``-joined text when lines disagree).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import state_text as st
from linkrank.operators.checkpoint import new_work_dir
from linkrank.operators.rank import BASE, DAMPING, ITERATIONS, SALT_CHUNK, RankLoop, inbound_rank, rank_shares
from linkrank.plans.corpus import RankRun
from linkrank.plans.step_store import StepStore, input_files
from linkrank.sources.graph_state import classify_state_lines, parse_state_lines
from linkrank.sources.tables import state_lines
from linkrank.sources.text_sinks import graph_state_lines, require_new_output, write_ranking


def state_graph(parsed: DataFrame) -> DataFrame:
    """One link list per title: ``title, links``."""
    joined = F.array_join("links", st.LINK_SEP)
    return parsed.groupBy("title").agg(F.max_by("links", joined).alias("links"))


def continue_state(
    lines: DataFrame,
    run_dir: str | None = None,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    base: float = BASE,
    salt_chunk: int = SALT_CHUNK,
    max_new_steps: int | None = None,
    text_states: bool = True,
) -> RankRun:
    """Run ``iterations`` more steps from saved-state lines (column ``value``).

    Every step's state is stored in the run folder (and, with
    ``text_states``, also written in the saved-state text form under
    ``<run>/text/step=<k>``); a restart continues after the last complete
    step, adds text that a stop left missing, and never rereads the input for
    finished work.  Without any step the ranking is the saved one, the
    greatest rank of each title.
    """
    spark = lines.sparkSession
    store = StepStore(spark, run_dir or new_work_dir(spark, "saved-state"))
    store.check_params(
        {"job": "continue_state", "iterations": iterations, "damping": damping, "base": base} | input_files(lines)
    )
    parsed = parse_state_lines(lines.select("value"))
    graph = store.load_graph()
    if graph is None:
        graph = store.save_graph(state_graph(parsed))
    loop = RankLoop(graph.select("title", "links"), damping, base, salt_chunk)
    done = [k for k in store.complete_steps() if k >= 1]
    budget = iterations if max_new_steps is None else max_new_steps
    links_by_title = None
    if text_states:
        # Kept partitioned by title, so writing each step's text state moves
        # only the small rank state, never the link lists.
        links_by_title = (
            graph.select("title", "links").repartition(loop.partitions, "title").persist(StorageLevel.MEMORY_AND_DISK)
        )
        links_by_title.count()

    def save_text(k: int, kept: DataFrame) -> None:
        if links_by_title is not None:
            ranked = links_by_title.join(kept.select("title", "rank"), "title")
            store.save_text(k, graph_state_lines(ranked).select("value"))

    def save(k: int, state: DataFrame) -> DataFrame:
        kept = store.save_step(k, state)
        save_text(k, kept)
        return kept

    for k in done:
        if text_states and not store.has_text(k):
            save_text(k, store.load_step(k))
    if not done:
        if budget <= 0 or iterations < 1:
            if store.load_step(0) is None:
                store.save_step(0, parsed.groupBy("title").agg(F.max("rank").alias("rank")))
            loop.release()
            return RankRun(store, 0, iterations, graph)
        state = save(1, loop.receive(inbound_rank(rank_shares(parsed))))
        last, budget = 1, budget - 1
    else:
        last = done[-1]
        state = store.load_step(last)
    for k in range(last + 1, iterations + 1):
        if budget <= 0:
            break
        state = save(k, loop.step(state))
        last, budget = k, budget - 1
    loop.release()
    if links_by_title is not None:
        links_by_title.unpersist()
    return RankRun(store, last, iterations, graph)


# ------------------------------------------------------------ table reports


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_state_lines(state_lines(spark, tables_dir).select("file_path", "value"))


def parsed_state_of_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_path, title, links, rank``, one row per saved line."""
    return _parsed(spark, tables_dir).select("file_path", "title", "links", "rank")


def state_summary_of_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of counts and rank range over the saved lines."""
    lines = state_lines(spark, tables_dir)
    v = F.col("value")
    rank = st.parse_rank(st.rank_field(v))
    present = st.has_field_sep(v)
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(st.title_of_head(st.head_text(v))).alias("distinct_titles"),
        F.count(rank).alias("readable"),
        F.count(F.when(present & rank.isNull(), 1)).alias("unreadable"),
        F.count(F.when(~present, 1)).alias("missing"),
        F.min(rank).alias("min_rank"),
        F.max(rank).alias("max_rank"),
        F.sum(rank).alias("rank_sum"),
    )


def quarantined_state_lines(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Saved lines that cannot be used as they are, with the reason.

    The rows are written to a quarantine folder and read back from it.
    """
    target = quarantine_dir or new_work_dir(spark, "state-quarantine")
    bad = classify_state_lines(state_lines(spark, tables_dir).select("file_path", "value")).where(
        F.col("reason").isNotNull()
    )
    bad.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def sorted_state_of_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Saved lines ordered by rank and written as a ranking: ``pos, title, rank``."""
    target = out_dir or new_work_dir(spark, "sorted-state")
    ranked = _parsed(spark, tables_dir).select("title", "rank")
    return write_ranking(ranked, target).select("pos", "title", "rank")


def continued_state_of_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, rank`` after ten more steps from the saved state."""
    return continue_state(state_lines(spark, tables_dir)).ranking()


def continued_ranking_of_table(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Finish ranking from the saved state and write the final ranking file."""
    target = out_dir or new_work_dir(spark, "continued-ranking")
    require_new_output(spark, target)
    ranks = continue_state(state_lines(spark, tables_dir)).ranking()
    return write_ranking(ranks, target, computed=True).select("pos", "title", "rank")


def rank_change_of_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, saved_rank, new_rank, change`` per saved title."""
    saved = _parsed(spark, tables_dir).groupBy("title").agg(F.max("rank").alias("saved_rank"))
    new = continue_state(state_lines(spark, tables_dir)).ranking().withColumnRenamed("rank", "new_rank")
    return saved.join(new, "title").select(
        "title", "saved_rank", "new_rank", (F.col("new_rank") - F.col("saved_rank")).alias("change")
    )


# ------------------------------------------------------------ DuckDB oracles

# Saved lines in DuckDB: head, rank field, title, link list and readable rank.
STATE_PARSE_SQL = r"""
heads AS (
  SELECT file_path, value,
         split_part(value, chr(9), 1) AS head,
         CASE WHEN strpos(value, chr(9)) > 0 THEN split_part(value, chr(9), 2) END AS field
  FROM state_lines),
cut AS (
  SELECT *, split_part(head, '<#', 1) AS title,
         CASE WHEN strpos(head, '<#') > 0 THEN split_part(head, '<#', 2) ELSE '' END AS link_text,
         TRY_CAST(NULLIF(regexp_extract(field, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1), '') AS DOUBLE) AS num
  FROM heads),
parsed AS (
  SELECT file_path, value, title, field,
         CASE WHEN isfinite(num) THEN num END AS rank,
         coalesce(string_split(link_text, '&&')[1 : len(string_split(link_text, '&&')) + 1
                  - list_position(list_reverse(list_transform(string_split(link_text, '&&'), lambda x: x <> '')), true)],
                  []::VARCHAR[]) AS links
  FROM cut)
"""

PARSED_STATE_OF_TABLE_SQL = "WITH " + STATE_PARSE_SQL + "SELECT file_path, title, links, rank FROM parsed"

STATE_SUMMARY_OF_TABLE_SQL = "WITH " + STATE_PARSE_SQL + """
SELECT count(*)::BIGINT AS lines, count(DISTINCT title)::BIGINT AS distinct_titles,
       count(rank)::BIGINT AS readable,
       count(*) FILTER (WHERE field IS NOT NULL AND rank IS NULL)::BIGINT AS unreadable,
       count(*) FILTER (WHERE field IS NULL)::BIGINT AS missing,
       min(rank) AS min_rank, max(rank) AS max_rank, sum(rank) AS rank_sum
FROM parsed"""

SORTED_STATE_OF_TABLE_SQL = "WITH " + STATE_PARSE_SQL + """
SELECT row_number() OVER (ORDER BY rank DESC NULLS LAST, title)::BIGINT AS pos, title, rank FROM parsed"""

# Ten steps from a saved state: the first per saved line, the rest per title.
CONTINUED_STEPS_SQL = STATE_PARSE_SQL + """,
graph AS (SELECT title, arg_max(links, array_to_string(links, '&&')) AS links FROM parsed GROUP BY title),
edges AS (SELECT title AS src, unnest(links) AS dst, len(links) AS d FROM graph),
live AS (SELECT * FROM edges WHERE dst IN (SELECT title FROM graph)),
first AS (
  SELECT g.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(s.inbound, 0) AS rank
  FROM graph g LEFT JOIN (
    SELECT dst, sum(share) AS inbound FROM (
      SELECT unnest(links) AS dst, rank / len(links) AS share FROM parsed WHERE rank IS NOT NULL AND len(links) > 0)
    GROUP BY dst) s ON s.dst = g.title),
r(step, title, rank) AS (
  SELECT 1, title, rank FROM first
  UNION ALL
  SELECT p.step + 1, p.title, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(s.inbound, 0)
  FROM r p LEFT JOIN (SELECT dst, sum(rank / d) AS inbound FROM r JOIN live ON title = src GROUP BY dst) s
       ON s.dst = p.title
  WHERE p.step < 10)
"""

CONTINUED_STATE_OF_TABLE_SQL = "WITH RECURSIVE " + CONTINUED_STEPS_SQL + "SELECT title, rank FROM r WHERE step = 10"

CONTINUED_RANKING_OF_TABLE_SQL = "WITH RECURSIVE " + CONTINUED_STEPS_SQL + """
SELECT row_number() OVER (ORDER BY rank DESC NULLS LAST, title)::BIGINT AS pos, title, rank FROM r WHERE step = 10"""

RANK_CHANGE_OF_TABLE_SQL = "WITH RECURSIVE " + CONTINUED_STEPS_SQL + """,
saved AS (SELECT title, max(rank) AS saved_rank FROM parsed GROUP BY title)
SELECT s.title, s.saved_rank, r.rank AS new_rank, r.rank - s.saved_rank AS change
FROM saved s JOIN r ON r.title = s.title AND r.step = 10"""

QUARANTINED_STATE_LINES_SQL = "WITH " + STATE_PARSE_SQL + """,
rest AS (
  SELECT file_path, value, field, rank,
         CASE WHEN strpos(split_part(value, chr(9), 1), '<#') > 0
              THEN substr(split_part(value, chr(9), 1), strpos(split_part(value, chr(9), 1), '<#') + 2)
              ELSE '' END AS link_rest
  FROM parsed),
reasons AS (
  SELECT file_path, value,
         CASE WHEN field IS NULL THEN 'no_rank'
              WHEN rank IS NULL THEN 'bad_rank'
              WHEN link_rest <> '' AND list_contains(string_split(link_rest, '&&'), '') THEN 'empty_link' END AS reason
  FROM rest)
SELECT file_path, value, reason FROM reasons WHERE reason IS NOT NULL"""
