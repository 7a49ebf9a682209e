"""Writing rankings and saved graph states as text lines.

Both sinks write with Spark's text writer (no header, no quoting, values
unchanged), refuse an output folder that already exists, and divert rows the
text form cannot hold to a Parquet quarantine folder beside the output, so
no row is lost silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import state_text as st
from linkrank.operators.order import sort_ranking


def quarantine_path(path: str) -> str:
    """The quarantine folder that belongs to an output folder."""
    return path.rstrip("/") + "_quarantine"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def require_new_output(spark: SparkSession, path: str, quarantine: str | None = None) -> str:
    """Raise if an output folder or its quarantine exists; return the latter.

    Jobs call this before any work, so that they don't fail at the end.
    """
    quarantine = quarantine or quarantine_path(path)
    for folder in (path, quarantine):
        if path_exists(spark, folder):
            raise FileExistsError(f"output folder already exists: {folder}")
    return quarantine


def _write_quarantine(rows: DataFrame, path: str) -> None:
    rows.write.mode("errorifexists").parquet(path)


def ranking_lines(ranking: DataFrame, computed: bool = False) -> DataFrame:
    """``pos, title, rank, value`` for the rows a ranking file can hold.

    ``value`` is ``title<TAB>rank`` (the title alone for a null rank); the
    rank text reads back as exactly the same double.  Rows are in rank order
    with global positions.
    """
    holdable = ranking.where(~st.holds_line_break_or_tab("title"))
    ordered = sort_ranking(holdable, computed)
    return ordered.select("pos", "title", "rank", st.ranking_line("title", "rank").alias("value"))


def write_ranking(
    ranking: DataFrame, path: str, quarantine: str | None = None, computed: bool = False
) -> DataFrame:
    """Write ``title<TAB>rank`` lines, highest rank first, into a new folder.

    Part files read in name order are globally sorted.  Titles holding a tab
    or a line break go to the quarantine folder with their rank.  Returns
    the written rows as ``pos, title, rank, value``.  With ``computed``, ranks
    that differ in their last digits only are ordered by title.
    """
    quarantine = require_new_output(ranking.sparkSession, path, quarantine)
    bad = ranking.where(st.holds_line_break_or_tab("title")).select(
        "title", "rank", F.lit("title holds a tab or line break").alias("reason")
    )
    _write_quarantine(bad, quarantine)
    lines = ranking_lines(ranking, computed)
    lines.select("value").write.mode("errorifexists").text(path)
    return lines


def graph_state_lines(graph: DataFrame) -> DataFrame:
    """``title, value`` saved-state lines for the pages the text form can hold."""
    return graph.where(st.state_line_holdable("title", "links", "rank")).select(
        "title", st.state_line("title", "links", "rank").alias("value")
    )


def write_graph_state(graph: DataFrame, path: str, quarantine: str | None = None) -> DataFrame:
    """Write a ranked graph as saved-state lines into a new folder.

    A later ranking job reads the folder back with ``read_graph_state``.
    Pages whose title, links or rank do not read back exactly go to the quarantine folder
    with their title.  Returns the written rows as ``title, value``.
    """
    quarantine = require_new_output(graph.sparkSession, path, quarantine)
    holdable = st.state_line_holdable("title", "links", "rank")
    bad = graph.where(~holdable).select("title", "links", "rank")
    _write_quarantine(bad, quarantine)
    lines = graph_state_lines(graph)
    lines.select("value").write.mode("errorifexists").text(path)
    return lines
