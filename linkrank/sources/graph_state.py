"""Importing a saved ranked link graph from its text lines.

A ranking run saves its graph as ``title<#l1&&l2<TAB>rank`` lines so that a
later run can carry on.  This module turns such lines into typed columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions import state_text as st


def parse_state_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse saved-state lines into ``title, links, rank`` (plus other columns).

    One row per line; repeated lines stay.  A missing or unreadable rank is
    null.  Columns other than ``value_col`` are carried along unchanged.
    """
    v = F.col(value_col)
    head = st.head_text(v)
    keep = [c for c in lines.columns if c != value_col]
    return lines.select(
        *keep,
        st.title_of_head(head).alias("title"),
        st.links_of_head(head).alias("links"),
        st.parse_rank(st.rank_field(v)).alias("rank"),
    )


def read_graph_state(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read saved-state text files into ``file_path, title, links, rank``."""
    plist = [paths] if isinstance(paths, str) else list(paths)
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .text(plist)
        .select(F.col("_metadata.file_path").alias("file_path"), "value")
    )
    return parse_state_lines(lines)


def classify_state_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``reason``: why a saved-state line cannot be used as it is.

    The first that applies of ``no_rank`` (no tab), ``bad_rank`` (the rank
    field is not a finite number) and ``empty_link`` (the link text is
    non-empty but holds an empty part, such as a trailing ``&&``); null for a
    good line.
    """
    v = F.col(value_col)
    link_text = st.link_text_of_head(st.head_text(v))
    parts = F.split(link_text, st.LINK_SEP)
    empty_part = (link_text != F.lit("")) & F.array_contains(parts, "")
    reason = (
        F.when(~st.has_field_sep(v), F.lit("no_rank"))
        .when(st.parse_rank(st.rank_field(v)).isNull(), F.lit("bad_rank"))
        .when(empty_part, F.lit("empty_link"))
    )
    return lines.withColumn("reason", reason)
