"""Reading the Parquet tables that the jobs start from.

A table folder holds one ``<name>.parquet`` per table: ``dump_lines``,
``state_lines``, ``link_graph``, ``pages``, ``orders`` and ``lineitem`` are
the ones used here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a table folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def dump_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of wiki dump files: ``line_id, file_path, file_time, value``."""
    return load_table(spark, tables_dir, "dump_lines")


def link_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A typed ranked link graph: ``title, links, rank``."""
    return load_table(spark, tables_dir, "link_graph")


def state_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved ranked-graph text lines: ``file_path, value``."""
    return load_table(spark, tables_dir, "state_lines")


def web_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw web pages: ``page_id, url, html``."""
    return load_table(spark, tables_dir, "pages")
