"""Titles and site-relative links of raw web pages.

The extraction operators take any pattern, so raw HTML works with the
title pattern and a link pattern for ``href="/..."`` instead of wiki
brackets.  Pages are rows of ``pages(page_id, url, html)``; ``html`` is
passed as a column, never through a text file, because it holds line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.functions.wiki import HREF_PATTERN, TITLE_PATTERN
from linkrank.operators.extract import extract_links, extract_titles, parse_pages
from linkrank.operators.graph import dedupe_pages
from linkrank.sources.tables import web_pages


def _pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web_pages(spark, tables_dir).select("page_id", "html")


def titles_of_web_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, n, title``: every title match of every page."""
    return extract_titles(_pages(spark, tables_dir), "page_id", "html", TITLE_PATTERN)


def links_of_web_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, links``: the bodies of ``href="/..."`` in order."""
    return extract_links(_pages(spark, tables_dir), "page_id", "html", HREF_PATTERN)


def deduped_web_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per distinct title, the greatest ``page_id`` winning."""
    records = parse_pages(
        _pages(spark, tables_dir), "page_id", "html", TITLE_PATTERN, HREF_PATTERN, drop_trailing_empty_links=False
    )
    return dedupe_pages(records, "page_id").select("title", "page_id", "links")


HTML_TITLES_SQL = """
SELECT page_id, CAST(u.n AS INTEGER) AS n, u.title
FROM pages, LATERAL (SELECT unnest(t) AS title, unnest(generate_series(1, len(t))) AS n
                     FROM (SELECT regexp_extract_all(html, '(?s)<title>(.*?)</title>', 1) AS t)) u
WHERE html IS NOT NULL"""

HTML_LINKS_SQL = """
SELECT page_id, coalesce(regexp_extract_all(html, 'href="/([^"]*?)"', 1), []::VARCHAR[]) AS links FROM pages"""

HTML_DEDUPE_TITLES_SQL = """
WITH records AS (
  SELECT page_id, unnest(regexp_extract_all(html, '(?s)<title>(.*?)</title>', 1)) AS title,
         coalesce(regexp_extract_all(html, 'href="/([^"]*?)"', 1), []::VARCHAR[]) AS links
  FROM pages WHERE html IS NOT NULL)
SELECT title, max(page_id) AS page_id, arg_max(links, page_id) AS links FROM records GROUP BY title"""
