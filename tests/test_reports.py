"""Reports without a SQL oracle, checked against brute force in Python."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pandas as pd

from linkrank.operators.merge import upsert_pages
from linkrank.plans import dump_reports as dr
from linkrank.plans import html_reports as hr


def _pages_by_hand(sf: str) -> dict[str, list[str]]:
    lines = pd.read_parquet(os.path.join(sf, "dump_lines.parquet")).sort_values("line_id")
    pages: dict[str, list[str]] = {}
    for value in lines["value"]:
        titles = re.findall(r"(?s)<title>(.*?)</title>", value)
        links = re.findall(r"(?s)\[\[(.*?)\]\]", value)
        while links and links[-1] == "":
            links.pop()
        for t in titles:
            pages[t] = links
    return pages


def test_hub_targets_and_distinct_targets(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    pages = _pages_by_hand(sf)
    occ = Counter(t for links in pages.values() for t in links)
    total = sum(occ.values())
    hubs = {t: c / total for t, c in occ.items() if c / total >= 0.01}
    got = {r.target: r.share for r in dr.hub_targets_of_dump(spark, sf).collect()}
    assert got.keys() == hubs.keys()
    for t in hubs:
        assert abs(got[t] - hubs[t]) < 1e-12
    est = dr.distinct_targets_of_dump(spark, sf).collect()[0].distinct_targets
    assert abs(est - len(occ)) <= 0.05 * len(occ)


def test_rank_quantiles_within_bounds(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    ranks = sorted(r.rank for r in dr.ranking_of_dump(spark, sf).collect())
    n = len(ranks)
    for row in dr.rank_quantiles_of_dump(spark, sf).collect():
        target = math.ceil(row.q * n)
        lo = ranks[max(0, int(target - 0.01 * n) - 1)]
        hi = ranks[min(n - 1, int(target + 0.01 * n))]
        assert lo <= row.rank <= hi, row


def test_upsert_is_idempotent(spark):
    table = spark.createDataFrame(
        [("A", ["x"], 1.0), ("B", [], None), ("C", ["A"], 0.5)], "title string, links array<string>, rank double"
    )
    batch = spark.createDataFrame([("A", ["y", "y"]), ("D", [])], "title string, links array<string>")
    once = upsert_pages(table, batch)
    got = {r.title: (list(r.links), r.rank, r.source) for r in once.collect()}
    assert got == {
        "A": (["y", "y"], 1.0, "batch"),
        "B": ([], None, "table"),
        "C": (["A"], 0.5, "table"),
        "D": ([], None, "batch"),
    }
    twice = upsert_pages(once.select("title", "links", "rank"), batch)
    assert sorted(map(tuple, twice.select("title", "links", "rank").collect())) == sorted(
        map(tuple, once.select("title", "links", "rank").collect())
    )


def test_html_dedupe_by_hand(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    pages = pd.read_parquet(os.path.join(sf, "pages.parquet")).sort_values("page_id")
    want = {}
    for pid, html in zip(pages["page_id"], pages["html"]):
        if html is None:
            continue
        links = re.findall(r'href="/([^"]*?)"', html)
        for t in re.findall(r"(?s)<title>(.*?)</title>", html):
            want[t] = (int(pid), links)
    got = {r.title: (r.page_id, list(r.links)) for r in hr.deduped_web_pages(spark, sf).collect()}
    assert got == want
