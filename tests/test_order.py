"""Ranks that differ in their last digits only are ordered by title, wherever they lie."""

from __future__ import annotations

import pytest

from linkrank.operators.order import near_ties, sort_ranking, top_pages
from linkrank.operators.rank import RankLoop


def _ranked(spark, rows):
    return spark.createDataFrame(rows, "title string, rank double").repartition(3)


def _titles(df):
    return [r.title for r in df.orderBy("pos").collect()]


def test_computed_ranks_on_both_sides_of_a_rounding_limit(spark):
    """``a`` gets an eighth of a sixteenth of a rank, ``b`` seven 112ths of it: the same, but not to the last digit."""
    rows = [("a", []), ("b", []), ("z", [])]
    rows += [("x1", ["y1"] + ["Nowhere"] * 7), ("x2", ["y2"] + ["Nowhere"] * 7)]
    rows += [("y1", ["a"] + ["Nowhere"] * 15), ("y2", ["b"] * 7 + ["Nowhere"] * 105)]
    loop = RankLoop(spark.createDataFrame(rows, "title string, links array<string>"))
    ranks = loop.run(loop.start(seed=1 / len(rows)), 10).select("title", "rank").cache()
    loop.release()
    value = {r.title: r.rank for r in ranks.collect()}
    assert value["a"] == pytest.approx(value["b"], rel=1e-13)
    order = _titles(sort_ranking(ranks, computed=True))
    assert order.index("a") == order.index("b") - 1
    best = _titles(top_pages(ranks, order.index("b"), computed=True))
    assert best == order[: order.index("b")]


def test_ranks_further_apart_keep_their_order(spark):
    rows = [("b", 0.3 + 4e-12), ("a", 0.3), ("d", 5.0), ("c", 5.0 * (1 - 5e-13)), ("n", None), ("i", float("inf"))]
    assert _titles(sort_ranking(_ranked(spark, rows), computed=True)) == [
        "i", "c", "d", "b", "a", "n",
    ]


def test_groups_run_over_the_edges_of_partitions(spark):
    chain = [(f"t{i:03d}", 1.0 + i * 5e-13) for i in range(200)]
    far = [("x", 2.0), ("y", 0.5), ("zero", 0.0), ("less", -1.0)]
    ties = {r["rank"]: r.tied_rank for r in near_ties(_ranked(spark, chain + far)).collect()}
    assert ties == {rank: chain[-1][1] for _, rank in chain[:-1]}
    assert _titles(sort_ranking(_ranked(spark, chain + far), computed=True)) == [
        "x", *[t for t, _ in chain], "y", "zero", "less",
    ]
