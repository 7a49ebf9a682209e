"""A five-page graph with a repeated link, a missing target, a self-link, a
page without links, a page nobody links to and a line without a title."""

from __future__ import annotations

import math

from line_frames import EXPECTED, FIVE_PAGES, lines_df

from linkrank.plans.corpus import page_graph, rank_lines, record_count

def test_graph_and_seed(spark):
    graph = page_graph(lines_df(spark, FIVE_PAGES), pos_col="pos")
    assert record_count(graph) == 5
    degrees = {r.title: len(r.links) for r in graph.collect()}
    assert degrees == {t: v[0] for t, v in EXPECTED.items()}


def test_steps(spark):
    run = rank_lines(lines_df(spark, FIVE_PAGES), pos_col="pos")
    by_step = {}
    for r in run.steps().collect():
        by_step[(r.title, r.step)] = r.rank
    for title, (_, seed, s1, s2, s10) in EXPECTED.items():
        assert math.isclose(by_step[(title, 0)], seed, abs_tol=1e-12)
        assert math.isclose(by_step[(title, 1)], s1, abs_tol=1e-12)
        assert math.isclose(by_step[(title, 2)], s2, abs_tol=1e-12)
        assert math.isclose(by_step[(title, 10)], s10, abs_tol=1e-12)


def test_final_order(spark):
    from linkrank.operators.order import sort_ranking

    ranks = rank_lines(lines_df(spark, FIVE_PAGES), pos_col="pos").ranking()
    rows = sort_ranking(ranks).orderBy("pos").collect()
    assert [r.title for r in rows] == ["C", "A", "D", "B", "E"]
    assert [r.pos for r in rows] == [1, 2, 3, 4, 5]


def test_salting_changes_nothing(spark):
    """Splitting every page's links into chunks of one gives the same ranks."""
    lines = lines_df(spark, FIVE_PAGES)
    plain = dict(rank_lines(lines, pos_col="pos").ranking().collect())
    salted = dict(rank_lines(lines, pos_col="pos", salt_chunk=1).ranking().collect())
    assert plain.keys() == salted.keys()
    for t in plain:
        assert math.isclose(plain[t], salted[t], rel_tol=1e-12)


def test_build_graph_seeds_one_over_records(spark):
    from linkrank.plans.corpus import build_graph

    lines = lines_df(spark, FIVE_PAGES + ["<title>A</title>[[E]]"])
    rows = {r.title: (list(r.links), r.rank) for r in build_graph(lines, pos_col="pos").collect()}
    assert rows["A"] == (["E"], 1.0 / 6)
    assert len(rows) == 5 and {r for _, r in rows.values()} == {1.0 / 6}
