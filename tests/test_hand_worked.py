"""Operators against rows worked out by hand on the five-page graph and other small inputs."""

from __future__ import annotations

import math
import os

import pytest
from line_frames import EXPECTED, FIVE_PAGES, lines_df

from linkrank.operators import graph as g
from linkrank.operators import rank as rk
from linkrank.operators import stats
from linkrank.operators.order import sort_ranking
from linkrank.plans import saved_state as ss
from linkrank.plans.corpus import page_graph, rank_corpus, saved_graph
from linkrank.plans.saved_state import continue_state
from linkrank.sources.graph_state import read_graph_state
from linkrank.sources.text_lines import input_paths, scan_page_lines
from linkrank.sources.text_sinks import write_graph_state, write_ranking


@pytest.fixture(scope="module")
def five(spark):
    seed = 0.2
    rows = [(r.title, list(r.links), seed) for r in page_graph(lines_df(spark, FIVE_PAGES), pos_col="pos").collect()]
    return spark.createDataFrame(rows, "title string, links array<string>, rank double")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_edges_and_degrees(five):
    assert _rows(g.out_degree(five).select("title", "out_degree")) == [("A", 4), ("B", 1), ("C", 3), ("D", 0), ("E", 1)]
    edges = [("A", "B"), ("A", "B"), ("A", "C"), ("A", "Missing"), ("B", "C"), ("C", "A"), ("C", "C"), ("C", "D"), ("E", "A")]
    assert _rows(g.link_edges(five).select("src", "dst")) == edges
    assert _rows(g.resolved_edges(five).select("src", "dst")) == [e for e in edges if e[1] != "Missing"]


def test_shares_and_sums(five):
    third = 0.2 / 3
    shares = _rows(rk.rank_shares(five))
    assert shares == [
        ("A", "B", 0.05), ("A", "B", 0.05), ("A", "C", 0.05), ("A", "Missing", 0.05), ("B", "C", 0.2),
        ("C", "A", third), ("C", "C", third), ("C", "D", third), ("E", "A", 0.2),
    ]
    sums = rk.inbound_rank(rk.rank_shares(five))
    expected = {"A": 0.2 + third, "B": 0.1, "C": 0.25 + third, "D": third, "Missing": 0.05}
    got = dict(sums.collect())
    assert got.keys() == expected.keys() and all(math.isclose(got[t], expected[t]) for t in got)
    assert sorted(r.title for r in rk.drop_missing_targets(sums, five).collect()) == ["A", "B", "C", "D"]


def test_link_statistics(five):
    assert _rows(stats.in_degree(five)) == [("A", 2, 2), ("B", 2, 1), ("C", 3, 3), ("D", 1, 1), ("E", 0, 0)]
    assert _rows(stats.missing_targets(five)) == [("Missing", 1, 1)]
    assert _rows(stats.orphan_pages(five)) == [("E", 1)]
    assert _rows(stats.self_linked_pages(five)) == [("C", 1, 3)]
    assert _rows(stats.repeated_links(five)) == [("A", "B", 2)]
    assert _rows(stats.in_degree_histogram(five)) == [(0, 1), (1, 1), (2, 2), (3, 1)]
    profile = stats.graph_profile(five).collect()[0].asDict()
    assert profile == {
        "pages": 5, "links": 9, "links_to_missing": 1, "repeated_links": 1, "self_links": 1,
        "pages_without_links": 1, "pages_not_linked_to": 1,
    }


@pytest.mark.parametrize("partitions", [2, 7])
def test_equal_ranks_come_in_title_order(spark, partitions):
    degrees = [3, 5, 6, 7, 9, 11, 13, 14, 15, 17, 19, 21, 23]
    targets = [f"T{i:03d}" for i in range(200)]
    rows = [(t, []) for t in targets]
    for d in degrees:  # each source page links to at most d targets, so every target has one source of each degree
        for k in range(0, 200, d):
            links = targets[k : k + d]
            rows.append((f"S{d}-{k}", links + ["Nowhere"] * (d - len(links))))
    graph = spark.createDataFrame(rows, "title string, links array<string>").repartition(partitions)
    loop = rk.RankLoop(graph, partitions=partitions)
    ranks = loop.run(loop.start(seed=1 / len(rows)), 3).select("title", "rank")
    order = [r.title for r in sort_ranking(ranks, computed=True).orderBy("pos").collect()]
    loop.release()
    assert order[:200] == targets


def test_only_rows_that_read_back_are_saved(spark, scratch):
    rows = [
        ("Good", ["a", "", "b"], 0.5), ("Amp", ["R&", "b"], 0.5), ("Tail", ["a", ""], 0.5), ("x<#y", [], 0.5),
        ("None", [], None), ("NaN", ["a"], float("nan")), ("Sep", ["a&&b"], 1.0), ("x<", ["#a"], 1.0), ("End", ["a&"], 1.0),
    ]
    out = os.path.join(scratch, "state")
    graph = spark.createDataFrame(rows, "title string, links array<string>, rank double")
    write_graph_state(graph, out)
    kept = {r.title: (list(r.links), r.rank) for r in read_graph_state(spark, out).collect()}
    assert kept == {t: (links, rank) for t, links, rank in rows if t in ("Good", "None", "x<", "End")}
    assert spark.read.parquet(out + "_quarantine").count() == 5


def test_old_quarantine_stops_a_job_before_it_works(spark, scratch):
    out = os.path.join(scratch, "ranking")
    os.makedirs(out + "_quarantine")
    ranks = spark.createDataFrame([("A", 1.0)], "title string, rank double")
    with pytest.raises(FileExistsError):
        write_ranking(ranks, out)
    assert not os.path.exists(out)


def test_resume_adds_missing_text_and_refuses_other_input(spark, scratch):
    for name, line in (("one", "A<#B\t0.5\nB<#A\t0.5\n"), ("two", "A<#B\t0.9\n")):
        os.makedirs(os.path.join(scratch, name))
        with open(os.path.join(scratch, name, "part.txt"), "w") as f:
            f.write(line)
    run_dir = os.path.join(scratch, "run")
    lines = spark.read.text(os.path.join(scratch, "one"))
    continue_state(lines, run_dir=run_dir, max_new_steps=2, text_states=False)
    run = continue_state(lines, run_dir=run_dir, iterations=10)
    assert run.complete and all(run.store.has_text(k) for k in range(1, 11))
    with pytest.raises(ValueError):
        continue_state(spark.read.text(os.path.join(scratch, "two")), run_dir=run_dir)


def test_no_steps_keep_the_saved_ranks(spark):
    lines = spark.createDataFrame([("A<#B\t0.5",), ("A<#B\t0.7",), ("B",)], "value string")
    assert _rows(continue_state(lines, iterations=0).ranking().fillna(-1.0)) == [("A", 0.7), ("B", -1.0)]


def test_summary_of_an_empty_state(spark, scratch):
    spark.createDataFrame([], "file_path string, value string").write.parquet(os.path.join(scratch, "state_lines.parquet"))
    row = ss.state_summary_of_table(spark, scratch).collect()[0]
    assert (row.lines, row.readable, row.unreadable, row.missing, row.min_rank) == (0, 0, 0, 0, None)


def test_paths_with_spaces_and_commas(spark, scratch):
    a, b = os.path.join(scratch, "root a"), os.path.join(scratch, "b+c")
    for folder, name in ((a, "my dump.txt"), (b, "100%.txt")):
        os.makedirs(folder)
        with open(os.path.join(folder, name), "w") as f:
            f.write("x\ny\n")
    got = _rows(scan_page_lines(spark, f"{a},{b}", roots=[a, b]))
    assert got == [("100%.txt", 1, "x"), ("100%.txt", 2, "y"), ("my dump.txt", 1, "x"), ("my dump.txt", 2, "y")]
    assert input_paths("d/{a,b}/*,e") == ["d/{a,b}/*", "e"]


def test_saved_graph_then_continue_equals_rank(spark, scratch):
    src = os.path.join(scratch, "dump")
    os.makedirs(src)
    with open(os.path.join(src, "part.txt"), "w") as f:
        f.write("\n".join(FIVE_PAGES) + "\n")
    graph = saved_graph(spark, src, os.path.join(scratch, "graph"))
    assert {r.rank for r in graph.collect()} == {0.2}
    ranked = dict(continue_state(spark.read.text(os.path.join(scratch, "graph"))).ranking().collect())
    direct = dict(rank_corpus(spark, src, os.path.join(scratch, "out")).ranking().collect())
    assert ranked.keys() == direct.keys() == EXPECTED.keys()
    assert all(math.isclose(ranked[t], direct[t], rel_tol=1e-12) for t in ranked)


def test_reports_parse_the_dump_once(spark, data_dir):
    from linkrank.plans import dump_reports

    plan = dump_reports.profile_of_dump(spark, os.path.join(data_dir, "sf0.001"))
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("Relation [") == 1  # the line counts; link statistics read the saved page graph


def test_settled_ranks(spark, scratch):
    from linkrank.plans.dump_reports import settled_ranking_of_dump

    lines = [(i, "f", None, t) for i, t in enumerate(FIVE_PAGES)]
    table = spark.createDataFrame(lines, "line_id long, file_path string, file_time timestamp, value string")
    table.write.parquet(os.path.join(scratch, "dump_lines.parquet"))
    rows = settled_ranking_of_dump(spark, scratch).collect()
    assert len({r.steps for r in rows}) == 1 and rows[0].steps > 10
    assert all(math.isclose(r.rank_ten, EXPECTED[r.title][4], rel_tol=1e-9) for r in rows)
    rank = {r.title: r.rank for r in rows}
    for title, inbound in {
        "A": rank["C"] / 3 + rank["E"], "B": rank["A"] / 2, "C": rank["A"] / 4 + rank["B"] + rank["C"] / 3, "E": 0.0,
    }.items():
        assert math.isclose(rank[title], 0.15 + 0.85 * inbound, rel_tol=2e-4)
