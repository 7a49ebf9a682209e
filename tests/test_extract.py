"""Title and link extraction, including the corner cases of the markup."""

from __future__ import annotations

from line_frames import lines_df

from linkrank.operators.extract import extract_links, extract_titles, lines_without_title, parse_pages
from linkrank.plans.corpus import page_graph, record_count

CASES = [
    ("<title>T1</title>[[A|x]][[A#s]][[ a ]]", [("T1", ["A|x", "A#s", " a "])]),
    ("<title>T2</title>[[File:f|see [[A]] end]]", [("T2", ["File:f|see [[A"])]),
    ("<title>T3</title><title>T4</title>[[A]]", [("T3", ["A"]), ("T4", ["A"])]),
    ("<title>T5</title>[[]]", [("T5", [])]),
    ("<title>T6</title>[[A]][[]]", [("T6", ["A"])]),
    ("<title>T7</title>[[]][[A]]", [("T7", ["", "A"])]),
    ("<title>T8</title>[[A", [("T8", [])]),
    ("<title>R&amp;D</title><comment>[[A]]</comment>", [("R&amp;D", ["A"])]),
    ("<TITLE>X</TITLE>[[A]]", []),
    ("<title>T9</title>[[A&&B]]", [("T9", ["A&&B"])]),
    ("<title></title>", [("", [])]),
]


def test_parse_pages_cases(spark):
    for text, expected in CASES:
        rows = parse_pages(lines_df(spark, [text]), "pos").orderBy("n").collect()
        assert [(r.title, list(r.links)) for r in rows] == expected, text


def test_titles_numbered_per_line(spark):
    rows = extract_titles(lines_df(spark, ["<title>a</title><title>b</title>", "x", "<title></title>"]), "pos").collect()
    assert sorted((r.pos, r.n, r.title) for r in rows) == [(1, 1, "a"), (1, 2, "b"), (3, 1, "")]


def test_extract_links_keeps_every_body(spark):
    rows = extract_links(lines_df(spark, ["[[a]][[]] x [[b|c]][[]]", "no links", "[[open"]), "pos").collect()
    got = {r.pos: list(r.links) for r in rows}
    assert got == {1: ["a", "", "b|c", ""], 2: [], 3: []}


def test_duplicate_title_latest_wins_and_counts(spark):
    lines = lines_df(spark, ["<title>Dup</title>[[A]]", "<title>Dup</title>[[B]]", "<title>Other</title>"])
    graph = page_graph(lines, pos_col="pos")
    assert record_count(graph) == 3
    assert {r.title: list(r.links) for r in graph.collect()} == {"Dup": ["B"], "Other": []}


def test_lines_without_title(spark):
    lines = lines_df(spark, ["<TITLE>X</TITLE>[[A]][[]]", "<title>T</title>", "", "junk [[B]]"])
    rows = lines_without_title(lines).orderBy("pos").collect()
    assert [(r.pos, r.lost_links) for r in rows] == [(1, 2), (3, 0), (4, 1)]


def test_no_titles_gives_empty_result(spark):
    from linkrank.plans.corpus import rank_lines

    run = rank_lines(lines_df(spark, ["no title here", "[[A]]"]), pos_col="pos")
    assert run.ranking().count() == 0
