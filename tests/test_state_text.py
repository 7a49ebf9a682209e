"""Saved-state and ranking text: parsing, writing and reading back."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from linkrank.sources.graph_state import classify_state_lines, parse_state_lines, read_graph_state
from linkrank.sources.text_sinks import graph_state_lines, write_graph_state, write_ranking

FILE_CASES = [
    ("A<#B&&C\t0.5", "A", ["B", "C"], 0.5),
    ("B\t4.1203131437989287E-4", "B", [], 1 / 2427),
    ("C<#A\toops", "C", ["A"], None),
    ("D<#A", "D", ["A"], None),
    ("E<#A&&\t0.25", "E", ["A"], 0.25),
    ("F<#&&\t0.25", "F", [], 0.25),
    ("G\t  0.75 ", "G", [], 0.75),
    ("H\tNaN", "H", [], None),
    ("I\t1,5", "I", [], None),
    ("J\t", "J", [], None),
    ("K<#&&a&&\t-1e3", "K", ["", "a"], -1000.0),
    ("L\t1e999", "L", [], None),
    ("M<#x<#y&&z\t1\textra", "M", ["x"], 1.0),
]


def test_parse_cases(spark):
    df = spark.createDataFrame([(v,) for v, *_ in FILE_CASES], "value string")
    got = {r.title: (list(r.links), r.rank) for r in parse_state_lines(df).collect()}
    for _, title, links, rank in FILE_CASES:
        g_links, g_rank = got[title]
        assert g_links == links, title
        if rank is None:
            assert g_rank is None, title
        else:
            assert math.isclose(g_rank, rank, rel_tol=0, abs_tol=0) or g_rank == rank, title


def test_quarantine_reasons(spark):
    values = ["A<#B\t0.5", "B<#C", "C\toops", "D<#x&&\t0.1", "E<#&&\t0.2", "F<#\t0.3", "G<#a&&&&b\t1"]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = {r.value: r.reason for r in classify_state_lines(df).collect()}
    assert got == {
        "A<#B\t0.5": None,
        "B<#C": "no_rank",
        "C\toops": "bad_rank",
        "D<#x&&\t0.1": "empty_link",
        "E<#&&\t0.2": "empty_link",
        "F<#\t0.3": None,
        "G<#a&&&&b\t1": "empty_link",
    }


def test_graph_state_round_trip(spark, scratch):
    # Made-up pages, including titles and links the text form cannot hold.
    rows = [
        ("plain", ["a", "b", "a"], 0.25),
        ("no links", [], 4.1203131437989287e-4),
        ("null rank", ["x"], None),
        (' "quoted" ', ["", "y"], 1.0 / 3.0),
        ("tab\there", ["a"], 1.0),
        ("mark<#here", ["a"], 1.0),
        ("bad link", ["a&&b"], 1.0),
        ("empty last", ["a", ""], 1.0),
    ]
    graph = spark.createDataFrame(rows, "title string, links array<string>, rank double")
    out = os.path.join(scratch, "state")
    written = write_graph_state(graph, out)
    assert sorted(r.title for r in written.collect()) == sorted(['plain', 'no links', 'null rank', ' "quoted" '])
    back = {r.title: (list(r.links), r.rank) for r in read_graph_state(spark, out).collect()}
    for title, links, rank in rows[:4]:
        assert back[title] == (links, rank)
    quarantined = spark.read.parquet(out + "_quarantine")
    assert sorted(r.title for r in quarantined.collect()) == ["bad link", "empty last", "mark<#here", "tab\there"]
    with pytest.raises(Exception):
        write_graph_state(graph, out)


def test_ranking_file_sorted_and_exact(spark, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = [(f"p{i:04d}", float(i % 37) / 7.0) for i in range(500)] + [
            (' "q" ', 0.5), ("tie b", 2.0), ("tie a", 2.0), ("nul", None), ("bad\ttitle", 3.0)
        ]
        ranking = spark.createDataFrame(rows, "title string, rank double").repartition(7)
        out = os.path.join(scratch, "ranking")
        write_ranking(ranking, out)
        parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
        assert len(parts) > 1
        lines = []
        for p in parts:
            with open(os.path.join(out, p), encoding="utf-8") as fh:
                lines.extend(fh.read().split("\n")[:-1])
        assert len(lines) == len(rows) - 1
        parsed = [(line.split("\t")[0], float(line.split("\t")[1]) if "\t" in line else None) for line in lines]
        expected = sorted(
            [r for r in rows if "\t" not in r[0]],
            key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0].encode("utf-8")),
        )
        assert parsed == expected
        assert ' "q" \t0.5' in lines
        assert spark.read.parquet(out + "_quarantine").count() == 1
        with pytest.raises(Exception):
            write_ranking(ranking, out)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_state_lines_are_text(spark):
    graph = spark.createDataFrame([("A", ["B", "C"], 0.5), ("B", [], 0.1)], "title string, links array<string>, rank double")
    got = {r.title: r.value for r in graph_state_lines(graph).collect()}
    assert got == {"A": "A<#B&&C\t0.5", "B": "B\t0.1"}
    assert graph_state_lines(graph).where(F.col("value").contains("\n")).count() == 0
