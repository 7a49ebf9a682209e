"""The word index and the monthly rankings on a few made-up lines, worked out by hand."""

from __future__ import annotations

from datetime import date

import pytest

from linkrank.operators.history import monthly_graphs, rank_by_month
from linkrank.operators.search import word_index


def _line(title, time, links):
    return f"<title>{title}</title><timestamp>{time}</timestamp>" + "".join(f"[[{x}]]" for x in links)


LINES = [
    _line("A", "2026-01-31T23:59:59Z", ["B"]),
    _line("B", "2026-03-01T00:00:00Z", ["A", "C"]),
    _line("A", "2026-01-02T00:00:00Z", ["late line, early revision"]),
    _line("A", "2026-03-05T10:00:00Z", ["B", "B", ""]),
    _line("A", "2026-03-05T10:00:00Z", ["A", "B"]),
    _line("C", "2026-02-30T10:00:00Z", ["A"]),
    _line("C", "yesterday", ["A"]),
    "<title>C</title> no time [[A]]",
    "<timestamp>2026-02-01T00:00:00Z</timestamp> no title",
    _line("C", "2026-05-01T24:00:00Z", []) + "<timestamp>2026-05-01T00:00:00Z</timestamp>",
    _line("", "2026-06-30T00:00:00Z", ["", "A"]),
]
JANUARY, MARCH, JUNE = date(2026, 1, 1), date(2026, 3, 1), date(2026, 6, 1)


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(list(enumerate(LINES)), "line_id long, value string").repartition(3)


def test_pages_stand_as_last_revised(lines):
    got = {(r.month, r.title): (list(r.links), r.n) for r in monthly_graphs(lines).collect()}
    assert got == {
        (JANUARY, "A"): (["B"], 2),
        (MARCH, "A"): (["A", "B"], 5),
        (MARCH, "B"): (["A", "C"], 5),
        (JUNE, "A"): (["A", "B"], 6),
        (JUNE, "B"): (["A", "C"], 6),
        (JUNE, ""): (["", "A"], 6),
    }


def test_months_are_ranked_apart(lines):
    got = {(r.month, r.title): r["rank"] for r in rank_by_month(lines, iterations=1).collect()}
    assert got == pytest.approx({
        (JANUARY, "A"): 0.15,
        (MARCH, "A"): 0.15 + 0.85 * (0.1 + 0.1),
        (MARCH, "B"): 0.15 + 0.85 * 0.1,
        (JUNE, "A"): 0.15 + 0.85 * 3 / 12,
        (JUNE, "B"): 0.15 + 0.85 / 12,
        (JUNE, ""): 0.15 + 0.85 / 12,
    })


def test_no_lines_give_no_months(lines):
    assert rank_by_month(lines.limit(0)).collect() == []


def test_words_name_their_best_pages(spark):
    pages = spark.createDataFrame(
        [("Big City", "city, CITY! a_b 42"), ("É", "É a"), ("Town", None), ("a", "town"), ("z", "a")],
        "title string, text string",
    )
    ranks = spark.createDataFrame(
        [("Big City", 1.0), ("É", float("nan")), ("a", 2.0), ("Town", 2.0), ("Unheld", 9.0)], "title string, rank double"
    )
    got = {(r.word, r.place): (r.title, r["rank"], r.pages) for r in word_index(pages, ranks, k=3).collect()}
    assert got == {
        ("big", 1): ("Big City", 1.0, 1),
        ("city", 1): ("Big City", 1.0, 1),
        ("b", 1): ("Big City", 1.0, 1),
        ("42", 1): ("Big City", 1.0, 1),
        ("é", 1): ("É", None, 1),
        ("é", 1): ("É", None, 1),
        ("town", 1): ("Town", 2.0, 2),
        ("town", 2): ("a", 2.0, 2),
        ("a", 1): ("a", 2.0, 4),
        ("a", 2): ("Big City", 1.0, 4),
        ("a", 3): ("z", None, 4),
        ("z", 1): ("z", None, 1),
    }


def test_tasks_of_the_word_index_stay_small(spark):
    """Pages in one partition are dealt out by their words, and the index stays the same."""
    pages = spark.range(40).selectExpr("'P' || id AS title", "'a b c w' || id AS text").coalesce(1)
    ranks = spark.range(40).selectExpr("'P' || id AS title", "double(id) AS rank")
    dealt = word_index(pages, ranks, k=2, per_partition=8)
    assert "REPARTITION_BY_NUM" in dealt._jdf.queryExecution().executedPlan().toString()
    assert sorted(dealt.collect()) == sorted(word_index(pages, ranks, k=2).collect())
