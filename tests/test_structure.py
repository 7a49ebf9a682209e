"""Parts of a link graph and related pages, against plain searches on small graphs."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from linkrank.operators.related import related_pages
from linkrank.operators.structure import link_structure


def _frame(spark, pages):
    return spark.createDataFrame(list(pages.items()), "title string, links array<string>").repartition(3)


def _reached(pages):
    found = {}
    for title in pages:
        seen, edge = {title}, {title}
        while edge:
            edge = {link for page in edge for link in pages[page] if link in pages} - seen
            seen |= edge
        found[title] = seen
    return found


def _structure(pages):
    reached = _reached(pages)
    members = {t: {u for u in reached[t] if t in reached[u]} for t in pages}
    core = min(members.values(), key=lambda m: (-len(m), min(m)))
    one = min(core)
    part = {
        t: "core" if t in core else "in" if one in reached[t] else "out" if t in reached[one] else "rest" for t in pages
    }
    return {t: (min(members[t]), len(members[t]), part[t]) for t in pages}


def _wiki(seed):
    r = random.Random(seed)
    titles = [f"P{i}" for i in range(70)]
    pages = {t: [r.choice([*titles, "Nowhere", t]) for _ in range(r.choice([0, 1, 1, 2]))] for t in titles}
    # Rings that lead on to each other, beside everything else, and a page apart.
    for ring in range(4):
        for i in range(3):
            pages[f"R{ring}{i}"] = [f"R{ring}{(i + 1) % 3}", f"R{ring + 1}{i}"]
    return pages | {"": [""], "Ü": ["P1", "P1"]}


@pytest.mark.parametrize("pages", [
    _wiki(3),
    {"b": ["c"], "c": ["b"], "a": ["b"], "d": [], "e": ["f"], "f": ["e"]},
    {"b": ["a"], "a": [], "c": ["b", "b"]},
], ids=["random", "equal parts", "no cycle"])
def test_parts_equal_a_plain_search(spark, pages):
    want = _structure(pages)
    rows = link_structure(_frame(spark, pages)).collect()
    assert len(rows) == len(pages)
    assert {r.title: (r.component, r.size, r.part) for r in rows} == want
    turned = {t: [u for u in pages if t in pages[u]] for t in pages}
    swapped = {"in": "out", "out": "in"}
    rows = link_structure(_frame(spark, turned)).collect()
    assert {r.title: (r.component, r.size, swapped.get(r.part, r.part)) for r in rows} == want


def test_a_graph_without_pages_has_no_parts(spark):
    assert link_structure(_frame(spark, {"a": []}).limit(0)).collect() == []


def _related(pages):
    linkers = {t: {u for u in pages if t in pages[u]} for t in pages}
    found = {}
    for a, b in combinations(sorted(pages), 2):
        shared, either = len(linkers[a] & linkers[b]), len(linkers[a] | linkers[b])
        if shared > 1 and shared / either >= 0.2:
            found[a, b] = (shared, shared / either)
    return found


def test_related_pages_equal_all_pairs(spark):
    r = random.Random(4)
    titles = [f"P{i:03}" for i in range(150)]
    pages = {t: r.choices(titles[:40], k=5) + r.choices([*titles, "Nowhere", "", t], k=4) for t in titles}
    pages |= {"": ["P001", "P002", "P001"], "Index": titles}
    got = related_pages(_frame(spark, pages), kept=200).collect()
    want = _related(pages)
    assert len(got) == len(want) > 50
    assert {(r.page_a, r.page_b): (r.shared, r.similarity) for r in got} == want
    # Choosing among linkers may miss a few pairs of often linked pages, but adds none and changes no figure.
    some = {(r.page_a, r.page_b): (r.shared, r.similarity) for r in related_pages(_frame(spark, pages), kept=32).collect()}
    assert some.items() <= want.items() and len(some) >= 0.95 * len(want)
