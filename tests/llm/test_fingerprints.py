"""Order min-hash against a plain version, and how it reacts to edits."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from linkrank.llm.fingerprints import fingerprint, likeness


def _likeness(spark, pairs):
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    found = rows.select("i", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("x"))
    return [r.x for r in found.orderBy("i").collect()]


def _words(r, n):
    return [f"w{r.randrange(5000)}" for _ in range(n)]


def _units(words):
    """Three-word runs with their occurrence numbers, in text order."""
    seen, units = {}, []
    for i in range(len(words) - 2):
        run = tuple(words[i : i + 3])
        seen[run] = seen.get(run, -1) + 1
        units.append((run, seen[run]))
    return units


def test_estimates_shared_pairs_in_order(spark):
    """Two texts agree in a slot about as often as the two least of all their units are common and in one order."""
    r = random.Random(4)
    pairs, expected = [], []
    for changed in (0, 20, 60, 150, 400):
        for _ in range(12):
            a = _words(r, 400)
            b = a.copy()
            b[:changed] = _words(r, changed)
            pairs.append((" ".join(a), " ".join(b)))
            common = len(set(_units(a)) & set(_units(b))) / len(set(_units(a)) | set(_units(b)))
            expected.append(common**2)
    got = _likeness(spark, pairs)
    for i in range(0, len(got), 12):
        assert sum(got[i : i + 12]) / 12 == pytest.approx(sum(expected[i : i + 12]) / 12, abs=0.06)


def test_moved_text_counts_as_changed(spark):
    words = _words(random.Random(2), 600)
    moved, once = " ".join(words[300:] + words[:300]), " ".join(words)
    same, shuffled = _likeness(spark, [(once, once), (once, moved)])
    # Nearly all runs are common, but about half of the pairs stand in the other order.
    assert same == 1 and 0.3 < shuffled < 0.7


def test_repeats_are_units_of_their_own(spark):
    once = _words(random.Random(6), 200)
    assert _likeness(spark, [(" ".join(once), " ".join(once * 3))])[0] < 0.4
    assert _likeness(spark, [("na " * 5000, "na " * 4900)])[0] > 0.85


def test_odd_texts(spark):
    texts = [None, "", " \n\t", "one", "one two", "one  two\n", "ein Wörtchen 中文 😀 mehr", "ab" * 300_000]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "i int, text string, fingerprint string")
    got = {r.i: r.f for r in rows.select("i", fingerprint(F.col("text")).alias("f")).collect()}
    assert got[0] == got[1] == got[2] == " ".join(["-"] * 64)
    assert got[4] == got[5] and len({got[i] for i in (0, 3, 4, 6, 7)}) == 5
    assert all(len(f.split(" ")) == 64 for f in got.values())
    assert _likeness(spark, [(None, ""), ("", "one"), ("one", "one")]) == [1, 0, 1]
