"""Laws of the rank steps, checked on a generated graph with odd rows."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from linkrank.operators import rank as rk
from linkrank.operators.graph import initial_ranks


def _graph(spark, n=300, seed=7, leaks=True):
    rnd = random.Random(seed)
    titles = [f"T{i}" for i in range(n)] + ["", "Ünïcode", "tab\tin"]
    rows = []
    for t in titles:
        k = rnd.choice([0, 1, 2, 3, 5, 8, 40])
        links = [rnd.choice(titles) for _ in range(k)]
        if leaks and rnd.random() < 0.2:
            links.append("Missing " + str(rnd.randint(0, 5)))
        rank = None if rnd.random() < 0.05 else rnd.random() * 3
        rows.append((t, links, rank))
    if not leaks:
        rows = [(t, lk or [t], r if r is not None else 1.0) for t, lk, r in rows]
    return spark.createDataFrame(rows, "title string, links array<string>, rank double")


def test_page_set_kept_and_floor(spark):
    g = _graph(spark)
    out = rk.pagerank(g)
    assert sorted(r.title for r in out.collect()) == sorted(r.title for r in g.collect())
    assert out.where(F.col("rank") < 0.15).count() == 0
    step = rk.pagerank_step(g)
    assert step.where(F.col("rank") < 0.15).count() == 0


def test_totals_law_without_leaks(spark):
    g = _graph(spark, leaks=False)
    hist = rk.rank_history(g).groupBy("step").agg(F.sum("rank").alias("total"), F.count("rank").alias("pages"))
    totals = {r.step: (r.total, r.pages) for r in hist.collect()}
    for k in range(1, 11):
        total, pages = totals[k]
        assert math.isclose(total, 0.15 * pages + 0.85 * totals[k - 1][0], rel_tol=1e-9)


def test_four_then_six_equals_ten(spark):
    g = _graph(spark)
    ten = dict(rk.pagerank(g, iterations=10).collect())
    four = rk.pagerank(g, iterations=4)
    again = g.select("title", "links").join(four, "title")
    six = dict(rk.pagerank(again, iterations=6).collect())
    for t in ten:
        assert math.isclose(ten[t], six[t], rel_tol=1e-12)


@pytest.mark.parametrize("partitions", [1, 3])
def test_partitioning_changes_nothing(spark, partitions):
    g = _graph(spark)
    base = dict(rk.pagerank(g).collect())
    loop = rk.RankLoop(g.select("title", "links").repartition(partitions), salt_chunk=2, partitions=partitions + 2)
    state = loop.run(loop.start(ranks=g.select("title", "rank")), 10)
    other = dict(state.select("title", "rank").collect())
    for t in base:
        assert math.isclose(base[t], other[t], rel_tol=1e-9)


def test_single_steps_match_loop(spark):
    """The plain one-step composition and the prepared loop agree."""
    g = _graph(spark)
    one = dict(rk.pagerank_step(g).select("title", "rank").collect())
    loop = dict(rk.pagerank(g, iterations=1).collect())
    for t in one:
        assert math.isclose(one[t], loop[t], rel_tol=1e-12)


def test_seed_is_one_over_n(spark):
    g = _graph(spark)
    n = g.count()
    assert {r.rank for r in initial_ranks(g).collect()} == {1.0 / n}


def test_shuffle_partitions_change_nothing(spark):
    g = _graph(spark)
    few = dict(rk.pagerank(g).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        many = dict(rk.pagerank(g).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert few.keys() == many.keys()
    for t in few:
        assert math.isclose(few[t], many[t], rel_tol=1e-12)
