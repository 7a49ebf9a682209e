"""A page holding a third of all links, and a target receiving a third."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from linkrank.operators import rank as rk


def _skewed_graph(spark, pages=2000, hub_links=6000):
    # Made-up graph: "Hub" links to every page three times over (a third
    # of all links), every other page links to "Sink" and two neighbours.
    rows = [("Hub", [f"P{i % pages}" for i in range(hub_links)], 1.0), ("Sink", [], 1.0)]
    for i in range(pages):
        rows.append((f"P{i}", ["Sink", f"P{(i + 1) % pages}", f"P{(i * 7) % pages}", "Missing"], 1.0 / pages))
    return spark.createDataFrame(rows, "title string, links array<string>, rank double")


def test_hub_page_links_spread_over_partitions(spark):
    g = _skewed_graph(spark)
    loop = rk.RankLoop(g.select("title", "links"), salt_chunk=500, partitions=8)
    per_part = (
        loop.chunks.select(F.spark_partition_id().alias("p"), F.size("dsts").alias("n"))
        .groupBy("p")
        .agg(F.sum("n").alias("links"))
        .collect()
    )
    total = sum(r.links for r in per_part)
    assert total == 6000 + 3 * 2000
    # Unsalted, one partition would hold the hub's 6,000 links on top of its
    # share of the rest; salted, no partition holds much more than an eighth.
    assert max(r.links for r in per_part) < 0.25 * total
    hub_chunks = loop.chunks.where(F.col("src") == "Hub").count()
    assert hub_chunks == 12
    loop.release()


def test_skewed_ranks_match_unsalted(spark):
    g = _skewed_graph(spark)
    plain = dict(rk.pagerank(g, salt_chunk=1_000_000).collect())
    salted = dict(rk.pagerank(g, salt_chunk=500).collect())
    one_step = dict(rk.pagerank_step(g).select("title", "rank").collect())
    first = dict(rk.pagerank(g, iterations=1, salt_chunk=7).collect())
    assert plain.keys() == salted.keys()
    for t in plain:
        assert math.isclose(plain[t], salted[t], rel_tol=1e-12)
        assert math.isclose(one_step[t], first[t], rel_tol=1e-12)
    assert plain["Sink"] > plain["P1"]
