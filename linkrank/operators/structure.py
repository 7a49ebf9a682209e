"""How the pages of a link graph hang together: parts that reach each other, and what leads to the largest one.

Pages are numbered once, and all rounds work on pairs of numbers.  A round sends one number along the links of the pages
that changed in the round before, and combines what a page receives before it is shuffled.  The number of rounds grows
with the longest shortest way through the graph, which is short in a wiki.
"""

from __future__ import annotations

import random
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.checkpoint import reliable_checkpoint


def reversed_edges(edges: DataFrame) -> DataFrame:
    """``edges`` (``src, dst``) pointing the other way."""
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def flood(edges: DataFrame, start: DataFrame) -> DataFrame:
    """The least colour that reaches each node from ``start`` (``node, colour``) along ``edges`` (``src, dst``).

    Returns ``node, colour`` for every node that anything reaches, those of ``start`` included.
    """
    state = reliable_checkpoint(start.select("node", "colour", F.lit(True).alias("fresh")))
    while state.where("fresh").limit(1).count():
        senders = state.where("fresh").select(F.col("node").alias("src"), "colour")
        sent = edges.join(senders, "src").select(F.col("dst").alias("node"), "colour", F.lit(None).cast("long").alias("had"))
        held = state.select("node", "colour", F.col("colour").alias("had"))
        least = held.union(sent).groupBy("node").agg(F.min("colour").alias("colour"), F.min("had").alias("had"))
        state = reliable_checkpoint(least.select("node", "colour", F.expr("had is null or colour < had").alias("fresh")))
    return state.select("node", "colour")


def without_loose_ends(edges: DataFrame) -> DataFrame:
    """``edges`` without most of those on no cycle: nothing leads to their source, or nothing leads on.

    Each round takes off the outermost layer; it ends when a round removes less than a tenth.
    """
    edges = reliable_checkpoint(edges)
    before, now = None, edges.count()
    while now and (before is None or now < 0.9 * before):
        led_to = edges.select(F.col("dst").alias("src")).distinct()
        leading_on = edges.select(F.col("src").alias("dst")).distinct()
        edges = reliable_checkpoint(
            edges.join(led_to, "src", "left_semi").join(leading_on, "dst", "left_semi").select("src", "dst")
        )
        before, now = now, edges.count()
    return edges


def strong_components(edges: DataFrame) -> DataFrame:
    """Nodes that reach each other along ``edges`` (``src long, dst long``) share a component: ``node, component``.

    Every node takes the least colour that reaches it.  The nodes that can reach the one their colour came from, without
    leaving the colour, are a component.  What is left, links inside one colour, goes through the same again, with
    colours in another order so that no arrangement of pages takes many turns.  Nodes that are missing in the result are
    components of their own.
    """
    order = random.Random(1)
    found = [edges.select(F.col("src").alias("node"), F.col("src").alias("component")).limit(0)]
    edges = without_loose_ends(edges)
    while edges.limit(1).count():
        mask = F.lit(order.getrandbits(62))
        nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
        colours = flood(edges, nodes.select("node", F.col("node").bitwiseXOR(mask).alias("colour")))
        inside = reliable_checkpoint(
            edges.join(colours.select(F.col("node").alias("src"), "colour"), "src")
            .join(colours.select(F.col("node").alias("dst"), "colour"), ["dst", "colour"])
            .select("src", "dst")
        )
        origins = colours.where(F.col("node").bitwiseXOR(mask) == F.col("colour"))
        part = flood(reversed_edges(inside), origins)
        found.append(part.select("node", F.col("colour").bitwiseXOR(mask).alias("component")))
        done = part.select(F.col("node").alias("src"))
        left = inside.join(done, "src", "left_anti").join(done.withColumnRenamed("src", "dst"), "dst", "left_anti")
        edges = without_loose_ends(left.select("src", "dst"))
    return reduce(DataFrame.union, found)


def link_structure(graph: DataFrame) -> DataFrame:
    """The part of the wiki that each page of ``graph`` (``title, links``) is in: ``title, component, size, part``.

    Pages that reach each other over any number of links share a component, named by its smallest title; ``size`` counts
    its pages.  The core is the largest component (of equal ones, that with the smallest name).  ``part`` is ``core``,
    ``in`` for pages that lead to the core, ``out`` for pages that it leads to, or ``rest``.  Links to missing pages,
    repeated links and links of a page to itself make no difference.
    """
    pages = reliable_checkpoint(graph.select("title", F.monotonically_increasing_id().alias("node")))
    named = graph.select("title", F.explode(F.array_distinct("links")).alias("link"))
    edges = reliable_checkpoint(
        named.join(pages.select("title", F.col("node").alias("src")), "title")
        .join(pages.select(F.col("title").alias("link"), F.col("node").alias("dst")), "link")
        .where("src != dst")
        .select("src", "dst")
    )
    members = reliable_checkpoint(
        pages.join(strong_components(edges), "node", "left").select(
            "node", "title", F.coalesce("component", "node").alias("id")
        )
    )
    components = members.groupBy("id").agg(F.min("title").alias("component"), F.count(F.lit(1)).alias("size"))
    components = reliable_checkpoint(components)
    core = components.orderBy(F.desc("size"), "component").first()
    in_core = F.col("id") == F.lit(core.id if core else None)
    start = members.where(in_core).select("node", F.lit(0).cast("long").alias("colour"))
    after = flood(edges, start).select("node", F.lit(True).alias("after"))
    before = flood(reversed_edges(edges), start).select("node", F.lit(True).alias("before"))
    part = F.when(in_core, "core").when(F.col("before"), "in").when(F.col("after"), "out").otherwise("rest")
    return (
        members.join(components, "id")
        .join(after, "node", "left")
        .join(before, "node", "left")
        .select("title", "component", "size", part.alias("part"))
    )
