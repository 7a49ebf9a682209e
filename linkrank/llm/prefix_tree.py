"""The tree of conversation beginnings: which conversations start alike, and how many tokens sharing them saves.

A node stands for one sequence of first turns, and every conversation that starts so is a member.  Totals over subtrees
come from an Euler tour.  Each node has an arc that enters it and one that leaves it, strung into one list; ranking that
list gives every arc its place and the sums of all weights behind it, and a subtree's total is the difference between
the sums at its node's two arcs.  No step walks the tree level by level, so a conversation of a million turns takes
hardly more rounds than one of ten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.operators.checkpoint import reliable_checkpoint
from linkrank.operators.order import with_position

#: Rows of one hot key that a single task handles.
BLOCK = 100_000
WORD = r"[^\x20\x09-\x0D]+"


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Number the turns of ``conversations`` (``conv_id, turn, role, text``): ``conv_id, place, a, b, words``.

    ``place`` counts from 0 by ``turn``, null first; turns with the same number follow each other in the order of their
    hashes.  ``a`` and ``b`` are two hashes of role and text, null counting as empty, and ``words`` counts the text's
    words.  Rows with a null ``conv_id`` are ignored; repeated rows are turns of their own.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        "turn",
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), role, text).alias("b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
        F.monotonically_increasing_id().alias("row"),
    )
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("a"), F.col("b"), F.col("row")]
    placed = with_position(turns, order).withColumn("block", F.floor(F.col("pos") / BLOCK))
    starts = placed.groupBy("conv_id").agg(F.min("pos").alias("first"), F.max("pos").alias("last"))
    return placed.join(_over_blocks(starts), ["conv_id", "block"]).select(
        "conv_id", (F.col("pos") - F.col("first")).alias("place"), "a", "b", "words"
    )


def _over_blocks(runs: DataFrame) -> DataFrame:
    """One row for each block of positions that a run from ``first`` to ``last`` touches."""
    blocks = F.sequence(F.floor(F.col("first") / BLOCK), F.floor(F.col("last") / BLOCK))
    return runs.withColumn("block", F.explode(blocks))


def turn_paths(turns: DataFrame) -> DataFrame:
    """Name every beginning of a conversation: ``conv_id, depth, path_a, path_b, up_a, up_b, words``.

    ``turns`` is as ``ordered_turns`` returns it.  Row ``depth`` of a conversation stands for its first ``depth`` turns;
    equal beginnings have equal paths in all conversations.  A path is the exclusive or of its turns' hashes, each
    mixed with its place; ``up`` is the path of the beginning that is one turn shorter.
    """
    rows = turns.select(
        "conv_id",
        "place",
        F.floor(F.col("place") / BLOCK).alias("block"),
        F.xxhash64("place", "a", "b").alias("a"),
        F.xxhash64("b", "place", "a").alias("b"),
        "words",
    )
    inside = Window.partitionBy("conv_id", "block").orderBy("place")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        rows.groupBy("conv_id", "block")
        .agg(F.bit_xor("a").alias("all_a"), F.bit_xor("b").alias("all_b"))
        .select(
            "conv_id",
            "block",
            F.coalesce(F.bit_xor("all_a").over(earlier), F.lit(0)).alias("before_a"),
            F.coalesce(F.bit_xor("all_b").over(earlier), F.lit(0)).alias("before_b"),
        )
    )
    path = {x: F.col(f"so_far_{x}").bitwiseXOR(F.col(f"before_{x}")) for x in "ab"}
    return reliable_checkpoint(
        rows.withColumn("so_far_a", F.bit_xor("a").over(inside))
        .withColumn("so_far_b", F.bit_xor("b").over(inside))
        .join(before, ["conv_id", "block"])
        .select(
            "conv_id",
            (F.col("place") + 1).alias("depth"),
            *[path[x].alias(f"path_{x}") for x in "ab"],
            *[path[x].bitwiseXOR(F.col(x)).alias(f"up_{x}") for x in "ab"],
            "words",
        )
    )


def path_ends(paths: DataFrame, members: DataFrame) -> DataFrame:
    """The node at which each conversation of ``members`` (``conv_id``) ends: ``conv_id, path_a, path_b``.

    Those without turns end at the root, whose path is 0, 0.
    """
    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "path_a", "path_b")).alias("last"))
    return members.select("conv_id").distinct().join(last, "conv_id", "left").select(
        "conv_id", *[F.coalesce(f"last.path_{x}", F.lit(0)).alias(f"path_{x}") for x in "ab"]
    )


def prefix_tree(paths: DataFrame, members: DataFrame) -> DataFrame:
    """All nodes of the tree over ``paths`` (from ``turn_paths``), whose root holds all of ``members`` (``conv_id``).

    Columns: ``conv_id``, the smallest member; ``depth``, the number of turns; ``parent_conv_id``; ``n_convs``;
    ``n_children``; ``n_leaves`` (nodes without children) and ``saved_tokens`` of the subtree, a node saving the words
    of its last turn for each member but one; ``enter`` and ``leave``, the places of the node's arcs in the tour, which
    enclose those of its subtree; and the node's ``path_a, path_b``.  Without members there is no node.
    """
    size = F.count(F.lit(1)).alias("n_convs")
    nodes = paths.groupBy("path_a", "path_b").agg(
        F.min("conv_id").alias("conv_id"), size, *[F.max(c).alias(c) for c in ("depth", "words", "up_a", "up_b")]
    )
    none = F.lit(None).cast("long")
    root = members.select("conv_id").distinct().agg(F.min("conv_id").alias("conv_id"), size).filter("n_convs > 0")
    root = root.select(
        F.lit(0).cast("long").alias("path_a"), F.lit(0).cast("long").alias("path_b"), "conv_id", "n_convs",
        F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"), none.alias("up_a"), none.alias("up_b"),
    )
    order = [F.col("up_a").asc_nulls_first(), F.col("up_b"), F.col("conv_id")]
    # Children of one parent get consecutive ids, in order of their smallest members; the root's id is 1.
    nodes = with_position(nodes.unionByName(root), order, "id").withColumn("block", F.floor(F.col("id") / BLOCK))
    runs = nodes.filter("depth > 0").groupBy("up_a", "up_b").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    runs = runs.withColumnsRenamed({"up_a": "path_a", "up_b": "path_b"})
    parents = nodes.join(runs, ["path_a", "path_b"]).select(
        F.col("path_a").alias("up_a"), F.col("path_b").alias("up_b"), F.col("id").alias("parent"),
        F.col("conv_id").alias("parent_conv_id"), "first", "last",
    )
    tree = reliable_checkpoint(
        nodes.join(_over_blocks(parents).drop("first"), ["up_a", "up_b", "block"], "left")
        .drop("up_a", "up_b", "block")
        .withColumnRenamed("last", "last_sibling")
        .join(runs, ["path_a", "path_b"], "left")
    )
    behind = rank_tour(_tour(tree))
    node = F.shiftright("arc", 1)
    at_enter = F.col("arc") % 2 == 0
    totals = behind.groupBy(node.alias("id")).agg(
        *[F.sum(F.when(at_enter, F.col(c)).otherwise(-F.col(c))).alias(c) for c in ("n_leaves", "saved_tokens")],
        F.max(F.when(at_enter, F.col("arcs"))).alias("enter"),
        F.max(F.when(~at_enter, F.col("arcs"))).alias("leave"),
    )
    longest = 2 * tree.count()
    return tree.join(totals, "id").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce(F.col("last") - F.col("first") + 1, F.lit(0)).alias("n_children"),
        "n_leaves",
        "saved_tokens",
        *[(F.lit(longest) - F.col(c)).alias(c) for c in ("enter", "leave")],
        "path_a",
        "path_b",
    )


def _tour(tree: DataFrame) -> DataFrame:
    """The tour's arcs ``arc, next, n_leaves, saved_tokens``: 2 * id enters a node, 2 * id + 1 leaves it."""
    i, leaf = F.col("id"), F.col("first").isNull()

    def arc(number: Column, following: Column, leaves: Column, saved: Column) -> Column:
        sums = {"n_leaves": leaves, "saved_tokens": saved}
        return F.struct(
            number.alias("arc"), following.alias("next"), *[c.cast("long").alias(name) for name, c in sums.items()]
        )

    enter = arc(
        2 * i, F.when(leaf, 2 * i + 1).otherwise(2 * F.col("first")), leaf, (F.col("n_convs") - 1) * F.col("words")
    )
    leave = arc(
        2 * i + 1,
        F.when(i < F.col("last_sibling"), 2 * (i + 1)).otherwise(2 * F.col("parent") + 1),
        F.lit(0),
        F.lit(0),
    )
    return tree.select(F.inline(F.array(enter, leave)))


def rank_tour(arcs: DataFrame, least_gap: int = 8, most_posts: int = 100_000) -> DataFrame:
    """For each arc of one list, how many arcs follow from it on, and the sums of their weights.

    ``arcs`` has ``arc long``, ``next`` (null at the end) and weights; the result has ``arc, arcs`` and the sums under
    the weights' names, the arc's own included.  About ``most_posts`` arcs at most, chosen by hash, are posts.  Every
    arc doubles its jumps until it reaches a post or the end, which takes about the logarithm of the widest gap in
    rounds.  The posts alone, whose number is bounded, are then summed in order, and each arc adds its post's sums.
    """
    weights = [c for c in arcs.columns if c not in ("arc", "next")]
    sums = ["arcs", *weights]
    gap = max(least_gap, -(-arcs.count() // most_posts))

    def is_post(c: str) -> Column:
        return F.col(c).isNull() | (F.pmod(F.xxhash64(c), F.lit(gap)) == 0)

    state = arcs.select("arc", "next", F.lit(1).cast("long").alias("arcs"), *weights)
    while True:
        far = state.select(
            F.col("arc").alias("next"), F.col("next").alias("after"), *[F.col(c).alias(f"more_{c}") for c in sums]
        )
        jumped = state.filter(~is_post("next")).join(far, "next").select(
            "arc", F.col("after").alias("next"), *[(F.col(c) + F.col(f"more_{c}")).alias(c) for c in sums]
        )
        state = reliable_checkpoint(state.filter(is_post("next")).union(jumped))
        if not state.filter(~is_post("next")).limit(1).count():
            break
    posts = {row["arc"]: row for row in state.filter(is_post("arc")).collect()}
    before = {row["next"]: arc for arc, row in posts.items()}
    at, total, behind = before.get(None), [0] * len(sums), []
    while at is not None:
        total = [t + posts[at][c] for t, c in zip(total, sums)]
        behind.append((at, *total))
        at = before.get(at)
    found = arcs.sparkSession.createDataFrame(
        behind, "next long, " + ", ".join(f"more_{c} long" for c in sums)
    )
    return state.join(F.broadcast(found), "next", "left").select(
        "arc", *[(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in sums]
    )


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """The tree of all beginnings of ``conversations`` (``conv_id, turn, role, text``), as ``prefix_tree`` returns it."""
    return prefix_tree(turn_paths(ordered_turns(conversations)), conversations.filter("conv_id is not null"))
