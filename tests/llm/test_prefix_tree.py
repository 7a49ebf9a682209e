"""The tree of conversation beginnings against one built turn by turn in plain Python."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from linkrank.llm import prefix_tree

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = ["conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def _plain_tree(rows):
    """Columns of each node by the turns that lead to it."""
    conversations = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            conversations[conv].append((-1 if turn is None else turn, role or "", text or ""))
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        turns = [t[1:] for t in sorted(turns, key=lambda t: t[0])]
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        own = (len(convs) - 1) * len(WORD.findall(node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += own
    return sorted(
        (len(node), convs[0], members[node[:-1]][0] if node else -1, len(convs), children[node], leaves[node], saved[node])
        for node, convs in members.items()
    )


@pytest.fixture(scope="module")
def talks():
    """Made-up chat turns: many shared openings, one long conversation, and odd rows."""
    r = random.Random(3)
    rows = []
    for conv in range(60):
        for turn in range(r.choice([1, 2, 4, 7])):
            rows.append((conv, turn, "user", r.choice(["yes", "no\tplease", "go on then"]), "extra", 1))
    rows += [(70, turn, "bot", f"line {turn}", None, 2) for turn in range(45)]
    rows += [(71, turn, "bot", f"line {turn}", None, 2) for turn in range(44)]
    rows += [(80, None, None, None, None, 3), (81, None, "", "", None, 3), (82, 4, "", None, None, 3)]
    rows += [(83, 0, "user", "yes", None, 3)] * 3 + [(None, 0, "user", "nobody's", None, 3)]
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, place string, path_a long"
    ).repartition(3)


@pytest.mark.parametrize("block", [100_000, 4])
def test_equals_plain_tree(spark, talks, monkeypatch, block):
    monkeypatch.setattr(prefix_tree, "BLOCK", block)
    nodes = prefix_tree.conversation_tree(_frame(spark, talks)).collect()
    got = sorted((n.depth, *(-1 if n[c] is None else n[c] for c in COLUMNS)) for n in nodes)
    assert got == _plain_tree(talks)
    arcs = sorted(place for n in nodes for place in (n.enter, n.leave))
    assert arcs == list(range(2 * len(nodes)))
    inside = {n: [m for m in nodes if n.enter <= m.enter and m.leave <= n.leave] for n in nodes}
    assert all(sum(not m.n_children for m in below) == n.n_leaves for n, below in inside.items())


def test_conversations_without_turns_end_at_the_root(spark, talks):
    paths = prefix_tree.turn_paths(prefix_tree.ordered_turns(_frame(spark, talks).filter("conv_id < 3")))
    members = spark.createDataFrame([(i,) for i in (0, 1, 2, 2, 900, -5)], "conv_id long")
    root = prefix_tree.prefix_tree(paths, members).filter("depth = 0").collect()
    assert [(n.conv_id, n.n_convs, n.parent_conv_id) for n in root] == [(-5, 5, None)]
    ends = {row.conv_id: row.path_a for row in prefix_tree.path_ends(paths, members).collect()}
    assert set(ends) == {0, 1, 2, 900, -5} and ends[900] == ends[-5] == 0 and ends[0] != 0


def test_empty_table(spark, talks):
    assert prefix_tree.conversation_tree(_frame(spark, talks).limit(0)).collect() == []


@pytest.mark.parametrize("most_posts", [1, 7, 100_000])
def test_ranks_a_list_in_any_order(spark, most_posts):
    order = random.Random(1).sample(range(10**9), 300)
    weights = [random.Random(i).randrange(-5, 50) for i in order]
    rows = list(zip(order, order[1:] + [None], weights))
    arcs = spark.createDataFrame(rows, "arc long, next long, weight long").repartition(3)
    got = {r.arc: (r.arcs, r.weight) for r in prefix_tree.rank_tour(arcs, 2, most_posts).collect()}
    assert got == {arc: (300 - i, sum(weights[i:])) for i, arc in enumerate(order)}
