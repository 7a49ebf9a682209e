"""Near-duplicate vectors: every pair of one label with at least a given cosine.

Vectors are scaled to length 1 and rotated to their principal axes.  Two that reach the threshold lie close together, so
their first coordinates do too: a grid over these says which cells can meet at all.  Cells are cut into tiles of bounded
size, and pairs of tiles are compared in separate tasks, leading dimensions first.  What the other dimensions can still
add is bounded by the lengths of the remaining parts; pairs that cannot reach the threshold are given up early.

Equal vectors are compared once.  A task returns one row per linked vector, never one per pair.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.components import connected_components, lowest_places
from linkrank.llm.vectors import is_whole, matrix, principal_axes, rotate
from linkrank.operators.checkpoint import reliable_checkpoint

#: How many of the leading coordinates the grid uses.
GRID = 2
_TILE = ["group", *[f"cell{i}" for i in range(GRID)], "part"]


def _rest(x: np.ndarray, at: int) -> np.ndarray:
    """Lengths of what follows place ``at``."""
    return np.linalg.norm(x[:, at:], axis=1)


def linked_pairs(
    a: np.ndarray, b: np.ndarray, axes: dict, threshold: float, stops=(8, 24)
) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of all pairs with a cosine of at least ``threshold``."""
    size_a, size_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    turned_a, turned_b = rotate(a / size_a[:, None], axes), rotate(b / size_b[:, None], axes)
    first = stops[0]
    sums = turned_a[:, :first] @ turned_b[:, :first].T
    i, j = np.nonzero(sums + np.outer(_rest(turned_a, first), _rest(turned_b, first)) >= threshold - 1e-9)
    sums = sums[i, j]
    for at, to in zip(stops, stops[1:]):
        sums = sums + np.einsum("ij,ij->i", turned_a[i, at:to], turned_b[j, at:to])
        keep = sums + _rest(turned_a, to)[i] * _rest(turned_b, to)[j] >= threshold - 1e-9
        i, j, sums = i[keep], j[keep], sums[keep]
    keep = np.einsum("ij,ij->i", a[i], b[j]) / (size_a[i] * size_b[j]) >= threshold
    return i[keep], j[keep]


def link_vectors(vectors: DataFrame, threshold: float = 0.98, tile_rows: int = 2048) -> DataFrame:
    """Links and component of every row of ``vectors`` (``vec_id, embedding, label``).

    Two vectors link if their labels are equal and their cosine is at least ``threshold``.  Returns ``vec_id, n_links``
    (other vectors linked directly), ``component_id`` (smallest id reachable by links, itself included) and ``kept``
    (whether that is its own).  Vectors that are null, empty, zero or hold null or non-finite components, and those with
    a null label, link with nothing.  Vectors of different lengths never link.  Repeated rows count as one vector.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label").distinct()
    filled = F.col("label").isNotNull() & is_whole(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    taking = rows.filter(filled & F.col("vec_id").isNotNull())
    # Equal vectors form one class; copies are combined before they are shuffled.
    classes = taking.groupBy("label", "embedding").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
    classes = reliable_checkpoint(classes.withColumn("id", F.monotonically_increasing_id()))
    axes = principal_axes(classes, "embedding")
    width = float(np.sqrt(2 - 2 * threshold)) + 1e-6  # unit vectors of this cosine are no farther apart

    def grid(batches):
        for batch in batches:
            cells = np.zeros((batch.num_rows, GRID), np.int32)
            sizes = np.diff(batch.column("embedding").offsets.to_numpy())
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                x = matrix(batch.column("embedding").take(pa.array(own)))
                turned = rotate(x / np.linalg.norm(x, axis=1, keepdims=True), axes)[:, :GRID]
                cells[own, : turned.shape[1]] = np.floor(turned / width)
            yield pa.record_batch([*batch.columns, *map(pa.array, cells.T)], [*batch.schema.names, *_TILE[1:-1]])

    group = F.struct(F.size("embedding").alias("size"), F.col("label"))
    points = classes.withColumn("group", F.xxhash64(group)).select("group", "id", "copies", "embedding")
    points = points.mapInArrow(
        grid, "group long, id long, copies long, embedding array<double>, " + ", ".join(f"{c} int" for c in _TILE[1:-1])
    )
    cell = _TILE[:-1]
    parts = reliable_checkpoint(points.groupBy(*cell).agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("parts")))
    points = points.join(parts, cell).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))

    # Each tile meets itself and every tile after it in the same cell or a neighbouring one.
    offsets = [o for o in product((-1, 0, 1), repeat=GRID) if o >= (0,) * GRID]
    near = parts
    for i in range(GRID):
        near = near.withColumnRenamed(f"cell{i}", f"other{i}")
    near = near.withColumnRenamed("parts", "other_parts").withColumn(
        "offset", F.explode(F.array(*[F.array(*map(F.lit, o)) for o in offsets]))
    )
    near = near.select(
        "group",
        "other_parts",
        *[(F.col(f"other{i}") - F.col("offset")[i]).alias(f"cell{i}") for i in range(GRID)],
        *[f"other{i}" for i in range(GRID)],
    )
    pairs = near.join(parts, cell)
    same = F.lit(True)
    for i in range(GRID):
        same &= F.col(f"cell{i}") == F.col(f"other{i}")
    pairs = (
        pairs.withColumn("same", same)
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn(
            "other", F.explode(F.sequence(F.when(F.col("same"), F.col("part")).otherwise(0), F.col("other_parts") - 1))
        )
        .withColumn("pair", F.xxhash64(*cell, "part", *[f"other{i}" for i in range(GRID)], "other"))
        .withColumn("self", F.col("same") & (F.col("part") == F.col("other")))
    )
    sides = pairs.select("pair", F.lit(0).alias("side"), "self", *_TILE).union(
        pairs.filter("not self").select(
            "pair", F.lit(1), "self", "group", *[F.col(f"other{i}") for i in range(GRID)], "other"
        )
    )

    def compare(table: pa.Table) -> pa.Table:
        side, ids = table.column("side").to_numpy(), table.column("id").to_numpy()
        copies, x = table.column("copies").to_numpy(), matrix(table.column("embedding"))
        alone = table.column("self")[0].as_py()
        a, b = np.flatnonzero(side == 0), np.flatnonzero(side == (0 if alone else 1))
        i, j = linked_pairs(x[a], x[b], axes, threshold) if len(a) and len(b) else (a[:0], b[:0])
        i, j = a[i], b[j]
        if alone:
            i, j = i[i < j], j[i < j]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        low, linked = lowest_places(len(ids), i, j), links > 0
        return pa.table({"id": ids[linked], "to": ids[low[linked]], "links": links[linked].astype(np.int64)})

    found = reliable_checkpoint(
        points.join(sides, _TILE).groupBy("pair").applyInArrow(compare, "id long, to long, links long")
    )
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("to").alias("b")))
    members = components.join(classes.select(F.col("id").alias("node"), "least"), "node")
    named = members.groupBy("component").agg(F.min("least").alias("component_id"))
    components = components.join(named, "component").select(F.col("node").alias("id"), "component_id")
    classes = classes.join(links, "id", "left").join(components, "id", "left")
    known = classes.select(
        "label", "embedding", "copies", "links", F.coalesce("component_id", "least").alias("component_id")
    )
    alone = rows.filter(~filled | F.col("vec_id").isNull()).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    linked = taking.join(known, ["label", "embedding"]).select(
        "vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id"
    )
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
