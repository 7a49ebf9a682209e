"""Exact search for the largest inner products.

Candidates are dealt to tiles by descending length and meet the queries block by block.  Inside a tile they are taken
longest first.  Vectors are rotated to their principal axes, so that the first few places carry most of a product; the
rest is bounded by the product of the remaining lengths (Cauchy-Schwarz).  Only pairs whose bound reaches a query's
worst kept score are computed in full, and a tile ends when no candidate is long enough.  The tile of the longest
candidates is searched first and gives every query a score to beat.  A query is then sent only to tiles whose longest
vector can reach that score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from linkrank.llm.vectors import is_whole, matrix, principal_axes, rotate
from linkrank.operators.checkpoint import reliable_checkpoint

FOUND = "query_id long, vec_id long, score double"
#: Most tile lengths that the driver reads to tell how far queries reach; with more tiles, every second one, and so on.
MAX_MARKS = 1000


def search_tile(
    queries, query_ids, floors, candidates, ids, k: int, axes: dict, leading: int = 16, step: int = 1024
):
    """The ``k`` best other ids for every query, as ``(query place, candidate place, score)`` arrays.

    ``floors`` are scores that results must reach.  Candidates with the query's own id take no place, and several with
    one id take one.  Of equal scores, the candidate with the smaller place in ``candidates`` wins; the caller sorts
    them by id.
    """
    repeated = len(np.unique(ids)) < len(ids)
    order = np.argsort(-np.linalg.norm(candidates, axis=1), kind="stable")
    rotated_q, rotated_c = rotate(queries, axes), rotate(candidates[order], axes)
    rest_q, rest_c = np.linalg.norm(rotated_q[:, leading:], axis=1), np.linalg.norm(rotated_c[:, leading:], axis=1)
    length_q, length_c = np.linalg.norm(queries, axis=1), np.linalg.norm(candidates[order], axis=1)
    floors, slack = floors.copy(), 1e-9 * (1 + length_q * (length_c[0] if len(length_c) else 0))
    q, c, score = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    for at in range(0, len(order), step):
        live = np.flatnonzero(length_q * length_c[at] + slack >= floors)
        if not len(live):
            break
        part = slice(at, at + step)
        bound = rotated_q[live, :leading] @ rotated_c[part, :leading].T + np.outer(rest_q[live], rest_c[part])
        near_q, near_c = np.nonzero(bound + slack[live, None] >= floors[live, None])
        near_q, near_c = live[near_q], order[near_c + at]
        other = query_ids[near_q] != ids[near_c]
        near_q, near_c = near_q[other], near_c[other]
        exact = np.concatenate([
            np.einsum("ij,ij->i", queries[near_q[i : i + (1 << 16)]], candidates[near_c[i : i + (1 << 16)]])
            for i in range(0, len(near_q), 1 << 16)
        ] or [score[:0]])
        q, c, score = np.concatenate([q, near_q]), np.concatenate([c, near_c]), np.concatenate([score, exact])
        if repeated:
            best = np.lexsort((-score, ids[c], q))
            q, c, score = q[best], c[best], score[best]
            first = np.ones(len(q), bool)
            first[1:] = (q[1:] != q[:-1]) | (ids[c[1:]] != ids[c[:-1]])
            q, c, score = q[first], c[first], score[first]
        best = np.lexsort((c, -score, q))
        q, c, score = q[best], c[best], score[best]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        last = rank == k - 1
        floors[q[last]] = np.maximum(floors[q[last]], score[last])
        keep = rank < k
        q, c, score = q[keep], c[keep], score[keep]
    return q, c, score


def _length(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda s, x: s + x * x))


def last_tiles(queries: DataFrame, placed: DataFrame, tiles: int, max_marks: int = MAX_MARKS) -> DataFrame:
    """Add ``last``: the last tile in which a query can find a product of ``least`` or more.

    ``queries`` has ``vector`` and ``least``; ``placed`` has ``vector`` and ``tile``, dealt by descending length.  No product
    exceeds that of both lengths, so tiles whose longest vector is too short, and all after them, are out of reach.
    """
    stride = -(-tiles // max_marks)
    longest = placed.filter(F.col("tile") % stride == 0).groupBy("tile").agg(F.max(_length("vector")).alias("longest"))
    marks = F.array(*[
        F.struct(F.lit(r["tile"]).alias("tile"), F.lit(r["longest"]).alias("longest")) for r in longest.orderBy("tile").collect()
    ])
    short = F.filter(marks, lambda m: F.col("_length") * m["longest"] * (1 + 1e-9) + 1e-9 < F.col("least"))
    return (
        queries.withColumn("_length", _length("vector"))
        .withColumn("last", F.coalesce(F.array_min(F.transform(short, lambda m: m["tile"])) - 1, F.lit(tiles - 1)))
        .drop("_length")
    )


def top_products(
    vectors: DataFrame, is_query, k: int = 10, tile_rows: int = 8192, query_rows: int = 4096
) -> DataFrame:
    """For every query its ``k`` largest inner products with other rows: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``vector array<double>``; ``is_query`` is a condition on ``vec_id``.  Ties go to the
    smaller ``vec_id``.  Rows with a null id, and vectors that are null, empty or hold null or non-finite components,
    take no part.  A query meets vectors of its own length only, and never rows of its own id.  Repeated rows count
    once.  Queries with fewer than ``k`` partners return them all.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"))
    rows = rows.filter(F.col("vec_id").isNotNull() & is_whole(F.col("vector"))).distinct()
    axes = principal_axes(rows, "vector")
    n = rows.count()
    tiles = -(-n // tile_rows) or 1
    rows = rows.withColumn("size", F.size("vector"))
    placed = reliable_checkpoint(
        rows.repartitionByRange(tiles, _length("vector").desc(), "vec_id").withColumn("tile", F.spark_partition_id())
    )
    queries = rows.filter(is_query)
    blocks = -(-queries.count() // query_rows) or 1
    queries = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))

    def search(keys: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        if not (left.num_rows and right.num_rows):
            return pa.table(
                {
                    "query_id": pa.array([], pa.int64()),
                    "vec_id": pa.array([], pa.int64()),
                    "score": pa.array([], pa.float64()),
                }
            )
        right = right.sort_by("vec_id")
        ids, others = left.column("vec_id").to_numpy(), right.column("vec_id").to_numpy()
        q, c, score = search_tile(
            matrix(left.column("vector")), ids, left.column("least").to_numpy(), matrix(right.column("vector")), others,
            k, axes,
        )
        return pa.table({"query_id": ids[q], "vec_id": others[c], "score": score})

    def meet(asked: DataFrame, held: DataFrame) -> DataFrame:
        """Every block of queries with the tiles from ``first`` to ``last`` of its queries, each pair in one task."""
        reach = asked.groupBy("block").agg(F.min("first").alias("first"), F.max("last").alias("last"))
        visits = reach.select(F.col("block").alias("visitor"), F.explode(F.sequence("first", "last")).alias("tile"))
        asked = asked.withColumn("tile", F.explode(F.sequence("first", "last")))
        held = visits.join(held, "tile").select(*[F.col(c).alias(c) for c in held.columns], F.col("visitor").alias("block"))
        keys = ["size", "tile", "block"]
        return asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(search, FOUND)

    everything = F.lit(float("-inf"))
    to_first = queries.select("*", everything.alias("least"), F.lit(0).alias("first"), F.lit(0).alias("last"))
    found = meet(to_first, placed.filter("tile = 0"))
    if tiles > 1:
        found = reliable_checkpoint(found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
        place = Window.partitionBy("query_id").orderBy(F.desc("score"))
        least = found.withColumn("n", F.row_number().over(place)).filter(F.col("n") == k)
        least = least.select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
        bounded = queries.join(least, "vec_id", "left").withColumn("least", F.coalesce("least", everything))
        bounded = last_tiles(bounded, placed, tiles).withColumn("first", F.lit(1)).filter("last >= first")
        # Queries of like reach share a block, so that a tile meets few blocks beyond those it matters to.
        bounded = reliable_checkpoint(
            bounded.repartitionByRange(blocks, "last", "vec_id").withColumn("block", F.spark_partition_id())
        )
        found = found.union(meet(bounded, placed.filter("tile > 0")))
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
