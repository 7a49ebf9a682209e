"""Sketch-based summaries of link targets and ranks.

These use Spark's mergeable aggregates (HyperLogLog++ and the Greenwald-
Khanna quantile summary), so each map task builds a small sketch and only the
sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.checkpoint import reliable_checkpoint
from linkrank.operators.graph import link_edges

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_distinct_targets(graph: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row ``distinct_targets``: estimated distinct link targets.

    ``rsd`` is the relative standard deviation of the HyperLogLog++ sketch.
    """
    return link_edges(graph).agg(
        F.approx_count_distinct("dst", rsd).cast("double").alias("distinct_targets")
    )


def hub_targets(graph: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Targets receiving at least ``min_share`` of all link occurrences.

    Returns ``target, share``.  Occurrences are counted per target with a
    partial aggregation, which absorbs the hubs themselves.  The per-target
    counts are checkpointed once, and the total is summed from them, so the
    link lists are read a single time.  Shares are exact.
    """
    per_target = reliable_checkpoint(
        link_edges(graph).groupBy("dst").agg(F.count(F.lit(1)).alias("occ"))
    )
    total = per_target.agg(F.sum("occ")).first()[0] or 0
    if total == 0:
        return per_target.select(F.col("dst").alias("target"), F.lit(0.0).alias("share")).limit(0)
    return per_target.where(F.col("occ") >= F.lit(min_share * total)).select(
        F.col("dst").alias("target"), (F.col("occ") / F.lit(float(total))).alias("share")
    )


def rank_quantiles(
    ranking: DataFrame,
    quantiles: tuple[float, ...] = QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """``q, rank`` for each requested quantile of the ranks.

    ``percentile_approx`` with ``accuracy`` A places each answer within
    ``n / A`` positions of the exact one.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    est = ranking.agg(F.percentile_approx("rank", qs, accuracy).alias("ranks"))
    return est.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("ranks").alias("rank"))).alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.rank").alias("rank")
    )
