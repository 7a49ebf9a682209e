"""Damped rank passing over a link graph.

A step sends ``rank(u) / d(u)`` along every link occurrence of every page
``u`` that has a rank, where ``d(u)`` is the length of ``u``'s whole list
(repeats, self-links and links to missing pages count; shares sent to missing
pages are lost), and sets every page's rank to ``base + damping * received``.
There is no normalisation, no redistribution of lost rank and no convergence
test: the defaults (10 steps, damping 0.85, base 0.15) give the scores of the
classic wiki ranking job.

The single-step operators below are plain compositions, useful on their own
and as a readable definition.  ``RankLoop`` runs many steps at scale: the
link lists are prepared once, split into bounded chunks and persisted
hash-partitioned by ``(src, salt)``, so each step shuffles only one row per
page chunk and the shares, which are combined map-side per target before the
shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.checkpoint import reliable_checkpoint

# Defaults of the classic job: ten synchronous steps, damping 0.85 and a base
# of 0.15 (not 0.15 / N).
ITERATIONS = 10
DAMPING = 0.85
BASE = 0.15

# Links per (page, salt) chunk.  A page with more links is split over several
# chunks so no single task holds a hub page's whole list.
SALT_CHUNK = 10_000

# Default size of one partition of the persisted link chunks, in links.
LINKS_PER_PARTITION = 2_000_000


# ---------------------------------------------------------------- one step


def rank_shares(graph: DataFrame) -> DataFrame:
    """``src, dst, share`` for every link occurrence of a page with a rank.

    ``share = rank / out_degree``.  Pages with a null rank or no links send
    nothing; targets that are no page stay.
    """
    return graph.where(F.col("rank").isNotNull() & (F.size("links") > 0)).select(
        F.col("title").alias("src"),
        F.explode("links").alias("dst"),
        (F.col("rank") / F.size("links")).alias("share"),
    )


def inbound_rank(shares: DataFrame) -> DataFrame:
    """``dst, inbound``: the sum of shares each target receives.

    Summing is partial per map task, then final per target, so a hub target
    is reduced before it is shuffled.
    """
    return shares.groupBy("dst").agg(F.sum("share").alias("inbound"))


def drop_missing_targets(inbound: DataFrame, graph: DataFrame) -> DataFrame:
    """``title, inbound`` for targets that are pages of the graph."""
    pages = graph.select(F.col("title").alias("dst"))
    return inbound.join(pages, "dst", "left_semi").select(F.col("dst").alias("title"), "inbound")


def attach_inbound(graph: DataFrame, inbound: DataFrame) -> DataFrame:
    """``title, links, inbound`` for every page; 0.0 where nothing arrives.

    The left join on the page title also drops sums of missing targets.
    """
    received = inbound.select(F.col("dst").alias("title"), "inbound")
    return graph.select("title", "links").join(received, "title", "left").select(
        "title", "links", F.coalesce("inbound", F.lit(0.0)).alias("inbound")
    )


def pagerank_step(graph: DataFrame, damping: float = DAMPING, base: float = BASE) -> DataFrame:
    """One synchronous step over ``title, links, rank``.

    Returns ``title, links, rank`` with the new ranks; a page with a null
    rank sends nothing but gets a new rank.
    """
    got = attach_inbound(graph, inbound_rank(rank_shares(graph)))
    return got.select("title", "links", (F.lit(base) + F.lit(damping) * F.col("inbound")).alias("rank"))


# ---------------------------------------------------------------- many steps

StepHook = Callable[[int, DataFrame], DataFrame]


def numbered_pages(graph: DataFrame) -> DataFrame:
    """``graph`` with a column ``id``, a short number for each page, kept in the checkpoint folder."""
    return reliable_checkpoint(graph.withColumn("id", F.monotonically_increasing_id()))


def with_titles(rows: DataFrame, graph: DataFrame) -> DataFrame:
    """``rows`` whose ``title`` is a page's ``id``, with the title that the page has in the numbered ``graph``."""
    names = graph.select("id", F.col("title").alias("name"))
    named = rows.withColumnRenamed("title", "id").join(names, "id").withColumnRenamed("name", "title")
    return named.select(*rows.columns)


class RankLoop:
    """Repeated rank steps over a fixed link graph.

    ``graph`` holds ``title, links`` with unique titles.  If it also has a
    column ``id`` (see ``numbered_pages``), that number stands for the title in
    every table and state below, so that steps move numbers instead of long
    titles; ``with_titles`` brings the titles back.  On construction the loop
    prepares and persists two tables:

    * ``pages``: ``title, out_degree, nsalt`` for every page;
    * ``chunks``: ``src, salt, dsts``, the links of each page that name a
      page, in chunks of at most ``salt_chunk`` links, hash-partitioned and
      sorted by ``(src, salt)`` in ``partitions`` parts (by default one per
      ``links_per_partition`` links, and at least the default parallelism).

    A step joins the senders (one row per page chunk) to ``chunks`` without
    moving or sorting ``chunks``, explodes the targets and sums the shares per
    target together with one zero-share row per page (partial, then final);
    sums sent to targets that are no page drop out.  The sums can spill, and
    adaptive execution sizes their partitions, whatever the number of pages.  The rank
    state of each step is passed to ``materialize`` (a reliable checkpoint by
    default) so the lineage stays short and a lost executor costs at most one
    step.
    """

    def __init__(
        self,
        graph: DataFrame,
        damping: float = DAMPING,
        base: float = BASE,
        salt_chunk: int = SALT_CHUNK,
        partitions: int | None = None,
        links_per_partition: int = LINKS_PER_PARTITION,
    ):
        spark = graph.sparkSession
        self.damping = damping
        self.base = base
        total_links = graph.agg(F.sum(F.size("links"))).first()[0]
        parallelism = spark.sparkContext.defaultParallelism
        degree = F.size("links")
        nsalt = F.greatest(F.lit(1), F.ceil(degree / F.lit(salt_chunk)).cast("int"))
        key = F.col("id" if "id" in graph.columns else "title")
        pages = graph.select(key.alias("title"), degree.cast("int").alias("out_degree"), nsalt.alias("nsalt"))
        self.pages = pages.persist(StorageLevel.MEMORY_AND_DISK)
        self.partitions = partitions or max(parallelism, math.ceil((total_links or 0) / links_per_partition))
        edges = graph.select(
            key.alias("src"),
            nsalt.alias("nsalt"),
            F.posexplode("links").alias("i", "dst"),
        )
        if "id" in graph.columns:
            targets = graph.select(F.col("title").alias("dst"), key.alias("number"))
            known = edges.join(targets, "dst").drop("dst").withColumnRenamed("number", "dst")
        else:
            known = edges.join(graph.select(F.col("title").alias("dst")), "dst", "left_semi")
        # Partition by (src, salt) first: the grouping then needs no second
        # shuffle, and the table keeps exactly this partitioning.
        self.chunks = (
            known.select("src", F.pmod("i", "nsalt").alias("salt"), "dst")
            .repartition(self.partitions, "src", "salt")
            .groupBy("src", "salt")
            .agg(F.collect_list("dst").alias("dsts"))
            .sortWithinPartitions("src", "salt")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        # Materialise now, so every step's plan sees the partitionings and
        # joins these tables without moving them.
        self.pages.count()
        self.chunks.count()

    def release(self) -> None:
        """Drop the persisted tables once the results are materialised."""
        self.pages.unpersist()
        self.chunks.unpersist()

    def start(self, ranks: DataFrame | None = None, seed: float | None = None) -> DataFrame:
        """The step-0 state: ``title, rank, out_degree, nsalt`` for every page.

        Ranks come from ``ranks`` (``title, rank``; pages missing from it get
        null) or, if ``seed`` is given, every page gets ``seed``.
        """
        if seed is not None:
            return self.pages.select("title", F.lit(float(seed)).alias("rank"), "out_degree", "nsalt")
        if ranks is None:
            raise ValueError("give either ranks or seed")
        given = ranks.select("title", "rank")
        return self.pages.join(given, "title", "left").select("title", "rank", "out_degree", "nsalt")

    def _new_state(self, inbound: DataFrame) -> DataFrame:
        return inbound.select(
            "title",
            (F.lit(self.base) + F.lit(self.damping) * F.coalesce("inbound", F.lit(0.0))).alias("rank"),
            "out_degree",
            "nsalt",
        )

    def _collect(self, shares: DataFrame, presence: DataFrame) -> DataFrame:
        """Sum shares per target together with one zero-share row per page.

        Targets without a presence row are no page and drop out.
        """
        rows = shares.select(
            "dst", "share", F.lit(None).cast("int").alias("out_degree"), F.lit(None).cast("int").alias("nsalt")
        ).unionByName(
            presence.select(F.col("title").alias("dst"), F.lit(0.0).alias("share"), "out_degree", "nsalt")
        )
        summed = rows.groupBy("dst").agg(
            F.sum("share").alias("inbound"), F.max("out_degree").alias("out_degree"), F.max("nsalt").alias("nsalt")
        )
        return self._new_state(summed.where(F.col("out_degree").isNotNull()).withColumnRenamed("dst", "title"))

    def receive(self, inbound: DataFrame) -> DataFrame:
        """New state from summed shares ``dst, inbound``; sums to non-pages drop."""
        return self._collect(inbound.select("dst", F.col("inbound").alias("share")), self.pages)

    def shares(self, state: DataFrame) -> DataFrame:
        """``dst, share`` for every link to a page, from the pages of ``title, rank, out_degree, nsalt``.

        Other columns of ``state`` are kept, so that several rankings can share one pass.
        """
        extra = [c for c in state.columns if c not in ("title", "rank", "out_degree", "nsalt")]
        senders = state.where(F.col("rank").isNotNull() & (F.col("out_degree") > 0)).select(
            F.col("title").alias("src"),
            F.explode(F.sequence(F.lit(0), F.col("nsalt") - 1)).alias("salt"),
            (F.col("rank") / F.col("out_degree")).alias("share"),
            *extra,
        )
        return self.chunks.join(senders, ["src", "salt"]).select(F.explode("dsts").alias("dst"), "share", *extra)

    def step(self, state: DataFrame) -> DataFrame:
        """One step from a ``title, rank, out_degree, nsalt`` state."""
        return self._collect(self.shares(state), state)

    def run(
        self,
        state: DataFrame,
        iterations: int = ITERATIONS,
        first_step: int = 1,
        materialize: StepHook | None = None,
    ) -> DataFrame:
        """Apply steps ``first_step .. iterations`` and return the last state.

        ``materialize(k, df)`` receives each new state and returns the
        DataFrame to continue from (for example one read back from storage).
        """
        keep = materialize or (lambda k, df: reliable_checkpoint(df))
        for k in range(first_step, iterations + 1):
            state = keep(k, self.step(state))
        return state


def pagerank(
    graph: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    base: float = BASE,
    salt_chunk: int = SALT_CHUNK,
) -> DataFrame:
    """Run ``iterations`` steps from the graph's own ranks: ``title, rank``.

    ``graph`` holds ``title, links, rank``; a null rank sends nothing in the
    first step.
    """
    loop = RankLoop(graph.select("title", "links"), damping, base, salt_chunk)
    state = loop.start(ranks=graph.select("title", "rank"))
    final = loop.run(state, iterations)
    if iterations < 1:
        final = reliable_checkpoint(final)
    # Every step's state is checkpointed, so the persisted tables can go.
    loop.release()
    return final.select("title", "rank")


def rank_history(
    graph: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    base: float = BASE,
    salt_chunk: int = SALT_CHUNK,
) -> DataFrame:
    """Every page's rank at every step: ``title, step, rank``.

    Step 0 holds the given ranks, null included.
    """
    loop = RankLoop(graph.select("title", "links"), damping, base, salt_chunk)
    state = reliable_checkpoint(loop.start(ranks=graph.select("title", "rank")))
    history = [state.select("title", F.lit(0).alias("step"), "rank")]

    def keep(k: int, df: DataFrame) -> DataFrame:
        kept = reliable_checkpoint(df)
        history.append(kept.select("title", F.lit(k).alias("step"), "rank"))
        return kept

    loop.run(state, iterations, materialize=keep)
    loop.release()
    out = history[0]
    for h in history[1:]:
        out = out.unionByName(h)
    return out
