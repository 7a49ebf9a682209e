"""Ranking a wiki dump end to end: lines -> pages -> ten steps -> ranking.

Semantics of the classic job, kept on purpose because they decide the
numbers:

* a page record is a ``<title>`` match; every title on a line gets all
  links of the line, and lines without a title are dropped with their links;
* ``N`` counts records, duplicates included, and seeds every page at
  ``1/N``; the latest record of a title (greatest position) gives its links;
* links are verbatim, so piped, ``#section``, padded or case variants of a
  title are links to missing pages whose shares are lost.

The run folder keeps the page graph and every step's state, so an
interrupted run resumes after the last complete step.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.wiki import LINK_PATTERN, TITLE_PATTERN
from linkrank.operators.checkpoint import new_work_dir, reliable_checkpoint
from linkrank.operators.extract import parse_pages
from linkrank.operators.graph import dedupe_pages
from linkrank.operators.rank import BASE, DAMPING, ITERATIONS, SALT_CHUNK, RankLoop, with_titles
from linkrank.plans.step_store import StepStore, input_files
from linkrank.sources.text_lines import read_positioned_lines
from linkrank.sources.text_sinks import require_new_output, write_graph_state, write_ranking


def page_graph(
    lines: DataFrame,
    pos_col: str = "line_id",
    text_col: str = "value",
    title_pattern: str = TITLE_PATTERN,
    link_pattern: str = LINK_PATTERN,
) -> DataFrame:
    """The de-duplicated page graph: ``title, <pos_col>, links, records``.

    ``records`` is the number of title matches of each title; their sum is
    the seed's ``N``.
    """
    records = parse_pages(lines, pos_col, text_col, title_pattern, link_pattern)
    return dedupe_pages(records, pos_col, with_records=True)


def record_count(graph: DataFrame) -> int:
    """``N``: title matches in the corpus, read off a ``page_graph``."""
    n = graph.agg(F.sum("records")).first()[0]
    return int(n or 0)


def build_graph(
    lines: DataFrame,
    pos_col: str = "line_id",
    text_col: str = "value",
    title_pattern: str = TITLE_PATTERN,
    link_pattern: str = LINK_PATTERN,
) -> DataFrame:
    """Lines to a seeded ranked graph ``title, links, rank``.

    Every page gets ``1/N`` with ``N`` the record count, duplicates included,
    so duplicate titles lower the seed although only one record survives.
    """
    graph = reliable_checkpoint(page_graph(lines, pos_col, text_col, title_pattern, link_pattern))
    n = record_count(graph)
    seed = F.lit(1.0 / n) if n else F.lit(None).cast("double")
    return graph.select("title", "links", seed.alias("rank"))


@dataclass
class RankRun:
    """Outcome of a (possibly partial) ranking run.

    ``seed`` is the step-0 rank of every page when the run started from a
    uniform seed; that state follows from the saved graph and is not stored.
    """

    store: StepStore
    last_step: int
    iterations: int
    graph: DataFrame
    seed: float | None = None

    @property
    def complete(self) -> bool:
        return self.last_step >= self.iterations

    def _state(self, k: int) -> DataFrame:
        if k == 0 and self.seed is not None:
            return self.graph.select("title", F.lit(float(self.seed)).alias("rank"))
        state = self.store.load_step(k)
        if "id" in state.columns:
            return with_titles(state.select(F.col("id").alias("title"), "rank"), self.graph)
        return state.select("title", "rank")

    def ranking(self, step: int | None = None) -> DataFrame:
        """``title, rank`` after ``step`` (default: the last complete step)."""
        return self._state(self.last_step if step is None else step)

    def steps(self) -> DataFrame:
        """``title, step, rank`` for every completed step, 0 included."""
        done = self.store.complete_steps()
        if self.seed is not None:
            done = [0] + [k for k in done if k > 0]
        out = None
        for k in done:
            part = self._state(k).select("title", F.lit(k).alias("step"), "rank")
            out = part if out is None else out.unionByName(part)
        return out


def rank_lines(
    lines: DataFrame,
    pos_col: str = "line_id",
    text_col: str = "value",
    run_dir: str | None = None,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    base: float = BASE,
    salt_chunk: int = SALT_CHUNK,
    max_new_steps: int | None = None,
) -> RankRun:
    """Rank the pages of a corpus of lines, resuming a run folder if given.

    ``lines`` needs ``pos_col`` (any orderable type; a greater value is a
    later line) and ``text_col``.  Work already complete in ``run_dir`` is
    not redone.  ``max_new_steps`` bounds how many steps this call runs, so
    a long job can be split over several sessions.
    """
    spark = lines.sparkSession
    store = StepStore(spark, run_dir or new_work_dir(spark, "rank-corpus"))
    store.check_params(
        {"job": "rank_lines", "pos_col": pos_col, "iterations": iterations, "damping": damping, "base": base}
        | input_files(lines)
    )
    graph = store.load_graph()
    if graph is None:
        graph = store.save_graph(page_graph(lines, pos_col, text_col).withColumn("id", F.monotonically_increasing_id()))
    n = record_count(graph)
    seed = (1.0 / n) if n else 0.0
    # States name pages by the number that the saved graph gives them; older run folders hold titles throughout.
    key = "id" if "id" in graph.columns else "title"
    loop = RankLoop(graph.drop("records", pos_col), damping, base, salt_chunk)
    last = store.last_complete_step()
    if last is None:
        # Step 0 is the uniform seed; it follows from the saved graph.
        state = loop.start(seed=seed)
        last = 0
    else:
        state = store.load_step(last).withColumnRenamed(key, "title")
    todo = list(range(last + 1, iterations + 1))
    if max_new_steps is not None:
        todo = todo[:max_new_steps]
    for k in todo:
        state = store.save_step(k, loop.step(state).withColumnRenamed("title", key)).withColumnRenamed(key, "title")
        last = k
    loop.release()
    return RankRun(store, last, iterations, graph, seed)


def saved_graph(spark: SparkSession, input_paths: str | Sequence[str], output_path: str) -> DataFrame:
    """Turn dump text files into a saved graph that ``continue_state`` can rank.

    Writes one saved-state line per page, with the seed rank ``1/N``, and
    pages that such a line cannot hold to ``<output>_quarantine``.  Fails
    before any work if either folder exists.  Returns all pages as
    ``title, links, rank``.
    """
    require_new_output(spark, output_path)
    lines = read_positioned_lines(spark, input_paths)
    graph = build_graph(lines, "pos")
    write_graph_state(graph, output_path)
    return graph


def rank_corpus(
    spark: SparkSession,
    input_paths: str | Sequence[str],
    output_path: str,
    run_dir: str | None = None,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
    base: float = BASE,
    max_new_steps: int | None = None,
) -> RankRun:
    """The flagship job: dump text files in, ``title<TAB>rank`` lines out.

    Reads files, folders or globs (compressed or not) one record per line;
    a later file path, then a later line, is a later record.  Fails before
    any work if ``output_path`` or its quarantine folder exists.  When the last step is done, writes
    the ranking highest first, with titles that a text line cannot hold in
    ``<output>_quarantine``.  The input is never modified.
    """
    require_new_output(spark, output_path)
    lines = read_positioned_lines(spark, input_paths)
    run = rank_lines(
        lines,
        pos_col="pos",
        run_dir=run_dir,
        iterations=iterations,
        damping=damping,
        base=base,
        max_new_steps=max_new_steps,
    )
    if run.complete:
        write_ranking(run.ranking(), output_path, computed=True)
    return run
