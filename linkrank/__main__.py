"""Command line: ``python -m linkrank <command> ...``.

Commands:

* ``rank INPUT... --out OUT``: rank a wiki dump (files, folders or globs)
  and write ``title<TAB>rank`` lines, highest first, into the new folder
  OUT.  ``--run-dir`` resumes an interrupted run.
* ``build INPUT... --out OUT``: write the dump's link graph with its seed
  ranks as saved-state text lines, which ``continue`` can rank.
* ``continue INPUT... --out OUT``: ten more steps from saved-state text
  lines, then write the ranking.
* ``sort INPUT... --out OUT``: order saved-state lines by rank and write
  them as a ranking.

Work folders go under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from linkrank.operators.rank import BASE, DAMPING, ITERATIONS
from linkrank.plans.corpus import rank_corpus, saved_graph
from linkrank.plans.saved_state import continue_state
from linkrank.sources.graph_state import read_graph_state
from linkrank.sources.text_sinks import require_new_output, write_ranking


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linkrank", description="Rank the pages of a wiki link corpus.")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("rank", "build", "continue", "sort"):
        cmd = sub.add_parser(name)
        cmd.add_argument("inputs", nargs="+", help="files, folders or globs")
        cmd.add_argument("--out", required=True, help="output folder; must not exist")
        if name in ("rank", "continue"):
            cmd.add_argument("--run-dir", default=None, help="run folder to create or resume")
            cmd.add_argument("--iterations", type=int, default=ITERATIONS)
            cmd.add_argument("--damping", type=float, default=DAMPING)
            cmd.add_argument("--base", type=float, default=BASE)
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"linkrank-{args.command}").getOrCreate()
    if args.command == "rank":
        rank_corpus(
            spark, args.inputs, args.out, run_dir=args.run_dir,
            iterations=args.iterations, damping=args.damping, base=args.base,
        )
    elif args.command == "build":
        saved_graph(spark, args.inputs, args.out)
    elif args.command == "continue":
        require_new_output(spark, args.out)
        lines = spark.read.option("recursiveFileLookup", "true").text(args.inputs)
        run = continue_state(
            lines, run_dir=args.run_dir, iterations=args.iterations, damping=args.damping, base=args.base
        )
        write_ranking(run.ranking(), args.out, computed=True)
    else:
        write_ranking(read_graph_state(spark, args.inputs).select("title", "rank"), args.out)


if __name__ == "__main__":
    main()
