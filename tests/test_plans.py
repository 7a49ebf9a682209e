"""Physical plans: no Python in the hot path, no needless shuffles."""

from __future__ import annotations

import os
from linkrank.operators.rank import RankLoop
from linkrank.plans import dump_reports, graph_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    for df in [
        dump_reports.records_of_dump(spark, sf),
        dump_reports.profile_of_dump(spark, sf),
        dump_reports.in_degree_of_dump(spark, sf),
        graph_reports.attached_inbound_of_graph(spark, sf),
    ]:
        plan = _plan(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "PythonRunner" not in plan


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.001")
    plan = _plan(dump_reports.records_of_dump(spark, sf))
    assert "ReadSchema: struct<line_id:bigint,value:string>" in plan


def test_step_does_not_move_persisted_tables(spark, data_dir):
    g = spark.read.parquet(os.path.join(data_dir, "sf0.001", "link_graph.parquet"))
    loop = RankLoop(g.select("title", "links"))
    state = loop.start(ranks=g.select("title", "rank"))
    step = loop.step(state)
    plan = step._jdf.queryExecution().executedPlan().toString()
    # Exchanges: senders to (src, salt), shares to dst; never the cached
    # link chunks.
    lines = plan.split("\n")
    chunk_scans = [i for i, line in enumerate(lines) if "InMemoryTableScan" in line and "dsts" in line]
    assert chunk_scans
    for i in chunk_scans:
        assert "Exchange" not in lines[i - 1], plan
    loop.release()


def test_no_single_partition_exchange_in_hot_paths(spark, data_dir):
    """Only bounded tables (one-row counts, top-k rows, per-partition
    offsets) may be gathered into one task; the rank step and the page
    graph never are."""
    sf = os.path.join(data_dir, "sf0.001")
    g = spark.read.parquet(os.path.join(sf, "link_graph.parquet"))
    loop = RankLoop(g.select("title", "links"))
    step = loop.step(loop.start(ranks=g.select("title", "rank")))
    for df in [step, dump_reports.dump_graph(spark, sf), dump_reports.in_degree_of_dump(spark, sf)]:
        df.collect()
        assert "SinglePartition" not in _plan(df)
    loop.release()


def test_hub_target_semi_join_is_split(spark):
    """The one join keyed by a possibly hot target is split at run time."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        # Made-up graph: every page links twenty times to "Hub".
        rows = [("Hub", [f"P{i}" for i in range(50)])] + [
            (f"P{i}", ["Hub"] * 20 + [f"P{(i + 1) % 2000}"]) for i in range(2000)
        ]
        g = spark.createDataFrame(rows, "title string, links array<string>")
        loop = RankLoop(g)
        assert "SortMergeJoin(skew=true)" in _plan(loop.chunks)
        loop.release()
    finally:
        for k in settings:
            spark.conf.unset(k)


def test_numbering_lines_leaves_the_text_where_it_is_read(spark, tmp_path):
    from linkrank.sources.text_lines import scan_page_lines

    (tmp_path / "a.txt").write_text("x\ny\n")
    lines = scan_page_lines(spark, str(tmp_path))
    assert lines.count() == 2
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
