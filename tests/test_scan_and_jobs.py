"""Reading dump files and running the file-to-file ranking job."""

from __future__ import annotations

import bz2
import gzip
import math
import os

import pytest

from linkrank.plans.corpus import rank_corpus, rank_lines
from linkrank.sources.text_lines import scan_page_lines

from line_frames import EXPECTED, FIVE_PAGES


def _write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_scan_folders_globs_codecs_and_endings(spark, scratch):
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    _write(os.path.join(a, "x/one.txt"), b"l1\nl2\r\nl3\rl4\n")
    _write(os.path.join(a, "x/two.bz2"), bz2.compress(b"b1\n\nb3\n"))
    _write(os.path.join(b, "y/three.gz"), gzip.compress(b"g1\n  \ng3"))
    _write(os.path.join(a, "_SUCCESS"), b"")
    _write(os.path.join(b, ".hidden"), b"nope\n")
    rows = scan_page_lines(spark, [a, b + "/*"], roots=[a, b]).collect()
    got = sorted((r.file_path, r.line_no, r.value) for r in rows)
    assert got == [
        ("x/one.txt", 1, "l1"), ("x/one.txt", 2, "l2"), ("x/one.txt", 3, "l3"), ("x/one.txt", 4, "l4"),
        ("x/two.bz2", 1, "b1"), ("x/two.bz2", 2, ""), ("x/two.bz2", 3, "b3"),
        ("y/three.gz", 1, "g1"), ("y/three.gz", 2, "  "), ("y/three.gz", 3, "g3"),
    ]


def test_line_numbers_across_splits(spark, scratch):
    """A file read by many tasks still numbers its lines 1..n in order."""
    path = os.path.join(scratch, "big", "f.txt")
    values = [f"line {i} " + "x" * (i % 50) for i in range(20000)]
    _write(path, ("\n".join(values) + "\n").encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = scan_page_lines(spark, [os.path.dirname(path)])
        assert df.rdd.getNumPartitions() > 4
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = sorted((r.line_no, r.value) for r in rows)
    assert got == [(i + 1, v) for i, v in enumerate(values)]


def test_rank_corpus_job_from_files(spark, scratch):
    src = os.path.join(scratch, "dump", "part.txt")
    _write(src, ("\n".join(FIVE_PAGES) + "\n").encode())
    out = os.path.join(scratch, "out")
    run = rank_corpus(spark, [os.path.dirname(src)], out)
    assert run.complete
    lines = spark.read.text(out).collect()
    assert [r.value.split("\t")[0] for r in lines] == ["C", "A", "D", "B", "E"]
    for r in lines:
        title, rank = r.value.split("\t")
        assert math.isclose(float(rank), EXPECTED[title][4], abs_tol=1e-12)
    with pytest.raises(FileExistsError):
        rank_corpus(spark, [os.path.dirname(src)], out)
    assert os.path.exists(src)


def test_resume_equals_uninterrupted(spark, scratch):
    from line_frames import lines_df

    lines = lines_df(spark, FIVE_PAGES)
    full = dict(rank_lines(lines, pos_col="pos").ranking().collect())
    run_dir = os.path.join(scratch, "run")
    first = rank_lines(lines, pos_col="pos", run_dir=run_dir, max_new_steps=4)
    assert first.last_step == 4 and not first.complete
    # A step cut off half-way leaves no _SUCCESS marker and is ignored.
    os.makedirs(os.path.join(run_dir, "steps", "step=5", "attempt=broken"))
    second = rank_lines(lines, pos_col="pos", run_dir=run_dir)
    assert second.complete and second.store.complete_steps() == list(range(1, 11))
    resumed = dict(second.ranking().collect())
    assert resumed.keys() == full.keys()
    for t in full:
        assert math.isclose(resumed[t], full[t], rel_tol=1e-12)
    with pytest.raises(ValueError):
        rank_lines(lines, pos_col="pos", run_dir=run_dir, damping=0.9)


def test_command_line(spark, scratch):
    from linkrank.__main__ import main

    src = os.path.join(scratch, "dump", "part.txt")
    _write(src, ("\n".join(FIVE_PAGES) + "\n").encode())
    out = os.path.join(scratch, "ranked")
    main(["rank", os.path.dirname(src), "--out", out], spark=spark)
    assert [r.value.split("\t")[0] for r in spark.read.text(out).collect()] == ["C", "A", "D", "B", "E"]
    state = os.path.join(scratch, "state", "part.txt")
    _write(state, b"A<#B\t1.0\nB<#A&&C\t0.5\nC\toops\n")
    sorted_out = os.path.join(scratch, "sorted")
    main(["sort", os.path.dirname(state), "--out", sorted_out], spark=spark)
    assert [r.value for r in spark.read.text(sorted_out).collect()] == ["A\t1.0", "B\t0.5", "C"]
    continued = os.path.join(scratch, "continued")
    main(["continue", os.path.dirname(state), "--out", continued, "--iterations", "1"], spark=spark)
    got = dict(r.value.split("\t") for r in spark.read.text(continued).collect())
    assert math.isclose(float(got["A"]), 0.15 + 0.85 * 0.25)
    assert math.isclose(float(got["B"]), 0.15 + 0.85 * 1.0)
    assert math.isclose(float(got["C"]), 0.15 + 0.85 * 0.25)


def test_saved_state_resume(spark, scratch):
    from linkrank.plans.saved_state import continue_state

    # Made-up saved state with a repeated line, an unreadable rank and a
    # missing rank.
    values = ["A<#B&&C\t0.5", "A<#B&&C\t0.5", "B<#A\t0.25", "C<#A&&A&&D\toops", "D", "E<#A\t1e-3"]
    lines = spark.createDataFrame([(v,) for v in values], "value string")
    full = dict(continue_state(lines).ranking().collect())
    run_dir = os.path.join(scratch, "state-run")
    first = continue_state(lines, run_dir=run_dir, max_new_steps=3)
    assert first.last_step == 3 and not first.complete
    second = continue_state(lines, run_dir=run_dir)
    assert second.complete
    resumed = dict(second.ranking().collect())
    assert resumed.keys() == full.keys() == {"A", "B", "C", "D", "E"}
    for t in full:
        assert math.isclose(resumed[t], full[t], rel_tol=1e-12)
    texts = spark.read.text(os.path.join(run_dir, "text", "step=10")).collect()
    assert len(texts) == 5
