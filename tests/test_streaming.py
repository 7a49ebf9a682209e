"""Streaming jobs: results independent of batch boundaries and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from linkrank.streaming import dump_stream as ds

# Made-up dump files: (landing order, file_time, [(line_id, value)]).  The
# second file lands later but holds older lines of "A", which must not win.
FILES = [
    (dt.datetime(2026, 3, 1), [(10, "<title>A</title>[[B]][[C]]"), (11, "<title>B</title>"), (12, "header")]),
    (dt.datetime(2026, 3, 2), [(3, "<title>A</title>[[old]]"), (4, "<title>C</title>[[A]]<title>C</title>")]),
    (dt.datetime(2026, 3, 3), [(20, "<title>B</title>[[A]][[]]"), (21, ""), (22, "<title>A</title>[[B]][[C]]")]),
]


def _land(folder: str, which: range) -> None:
    os.makedirs(folder, exist_ok=True)
    for i in which:
        time, rows = FILES[i]
        table = pa.table(
            {
                "line_id": pa.array([r[0] for r in rows], pa.int64()),
                "file_path": pa.array([f"dumps/f{i}.xml"] * len(rows)),
                "file_time": pa.array([time] * len(rows), pa.timestamp("us", tz="UTC")),
                "value": pa.array([r[1] for r in rows]),
            }
        )
        pq.write_table(table, os.path.join(folder, f"{i:03d}.parquet"))


def _run_in_waves(spark, scratch, start, read, waves):
    landing, sink, ckpt = (os.path.join(scratch, d) for d in ("landing", "sink", "ckpt"))
    for wave in waves:
        _land(landing, wave)
        q = start(ds.read_dump_stream(spark, landing, max_files_per_trigger=1), sink, ckpt)
        q.awaitTermination()
    return read(spark, sink)


def test_page_table_latest_record_wins(spark, scratch):
    got = _run_in_waves(spark, scratch, ds.start_page_table, ds.read_page_table, [range(0, 2), range(2, 3)])
    rows = {r.title: (r.line_id, list(r.links)) for r in got.collect()}
    assert rows == {"A": (22, ["B", "C"]), "B": (20, ["A"]), "C": (4, ["A"])}


def test_counts_do_not_depend_on_batches(spark, tmp_path):
    one = _run_in_waves(spark, str(tmp_path / "one"), ds.start_page_counts, ds.read_page_counts, [range(0, 3)])
    waves = _run_in_waves(
        spark, str(tmp_path / "waves"), ds.start_page_counts, ds.read_page_counts, [range(0, 1), range(1, 2), range(2, 3)]
    )
    assert one.collect() == waves.collect()
    row = one.collect()[0]
    assert (row.lines, row.records, row.pages) == (8, 7, 3)


def test_revision_counts_keep_late_files(spark, scratch):
    got = _run_in_waves(spark, scratch, ds.start_revision_counts, ds.read_revision_counts, [range(0, 2), range(2, 3)])
    rows = {r.title: (r.records, r.last_line_id, r.first_landed.day, r.last_landed.day) for r in got.collect()}
    assert rows == {"A": (3, 22, 1, 3), "B": (2, 20, 1, 3), "C": (2, 4, 2, 2)}


def test_reading_before_any_batch(spark, scratch):
    empty = os.path.join(scratch, "nothing")
    assert ds.read_page_table(spark, empty).count() == 0
    assert ds.read_revision_counts(spark, empty).count() == 0
    row = ds.read_page_counts(spark, empty).collect()[0]
    assert (row.lines, row.records, row.pages) == (0, 0, 0)


def test_snapshot_equals_log(spark, scratch):
    got = _run_in_waves(spark, scratch, ds.start_page_table, ds.read_page_table, [range(0, 3)])
    snap = ds.snapshot_page_table(spark, os.path.join(scratch, "sink"), os.path.join(scratch, "snap"))
    both = ds.read_page_table(spark, os.path.join(scratch, "sink"), os.path.join(scratch, "snap"))
    expected = sorted((r.title, r.line_id, tuple(r.links)) for r in got.collect())
    assert sorted((r.title, r.line_id, tuple(r.links)) for r in snap.collect()) == expected
    assert sorted((r.title, r.line_id, tuple(r.links)) for r in both.collect()) == expected
