"""Structured Streaming jobs over dump lines as they land.

Dump files land in a folder over time, late ones included.  Each job reads
them with the streaming file source, keeps per-title state in Spark's state
store (checkpointed, so a restarted query neither loses nor double-counts a
batch) and writes each batch's changed rows with ``foreachBatch`` into
``<sink>/batch=<id>/attempt=<uid>`` folders.

Every emitted row holds a running value that only grows (or, for first
landing times, only shrinks), so the current table is the per-key extreme
over all batch folders.  A batch replayed after a failure writes the same
rows again, which leaves that extreme unchanged: the upsert is idempotent.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from linkrank.functions.wiki import TITLE_PATTERN, page_links, page_titles

DUMP_LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), False),
        StructField("file_path", StringType(), False),
        StructField("file_time", TimestampType(), False),
        StructField("value", StringType(), False),
    ]
)


def read_dump_stream(
    spark: SparkSession,
    landing_dir: str,
    max_files_per_trigger: int | None = None,
    schema: StructType = DUMP_LINE_SCHEMA,
) -> DataFrame:
    """A streaming DataFrame of dump lines from Parquet files in a folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _batch_writer(sink_dir: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        target = f"{sink_dir.rstrip('/')}/batch={batch_id}/attempt={uuid.uuid4().hex[:12]}"
        batch.write.mode("errorifexists").parquet(target)

    return write


def _read_sink(spark: SparkSession, sink_dir: str, schema: str) -> DataFrame:
    """All batch folders of a sink; empty (with ``schema``) before the first batch."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(sink_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(sink_dir)


def _run(aggregated: DataFrame, sink_dir: str, checkpoint_location: str, available_now: bool) -> StreamingQuery:
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(_batch_writer(sink_dir))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ------------------------------------------------------------ page table


def page_upserts(lines: DataFrame, title_pattern: str = TITLE_PATTERN) -> DataFrame:
    """Per-title latest record over a stream: ``title, line_id, links``."""
    records = lines.select(
        "line_id",
        F.explode(page_titles("value", title_pattern)).alias("title"),
        page_links("value").alias("links"),
    )
    return records.groupBy("title").agg(
        F.max("line_id").alias("line_id"), F.max_by("links", "line_id").alias("links")
    )


def start_page_table(
    lines: DataFrame, sink_dir: str, checkpoint_location: str, available_now: bool = True
) -> StreamingQuery:
    """Keep a page table current: each batch upserts its changed titles."""
    return _run(page_upserts(lines), sink_dir, checkpoint_location, available_now)


PAGE_TABLE_SCHEMA = "title string, line_id long, links array<string>"


def _latest_per_title(rows: DataFrame) -> DataFrame:
    return rows.groupBy("title").agg(
        F.max("line_id").alias("line_id"), F.max_by("links", "line_id").alias("links")
    )


def read_page_table(spark: SparkSession, sink_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """The current page table: the latest record of every title seen.

    With ``snapshot_dir`` (written by ``snapshot_page_table``), the snapshot
    is merged with the batch folders, so batches folded into it may be
    archived; merging keeps the greatest ``line_id``, so overlap is harmless.
    """
    rows = _read_sink(spark, sink_dir, PAGE_TABLE_SCHEMA).select("title", "line_id", "links")
    if snapshot_dir is not None:
        rows = rows.unionByName(spark.read.parquet(snapshot_dir).select("title", "line_id", "links"))
    return _latest_per_title(rows)


def snapshot_page_table(spark: SparkSession, sink_dir: str, snapshot_dir: str, previous: str | None = None) -> DataFrame:
    """Compact the page table into a new folder and read it back.

    Reading the table then costs one row per title plus the batches that
    arrived since, instead of every batch ever written.
    """
    read_page_table(spark, sink_dir, previous).write.mode("errorifexists").parquet(snapshot_dir)
    return spark.read.parquet(snapshot_dir)


# ------------------------------------------------------------ revision counts


def revision_counts(lines: DataFrame, title_pattern: str = TITLE_PATTERN) -> DataFrame:
    """Running per-title ``records, last_line_id, first_landed, last_landed``."""
    records = lines.select(
        "line_id", "file_time", F.explode(page_titles("value", title_pattern)).alias("title")
    )
    return records.groupBy("title").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("line_id").alias("last_line_id"),
        F.min("file_time").alias("first_landed"),
        F.max("file_time").alias("last_landed"),
    )


def start_revision_counts(
    lines: DataFrame, sink_dir: str, checkpoint_location: str, available_now: bool = True
) -> StreamingQuery:
    """Count revisions per title while lines stream in; late files count too."""
    return _run(revision_counts(lines), sink_dir, checkpoint_location, available_now)


def read_revision_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Per-title revision counts and landing times over all batches so far."""
    rows = _read_sink(
        spark, sink_dir,
        "title string, records long, last_line_id long, first_landed timestamp, last_landed timestamp",
    )
    return rows.groupBy("title").agg(
        F.max("records").alias("records"),
        F.max("last_line_id").alias("last_line_id"),
        F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"),
    )


# ------------------------------------------------------------ page counts


def count_events(lines: DataFrame, title_pattern: str = TITLE_PATTERN) -> DataFrame:
    """Running counts keyed by ``kind``: one ``line`` key, one key per title.

    The ``line`` key counts rows read; each title key counts its records.
    Both are partial-aggregated per task before the state shuffle.
    """
    per_line = lines.select(F.lit("line").alias("kind"), F.lit(None).cast("string").alias("title"))
    per_title = lines.select(
        F.lit("title").alias("kind"), F.explode(page_titles("value", title_pattern)).alias("title")
    )
    return per_line.unionByName(per_title).groupBy("kind", "title").agg(F.count(F.lit(1)).alias("n"))


def start_page_counts(
    lines: DataFrame, sink_dir: str, checkpoint_location: str, available_now: bool = True
) -> StreamingQuery:
    """Keep running counts of lines, records and distinct titles."""
    return _run(count_events(lines), sink_dir, checkpoint_location, available_now)


def read_page_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """One row ``lines, records, pages`` from the running counts."""
    rows = _read_sink(spark, sink_dir, "kind string, title string, n long")
    latest = rows.groupBy("kind", "title").agg(F.max("n").alias("n"))
    return latest.agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "line", F.col("n"))), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("kind") == "title", F.col("n"))), F.lit(0)).cast("long").alias("records"),
        F.count(F.when(F.col("kind") == "title", F.lit(1))).cast("long").alias("pages"),
    )
