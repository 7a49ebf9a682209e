"""Durable per-step storage for resumable ranking runs.

A run folder holds the page graph and the rank state after every step::

    <run>/graph/attempt=<id>/        id, title, links, records  (Parquet)
    <run>/steps/step=<k>/attempt=<id>/  id, rank, out_degree, nsalt

Each write goes to a fresh attempt folder and counts as complete only when
Spark's job commit has written its ``_SUCCESS`` marker, so a step that was
cut off half-way is ignored and nothing is ever overwritten or deleted.  On
restart the run continues after the last complete step.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def input_files(lines: DataFrame) -> dict:
    """Names what a run reads, so that it cannot be resumed over other files."""
    files = sorted(lines.inputFiles())
    return {"files": len(files), "input": hashlib.sha256("\n".join(files).encode()).hexdigest()[:16]}


class StepStore:
    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.run_dir = run_dir.rstrip("/")

    # -- file system helpers (Hadoop FileSystem, so any shared store works)
    def _fs_glob(self, pattern: str) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(pattern)
        fs = path.getFileSystem(conf)
        found = fs.globStatus(path)
        if found is None:
            return []
        return [str(s.getPath().toString()) for s in found]

    def _complete_attempt(self, folder: str) -> str | None:
        done = sorted(self._fs_glob(f"{folder}/attempt=*/_SUCCESS"))
        return done[-1].rsplit("/", 1)[0] if done else None

    def _write(self, df: DataFrame, folder: str) -> DataFrame:
        target = f"{folder}/attempt={uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(target)
        # The schema is known, so reading back skips footer inference.
        return self.spark.read.schema(df.schema).parquet(target)

    # -- run parameters
    def check_params(self, params: dict) -> None:
        """Record the run's parameters, or check them against a resumed run.

        A run folder resumed with other parameters (damping, base, ...)
        would mix two different rankings, so that raises instead.
        """
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(f"{self.run_dir}/params.json")
        fs = path.getFileSystem(conf)
        wanted = json.dumps(params, sort_keys=True)
        if fs.exists(path):
            stream = fs.open(path)
            try:
                reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
                saved = reader.readLine()
            finally:
                stream.close()
            if json.loads(saved) != json.loads(wanted):
                raise ValueError(f"run folder {self.run_dir} was started with {saved}, not {wanted}")
            return
        out = fs.create(path, False)
        try:
            out.write(bytearray(wanted.encode("utf-8")))
        finally:
            out.close()

    # -- graph
    def graph_folder(self) -> str:
        return f"{self.run_dir}/graph"

    def load_graph(self) -> DataFrame | None:
        done = self._complete_attempt(self.graph_folder())
        return self.spark.read.parquet(done) if done else None

    def save_graph(self, graph: DataFrame) -> DataFrame:
        return self._write(graph, self.graph_folder())

    # -- steps
    def step_folder(self, k: int) -> str:
        return f"{self.run_dir}/steps/step={k}"

    def save_step(self, k: int, state: DataFrame) -> DataFrame:
        return self._write(state, self.step_folder(k))

    def load_step(self, k: int) -> DataFrame | None:
        done = self._complete_attempt(self.step_folder(k))
        return self.spark.read.parquet(done) if done else None

    def complete_steps(self) -> list[int]:
        steps = set()
        for marker in self._fs_glob(f"{self.run_dir}/steps/step=*/attempt=*/_SUCCESS"):
            m = re.search(r"/step=(\d+)/attempt=", marker)
            if m:
                steps.add(int(m.group(1)))
        return sorted(steps)

    def save_text(self, k: int, lines: DataFrame) -> None:
        """Write a step's saved-state lines under ``<run>/text/step=<k>``."""
        lines.write.mode("errorifexists").text(f"{self.run_dir}/text/step={k}/attempt={uuid.uuid4().hex[:12]}")

    def has_text(self, k: int) -> bool:
        return self._complete_attempt(f"{self.run_dir}/text/step={k}") is not None

    def last_complete_step(self) -> int | None:
        steps = self.complete_steps()
        return steps[-1] if steps else None
