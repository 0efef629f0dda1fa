"""Micro-batches written as an idempotent changelog of partial results.

Each micro-batch turns its rows into a partial result and writes it as
``<out>/batch=<id>``: first into a fresh attempt folder, then renamed into
place.  A batch whose folder already exists was committed by an earlier
attempt and is skipped, so a replay after a crash or restart (the streaming
checkpoint re-runs the last uncommitted batch) never writes a batch twice.
The final result merges the partials with an ordinary aggregation, so no
per-key state is held in executor memory and a lost executor loses nothing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from labelflow.session import scratch_path
from labelflow.sources import files


def run_micro_batches(stream: DataFrame, out_dir: str, checkpoint_dir: str,
                      per_batch: Callable[[DataFrame, int], DataFrame],
                      available_now: bool = True, processing_time: str | None = None):
    """Run ``stream`` and write ``per_batch(rows, batch_id)`` of every micro-batch to ``out_dir``.

    With ``available_now`` the query processes what has landed and stops
    (blocking); otherwise it keeps running on ``processing_time`` and the
    started query is returned.
    """
    def handle(rows: DataFrame, batch_id: int) -> None:
        write_once(per_batch(rows, batch_id), out_dir, batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.trigger(processingTime=processing_time or "10 seconds").start()


def write_once(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write ``df`` as ``<out_dir>/batch=<id>`` unless a committed copy exists (attempt folder, then rename)."""
    spark = df.sparkSession
    target = os.path.join(out_dir, f"batch={batch_id:010d}")
    if files.exists(spark, target):
        return
    attempt = os.path.join(out_dir.rstrip("/") + "_attempts", f"{batch_id:010d}-{uuid.uuid4().hex[:8]}")
    df.write.parquet(attempt)
    files.rename(spark, attempt, target)


def latest_before(spark: SparkSession, out_dir: str, batch_id: int, schema: str) -> DataFrame:
    """The committed output of the latest batch before ``batch_id`` (empty if there is none)."""
    limit = f"batch={batch_id:010d}"
    names = [n for n in files.list_names(spark, out_dir) if n.startswith("batch=") and n < limit]
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(os.path.join(out_dir, max(names)))


def read_changelog(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """All committed partial results (with their ``batch`` number); empty before the first batch."""
    if not files.exists(spark, out_dir) or not any(n.startswith("batch=") for n in files.list_names(spark, out_dir)):
        return spark.createDataFrame([], schema + ", batch bigint")
    return spark.read.parquet(out_dir)


def stream_files(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files landing under ``path`` (a folder or one file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet") and not files.is_folder(spark, path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def workspace(spark: SparkSession, name: str) -> tuple[str, str]:
    """A fresh (output, checkpoint) pair of folders under the shared folder."""
    root = scratch_path(spark, name)
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")
