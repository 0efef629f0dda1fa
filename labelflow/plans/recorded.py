"""From recorded runs to the three datasets, kept run by run."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelflow.operators import alignment, biflows, flow_stats, packets
from labelflow.session import materialize
from labelflow.sources.batches import append_batch, read_latest_runs

DATASETS = ("packet", "flow", "biflow")


def summarise(datasets: dict[str, DataFrame]) -> DataFrame:
    """Per run, dataset and label: rows, their share of the run's rows in percent, first and last time."""
    parts = [table.groupBy("run_id", F.lit(name).alias("dataset"), F.col("Label_multi").alias("label")).agg(
        F.count("*").alias("rows"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
        for name, table in datasets.items()]
    everything = F.sum("rows").over(Window.partitionBy("run_id", "dataset"))
    return reduce(DataFrame.unionByName, parts).select(
        "run_id", "dataset", "label", "rows", (F.col("rows") / everything * 100).alias("pct"), "first_ts", "last_ts")


def _without_rows(inputs: dict[str, DataFrame], files: DataFrame, summary: DataFrame) -> DataFrame:
    """Runs without rows in a dataset, and capture files without rows, each with the reason."""
    has = [table.select("run_id").distinct().withColumn(name, F.lit(True)) for name, table in inputs.items()]
    runs = reduce(lambda a, b: a.join(b, "run_id", "full"), has)
    wanted = runs.select("*", F.explode(F.array(*map(F.lit, DATASETS))).alias("dataset"))
    missing = wanted.join(summary.select("run_id", "dataset").distinct(), ["run_id", "dataset"], "left_anti")
    flow = F.col("dataset") == "flow"
    reason = (F.when(flow & F.col("polls").isNull(), "no counter polls").when(~flow & F.col("captures").isNull(), "no captures")
              .when(F.col("phases").isNull(), "no phases").otherwise("nothing recorded in a phase of a class"))
    return missing.select("run_id", "dataset", F.lit(None).cast("string").alias("source_file"), reason.alias("reason")).unionByName(
        files.where("kept = 0").select("run_id", F.lit("packet").alias("dataset"), "source_file",
                                       F.lit("no frame in a phase of a class").alias("reason")))


def process_recorded_runs(frames: DataFrame, polls: DataFrame, phases: DataFrame, root: str,
                          runs: list[str] | None = None) -> DataFrame:
    """Build the packet, flow statistics and two-way flow datasets of all ``runs`` and store them under ``root``.

    A run that was processed before is replaced as a whole, once all its new
    rows are there; other runs stay.  Beside the datasets lie, per batch, the
    packet to flow alignment of each run (``reports/alignment``) and what
    gave no rows and why (``reports/without_rows``).  Returns the classes of
    every run and dataset in the store.
    """
    spark = frames.sparkSession
    if runs is not None:
        frames, polls, phases = (table.where(F.col("run_id").isin(*runs)) for table in (frames, polls, phases))
    inputs = {"captures": frames, "polls": polls, "phases": phases}
    files = materialize(packets.file_alignment(frames, phases))
    made = {"packet": packets.build_packet_dataset(frames, phases, alignment=files),
            "flow": flow_stats.build_flow_stats_dataset(polls, phases),
            "biflow": biflows.build_biflow_dataset(packets.class_files(frames).drop("file_class"))}
    known = reduce(DataFrame.union, [table.select("run_id") for table in inputs.values()]).distinct()
    batch = append_batch(spark, root, made, known, partition_by=("run_id",))

    stored = {name: read_latest_runs(spark, root, name, table.schema) for name, table in made.items()}
    summary = materialize(summarise(stored))
    times = [alignment.source_times(stored[name], name, text_time=False) for name in ("packet", "flow")]
    score = alignment.alignment_score(alignment.label_spans(times, by_run=True), by_run=True, runs=summary.select("run_id"))
    score.write.parquet(os.path.join(root, "reports", "alignment", batch))
    _without_rows(inputs, packets.labelling_yield(files), summary).write.parquet(
        os.path.join(root, "reports", "without_rows", batch))
    return summary
