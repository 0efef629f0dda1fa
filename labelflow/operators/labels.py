"""Timelines and labels: phase intervals, interval-join labelling, label codes.

A run's timeline is a handful of phases, so it is folded into one sorted
array per run and joined to the fact rows on ``run_id`` alone (broadcast
when the per-run table is small).  The label is then a lookup inside that
array: the phase with the highest ``phase_no`` whose closed interval holds
the time, so a shared boundary belongs to the later phase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelflow.operators.joins import maybe_broadcast
from labelflow.schemas import DROPPED_LABELS, TRAFFIC_CLASSES

UNKNOWN = "unknown"


def build_timeline(phases: DataFrame) -> DataFrame:
    """Phase starts -> intervals: each phase ends where the next one starts.

    The last phase of a run stays open (null end).  Stored ends are ignored.
    """
    w = Window.partitionBy("run_id").orderBy("phase_no")
    return phases.select(
        "run_id", "phase_no", "label", "start_us",
        F.lead("start_us").over(w).alias("end_us"),
    )


def complete_timelines(phases: DataFrame, frames: DataFrame, classes: list[str] = TRAFFIC_CLASSES) -> DataFrame:
    """All stored phases, and for runs without any the phases that their capture files show.

    A capture file named after a class is one phase, from its first frame to
    its last or to the next phase's start, whichever comes first.  ``source``
    tells ``stored`` phases from those of ``captures``.
    """
    files = frames.where(F.col("source_file").isin(*[f"{c}.pcap" for c in classes])).join(
        phases.select("run_id").distinct(), "run_id", "left_anti")
    found = files.groupBy("run_id", F.regexp_replace("source_file", r"\.pcap$", "").alias("label")).agg(
        F.min_by("ts_us", "frame_no").alias("start_us"), F.max("ts_us").alias("last_us"))
    order = Window.partitionBy("run_id").orderBy("start_us", "label")  # one row per class at most
    captured = found.select("run_id", F.row_number().over(order).alias("phase_no"), "label", "start_us",
                            F.least("last_us", F.lead("start_us").over(order)).alias("end_us"), F.lit("captures").alias("source"))
    stored = phases.select("run_id", "phase_no", "label", "start_us", "end_us", F.lit("stored").alias("source"))
    return stored.unionByName(captured)


def phase_arrays(phases: DataFrame) -> DataFrame:
    """One row per run with its phases as an array sorted by ``phase_no``."""
    return (phases
            .groupBy("run_id")
            .agg(F.sort_array(F.collect_list(F.struct(
                F.col("phase_no"), F.col("start_us"), F.col("end_us"), F.col("label")))).alias("_phases")))


def label_at(phases_col: Column, t_us: Column) -> Column:
    """Label of the last phase in the sorted array whose [start, end] holds ``t_us``."""
    hits = F.filter(phases_col, lambda p: (p["start_us"] <= t_us)
                    & (p["end_us"].isNull() | (t_us <= p["end_us"])))
    return F.coalesce(F.try_element_at(hits, F.lit(-1))["label"], F.lit(UNKNOWN))


def label_by_timeline(rows: DataFrame, phases: DataFrame, t_us: Column,
                      label_col: str = "Label_multi") -> DataFrame:
    """Label each row from its run's phases; one output row per input row.

    ``t_us`` is the row's time in microseconds; a null time or a run without
    phases gives ``unknown``.  The per-run table is broadcast when small.
    """
    runs = maybe_broadcast(phase_arrays(phases))
    joined = rows.join(runs, on="run_id", how="left")
    label = F.when(t_us.isNull(), F.lit(UNKNOWN)).otherwise(
        label_at(F.coalesce(F.col("_phases"), F.array()), t_us))
    return joined.withColumn(label_col, label).drop("_phases")


def binary_label(label: Column, zero_labels: tuple[str, ...] = ("normal",)) -> Column:
    """0 for the benign label(s), 1 for any other non-null label."""
    return F.when(label.isNull(), F.lit(None).cast("int")).when(
        label.isin(*zero_labels), F.lit(0)).otherwise(F.lit(1))


def keep_valid_labels(df: DataFrame, label_col: str = "Label_multi",
                      allowed: list[str] = TRAFFIC_CLASSES) -> DataFrame:
    """Allow-list: keep only rows whose label is one of ``allowed``."""
    return df.filter(F.col(label_col).isin(*allowed))


def drop_labels(df: DataFrame, label_col: str = "Label_multi",
                denied: list[str] = DROPPED_LABELS) -> DataFrame:
    """Deny-list: drop rows whose label is in ``denied``; null labels survive."""
    c = F.col(label_col)
    return df.filter(c.isNull() | ~c.isin(*denied))


def label_code(label: Column, codes: dict[str, int]) -> Column:
    """Class code of a label from the label dictionary, null when unknown."""
    pairs = []
    for name, code in codes.items():
        pairs += [F.lit(name), F.lit(code)]
    return F.try_element_at(F.create_map(*pairs), label)


def boundary_disagreement(rows: DataFrame, phases: DataFrame, t_us: Column, window_us: int = 2_000_000,
                          label_col: str = "Label_multi") -> DataFrame:
    """Rows within ``window_us`` of a phase change of their run, per change: rows before and after
    it, and rows whose stored label differs from the timeline's label at their time.

    A phase change is the start of every phase after a run's first.  The
    few changes of each run travel as one array with the run's phases (a
    broadcast equi-join on run_id), so no range join is planned.
    """
    w = Window.partitionBy("run_id").orderBy("phase_no")
    changes = phases.select("run_id", "phase_no", "label", "start_us",
                            F.lag("label").over(w).alias("previous")).filter(F.col("previous").isNotNull())
    per_run = changes.groupBy("run_id").agg(F.collect_list(F.struct(
        "phase_no", F.col("start_us").alias("at_us"), F.col("previous").alias("before"),
        F.col("label").alias("after"))).alias("_changes"))
    runs = maybe_broadcast(phase_arrays(phases).join(per_run, "run_id"))
    joined = rows.withColumn("_t", t_us).join(runs, "run_id", "inner")
    near = joined.select("run_id", "_t", label_col, "_phases", F.explode(F.filter(
        "_changes", lambda c: F.abs(F.col("_t") - c["at_us"]) <= window_us)).alias("c"))
    timeline = label_at(F.col("_phases"), F.col("_t"))
    near = near.withColumn("_timeline", timeline)
    differs = ~F.col(label_col).eqNullSafe(F.col("_timeline"))
    return near.groupBy("run_id", F.col("c.phase_no").alias("phase_no"), F.col("c.at_us").alias("change_us"),
                        F.col("c.before").alias("label_before"), F.col("c.after").alias("label_after")).agg(
        F.count_if(F.col("_t") < F.col("c.at_us")).alias("rows_before"),
        F.count_if(F.col("_t") >= F.col("c.at_us")).alias("rows_after"),
        F.count_if(differs).alias("label_disagreements"))
