"""Per-capture-file audits and the per-class merged capture order.

A capture file can hold a large share of all frames (a flood), so nothing
here partitions by file alone: gaps between consecutive frames come from
``ordered_scan`` over ``frame_no`` blocks, statistics are partial
aggregations, exact medians use a range-partitioned sort and the merged
order is a global sort numbered from per-partition counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.operators.joins import maybe_broadcast
from labelflow.operators.ordering import exact_percentiles, with_row_numbers
from labelflow.operators.packets import class_of_file
from labelflow.operators.sequences import ordered_scan
from labelflow.schemas import TRAFFIC_CLASSES
from labelflow.session import materialize
from labelflow.sources.captures import write_combined

FILE_KEY = ["run_id", "source_file"]

# Frames per block of the ordered scan over a file's frame numbers.
FRAME_BLOCK = 1 << 16


def frame_gaps(frames: DataFrame) -> DataFrame:
    """(run_id, source_file, gap_s) for every frame after the first of its file, in frame_no order."""
    f = frames.select(*FILE_KEY, "frame_no", "ts_us")
    scanned = ordered_scan(f, FILE_KEY, order=["frame_no"], time_col="frame_no", bucket_us=FRAME_BLOCK,
                           lags={"prev_ts": F.col("ts_us")})
    return scanned.filter(F.col("has_prev")).select(
        *FILE_KEY, ((F.col("ts_us") - F.col("prev_ts")) / F.lit(1e6)).alias("gap_s"))


def inter_arrival_stats(frames: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Per file: frames, and mean, median and population deviation of the gaps (zeros under 2 frames).

    The median is exact by default; with ``approx_accuracy`` it comes from
    ``percentile_approx`` whose rank error is at most 1 / accuracy of the
    gap count, with memory bounded per file.
    """
    counts = frames.groupBy(*FILE_KEY).agg(F.count("*").alias("frames"))
    gaps = frame_gaps(frames)
    moments = gaps.groupBy(*FILE_KEY).agg(F.avg("gap_s").alias("_mean"), F.stddev_pop("gap_s").alias("_std"))
    if approx_accuracy:
        med = gaps.groupBy(*FILE_KEY).agg(F.percentile_approx("gap_s", 0.5, approx_accuracy).alias("_median"))
    else:
        med = exact_percentiles(gaps, FILE_KEY, "gap_s", {"_median": 0.5}).drop("n")
    out = counts.join(moments, FILE_KEY, "left").join(med, FILE_KEY, "left")
    return out.select(*FILE_KEY, "frames", *[F.coalesce(F.col(f"_{c}"), F.lit(0.0)).alias(f"{c}_s")
                                            for c in ["mean", "median", "std"]])


def capture_gap_report(frames: DataFrame, phases: DataFrame, threshold_s: float = 1.0) -> DataFrame:
    """Per capture file: every stretch of its phase longer than ``threshold_s`` without a frame.

    The file's clock is set to the start of its phase.  The edges of the
    phase take part as events of their own, so silence before the first or
    after the last frame shows too.  A file without such a stretch has one
    row with nulls; ``longest_s`` is its longest one of any length.  Without
    a phase of its class the gaps between all frames of a file count.
    """
    own = phases.groupBy("run_id", F.concat("label", F.lit(".pcap")).alias("source_file")).agg(
        F.min_by(F.struct("start_us", "end_us"), "phase_no").alias("phase"))
    found = frames.groupBy(*FILE_KEY).agg(F.min_by("ts_us", "frame_no").alias("first"), F.max("ts_us").alias("last"))
    offset = F.coalesce(F.col("phase.start_us") - F.col("first"), F.lit(0))
    files = maybe_broadcast(found.join(own, FILE_KEY, "left").select(
        *FILE_KEY, offset.alias("offset"), F.col("phase.start_us").alias("start"),
        F.when(F.col("phase").isNotNull(), F.coalesce("phase.end_us", F.col("last") + offset)).alias("end")))
    times = frames.select(*FILE_KEY, "ts_us").join(files, FILE_KEY).withColumn("t_us", F.col("ts_us") + F.col("offset"))
    inside = times.where("start is null or t_us between start and end").select(*FILE_KEY, "t_us")
    edges = files.where("start is not null").select(*FILE_KEY, F.explode(F.array("start", "end")).alias("t_us"))
    scanned = ordered_scan(inside.unionByName(edges), FILE_KEY, order=["t_us"], time_col="t_us",
                           lags={"before_us": F.col("t_us")}).where("has_prev")
    gaps = scanned.select(*FILE_KEY, F.col("before_us").alias("gap_start_us"), F.col("t_us").alias("gap_end_us"),
                          ((F.col("t_us") - F.col("before_us")) / F.lit(1e6)).alias("gap_s"))
    longest = gaps.groupBy(*FILE_KEY).agg(F.max("gap_s").alias("longest_s"))
    return (files.select(*FILE_KEY).join(longest, FILE_KEY, "left").join(gaps.where(F.col("gap_s") > threshold_s), FILE_KEY, "left")
            .select(*FILE_KEY, "gap_start_us", "gap_end_us", "gap_s", F.coalesce("longest_s", F.lit(0.0)).alias("longest_s")))


def capture_inventory(listing: DataFrame, frames: DataFrame,
                      classes: list[str] = TRAFFIC_CLASSES) -> DataFrame:
    """Per listed file, plus every expected class file that is absent: size, frames, validity, reason.

    Every run with a listed file or a frame is expected to hold one capture
    per class.  Frames are counted per file with a partial aggregation, so
    only one row per file reaches the join.
    """
    counts = frames.groupBy(*FILE_KEY).agg(F.count("*").alias("_frames"))
    listed = listing.select(*FILE_KEY, "size_bytes", F.lit(True).alias("_listed"))
    runs = listing.select("run_id").union(frames.select("run_id")).distinct()
    expected = runs.select("run_id", F.explode(F.array(*[F.lit(f"{c}.pcap") for c in classes])).alias("source_file"))
    absent = expected.join(listed.select(*FILE_KEY), FILE_KEY, "left_anti") \
                     .select(*FILE_KEY, F.lit(None).cast("long").alias("size_bytes"), F.lit(False).alias("_listed"))
    rows = listed.unionByName(absent).join(counts, FILE_KEY, "left")
    frames_n = F.coalesce(F.col("_frames"), F.lit(0)).cast("long")
    reason = (F.when(~F.col("_listed") | F.col("size_bytes").isNull(), "missing")
               .when(F.col("size_bytes") == 0, "empty")
               .when(frames_n == 0, "no_frames"))
    return rows.select(*FILE_KEY, "size_bytes", frames_n.alias("frames"), reason.isNull().alias("valid"),
                       reason.alias("reason"))


def merge_captures(frames: DataFrame, classes: list[str] = TRAFFIC_CLASSES) -> DataFrame:
    """Each class's frames from all runs in one time order, numbered from 1 per combined file.

    Order is ts_us, then run_id, then frame_no; a class whose frames come
    from one file keeps that file's frame order.  The numbering is a global
    range-partitioned sort plus per-partition counts, so a class with most
    of the frames is still spread over many tasks.  Other columns of the
    frames are carried along.
    """
    cls = class_of_file(F.col("source_file"))
    f = frames.filter(F.col("source_file").isin(*[f"{c}.pcap" for c in classes])).withColumn("_class", cls)
    files = f.groupBy("_class").agg(F.count_distinct("run_id", "source_file").alias("_files"))
    f = f.join(maybe_broadcast(files), "_class")
    key = F.when(F.col("_files") > 1, F.col("ts_us")).otherwise(F.lit(0))
    ordered = f.withColumn("_k", key).orderBy("_class", "_k", "run_id", "frame_no")
    numbered = with_row_numbers(ordered, "_pos", materialize_input=True)
    starts = numbered.groupBy("_class").agg(F.min("_pos").alias("_first"))
    out = numbered.join(maybe_broadcast(starts), "_class")
    return out.select(F.concat(F.col("_class"), F.lit("_combined.pcap")).alias("combined_file"),
                      (F.col("_pos") - F.col("_first") + 1).alias("merged_no"),
                      *[c for c in frames.columns if c != "source_file"])


def write_combined_captures(frames: DataFrame, out_dir: str) -> DataFrame:
    """One capture file per class with all runs' frames in time order, and what reading it back shows."""
    merged = materialize(merge_captures(frames.select(*FILE_KEY, "frame_no", "ts_us", "link_type", "wire_length", "frame")))
    sources = frames.groupBy(F.concat(class_of_file(F.col("source_file")), F.lit("_combined.pcap")).alias("combined_file")).agg(
        F.count_distinct(*FILE_KEY).alias("source_files"))
    return write_combined(merged, out_dir).join(sources, "combined_file").select(
        "combined_file", "source_files", "frames", "captured_bytes", "wire_bytes", "first_ts_us", "last_ts_us", "size_bytes")
