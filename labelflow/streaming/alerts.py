"""Flood alerts per host while packets stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelflow.streaming.changelog import read_changelog, run_micro_batches, write_once

PARTS = "run_id string, window_s bigint, ip_dst string, ip_src string, packets bigint, attacks bigint, labelled bigint"
HOST = ["run_id", "ip_dst"]


def window_parts(packets: DataFrame, window_s: int) -> DataFrame:
    """Packets, labelled ones and attacks per run, window, host and source; these add up over micro-batches."""
    finite = F.col("timestamp").isNotNull() & ~F.isnan("timestamp") & (F.abs("timestamp") != float("inf"))
    start = (F.floor(F.col("timestamp") / window_s) * window_s).alias("window_s")
    return packets.where(finite & F.col("ip_dst").isNotNull()).groupBy("run_id", start, "ip_dst", "ip_src").agg(
        F.count("*").alias("packets"), F.count_if(F.col("Label_binary") == 1).alias("attacks"),
        F.count("Label_binary").alias("labelled"))


def find_alerts(parts: DataFrame, window_s: int, share: float, min_packets: int) -> DataFrame:
    """One row per host and unbroken series of windows in which it gets more than ``share`` of its run's packets.

    A window is first added up per host, so only one row per host and
    window takes part in the comparison and in the ordering by time.
    """
    hosts = parts.groupBy("run_id", "window_s", "ip_dst").agg(F.sum("packets").alias("packets"))
    everything = hosts.groupBy("run_id", "window_s").agg(F.sum("packets").alias("all"))
    flooded = hosts.where(F.col("packets") >= min_packets).join(everything, ["run_id", "window_s"]).where(
        F.col("packets") > share * F.col("all"))
    # Neighbouring windows keep their distance from a plain count, so it names their series.
    place = F.row_number().over(Window.partitionBy(*HOST).orderBy("window_s"))
    series = flooded.select(*HOST, "window_s", F.col("packets").alias("host_packets"),
                            (F.col("window_s") - place * window_s).alias("series"))
    spans = series.groupBy(*HOST, "series").agg(
        F.min("window_s").alias("start_s"), (F.max("window_s") + window_s).alias("end_s"),
        F.sum("host_packets").alias("packets"), F.max("host_packets").alias("peak_packets"))
    details = parts.drop("packets").join(series, ["run_id", "window_s", "ip_dst"]).groupBy(*HOST, "series").agg(
        F.count_distinct("ip_src").alias("sources"), F.sum("attacks").alias("attacks"), F.sum("labelled").alias("labelled"))
    return spans.join(details, [*HOST, "series"]).select(
        *HOST, "start_s", "end_s", "packets", "peak_packets", "sources",
        F.when(F.col("labelled") > 0, F.col("attacks") / F.col("labelled") * 100).alias("attack_pct"))


def alert_floods_stream(packets: DataFrame, out_dir: str, checkpoint_dir: str, window_s: int = 10, share: float = 0.5,
                        min_packets: int = 5) -> DataFrame:
    """Alerts over all packets that have arrived.

    After every micro-batch the alerts of the runs in it are written to
    ``<out_dir>_alerts``, as they stand then.  Batches add up, so late rows
    and restarts change nothing in the end.
    """
    spark = packets.sparkSession
    alerts_dir = out_dir.rstrip("/") + "_alerts"

    def per_batch(rows: DataFrame, batch_id: int) -> DataFrame:
        write_once(window_parts(rows, window_s), out_dir, batch_id)
        log = read_changelog(spark, out_dir, PARTS)
        touched = log.where(F.col("batch") == batch_id).select("run_id").distinct()
        return find_alerts(log.drop("batch").join(touched, "run_id", "left_semi"), window_s, share, min_packets)

    run_micro_batches(packets, alerts_dir, checkpoint_dir, per_batch)
    return find_alerts(read_changelog(spark, out_dir, PARTS).drop("batch"), window_s, share, min_packets)
