"""Landed counter polls -> the labelled flow statistics table, continuously.

Each micro-batch re-reads the run timeline (it grows while a run is being
recorded), labels its polls exactly as the batch job does and is written
once to the changelog, so the union of all batches equals the batch table
over the same polls, provided each phase is stored before the polls it
covers are processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from labelflow.operators.flow_stats import build_flow_stats_dataset
from labelflow.streaming.changelog import read_changelog, run_micro_batches


def stream_flow_stats(polls_stream: DataFrame, phases_path: str, out_dir: str, checkpoint_dir: str,
                      available_now: bool = True) -> DataFrame | None:
    spark = polls_stream.sparkSession

    def per_batch(rows: DataFrame, _batch_id: int) -> DataFrame:
        return build_flow_stats_dataset(rows, spark.read.parquet(phases_path))

    query = run_micro_batches(polls_stream, out_dir, checkpoint_dir, per_batch, available_now=available_now)
    return query if query is not None else flow_stats_table(polls_stream.sparkSession, out_dir)


FLOW_STATS_SCHEMA = ("run_id string, timestamp double, switch_id string, table_id int, cookie decimal(20,0), "
                     "priority int, in_port bigint, eth_src string, eth_dst string, out_port bigint, "
                     "packet_count bigint, byte_count bigint, duration_sec bigint, duration_nsec bigint, "
                     "avg_pkt_size double, pkt_rate double, byte_rate double, Label_multi string, Label_binary int")


def flow_stats_table(spark, out_dir: str) -> DataFrame:
    """The flow statistics written so far by the stream."""
    return read_changelog(spark, out_dir, FLOW_STATS_SCHEMA).drop("batch")
