"""Datasets that grow run by run: running again, adding runs later and dying on the way change nothing."""

import os

import pytest
from pyspark.sql import functions as F

from labelflow.plans import jobs, published, recorded
from labelflow.sources.batches import append_batch, read_batches, read_latest_runs
from labelflow.sources.tables import load_table
from tests.support import data_dir


def same(left, right):
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_unfinished_batches_are_not_read(spark, tmp_path):
    root = str(tmp_path)
    table = spark.createDataFrame([("a", 1), ("b", 2)], "run_id string, v int")
    append_batch(spark, root, {"t": table}, table.select("run_id").distinct(), ("run_id",))
    table.withColumn("v", F.lit(9)).write.partitionBy("run_id").parquet(f"{root}/t/batch=000002")  # no log entry
    assert same(read_latest_runs(spark, root, "t", table.schema), table)
    newer = table.where("run_id = 'b'").withColumn("v", F.lit(5))
    assert append_batch(spark, root, {"t": newer}, newer.select("run_id"), ("run_id",)) == "batch=000003"
    assert {tuple(r) for r in read_latest_runs(spark, root, "t", table.schema).collect()} == {("a", 1), ("b", 5)}
    assert read_batches(spark, root, "t", table.schema).count() == 3


def test_recorded_runs_again_and_in_part(spark, tmp_path):
    path, root = data_dir("sf0.001"), str(tmp_path / "runs")
    first = jobs.process_recorded_runs(spark, path, root)
    packets = jobs.build_packet_dataset(spark, path).groupBy("run_id", F.col("Label_multi").alias("label")).agg(F.count("*").alias("rows"))
    assert same(first.where("dataset = 'packet'").select("run_id", "label", "rows"), packets)
    flows = jobs.build_flow_stats_dataset(spark, path).groupBy("run_id", F.col("Label_multi").alias("label")).agg(F.count("*").alias("rows"))
    assert same(first.where("dataset = 'flow'").select("run_id", "label", "rows"), flows)
    assembled = jobs.assemble_flows(spark, path).where("source_file in ('normal.pcap','syn_flood.pcap','udp_flood.pcap','icmp_flood.pcap')")
    per_file = assembled.groupBy("run_id", F.regexp_replace("source_file", ".pcap", "").alias("label")).agg(
        F.count("*").alias("rows"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    assert same(first.where("dataset = 'biflow'").select("run_id", "label", "rows", "first_ts", "last_ts"), per_file)
    assert all(abs(r["sum(pct)"] - 100) < 1e-9 for r in first.groupBy("run_id", "dataset").agg(F.sum("pct")).collect())

    some = [r.run_id for r in first.select("run_id").distinct().limit(1).collect()]
    assert same(jobs.process_recorded_runs(spark, path, root, runs=some), first)
    reports = spark.read.parquet(os.path.join(root, "reports", "alignment", "batch=000001"))
    assert reports.count() == first.select("run_id").distinct().count()


def test_runs_without_inputs_are_reported(spark, tmp_path):
    """One run has polls but no phases, the other only captures, which carry their class in their names."""
    path = data_dir("sf0.001")
    frames, polls, phases = (load_table(spark, path, n) for n in ("capture_frames", "flow_polls", "run_phases"))
    both = [r.run_id for r in frames.select("run_id").distinct().join(polls.select("run_id").distinct(), "run_id").orderBy("run_id").limit(1).collect()]
    only = frames.where(F.col("run_id") == both[0]).withColumn("run_id", F.lit("010126-1"))
    result = recorded.process_recorded_runs(only, polls.where(F.col("run_id") == both[0]), phases.limit(0), str(tmp_path))
    assert {(r.run_id, r.dataset) for r in result.collect()} == {("010126-1", "packet"), ("010126-1", "biflow")}
    report = spark.read.parquet(str(tmp_path / "reports" / "without_rows" / "batch=000001")).where("source_file is null")
    assert {(r.run_id, r.dataset, r.reason) for r in report.collect()} == {
        ("010126-1", "flow", "no counter polls"), (both[0], "flow", "no phases"), (both[0], "packet", "no captures"), (both[0], "biflow", "no captures")}


@pytest.mark.parametrize("folder", ["odd"])
def test_publishing_later_runs_equals_publishing_all(spark, tmp_path, folder):
    tables = {name: load_table(spark, data_dir(folder), name) for name in ("packet_records", "biflow_records")}
    early = {name: t.where(F.crc32(F.col("run_id").cast("binary")) % 2 == 0) for name, t in tables.items()}
    once = published.publish_datasets(tables, str(tmp_path / "once"), str(tmp_path / "out1"))
    published.publish_datasets(early, str(tmp_path / "grown"), str(tmp_path / "out2"))
    grown = published.publish_datasets(tables, str(tmp_path / "grown"), str(tmp_path / "out3"))
    assert same(once, grown)
    for name, table in tables.items():
        schema = table.drop("run_id").schema
        rows = published.published_rows(spark, str(tmp_path / "grown" / name), schema)
        assert same(rows, published.published_rows(spark, str(tmp_path / "once" / name), schema))
        assert same(published.read_export(spark, str(tmp_path / "out3" / f"{name}*.csv"), schema), rows)


def test_export_keeps_text_as_it_is(spark, tmp_path):
    texts = [None, "", " padded ", 'say "hi", then', "two\nlines", "tab\t", "back\\slash", "'", "a\rb", "\\"]
    rows = [("010126-1", text, i, None if i % 2 else float("inf"), "normal") for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "run_id string, text string, n int, x double, Label_multi string")
    published.publish_datasets({"t": table}, str(tmp_path / "store"), str(tmp_path / "out"))
    back = published.read_export(spark, str(tmp_path / "out" / "t*.csv"), table.drop("run_id").schema)
    assert {tuple(r) for r in back.collect()} == {r[1:] for r in rows}
