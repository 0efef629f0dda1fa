"""Plan checks and properties that hold for any input."""

import re

import pytest
from pyspark.sql import functions as F

from labelflow.operators import clean
from labelflow.plans import jobs
from labelflow.sources.tables import load_table
from tests.support import assert_same_rows, data_dir

PLAN_CHECKED = ["build_packet_dataset", "build_packet_dataset_basic", "label_by_timeline", "build_flow_stats_dataset",
                "assemble_flows", "flow_volume_features", "class_distribution", "quality_profile",
                "duplicate_report", "alignment_score", "flow_characteristics", "feature_correlation",
                "inter_arrival_stats", "classify_subnets", "header_anomalies", "tcp_issues", "encode_features"]


@pytest.mark.parametrize("name", PLAN_CHECKED)
def test_no_python_evaluation_in_plan(spark, name):
    plan = getattr(jobs, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF", plan)


@pytest.mark.parametrize("name", ["build_packet_dataset", "assemble_flows", "inter_arrival_stats", "label_spans"])
def test_result_ignores_partitioning(spark, name):
    path = data_dir("odd")
    base = getattr(jobs, name)(spark, path)
    rows = base.collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        again = getattr(jobs, name)(spark, path)
        assert_same_rows(again, base.columns, [tuple(r) for r in rows], what=name)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_combining_is_idempotent(spark):
    table = load_table(spark, data_dir("odd"), "packet_records")
    once = clean.combine_runs(table)
    twice = clean.combine_runs(once.withColumn("run_id", F.lit("x")))
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


def test_relabelling_keeps_every_row(spark):
    path = data_dir("odd")
    assert jobs.label_by_timeline(spark, path).count() == load_table(spark, path, "packet_records").count()


def test_flow_packets_add_up(spark):
    path = data_dir("odd")
    transport = jobs.packet_features(spark, path).filter(F.col("transport_protocol").isNotNull()).count()
    flows = jobs.assemble_flows(spark, path).agg(F.sum("packets")).first()[0]
    vol = jobs.flow_volume_features(spark, path).agg(F.sum(F.col("tot_fwd_pkts") + F.col("tot_bwd_pkts"))).first()[0]
    assert flows == transport == vol
