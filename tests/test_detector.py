"""The flow detector: no source address on both sides, and a stored model that scores new flows the same way."""

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from labelflow.operators.detector import detect, fit_detector, split_by_source, train_flow_detector
from labelflow.sources.tables import load_table
from tests.support import data_dir


def test_split_keeps_addresses_together(spark):
    flows = load_table(spark, data_dir("sf0.01"), "biflow_records").select("src_ip", "Label_multi")
    sides = split_by_source(flows).groupBy("src_ip").agg(F.count_distinct("is_test").alias("n"), F.max("is_test").alias("is_test"))
    found = sides.collect()
    assert {r.n for r in found} == {1}
    assert sum(r.is_test for r in found) == int(len(found) * 0.3 + 0.5)
    again = split_by_source(flows.orderBy(F.desc("src_ip")).repartition(3)).where("is_test").select("src_ip").distinct()
    assert {r.src_ip for r in again.collect()} == {r.src_ip for r in found if r.is_test}


def test_report_and_stored_detector(spark, tmp_path):
    flows = load_table(spark, data_dir("sf0.01"), "biflow_records")
    path = str(tmp_path / "detector")
    rows = train_flow_detector(flows, path).collect()
    totals = {r["Label_multi"]: r["count"] for r in flows.groupBy("Label_multi").count().collect()}
    assert {r["class"]: r.train_flows + r.test_flows for r in rows} == totals
    assert sum(r.predicted for r in rows) == sum(r.test_flows for r in rows)
    assert sum(r.correct for r in rows) > max(r.test_flows for r in rows)
    new = flows.drop("Label_multi", "Label_binary").limit(50)  # new flows have no labels
    assert detect(PipelineModel.load(path), new).where("predicted is not null").count() == 50


def test_stored_detector_predicts_the_same(spark, tmp_path):
    flows = load_table(spark, data_dir("odd"), "biflow_records")
    fitted = fit_detector(flows, trees=3, depth=4)
    fitted.write().save(str(tmp_path / "d"))
    stored = detect(PipelineModel.load(str(tmp_path / "d")), flows).groupBy("predicted").count()
    assert {tuple(r) for r in stored.collect()} == {tuple(r) for r in detect(fitted, flows).groupBy("predicted").count().collect()}


def test_one_class_or_none(spark, tmp_path):
    flows = load_table(spark, data_dir("odd"), "biflow_records").withColumn("Label_multi", F.lit("normal"))
    (only,) = train_flow_detector(flows, str(tmp_path / "a")).collect()
    assert only.precision == only.recall == only.f1 == 1.0
    assert train_flow_detector(flows.limit(0), str(tmp_path / "b")).count() == 0
