"""Leakage grades, exact splits of large tables, and the saved two-way flow report."""

import glob
import json

import pytest
from pyspark.sql import functions as F

from labelflow.operators import leakage
from labelflow.plans import jobs
from tests.support import data_dir

GRADES = [  # accuracy, largest importance, three largest, share of unused features -> indicator starts, risk
    ((0.995, 0.3, 0.6, 0.1), ["CRITICAL: accuracy"], "CRITICAL"),
    ((0.99, 0.3, 0.6, 0.1), ["HIGH: accuracy"], "HIGH"),
    ((0.95, 0.3, 0.6, 0.1), ["MEDIUM: accuracy"], "MEDIUM"),
    ((0.86, 0.5, 0.8, 0.7), [], "MEDIUM"),
    ((0.85, 0.5, 0.8, 0.71), ["MEDIUM: over 70%"], "LOW"),
    ((0.5, 0.51, 0.81, 0.0), ["HIGH: top 3", "HIGH: one feature"], "HIGH"),
    ((0.5, 0.81, 0.91, 0.0), ["CRITICAL: top 3", "CRITICAL: one feature"], "CRITICAL"),
]


@pytest.mark.parametrize(("figures", "starts", "risk"), GRADES)
def test_leakage_grade(spark, figures, starts, risk):
    graded = leakage.leakage_grade(*map(F.lit, figures))
    row = spark.range(1).select(*[value.alias(name) for name, value in graded.items()]).first()
    assert row.risk == risk and len(row.indicators) == len(starts)
    assert all(text.startswith(start) for text, start in zip(row.indicators, starts))


def test_split_is_exact_for_every_class_size(spark):
    # Class 0 has most rows, the others have 1 to 7; a null class is left out.
    rows = spark.range(1, 200_001).select(F.col("id").alias("row_no"), F.when(F.col("id") > 28, 0).when(
        F.col("id") > 1, F.floor((F.sqrt(8 * (F.col("id") - 2) + 1) + 1) / 2)).cast("int").alias("kind"))
    split = leakage.stratified_split(rows, "kind")
    assert split.columns == ["row_no", "kind", "split"]
    found = {r.kind: (r.n, r.tests) for r in split.groupBy("kind").agg(
        F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("tests")).collect()}
    sizes = {r.kind: r["count"] for r in rows.where("kind is not null").groupBy("kind").count().collect()}
    assert len(sizes) == 8 and found == {kind: (n, int(0.3 * n + 0.5)) for kind, n in sizes.items()}


def test_saved_report_holds_every_audit(spark):
    folder = data_dir("odd")
    pattern = spark.conf.get("spark.checkpoint.dir") + "/biflow-audit-report-*"
    before = set(glob.glob(pattern))
    jobs.biflow_audit_report(spark, folder)
    (path,) = set(glob.glob(pattern)) - before
    saved = {r.audit: r for r in spark.read.json(path).where("dataset = 'biflow_records'").collect()}
    for name in ("protocol_validity", "protocol_by_class", "top_ports", "label_consistency"):
        audit = getattr(jobs, name)(spark, folder)
        expected = [json.loads(text) for (text,) in audit.select(F.to_json(F.struct(*audit.columns))).collect()]
        found = json.loads(saved[name]["rows"])
        assert saved[name].row_count == len(expected)
        assert sorted(map(repr, found)) == sorted(map(repr, expected)), name
    assert len(saved) == 10
