"""Row numbers, percentiles and exports on tables of several files and with very frequent values."""

import csv
import os

from pyspark.sql import functions as F
from labelflow.operators.clean import export_chunked
from labelflow.operators.flow_audit import protocol_by_class
from labelflow.operators.ordering import exact_percentiles, with_row_numbers
from labelflow.operators.quality import cardinality_profile
from labelflow.streaming.changelog import stream_files


def test_rows_are_numbered_by_file_whatever_the_splits(spark, tmp_path):
    path = str(tmp_path / "table.parquet")
    for part, (low, high) in enumerate([(0, 40), (40, 2040), (2040, 2100)]):
        spark.range(low, high, 1, 1).write.parquet(f"{path}/part={part}")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in ("128m", "2k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        numbered = with_row_numbers(spark.read.parquet(path).select("id"))
        assert numbered.where("row_no != id + 1").count() == 0 and numbered.count() == 2100
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_percentiles_beyond_the_range_sample(spark):
    n = 1_200_000
    rows = spark.range(n).select((F.col("id") % 2).alias("g"), F.when(F.col("id") < n // 2, 7.0).otherwise(
        F.col("id").cast("double")).alias("v"))
    for _ in range(2):
        found = {r.g: r for r in exact_percentiles(rows, ["g"], "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}).collect()}
        for g in (0, 1):
            upper = [float(x) for x in range(n // 2 + g, n, 2)]
            values = [7.0] * (n // 4) + upper
            for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
                at = p * (len(values) - 1)
                low = values[int(at)]
                high = values[min(int(at) + 1, len(values) - 1)]
                assert abs(found[g][name] - (low + (high - low) * (at - int(at)))) < 1e-6


def test_chunks_keep_all_rows_when_files_are_capped(spark, tmp_path):
    before = spark.conf.get("spark.sql.files.maxRecordsPerFile")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "50")
    source = str(tmp_path / "numbers.parquet")
    spark.range(1000).write.parquet(source)
    manifest = export_chunked(spark.read.parquet(source), "numbers", str(tmp_path), max_mb=0.001).collect()
    spark.conf.set("spark.sql.files.maxRecordsPerFile", before)
    kept = []
    for row in manifest:
        with open(tmp_path / row.file_name, encoding="utf-8") as file:
            kept += [int(r["id"]) for r in csv.DictReader(file)]
    assert sorted(kept) == list(range(1000))


def test_a_folder_named_by_uri_is_streamed(spark, tmp_path):
    path = os.path.join(tmp_path, "events.parquet")
    spark.range(20).write.parquet(path)
    query = (stream_files(spark, f"file://{path}", "id long").writeStream.format("memory").queryName("by_uri")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("by_uri").count() == 20


def test_signed_zeros_are_one_value(spark):
    table = spark.createDataFrame([(0.0,), (-0.0,), (1.5,)], "x double")
    assert cardinality_profile({"t": table}).first().distinct == 2


def test_protocol_grid_has_no_size_limit(spark):
    flows = spark.range(1500).select(F.col("id").cast("int").alias("protocol"), F.lit("normal").alias("Label_multi"))
    flows = flows.unionByName(spark.createDataFrame([(5, "syn_flood")], "protocol int, Label_multi string"))
    grid = protocol_by_class(flows)
    assert grid.count() == 3000 and grid.agg(F.sum("flows")).first()[0] == 1501
