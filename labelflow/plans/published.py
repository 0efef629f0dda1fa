"""Published datasets: all imported runs combined, without repeats, grown run by run and exported as CSV."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labelflow.operators.clean import export_chunked
from labelflow.operators.labels import drop_labels
from labelflow.session import materialize
from labelflow.sources.batches import LOG, append_batch, read_batches

# How exports are written: nothing is trimmed, quotes are doubled, null is an empty cell and empty text a quoted one.
CSV = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
EMPTY = "\x01"
COUNTS = StructType().add("run_id", "string").add("rows_in", "long").add("label_dropped", "long")


def add_runs(table: DataFrame, root: str) -> None:
    """Publish the rows of runs that aren't published yet; those equal to a published row are repeats.

    Equal rows meet in one grouping of the new rows with the published ones,
    after each task has dropped its own repeats.
    """
    spark = table.sparkSession
    columns = [c for c in table.columns if c != "run_id"]
    schema = StructType([table.schema[c] for c in columns])
    known = read_batches(spark, root, LOG, COUNTS).select("run_id").distinct()
    new = materialize(table.join(known, "run_id", "left_anti"))
    if new.isEmpty():
        return
    usable = drop_labels(new).select(*columns)
    counts = new.groupBy("run_id").agg(F.count("*").alias("rows_in"), F.count_if(
        ~F.coalesce(~F.col("Label_multi").isin("unknown", "cooldown"), F.lit(True))).alias("label_dropped"))
    published = read_batches(spark, root, "rows", schema).select(*columns)
    both = usable.withColumn("_new", F.lit(1)).unionByName(published.withColumn("_new", F.lit(0)))
    fresh = both.groupBy(*columns).agg(F.min("_new").alias("_new")).where("_new = 1").select(*columns)
    append_batch(spark, root, {"rows": fresh}, counts)


def published_rows(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    return read_batches(spark, root, "rows", schema).drop("batch")


def describe(table: DataFrame, name: str, root: str) -> DataFrame:
    """One row: runs, rows read, dropped for their label, removed as repeats and published, and the labels left."""
    spark = table.sparkSession
    counts = read_batches(spark, root, LOG, COUNTS).agg(
        F.count_distinct("run_id").alias("runs"), F.coalesce(F.sum("rows_in"), F.lit(0)).alias("rows_in"),
        F.coalesce(F.sum("label_dropped"), F.lit(0)).alias("label_dropped"))
    left = published_rows(spark, root, table.drop("run_id").schema).agg(
        F.count("*").alias("rows_out"), F.array_sort(F.collect_set("Label_multi")).alias("labels"))
    return counts.crossJoin(left).select(  # one row each
        F.lit(name).alias("dataset"), "runs", "rows_in", "label_dropped",
        (F.col("rows_in") - F.col("label_dropped") - F.col("rows_out")).alias("duplicates"), "rows_out", "labels")


def read_export(spark: SparkSession, pattern: str, schema: StructType) -> DataFrame:
    """The rows of exported CSV files, exactly as they were published."""
    rows = spark.read.schema(schema).options(**CSV, header="true", multiLine="true", lineSep="\n", emptyValue=EMPTY).csv(pattern)
    return rows.select(*[F.when(F.col(f"`{f.name}`") == EMPTY, "").otherwise(F.col(f"`{f.name}`")).alias(f.name)
                         if f.dataType.typeName() == "string" else F.col(f"`{f.name}`") for f in schema])


def publish_datasets(tables: dict[str, DataFrame], root: str, out_dir: str, max_mb: float = 95.0) -> DataFrame:
    """Add the tables' new runs to the datasets under ``root``, export all of them to ``out_dir`` and describe them.

    ``out_dir`` gets the CSV files, their ``manifest`` and ``label_differences``,
    the labels that not all datasets share.  The export is read back; the
    job fails if rows are missing.
    """
    spark = next(iter(tables.values())).sparkSession
    described, manifests, published = [], [], {}
    for name, table in tables.items():
        own = os.path.join(root, name)
        add_runs(table, own)
        described.append(describe(table, name, own))
        rows = published_rows(spark, own, table.drop("run_id").schema)
        published[name] = rows
        manifest = export_chunked(rows, name, out_dir, max_mb, CSV)
        manifests.append(manifest)
        written = manifest.agg(F.sum("rows")).first()[0]
        back = read_export(spark, os.path.join(out_dir, f"{name}*.csv"), rows.schema).count() if written else 0
        if back != written:
            raise RuntimeError(f"the export of {name} has {back} rows instead of {written}")
    reduce(DataFrame.unionByName, manifests).write.parquet(os.path.join(out_dir, "manifest"))
    held = [rows.where("Label_multi is not null").select(F.col("Label_multi").alias("label"), F.lit(name).alias("dataset")).distinct()
            for name, rows in published.items()]
    by_label = reduce(DataFrame.unionByName, held).groupBy("label").agg(F.sort_array(F.collect_list("dataset")).alias("datasets"))
    by_label.where(F.size("datasets") < len(published)).write.parquet(os.path.join(out_dir, "label_differences"))
    return materialize(reduce(DataFrame.unionByName, described))
