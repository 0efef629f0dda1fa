"""Combining runs, removing repeated rows and unknown labels, and chunked export.

The only wide shuffle of the combine job is the de-duplication, and its
partial aggregation collapses repeated rows on the map side first, so a row
repeated millions of times costs one row per map task in the shuffle.
Stored tables are versioned folders (``<table>/v=0001``, ``v=0002`` ...):
a rewrite adds a version and never overwrites or deletes the earlier one,
which therefore is the backup.
"""

from __future__ import annotations

import math
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.operators.joins import BROADCAST_ROW_LIMIT
from labelflow.operators.labels import drop_labels
from labelflow.operators.ordering import split_ids
from labelflow.sources import files

PROVENANCE = ["run_id"]


def run_row_counts(df: DataFrame) -> DataFrame:
    """Rows per run of a table (the per-run accounting of a combine)."""
    return df.groupBy("run_id").agg(F.count("*").alias("rows"))


def combine_runs(df: DataFrame, denied=("unknown", "cooldown"), provenance=PROVENANCE) -> DataFrame:
    """All runs in one table: denied labels dropped (nulls kept), rows repeated across or within
    runs kept once, provenance columns removed, input column order kept."""
    data_cols = [c for c in df.columns if c not in provenance]
    kept = drop_labels(df, denied=list(denied)).select(*[F.col(f"`{c}`") for c in data_cols])
    return kept.dropDuplicates()


def write_combined(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write a combined table once: Parquet for reuse and headed CSV in fixed column order.

    When a finished ``<out_dir>/<name>.parquet`` exists nothing is recomputed
    or written and the stored table is returned.  A folder that an
    interrupted write left behind is an error, as it isn't this job's to remove.
    """
    spark = df.sparkSession
    parquet = os.path.join(out_dir, f"{name}.parquet")
    if not files.exists(spark, os.path.join(parquet, "_SUCCESS")):
        df.write.mode("errorifexists").parquet(parquet)
        stored = spark.read.parquet(parquet)
        stored.write.mode("errorifexists").option("header", "true").csv(os.path.join(out_dir, f"{name}_csv"))
    return spark.read.parquet(parquet)


def _versions(spark: SparkSession, table_dir: str, finished: bool = True) -> list[str]:
    """Names of the versions, by default of those that were written to the end."""
    return [n for n in files.list_names(spark, table_dir) if n.startswith("v=")
            and (not finished or files.exists(spark, os.path.join(table_dir, n, "_SUCCESS")))]


def store_table(df: DataFrame, table_dir: str) -> None:
    """Store ``df`` as the first version of a versioned table folder."""
    df.write.mode("errorifexists").parquet(os.path.join(table_dir, "v=0001"))


def read_stored(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest version of a versioned table folder."""
    return spark.read.parquet(os.path.join(table_dir, _versions(spark, table_dir)[-1]))


def clean_stored_table(spark: SparkSession, table_dir: str, dataset: str, dry_run: bool = False,
                       label_col: str = "Label_multi", unknown: str = "unknown") -> DataFrame:
    """Remove repeated rows and ``unknown`` labels from the latest version of a stored table.

    Counts come from one aggregation over the distinct rows.  Unless it is
    a dry run or nothing changes, the cleaned rows are written as the next
    version, re-read and checked to hold no repeated rows; the earlier
    version stays untouched as the backup.  Returns one row of counts.
    """
    current = read_stored(spark, table_dir)
    cols = [F.col(f"`{c}`") for c in current.columns]
    groups = current.groupBy(*cols).agg(F.count("*").alias("_n"))
    stats = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_before"),
        F.count("*").alias("_distinct"),
        F.count_if(F.col(label_col) == unknown).alias("unknown_rows")).collect()[0]
    before, distinct, unknown_rows = stats["rows_before"], stats["_distinct"], stats["unknown_rows"]
    after = distinct - unknown_rows
    changed = after < before
    if changed and not dry_run:
        versions = _versions(spark, table_dir, finished=False)
        target = os.path.join(table_dir, f"v={int(versions[-1][2:]) + 1:04d}")
        cleaned = current.dropDuplicates().filter(F.col(label_col).isNull() | (F.col(label_col) != unknown))
        cleaned.write.mode("errorifexists").parquet(target)
        check = spark.read.parquet(target)
        n = check.count()
        if n != after or check.dropDuplicates().count() != n:
            raise RuntimeError(f"verification of {target} failed: {n} rows, expected {after} distinct rows")
    return spark.createDataFrame(
        [(dataset, before, before - distinct, unknown_rows, after, changed)],
        "dataset string, rows_before bigint, duplicates bigint, unknown_rows bigint, rows_after bigint, changed boolean")


def csv_size_bytes(df: DataFrame) -> tuple[int, int]:
    """Bytes of ``df`` written as CSV with a header line (one newline per line), and its rows."""
    line = F.octet_length(F.to_csv(F.struct(*[F.col(f"`{c}`") for c in df.columns]))) + 1
    body = df.agg(F.coalesce(F.sum(line), F.lit(0)).alias("b"), F.count("*").alias("n")).collect()[0]
    header = len(",".join(df.columns).encode("utf-8")) + 1
    return int(body["b"]) + header, int(body["n"])


def export_chunked(df: DataFrame, name: str, out_dir: str, max_mb: float = 95.0,
                   csv_options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` as headed CSV chunks of at most about ``max_mb`` MiB, with a note and a manifest.

    One chunk when the whole CSV fits; otherwise rows per chunk =
    max(1, floor(rows / size_mb * max_mb * 0.9)), chunks numbered from 1 in
    the table's row order as ``<name>_part_NNN.csv``.  Each chunk is written
    by one task; files are then given their final names.
    """
    spark = df.sparkSession
    csv_options = csv_options or {}
    # One pass gives the CSV size and the rows of every input partition; positions follow from them.
    line = F.octet_length(F.to_csv(F.struct(*[F.col(f"`{c}`") for c in df.columns]), csv_options)) + 1
    base = split_ids(df)
    parts = base.groupBy("_pid").agg((F.max("_idx") + 1).alias("_n"), F.sum(line).alias("_b")).collect()
    rows = sum(int(r["_n"]) for r in parts)
    size = sum(int(r["_b"]) for r in parts) + len(",".join(df.columns).encode("utf-8")) + 1
    size_mb = size / float(1 << 20)
    per_chunk = rows if size_mb <= max_mb else max(1, math.floor(rows / size_mb * max_mb * 0.9))
    chunks = max(1, math.ceil(rows / per_chunk)) if rows else 1
    starts, before = [], 0
    for r in sorted(parts, key=lambda r: r["_pid"]):
        starts.append((int(r["_pid"]), before))
        before += int(r["_n"])
    offsets = spark.createDataFrame(starts, "_pid long, _start long")
    if len(starts) <= BROADCAST_ROW_LIMIT:
        offsets = F.broadcast(offsets)
    numbered = base.join(offsets, "_pid").withColumn(
        "_chunk", ((F.col("_start") + F.col("_idx")) / F.lit(max(per_chunk, 1))).cast("long") + 1) \
        .drop("_mid", "_pid", "_idx", "_start")
    staging = os.path.join(out_dir, f"_staging_{name}_{uuid.uuid4().hex[:8]}")
    numbered.repartition(chunks, "_chunk").write.partitionBy("_chunk") \
        .options(**csv_options).option("header", "true").option("maxRecordsPerFile", 0).csv(staging)
    manifest = []
    for i in range(1, chunks + 1):
        folder = os.path.join(staging, f"_chunk={i}")
        parts = [n for n in files.list_names(spark, folder) if n.endswith(".csv")]
        final = f"{name}.csv" if chunks == 1 else f"{name}_part_{i:03d}.csv"
        if len(parts) > 1:
            raise RuntimeError(f"{folder} holds {len(parts)} files; a chunk must be one file")
        if parts:
            files.rename(spark, os.path.join(folder, parts[0]), os.path.join(out_dir, final))
        manifest.append((i, final))
    files.remove_own(spark, staging)
    rows_of = [min(per_chunk, rows - (i - 1) * per_chunk) if rows else 0 for i in range(1, chunks + 1)]
    out = spark.createDataFrame([(name, i, f, n) for (i, f), n in zip(manifest, rows_of)],
                                "dataset string, chunk_no int, file_name string, rows bigint")
    note = (f"{name}: {rows} rows, {size_mb:.2f} MiB as CSV, limit {max_mb} MiB; "
            f"{chunks} chunk(s) of up to {per_chunk} rows, each with a header line.\n")
    files.write_text(spark, os.path.join(out_dir, f"{name}_chunks.txt"), note)
    return out
