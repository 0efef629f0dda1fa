"""Tables kept as numbered batches that count only once they are complete.

Every change is a new batch of files; a log entry, written last, makes it
valid.  A job that dies on the way leaves files that no reader looks at, and
nothing is ever changed in place.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labelflow.operators.joins import maybe_broadcast
from labelflow.sources import files

LOG = "log"


def _batches(spark: SparkSession, folder: str) -> list[str]:
    return [name for name in files.list_names(spark, folder) if name.startswith("batch=")]


def complete_batches(spark: SparkSession, root: str) -> list[str]:
    """Names of the batches whose log entry was finished."""
    log = os.path.join(root, LOG)
    return [name for name in _batches(spark, log) if files.exists(spark, os.path.join(log, name, "_SUCCESS"))]


def append_batch(spark: SparkSession, root: str, tables: dict[str, DataFrame], log: DataFrame,
                 partition_by: tuple[str, ...] = ()) -> str:
    """Write ``tables`` as the next batch, then ``log``, which has one row per ``run_id`` in it; returns the batch's name."""
    taken = [name for folder in (*tables, LOG) for name in _batches(spark, os.path.join(root, folder))]
    batch = f"batch={max((int(name[6:]) for name in taken), default=0) + 1:06d}"
    for name, table in tables.items():
        table.write.partitionBy(*partition_by).parquet(os.path.join(root, name, batch))
    log.write.parquet(os.path.join(root, LOG, batch))
    return batch


def read_batches(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """The rows of all complete batches of a table, with the number of their ``batch``."""
    folder = os.path.join(root, name)
    schema = StructType([f for f in schema if f.name != "batch"]).add("batch", "integer")
    paths = [os.path.join(folder, batch) for batch in complete_batches(spark, root)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", folder).parquet(*paths)


def read_latest_runs(spark: SparkSession, root: str, name: str, schema: StructType) -> DataFrame:
    """Each run's rows from the last complete batch that covers it."""
    log = read_batches(spark, root, LOG, StructType().add("run_id", "string"))
    latest = maybe_broadcast(log.groupBy("run_id").agg(F.max("batch").alias("batch")))
    return read_batches(spark, root, name, schema).join(latest, ["run_id", "batch"]).select(*schema.names)
