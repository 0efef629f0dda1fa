"""Loading the lab's Parquet tables by name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table ``<base_dir>/<name>.parquet``.

    Column pruning and filter pushdown reach the Parquet scan through
    Catalyst, so callers select only what they use.
    """
    return spark.read.parquet(table_path(base_dir, name))
