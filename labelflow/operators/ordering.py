"""Order-dependent building blocks that stay distributed.

* ``with_row_numbers``: 1-based input positions without a single-partition
  window: per-partition counts are prefix-summed in a tiny table and added
  to each row's index inside its partition.
* ``exact_percentiles``: exact interpolated percentiles per group without
  collecting a group into one task.  Values are range-partitioned and sorted
  (a hot group is split over many tasks), ranks come from per-partition
  counts, and only the rows at the wanted ranks are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelflow.operators.joins import maybe_broadcast

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def split_ids(df: DataFrame) -> DataFrame:
    """Add ``_pid`` (input partition) and ``_idx`` (row index inside it) to ``df``."""
    mid = F.monotonically_increasing_id()
    return (df.withColumn("_mid", mid)
              .withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS))
              .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))


def with_row_numbers(df: DataFrame, col: str = "row_no", materialize_input: bool = False) -> DataFrame:
    """Add the 1-based position of each row in the input's order.

    A table read from Parquet is numbered by its files: the row's place in its
    file plus the rows of the files before it in path order.  So the numbers
    don't depend on how Spark splits the scan.  Any other input (a sort, an
    aggregate) is written once with ``materialize_input`` and numbered in its
    partitions' order.
    """
    if materialize_input:
        from labelflow.session import materialize
        base = split_ids(materialize(df)).drop("_mid")
    else:
        base = df.select("*", F.col("_metadata.file_path").alias("_pid"), F.col("_metadata.row_index").alias("_idx"))
    sizes = base.groupBy("_pid").agg((F.max("_idx") + 1).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_start"))
    out = base.join(maybe_broadcast(starts), on="_pid", how="inner")
    return out.withColumn(col, F.col("_start") + F.col("_idx") + 1).drop("_pid", "_idx", "_start")


def exact_percentiles(df: DataFrame, group_cols: list[str], value_col: str,
                      probs: dict[str, float], count_col: str = "n") -> DataFrame:
    """Exact percentiles per group by linear interpolation at position p * (n - 1).

    Null values are ignored.  Returns one row per group with at least one
    value: the group columns, ``count_col`` and one column per entry of
    ``probs``.  Equal values are counted first, so a very frequent one is a
    single row of the sort; the sorted rows are written once, as two sorts
    of the same rows may be split at different places.
    """
    from labelflow.session import materialize
    counted = df.select(*group_cols, F.col(value_col).alias("_v")).filter(F.col("_v").isNotNull()) \
                .groupBy(*group_cols, "_v").agg(F.count("*").alias("_w"))
    ordered = materialize(counted.repartitionByRange(*[F.col(c) for c in group_cols], F.col("_v"))
                          .sortWithinPartitions(*group_cols, "_v"))
    ranked = split_ids(ordered)
    # Rows of one group are contiguous inside a partition; a group may span partitions.
    pieces = ranked.groupBy(*group_cols, "_pid").agg(F.sum("_w").alias("_cnt"))
    wg = Window.partitionBy(*group_cols).orderBy("_pid")
    pieces = pieces.select(
        *group_cols, "_pid",
        (F.coalesce(F.sum("_cnt").over(wg.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("_before"),
        F.sum("_cnt").over(Window.partitionBy(*group_cols)).alias("_n"),
    )
    # Wanted ranks per group: floor and ceil of p * (n - 1) for every p.
    targets = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        targets.append(F.struct(F.lit(name).alias("name"), pos.alias("pos")))
    inside = Window.partitionBy(*group_cols, "_pid").orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranked.withColumn("_upto", F.sum("_w").over(inside)) \
                   .join(maybe_broadcast(pieces), on=[*group_cols, "_pid"], how="inner") \
                   .withColumn("_last", F.col("_before") + F.col("_upto") - 1) \
                   .withColumn("_first", F.col("_last") - F.col("_w") + 1)

    def at(rank):
        return rank.between(F.col("_first"), F.col("_last"))
    hits = ranked.withColumn("_t", F.filter(F.array(*targets), lambda t: at(F.floor(t["pos"])) | at(F.ceil(t["pos"])))) \
                 .select(*group_cols, "_n", "_first", "_last", "_v", F.explode("_t").alias("t"))
    per = hits.groupBy(*group_cols, "_n", F.col("t.name").alias("name"), F.col("t.pos").alias("pos")).agg(
        F.max(F.when(at(F.floor("t.pos")), F.col("_v"))).alias("lo"),
        F.max(F.when(at(F.ceil("t.pos")), F.col("_v"))).alias("hi"))
    per = per.withColumn("value", F.col("lo") + (F.col("hi") - F.col("lo")) * (F.col("pos") - F.floor("pos")))
    out = per.groupBy(*group_cols, F.col("_n").alias(count_col)).pivot("name", list(probs)).agg(F.first("value"))
    return out
