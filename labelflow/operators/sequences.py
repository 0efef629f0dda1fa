"""Ordered scans over keyed event sequences that stay parallel under skew.

A plain window partitioned by a key puts the whole key in one task, and a
single conversation can hold a large share of all packets.  ``ordered_scan``
partitions by (key, block) instead: previous-row values, carried values and
running sums are computed inside each block, and a small table with one row
per (key, block) carries each block's tail into the next.  A block is a time
bucket, or a stretch of about equally many rows set by ``even_blocks`` for
keys that can be busy within one bucket.  Stretches cut few keys, so their
tails are broadcast and the rows stay where the block was put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelflow.session import materialize

DEFAULT_BUCKET_US = 60 * 1_000_000


def even_blocks(df: DataFrame, part: list[str], order: list[str] = ("ts_us", "frame_no"), name: str = "block") -> DataFrame:
    """``df``, written once, with the stretch of rows in ``(part, order)`` that each row of a cut key lies in.

    Spark cuts the sorted order into stretches of about equally many rows,
    however these are spread over keys and time, so the rows of one busy
    key and minute lie in many stretches.  Stretches are numbered from 1 in
    order.  A key that lies in one stretch as a whole has the number 0: only
    the first and last key of a stretch can go on in another one.
    """
    cut = materialize(df.repartitionByRange(*part, *order).withColumn(name, F.spark_partition_id() + 1))
    key = F.struct(*part)
    ends = cut.groupBy(name).agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    split = ends.select(name, F.explode(F.array("_first", "_last")).alias("_split")).groupBy("_split").agg(
        F.min(name).alias("_from"), F.max(name).alias("_to")).where("_from < _to").select("_split")
    return cut.join(F.broadcast(split), key == F.col("_split"), "left").withColumn(  # fewer keys than stretches
        name, F.when(F.col("_split").isNotNull(), F.col(name)).otherwise(0)).drop("_split")


def ordered_scan(df: DataFrame, part: list[str], order: list[str] = ("ts_us", "frame_no"),
                 time_col: str = "ts_us", bucket_us: int = DEFAULT_BUCKET_US, block_col: str | None = None,
                 lags: dict[str, Column] | None = None,
                 carries: dict[str, tuple[Column, bool]] | None = None,
                 sums: dict[str, Column] | None = None) -> DataFrame:
    """Add sequence columns computed in ``order`` within each ``part`` key.

    * ``lags``: ``{name: value}`` -> ``name`` holds ``value`` of the previous
      row (null for the first row); ``has_prev`` tells the first row apart.
    * ``carries``: ``{name: (value, inclusive)}`` -> last non-null ``value``
      up to and including (or strictly before) the row.
    * ``sums``: ``{name: value}`` -> running total including the row.

    ``block_col`` names the column that ``even_blocks`` added for the same
    key and order; without it, rows are split by time.
    """
    lags, carries, sums = lags or {}, carries or {}, sums or {}
    order = list(order)
    okey = F.struct(*[F.col(c) for c in order])
    b = block_col or "_bkt"
    rows = df if block_col else df.withColumn(b, F.floor(F.col(time_col) / F.lit(bucket_us)).cast("long"))
    values = {f"_lv_{k}": v for k, v in lags.items()} | {f"_cv_{k}": v for k, (v, _) in carries.items()} \
        | {f"_sv_{k}": v for k, v in sums.items()}
    d = (rows.repartition(*part, b) if block_col else rows).withColumns(values)  # rows move before they get the values
    w = Window.partitionBy(*part, b).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    inner = {"_has_prev_in": F.lag(F.lit(1)).over(w).isNotNull()}
    inner.update({f"_l_{k}": F.lag(f"_lv_{k}").over(w) for k in lags})
    inner.update({f"_c_{k}": F.last(f"_cv_{k}", True).over(upto if inc else before)
                  for k, (_, inc) in carries.items()})
    inner.update({f"_s_{k}": F.sum(f"_sv_{k}").over(upto) for k in sums})
    d = d.withColumns(inner)
    tail_aggs = [F.lit(1).alias("_one")]
    if lags:
        tail_aggs.append(F.max_by(F.struct(*[F.col(f"_lv_{k}").alias(k) for k in lags]), okey).alias("_last"))
    tail_aggs += [F.max_by(F.col(f"_cv_{k}"), F.when(F.col(f"_cv_{k}").isNotNull(), okey)).alias(f"_t_{k}")
                  for k in carries]
    tail_aggs += [F.sum(f"_sv_{k}").alias(f"_tot_{k}") for k in sums]
    tails = (rows.where(F.col(b) > 0).withColumns(values) if block_col else d).groupBy(*part, b).agg(*tail_aggs)
    wt = Window.partitionBy(*part).orderBy(b)
    prior = wt.rowsBetween(Window.unboundedPreceding, -1)
    cross = [*part, b, F.lag("_one").over(wt).isNotNull().alias("_has_prev_bkt")]
    if lags:
        cross.append(F.lag("_last").over(wt).alias("_plast"))
    cross += [F.last(f"_t_{k}", True).over(prior).alias(f"_p_{k}") for k in carries]
    cross += [F.sum(f"_tot_{k}").over(prior).alias(f"_ps_{k}") for k in sums]
    tails = tails.select(*cross)
    # Key columns may hold nulls (a null key is a group of its own), so the join is null-safe.
    tails = tails.select(*[F.col(c).alias(f"_k_{c}") for c in [*part, b]],
                         *[c for c in tails.columns if c not in (*part, b)])
    if block_col:
        tails = F.broadcast(tails)  # two rows per stretch at most, as only cut keys have any
    cond = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in [*part, b]]
    d = d.join(tails, on=cond, how="left").drop(*[f"_k_{c}" for c in [*part, b]])
    first_in_bucket = ~F.col("_has_prev_in")
    out = {"has_prev": F.col("_has_prev_in") | F.coalesce(F.col("_has_prev_bkt"), F.lit(False))}
    out.update({k: F.when(first_in_bucket, F.col("_plast")[k]).otherwise(F.col(f"_l_{k}")) for k in lags})
    out.update({k: F.coalesce(F.col(f"_c_{k}"), F.col(f"_p_{k}")) for k in carries})
    out.update({k: F.col(f"_s_{k}") + F.coalesce(F.col(f"_ps_{k}"), F.lit(0)) for k in sums})
    d = d.withColumns(out)
    return d.drop(*[c for c in d.columns if c.startswith("_")])
