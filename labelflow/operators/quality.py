"""Table quality audits over the imported feature tables.

Each audit scans a table once with one aggregation (partial aggregation on
the map side), and only report-sized rows leave the executors.  Audits over
several tables take a ``{name: DataFrame}`` mapping, in table order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATING = (T.DoubleType, T.FloatType)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def class_distribution(tables: dict[str, DataFrame], label_col: str = "Label_multi",
                       binary_col: str = "Label_binary") -> DataFrame:
    """Rows and share per class, per binary class and in total, for each table.

    One grouping-sets scan per table; null labels form no class but count in
    the denominator.
    """
    parts = []
    for name, df in tables.items():
        g = df.select(label_col, binary_col).groupingSets(
            [[label_col], [binary_col], []], label_col, binary_col).agg(
            F.count("*").alias("rows"),
            F.grouping(label_col).alias("_gm"), F.grouping(binary_col).alias("_gb"))
        level = F.when((F.col("_gm") == 1) & (F.col("_gb") == 1), "total") \
                 .when(F.col("_gm") == 0, "multi").otherwise("binary")
        value = F.when(F.col("_gm") == 0, F.col(label_col)) \
                 .when(F.col("_gb") == 0, F.col(binary_col).cast("string"))
        g = g.select(F.lit(name).alias("dataset"), level.alias("level"), value.alias("value"), "rows")
        g = g.filter((F.col("level") == "total") | F.col("value").isNotNull())
        parts.append(g)
    out = _union(parts)
    total = F.max(F.when(F.col("level") == "total", F.col("rows"))).over(Window.partitionBy("dataset"))
    return out.withColumn("pct", F.when(total > 0, F.col("rows") / total * 100.0).otherwise(0.0))


def quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: type, missing cells (null or NaN), infinite cells, table size."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count("*").alias("_rows")]
        for f in df.schema.fields:
            c = F.col(f"`{f.name}`")
            if isinstance(f.dataType, FLOATING):
                aggs.append(F.count_if(c.isNull() | F.isnan(c)).alias(f"m_{f.name}"))
                aggs.append(F.count_if(F.abs(c) == float("inf")).alias(f"i_{f.name}"))
            else:
                aggs.append(F.count_if(c.isNull()).alias(f"m_{f.name}"))
                aggs.append(F.lit(0).cast("long").alias(f"i_{f.name}"))
        row = df.agg(*aggs)
        entries = [F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"),
                            F.col(f"`m_{f.name}`").alias("missing"), F.col(f"`i_{f.name}`").alias("infinite"))
                   for f in df.schema.fields]
        long = row.select(F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("e"))
        parts.append(long.select(F.lit(name).alias("dataset"), "e.column", "e.type", "rows",
                                 F.lit(len(df.columns)).alias("columns"), "e.missing", "e.infinite"))
    return _union(parts)


def _classify(distinct, n):
    return (F.when(distinct <= 1, "constant").when(distinct < 5, "low")
             .when(distinct > 0.9 * n, "high").when(distinct < 0.05 * n, "near_constant")
             .otherwise("unclassified"))


def _as_text(df: DataFrame) -> list:
    """Each column as text for a long (column, value) layout; null stays null, and -0.0 is the value 0.0."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.dataType.typeName() in ("float", "double"):
            c = c + F.lit(0.0).cast(f.dataType)
        out.append(F.struct(F.lit(f.name).alias("column"), c.cast("string").alias("value")))
    return out


def cardinality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact distinct values per column (null and NaN each one value) and a class.

    The table is laid out long as (column, value) pairs, de-duplicated with
    a partial aggregation per partition, and counted per column; the row
    count comes from the same scan as a pseudo-column.
    """
    parts = []
    for name, df in tables.items():
        pairs = df.select(F.explode(F.array(*_as_text(df))).alias("p")).select("p.column", "p.value")
        distinct = pairs.distinct().groupBy("column").agg(F.count("*").alias("distinct"))
        rows = df.count()
        cols = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(df.columns)], "column string, _i int")
        res = cols.join(distinct, on="column", how="left").orderBy("_i")
        parts.append(res.select(F.lit(name).alias("dataset"), "column", F.lit(rows).cast("long").alias("rows"),
                                F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"))
                     .withColumn("cardinality", _classify(F.col("distinct"), F.col("rows"))))
    return _union(parts)


def cardinality_profile_approx(tables: dict[str, DataFrame], rsd: float = 0.01,
                               exact_below: int = 10) -> DataFrame:
    """Approximate distinct counts per column with HyperLogLog++ sketches.

    The table is laid out long as (column, value); each partition merges one
    sketch per column before the shuffle, so memory is bounded whatever the
    row count.  Columns estimated below ``exact_below`` are recounted exactly
    (they have few values), so the constant and low classes stay exact.
    """
    parts = []
    for name, df in tables.items():
        pairs = df.select(F.explode(F.array(*_as_text(df))).alias("p")).select("p.column", "p.value")
        est = pairs.groupBy("column").agg(
            (F.approx_count_distinct("value", rsd) + F.max(F.col("value").isNull().cast("int"))).alias("_est"))
        small = pairs.join(F.broadcast(est.filter(F.col("_est") < exact_below).select("column")), "column") \
                     .distinct().groupBy("column").agg(F.count("*").alias("_exact"))
        rows = df.count()
        cols = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(df.columns)], "column string, _i int")
        res = cols.join(est, "column", "left").join(small, "column", "left").orderBy("_i")
        parts.append(res.select(F.lit(name).alias("dataset"), "column", F.lit(rows).cast("long").alias("rows"),
                                F.coalesce("_exact", "_est", F.lit(0)).cast("long").alias("distinct"))
                     .withColumn("cardinality", _classify(F.col("distinct"), F.col("rows"))))
    return _union(parts)


def duplicate_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Original, repeated and remaining rows per table, with a TOTAL row.

    One aggregation per table: group on every column (null equals null, NaN
    equals NaN), then count groups and sum their sizes.
    """
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count("*").alias("_n"))
        parts.append(groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("original"),
                                F.count("*").alias("remaining"))
                     .select(F.lit(name).alias("dataset"), "original", "remaining"))
    out = _union(parts)
    total = out.agg(F.lit("TOTAL").alias("dataset"), F.sum("original").alias("original"),
                    F.sum("remaining").alias("remaining"))
    out = out.unionByName(total)
    dup = F.col("original") - F.col("remaining")
    return out.select("dataset", "original", dup.alias("duplicates"), "remaining",
                      F.when(F.col("original") > 0, dup / F.col("original") * 100.0).otherwise(0.0).alias("reduction_pct"))


def unknown_label_report(tables: dict[str, DataFrame], label_col: str = "Label_multi",
                         unknown: str = "unknown") -> DataFrame:
    """Per table: rows, distinct labels, rows labelled ``unknown`` and their share."""
    parts = []
    for name, df in tables.items():
        per = df.groupBy(label_col).agg(F.count("*").alias("n"))
        agg = per.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
            F.count(label_col).alias("distinct_labels"),
            F.coalesce(F.sum(F.when(F.col(label_col) == unknown, F.col("n"))), F.lit(0)).cast("long").alias("unknown_rows"),
            F.sort_array(F.collect_list(label_col)).alias("labels"))
        parts.append(agg.select(
            F.lit(name).alias("dataset"), "rows", "distinct_labels", "unknown_rows",
            F.when(F.col("rows") > 0, F.round(F.col("unknown_rows") / F.col("rows") * 100.0, 2)).otherwise(0.0).alias("unknown_pct"),
            "labels"))
    return _union(parts)


def label_set(df: DataFrame, label_col: str = "Label_multi", drop: tuple[str, ...] = ("unknown",)) -> DataFrame:
    return df.select(F.col(label_col).alias("label")).filter(
        F.col("label").isNotNull() & ~F.col("label").isin(*drop)).distinct()


def common_labels(tables: dict[str, DataFrame], label_col: str = "Label_multi") -> DataFrame:
    """Labels common to all tables and their share of the first table's labels.

    The label sets are tagged with their table's position and unioned; one
    aggregation per label finds those held by every table.
    """
    tagged = _union([label_set(df, label_col).withColumn("_t", F.lit(i)) for i, df in enumerate(tables.values())])
    per = tagged.groupBy("label").agg(F.collect_set("_t").alias("_in"))
    k = len(tables)
    agg = per.agg(
        F.sort_array(F.collect_list(F.when(F.size("_in") == k, F.col("label")))).alias("common"),
        F.count_if(F.array_contains("_in", 0)).alias("first_count"))
    n = F.size("common").cast("long")
    return agg.select("common", n.alias("common_count"), "first_count",
                      F.when(F.col("first_count") > 0, F.round(n / F.col("first_count"), 2)).otherwise(0.0).alias("score"))


def schema_drift(tables: dict[str, DataFrame]) -> DataFrame:
    """Columns each later table lacks (missing) or adds (extra) against the first table."""
    names = list(tables)
    ref = tables[names[0]].columns
    spark = tables[names[0]].sparkSession
    rows = []
    for name in names[1:]:
        cols = tables[name].columns
        missing = sorted(c for c in ref if c not in cols)
        extra = sorted(c for c in cols if c not in ref)
        rows.append((name, missing, extra, not missing and not extra))
    return spark.createDataFrame(rows, "dataset string, missing array<string>, extra array<string>, consistent boolean")


def label_shift_by_run(tables: dict[str, DataFrame], label_col: str = "Label_multi") -> DataFrame:
    """Per table, run and class: rows, share within the run, share in the whole table and the shift.

    A run whose class shares differ a lot from the combined table (a
    shortened flood phase, a missing capture) shows up with a large
    ``shift_pct``.  Null labels count in the denominators only.  One
    aggregation per table; the shares are windows over the small result.
    """
    parts = []
    for name, df in tables.items():
        per = df.groupBy("run_id", label_col).agg(F.count("*").alias("rows"))
        run_total = F.sum("rows").over(Window.partitionBy("run_id"))
        label_total = F.sum("rows").over(Window.partitionBy(label_col))
        all_total = F.sum("rows").over(Window.partitionBy())
        per = per.select("run_id", F.col(label_col).alias("label"), "rows",
                         (F.col("rows") / run_total * 100.0).alias("run_pct"),
                         (label_total / all_total * 100.0).alias("overall_pct"))
        parts.append(per.filter(F.col("label").isNotNull()).select(
            F.lit(name).alias("dataset"), "run_id", "label", "rows", "run_pct", "overall_pct",
            (F.col("run_pct") - F.col("overall_pct")).alias("shift_pct")))
    return _union(parts)
