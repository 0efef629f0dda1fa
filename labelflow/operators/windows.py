"""Per-second traffic windows: volume, protocol mix and how evenly traffic spreads over addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.operators.labels import binary_label


def _entropy(kind: str) -> Column:
    """Shannon entropy in bits of the address counts of one kind: log2 N less the mean of log2 n over all rows."""
    own = F.col("kind") == kind
    total = F.sum(F.when(own, F.col("n")))
    return F.greatest(F.lit(0.0), (total * F.log2(total) - F.sum(F.when(own, F.col("n") * F.log2("n")))) / total)


def build_window_dataset(packets: DataFrame) -> DataFrame:
    """One row per run and second with packets; repeated rows count once, rows without a finite time are skipped.

    Rows are counted by address first and the counts are added up per
    second after that.  A flood of forged sources in one second is so spread
    over many tasks, and a single busy address is one row from each.
    """
    finite = F.col("timestamp").isNotNull() & ~F.isnan("timestamp") & (F.abs("timestamp") != float("inf"))
    rows = packets.where(finite).dropDuplicates()
    protocol, flags = F.col("transport_protocol"), F.col("tcp_flags")
    none = F.lit(0).cast("long")

    def part(kind: str, value: Column, length: Column = none, udp: Column = none, icmp: Column = none, syn: Column = none):
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"), length.alias("bytes"), udp.alias("udp"),
                        icmp.alias("icmp"), syn.alias("syn"))

    def flag(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("long")

    parts = F.array(
        part("row", F.lit(None).cast("string"), F.col("packet_length").cast("long"), flag(protocol == "UDP"),
             flag(protocol == "ICMP"), flag(flags.contains("S") & ~flags.contains("A"))),
        part("src", F.col("ip_src")), part("dst", F.col("ip_dst")), part("label", F.col("Label_multi")))
    counted = rows.select("run_id", F.floor("timestamp").alias("window_start"), F.inline(parts)).where(
        "kind = 'row' or value is not null").groupBy("run_id", "window_start", "kind", "value").agg(
        F.count("*").alias("n"), *[F.sum(c).alias(c) for c in ("bytes", "udp", "icmp", "syn")])
    label = F.min(F.when(F.col("kind") == "label", F.struct((-F.col("n")).alias("n"), "value")))["value"]
    out = counted.groupBy("run_id", "window_start").agg(
        F.sum(F.when(F.col("kind") == "row", F.col("n"))).alias("packets"), F.sum("bytes").alias("bytes"),
        F.sum("udp").alias("udp_packets"), F.sum("icmp").alias("icmp_packets"), F.sum("syn").alias("syn_packets"),
        F.count_if(F.col("kind") == "src").alias("sources"), F.count_if(F.col("kind") == "dst").alias("destinations"),
        _entropy("src").alias("src_entropy"), _entropy("dst").alias("dst_entropy"), label.alias("Label_multi"))
    none_left = [F.when(F.col(n) > 0, F.col(e)).alias(e) for n, e in (("sources", "src_entropy"), ("destinations", "dst_entropy"))]
    return out.select(
        "run_id", "window_start", "packets", "bytes", "udp_packets", "icmp_packets", "syn_packets", "sources",
        "destinations", *none_left, "Label_multi", binary_label(F.col("Label_multi"), ("normal", "unknown")).alias("Label_binary"))
