"""Audits of the two-way flow table: protocols, classes, flags, rates, distributions.

Every audit groups by class or protocol with partial aggregation, so a class
holding most of the rows costs no more than any other.  Medians and
quartiles are exact and computed by a range-partitioned sort
(``exact_percentiles``), never by gathering a class into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelflow.operators.joins import maybe_broadcast
from labelflow.operators.ordering import exact_percentiles
from labelflow.schemas import FLOOD_CLASSES, SYN_CLASSES, UDP_CLASSES

LABEL = "Label_multi"

# Protocol numbers and their names; 2048 is the IPv4 EtherType put in the wrong field.
PROTOCOL_NAMES = {1: "ICMP", 6: "TCP", 17: "UDP", 2048: "IPv4 EtherType (misplaced)"}
VALID_PROTOCOLS = [1, 6, 17]

# Features of the correlation matrix, used when present.
CORRELATION_FEATURES = [
    "flow_duration", "tot_fwd_pkts", "tot_bwd_pkts", "flow_pkts_s", "fwd_pkts_s", "bwd_pkts_s",
    "pkt_len_mean", "pkt_len_std", "flow_iat_mean", "flow_iat_std", "fwd_iat_mean", "bwd_iat_mean",
    "syn_flag_cnt", "ack_flag_cnt", "fin_flag_cnt",
]

EPHEMERAL = (32768, 65535)


def _finite(c):
    return F.when(~F.isnan(c) & (F.abs(c) != float("inf")), c)


def _not_nan(c):
    return F.when(~F.isnan(c), c)


def protocol_validity(flows: DataFrame) -> DataFrame:
    """Flows, share, name and validity per protocol value."""
    per = flows.groupBy("protocol").agg(F.count("*").alias("flows"))
    total = F.sum("flows").over(Window.partitionBy())
    per = per.withColumn("_total", total).filter(F.col("protocol").isNotNull())
    names = F.create_map(*[x for k, v in PROTOCOL_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return per.select("protocol", "flows", (F.col("flows") / F.col("_total") * 100.0).alias("pct"),
                      F.coalesce(F.try_element_at(names, F.col("protocol")), F.lit("Unknown")).alias("name"),
                      F.col("protocol").isin(*VALID_PROTOCOLS).alias("valid"))


def protocol_by_class(flows: DataFrame) -> DataFrame:
    """Class x protocol flow counts; a pair without flows counts 0."""
    counts = flows.groupBy(LABEL, "protocol").agg(F.count("*").alias("flows"))
    labels = counts.filter(F.col(LABEL).isNotNull()).select(F.col(LABEL).alias("label")).distinct()
    protocols = counts.filter(F.col("protocol").isNotNull()).select("protocol").distinct()
    # The result is this grid by definition, so pairing the two short lists adds nothing to it.
    return labels.crossJoin(protocols).join(counts.withColumnRenamed(LABEL, "label"), ["label", "protocol"], "left") \
                 .select("label", F.col("protocol").cast("int").alias("protocol"), F.coalesce("flows", F.lit(0)).alias("flows"))


def flow_characteristics(flows: DataFrame) -> DataFrame:
    """Per class: flows, attack port shares, ephemeral source share, duration and packet statistics."""
    lab = F.col(LABEL)
    src_eph = F.col("src_port").between(*EPHEMERAL)
    base = flows.filter(lab.isNotNull()).select(
        LABEL, "dst_port", "src_port",
        _not_nan(F.col("flow_duration")).alias("d"),
        F.col("tot_fwd_pkts").cast("double").alias("fp"), F.col("tot_bwd_pkts").cast("double").alias("bp"))
    agg = base.groupBy(LABEL).agg(
        F.count("*").alias("flows"),
        F.count_if(F.col("dst_port") == 80).alias("_d80"),
        F.count_if(F.col("dst_port") == 53).alias("_d53"),
        F.count_distinct("dst_port").alias("_ddst"),
        F.count_if(src_eph).alias("_eph"), F.count("src_port").alias("_src"),
        F.avg("d").alias("mean_duration"), F.avg("fp").alias("mean_fwd_pkts"), F.avg("bp").alias("mean_bwd_pkts"))
    stacked = base.select(LABEL, F.explode(F.array(*[
        F.struct(F.lit(name).alias("m"), F.col(c).alias("v")) for c, name in
        [("d", "median_duration"), ("fp", "median_fwd_pkts"), ("bp", "median_bwd_pkts")]])).alias("e")) \
        .select(LABEL, "e.m", "e.v")
    meds = exact_percentiles(stacked, [LABEL, "m"], "v", {"_med": 0.5}).groupBy(LABEL).pivot(
        "m", ["median_duration", "median_fwd_pkts", "median_bwd_pkts"]).agg(F.first("_med"))
    out = agg.join(maybe_broadcast(meds), on=LABEL, how="left")

    def share(n):
        return n / F.col("flows") * 100.0
    return out.select(
        F.col(LABEL).alias("label"), "flows",
        F.when(lab.isin(*SYN_CLASSES), share(F.col("_d80"))).alias("pct_dst_80"),
        F.when(lab.isin(*UDP_CLASSES), share(F.col("_d53"))).alias("pct_dst_53"),
        F.when(lab == "icmp_flood", F.col("_ddst")).alias("distinct_dst_ports"),
        F.when(F.col("_src") > 0, F.col("_eph") / F.col("_src") * 100.0).alias("pct_ephemeral_src"),
        "mean_duration", "median_duration", "mean_fwd_pkts", "median_fwd_pkts", "mean_bwd_pkts", "median_bwd_pkts")


TCP_FLAG_COLUMNS = [("syn", "syn_flag_cnt"), ("ack", "ack_flag_cnt"), ("fin", "fin_flag_cnt"),
                    ("rst", "rst_flag_cnt"), ("psh", "psh_flag_cnt")]


def tcp_flag_profile(flows: DataFrame, classes: list[str] = SYN_CLASSES) -> DataFrame:
    """Mean and maximum TCP flag counts per flow for the SYN attack classes."""
    aggs = []
    for flag, col in TCP_FLAG_COLUMNS:
        aggs += [F.avg(col).alias(f"{flag}_mean"), F.max(col).alias(f"{flag}_max")]
    per = flows.filter(F.col(LABEL).isin(*classes)).groupBy(LABEL).agg(*aggs)
    entries = [F.struct(F.lit(flag).alias("flag"), F.col(f"{flag}_mean").alias("mean"),
                        F.col(f"{flag}_max").cast("long").alias("max")) for flag, _ in TCP_FLAG_COLUMNS]
    return per.select(F.col(LABEL).alias("label"), F.explode(F.array(*entries)).alias("e")) \
              .select("label", "e.flag", "e.mean", "e.max")


def rate_and_port_checks(flows: DataFrame, rate_limit: float = 50.0, ephemeral_min_pct: float = 80.0) -> DataFrame:
    """Flood classes: is the mean packet rate low; SYN / UDP floods: mostly ephemeral sources?"""
    lab = F.col(LABEL)
    per = flows.filter(lab.isin(*FLOOD_CLASSES)).groupBy(LABEL).agg(
        F.count("*").alias("flows"),
        F.avg(_not_nan(F.col("flow_pkts_s"))).alias("mean_pkts_s"),
        F.count_if(F.col("src_port").between(*EPHEMERAL)).alias("_eph"),
        F.count("src_port").alias("_src"))
    eph = F.when(lab.isin("syn_flood", "udp_flood") & (F.col("_src") > 0), F.col("_eph") / F.col("_src") * 100.0)
    return per.select(F.col(LABEL).alias("label"), "flows", "mean_pkts_s",
                      (F.col("mean_pkts_s") < rate_limit).alias("low_rate"),
                      eph.alias("ephemeral_pct"), (eph > ephemeral_min_pct).alias("ephemeral_ok"))


def label_consistency(flows: DataFrame) -> DataFrame:
    """Class x binary label cross-tab with a flag for contradicting pairs."""
    per = flows.groupBy(LABEL, "Label_binary").agg(F.count("*").alias("rows"))
    lab, b = F.col(LABEL), F.col("Label_binary")
    ok = F.coalesce(((lab == "normal") & (b == 0)) | ((lab != "normal") & (b == 1)), F.lit(False))
    return per.select(LABEL, "Label_binary", "rows", ok.alias("consistent"))


def dataset_health(flows: DataFrame, imbalance_ratio: float = 10.0) -> DataFrame:
    """Class-group shares, valid-protocol share and health issues of the whole table."""
    proto = F.col("protocol")
    per = flows.groupBy(LABEL).agg(
        F.count("*").alias("n"),
        F.count_if(proto.isin(*VALID_PROTOCOLS)).alias("valid"),
        F.count_if(proto.isNotNull() & ~proto.isin(*VALID_PROTOCOLS)).alias("invalid"))
    lab = F.col(LABEL)
    g = per.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.sum(F.when(lab == "normal", F.col("n")).otherwise(0)).alias("_normal"),
        F.sum(F.when(lab.isin(*FLOOD_CLASSES), F.col("n")).otherwise(0)).alias("_flood"),
        F.sum(F.when(lab.startswith("ad_"), F.col("n")).otherwise(0)).alias("_adv"),
        F.sum("valid").alias("_valid"), F.sum("invalid").alias("_invalid"),
        F.max(F.when(lab.isNotNull(), F.col("n"))).alias("_max"),
        F.min(F.when(lab.isNotNull(), F.col("n"))).alias("_min"))

    def pct(c):
        return F.when(F.col("rows") > 0, F.coalesce(F.col(c), F.lit(0)) / F.col("rows") * 100.0).otherwise(0.0)
    issues = F.array_compact(F.array(
        F.when(F.col("_invalid") > 0, F.lit("invalid_protocols")),
        F.when(F.col("_flood") < F.col("_adv"), F.lit("fewer_flood_than_adversarial")),
        F.when(F.col("_max") > imbalance_ratio * F.col("_min"), F.lit("class_imbalance"))))
    return g.select("rows", pct("_normal").alias("normal_pct"), pct("_flood").alias("flood_pct"),
                    pct("_adv").alias("adversarial_pct"), pct("_valid").alias("valid_protocol_pct"),
                    issues.alias("issues"), (F.size(issues) == 0).alias("healthy"))


def duration_box_stats(flows: DataFrame) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count of flow duration per class."""
    base = flows.filter(F.col(LABEL).isNotNull()).select(LABEL, _finite(F.col("flow_duration")).alias("d"))
    q = exact_percentiles(base, [LABEL], "d", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    classes = base.groupBy(LABEL).agg(F.count("d").alias("n"))
    joined = base.join(maybe_broadcast(q.drop("n")), on=LABEL, how="left")
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    w = joined.groupBy(LABEL).agg(
        F.min(F.when(F.col("d") >= lo, F.col("d"))).alias("lower_whisker"),
        F.max(F.when(F.col("d") <= hi, F.col("d"))).alias("upper_whisker"),
        F.first("q1", True).alias("q1"), F.first("median", True).alias("median"), F.first("q3", True).alias("q3"))
    w = w.join(classes, on=LABEL, how="inner")
    out = joined.join(maybe_broadcast(w.select(LABEL, "lower_whisker", "upper_whisker")), on=LABEL, how="left") \
        .groupBy(LABEL).agg(F.count_if((F.col("d") < F.col("lower_whisker")) | (F.col("d") > F.col("upper_whisker"))).alias("outliers"))
    res = w.join(out, on=LABEL, how="left")
    return res.select(F.col(LABEL).alias("label"), "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                      F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"))


def feature_correlation(flows: DataFrame, features: list[str] = CORRELATION_FEATURES,
                        min_features: int = 6) -> DataFrame:
    """Pearson matrix over the named features present.

    Each row emits one (pair, x, y) entry for every pair of its features
    where both values are finite, and one grouped aggregation computes all
    pairs; partial aggregation leaves one row per pair and task in the
    shuffle.  r is null with fewer than 2 rows or a zero variance.
    """
    spark = flows.sparkSession
    present = [f for f in features if f in flows.columns]
    schema = "feature_a string, feature_b string, pairs bigint, r double"
    if len(present) < min_features:
        return spark.createDataFrame([], schema)
    vals = flows.select(F.array(*[_finite(F.col(f).cast("double")) for f in present]).alias("v"))
    pairs = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"))
                      for i in range(len(present)) for j in range(i, len(present))])
    entries = vals.select(F.explode(F.transform(pairs, lambda p: F.struct(
        p["i"].alias("i"), p["j"].alias("j"), F.col("v")[p["i"]].alias("x"), F.col("v")[p["j"]].alias("y")))).alias("e"))
    entries = entries.select("e.*").filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    g = entries.groupBy("i", "j").agg(F.count("*").alias("pairs"), F.covar_pop("x", "y").alias("cxy"),
                                      F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"))
    r = F.when((F.col("pairs") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0),
               F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy")))
    names = F.array(*[F.lit(f) for f in present])
    all_pairs = spark.createDataFrame([(i, j) for i in range(len(present)) for j in range(i, len(present))], "i int, j int")
    full = all_pairs.join(g.withColumn("r", r), ["i", "j"], "left")
    mirrored = full.select(F.explode(F.array(
        F.struct(F.col("i").alias("a"), F.col("j").alias("b")),
        F.struct(F.col("j").alias("a"), F.col("i").alias("b")))).alias("ab"), "pairs", "r")
    mirrored = mirrored.select("ab.a", "ab.b", "pairs", "r").distinct()
    return mirrored.select(names[F.col("a")].alias("feature_a"), names[F.col("b")].alias("feature_b"),
                           F.coalesce(F.col("pairs"), F.lit(0)).cast("long").alias("pairs"), "r")


def top_ports(flows: DataFrame, classes: list[str] = SYN_CLASSES, k: int = 10) -> DataFrame:
    """The ``k`` most frequent destination ports of SYN attack flows (a top-k report)."""
    per = flows.filter(F.col(LABEL).isin(*classes) & F.col("dst_port").isNotNull()) \
               .groupBy("dst_port").agg(F.count("*").alias("flows"))
    top = per.orderBy(F.desc("flows"), F.asc("dst_port")).limit(k)
    w = Window.orderBy(F.desc("flows"), F.asc("dst_port"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "dst_port", "flows")


AUDITS = {
    "protocol_validity": protocol_validity,
    "protocol_by_class": protocol_by_class,
    "flow_characteristics": flow_characteristics,
    "tcp_flag_profile": tcp_flag_profile,
    "rate_and_port_checks": rate_and_port_checks,
    "label_consistency": label_consistency,
    "dataset_health": dataset_health,
    "duration_box_stats": duration_box_stats,
    "feature_correlation": feature_correlation,
    "top_ports": top_ports,
}


def biflow_audit_report(datasets: dict[str, DataFrame]) -> DataFrame:
    """All two-way flow audits of each dataset: one row per (dataset, audit) with
    the audit's rows as JSON text, built on the executors."""
    parts = []
    for name, df in datasets.items():
        for audit, fn in AUDITS.items():
            res = fn(df)
            parts.append(res.agg(F.to_json(F.collect_list(F.struct(*res.columns))).alias("rows"),
                                 F.count("*").alias("row_count"))
                         .select(F.lit(name).alias("dataset"), F.lit(audit).alias("audit"), "row_count", "rows"))
    return reduce(lambda a, b: a.unionByName(b), parts)
