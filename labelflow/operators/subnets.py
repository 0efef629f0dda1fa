"""Addresses matched to a table of subnets, and what follows from it for packets and sightings.

A subnet is a prefix length and the address bits in front of it, so an
address meets its subnets in a hash join with one key per prefix length in
use (33 at most), however many subnets there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.functions.addresses import ipv4_to_long
from labelflow.operators.joins import maybe_broadcast
from labelflow.operators.labels import label_at, phase_arrays


def subnet_of(addresses: DataFrame, subnets: DataFrame) -> DataFrame:
    """``ip``, ``cidr`` and ``gateway_ip`` for each different ``ip`` that a subnet holds; the first listed one wins."""
    parts = F.split("cidr", "/")
    length = F.coalesce(F.try_element_at(parts, F.lit(2)).cast("int"), F.lit(32))
    listed = subnets.select(F.monotonically_increasing_id().alias("place"), "cidr", "gateway_ip",
                            length.alias("bits"), ipv4_to_long(parts[0]).alias("number"))
    blocks = maybe_broadcast(listed.select("place", "cidr", "gateway_ip", "bits",
                                           F.expr("shiftright(number, 32 - bits)").alias("front")))
    lengths = [r.bits for r in blocks.select("bits").distinct().collect()]  # 33 at most
    keys = addresses.select("ip", ipv4_to_long(F.col("ip")).alias("number")).where("number is not null").distinct().select(
        "ip", "number", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("bits"))
    found = keys.withColumn("front", F.expr("shiftright(number, 32 - bits)")).join(blocks, ["bits", "front"])
    return found.groupBy("ip").agg(F.min(F.struct("place", "cidr", "gateway_ip")).alias("net")).select(
        "ip", "net.cidr", "net.gateway_ip")


def classify_subnets(packets: DataFrame, subnets: DataFrame) -> DataFrame:
    """Path class per distinct (ip_src, ip_dst): unknown, gateway, same subnet or inter-subnet.

    Pairs are counted first, so the joins see each pair once.
    """
    pairs = packets.where("ip_src is not null and ip_dst is not null").groupBy("ip_src", "ip_dst").agg(
        F.count("*").alias("rows"))
    ends = pairs.select(F.explode(F.array("ip_src", "ip_dst")).alias("ip"))
    nets = maybe_broadcast(subnet_of(ends, subnets))
    gateways = maybe_broadcast(subnets.select(ipv4_to_long(F.col("gateway_ip")).alias("number"),
                                              F.lit(True).alias("is_gateway")).where("number is not null").distinct())
    out = (pairs.join(nets.select(F.col("ip").alias("ip_src"), F.col("cidr").alias("src_cidr")), "ip_src", "left")
           .join(nets.select(F.col("ip").alias("ip_dst"), F.col("cidr").alias("dst_cidr"), "gateway_ip"), "ip_dst", "left")
           .withColumn("number", ipv4_to_long(F.col("ip_dst"))).join(gateways, "number", "left"))
    path = (F.when(F.col("src_cidr").isNull() | F.col("dst_cidr").isNull(), "unknown")
            .when(F.col("is_gateway"), "gateway").when(F.col("src_cidr") == F.col("dst_cidr"), "same_subnet")
            .otherwise("inter_subnet"))
    return out.withColumn("path_class", path).select(
        "ip_src", "ip_dst", "src_cidr", "dst_cidr", "path_class",
        F.when(F.col("path_class") == "inter_subnet", F.col("gateway_ip")).alias("next_hop"), "rows")


def trace_forged_sources(sightings: DataFrame, subnets: DataFrame, phases: DataFrame) -> DataFrame:
    """Per switch port and sending MAC with forged source addresses: how many packets and addresses, when and in which phases.

    An address outside every subnet is forged.  Sightings are first added up
    by address and phase, so a flood from one port is spread over its
    addresses and one address is a few rows.
    """
    port = ["run_id", "switch_id", "in_port", "eth_src"]
    usable = sightings.where(ipv4_to_long(F.col("ip_src")).isNotNull()).join(
        maybe_broadcast(phase_arrays(phases)), "run_id", "left")
    label = label_at(F.coalesce("_phases", F.array()), F.col("ts_us"))
    seen = usable.groupBy(*port, F.col("ip_src").alias("ip"), label.alias("label")).agg(
        F.count("*").alias("n"), F.min("ts_us").alias("first"), F.max("ts_us").alias("last"))
    known = maybe_broadcast(subnet_of(seen.select("ip"), subnets).select("ip", F.lit(True).alias("known")))
    forged = F.col("known").isNull()
    found = seen.join(known, "ip", "left").groupBy(*port).agg(
        F.sum("n").alias("packets"), F.coalesce(F.sum(F.when(forged, F.col("n"))), F.lit(0)).alias("forged_packets"),
        F.count_distinct(F.when(forged, F.col("ip"))).alias("forged_addresses"),
        F.min(F.when(forged, F.col("first"))).alias("first_us"), F.max(F.when(forged, F.col("last"))).alias("last_us"),
        F.sort_array(F.collect_set(F.when(forged, F.col("label")))).alias("phases"))
    return found.where("forged_packets > 0")
