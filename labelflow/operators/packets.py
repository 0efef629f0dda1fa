"""Packet jobs: decode captures, align clocks, label by phase, per-packet audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.functions.addresses import in_cidr, ipv4_to_long
from labelflow.functions.decode import decode_headers
from labelflow.operators.joins import maybe_broadcast
from labelflow.operators.labels import binary_label, label_at, label_by_timeline, phase_arrays
from labelflow.schemas import PACKET_BASIC_COLUMNS, PACKET_FEATURES, TRAFFIC_CLASSES

FILE_KEY = ["run_id", "source_file"]

# Width of the fallback labelling window after a file's first frame.
FALLBACK_WINDOW_US = 3600 * 1_000_000


def packet_features(frames: DataFrame) -> DataFrame:
    """Every frame decoded into the 30 header features (non-IP frames kept)."""
    decoded = decode_headers(frames)
    return decoded.select(*FILE_KEY, "frame_no", *PACKET_FEATURES)


def class_of_file(source_file) -> F.Column:
    """Traffic class named by a capture file (``syn_flood.pcap`` -> ``syn_flood``)."""
    return F.regexp_extract(source_file, r"^(.*)\.pcap$", 1)


def class_files(frames: DataFrame, classes: list[str] = TRAFFIC_CLASSES) -> DataFrame:
    """Frames of the per-class capture files only, with their ``file_class``."""
    names = [f"{c}.pcap" for c in classes]
    return frames.filter(F.col("source_file").isin(*names)) \
                 .withColumn("file_class", class_of_file(F.col("source_file")))


def file_alignment(frames: DataFrame, phases: DataFrame,
                   classes: list[str] = TRAFFIC_CLASSES) -> DataFrame:
    """Per class file: clock offset, yield counts and whether fallback labelling applies.

    offset = start of the first phase carrying the file's class minus the
    time of the file's first frame (by ``frame_no``).  A file falls back to
    ``[first frame, first frame + 3600 s]`` when its run or class has no
    phase, or when the aligned labels keep none of its frames.  Reads only
    the time columns of the frames; the result has one row per file.
    """
    cf = class_files(frames.select(*FILE_KEY, "frame_no", "ts_us"), classes)
    first = cf.groupBy(*FILE_KEY, "file_class").agg(
        F.min_by("ts_us", "frame_no").alias("first_ts"),
        F.count("*").alias("processed"))
    starts = phases.groupBy("run_id", F.col("label").alias("file_class")).agg(
        F.min_by("start_us", "phase_no").alias("class_start"))
    files = first.join(starts, on=["run_id", "file_class"], how="left") \
                 .withColumn("offset_us", F.col("class_start") - F.col("first_ts"))
    files = maybe_broadcast(files)
    runs = maybe_broadcast(phase_arrays(phases))
    rows = cf.join(files.select(*FILE_KEY, "offset_us", "first_ts"), on=FILE_KEY, how="inner") \
             .join(runs, on="run_id", how="left")
    aligned = label_at(F.coalesce(F.col("_phases"), F.array()), F.col("ts_us") + F.col("offset_us"))
    in_window = F.col("ts_us").between(F.col("first_ts"), F.col("first_ts") + FALLBACK_WINDOW_US)
    counts = rows.groupBy(*FILE_KEY).agg(
        F.count_if(F.col("offset_us").isNotNull() & aligned.isin(*classes)).alias("aligned_kept"),
        F.count_if(in_window).alias("window_kept"))
    out = files.join(counts, on=FILE_KEY, how="left")
    fallback = F.col("offset_us").isNull() | (F.col("aligned_kept") == 0)
    return out.select(
        *FILE_KEY, "file_class", "first_ts", "offset_us", "processed",
        fallback.alias("fallback"),
        F.when(fallback, F.col("window_kept")).otherwise(F.col("aligned_kept")).alias("kept"))


def build_packet_dataset(frames: DataFrame, phases: DataFrame,
                         classes: list[str] = TRAFFIC_CLASSES,
                         alignment: DataFrame | None = None) -> DataFrame:
    """The labelled packet table: decode, align each file's clock, label, keep the classes.

    Labels come from the run's phases at ``ts_us + offset``; files without a
    usable alignment take their class inside the fallback window.  The stored
    timestamp is never shifted.  One row per kept frame.
    """
    files = alignment if alignment is not None else file_alignment(frames, phases, classes)
    files = maybe_broadcast(files.select(*FILE_KEY, "file_class", "first_ts", "offset_us", "fallback"))
    runs = maybe_broadcast(phase_arrays(phases))
    names = [f"{c}.pcap" for c in classes]
    rows = frames.filter(F.col("source_file").isin(*names)) \
                 .join(files, on=FILE_KEY, how="inner").join(runs, on="run_id", how="left")
    aligned = label_at(F.coalesce(F.col("_phases"), F.array()), F.col("ts_us") + F.col("offset_us"))
    in_window = F.col("ts_us").between(F.col("first_ts"), F.col("first_ts") + FALLBACK_WINDOW_US)
    label = F.when(F.col("fallback"), F.when(in_window, F.col("file_class"))).otherwise(aligned)
    labelled = rows.withColumn("Label_multi", label).filter(F.col("Label_multi").isin(*classes))
    decoded = decode_headers(labelled.drop("_phases"))
    return decoded.select(*FILE_KEY, "frame_no", *PACKET_FEATURES, "Label_multi",
                          binary_label(F.col("Label_multi")).alias("Label_binary"))


def labelling_yield(alignment: DataFrame) -> DataFrame:
    """Per class file: frames processed, kept, discarded, kept share, fallback and status."""
    return alignment.select(
        *FILE_KEY, "processed", "kept",
        (F.col("processed") - F.col("kept")).alias("discarded"),
        F.when(F.col("processed") > 0, F.col("kept") / F.col("processed") * 100.0).otherwise(0.0).alias("kept_pct"),
        "fallback",
        F.when(F.col("kept") > 0, "success").otherwise("empty").alias("status"))


def build_packet_dataset_basic(frames: DataFrame, phases: DataFrame) -> DataFrame:
    """The 15-column basic layout, labelled by the timeline without clock alignment.

    Frames at time 0 are dropped; ports come from TCP or else UDP; every
    label is kept, and ``unknown`` counts as benign in the binary label.
    """
    decoded = decode_headers(frames.filter(F.col("ts_us") != 0))
    decoded = decoded.withColumns({
        "src_port": F.coalesce("src_port", "udp_sport"),
        "dst_port": F.coalesce("dst_port", "udp_dport"),
    })
    labelled = label_by_timeline(decoded, phases, F.col("ts_us"))
    return labelled.select(*FILE_KEY, "frame_no", *[c for c in PACKET_BASIC_COLUMNS if c != "Label_binary"],
                           binary_label(F.col("Label_multi"), ("normal", "unknown")).alias("Label_binary"))


def relabel_packets(packets: DataFrame, phases: DataFrame) -> DataFrame:
    """Relabel imported packet rows from their run's timeline; one row per input row."""
    t_us = F.round(F.col("timestamp") * 1_000_000).cast("long")
    cols = packets.columns
    labelled = label_by_timeline(packets.drop("Label_multi", "Label_binary"), phases, t_us)
    labelled = labelled.withColumn("Label_binary", binary_label(F.col("Label_multi"), ("normal", "unknown")))
    return labelled.select(*cols)


def filter_network(packets: DataFrame, cidr: str = "192.168.0.0/16") -> DataFrame:
    """Keep rows with either IPv4 address inside ``cidr``; all columns pass through."""
    return packets.filter(F.coalesce(in_cidr(F.col("ip_src"), cidr), F.lit(False))
                          | F.coalesce(in_cidr(F.col("ip_dst"), cidr), F.lit(False)))


# Header compliance checks: (name, penalty, condition SQL) for TCP then UDP rows.
TCP_CHECKS = [
    ("seq_zero_without_syn", "tcp_seq = 0 AND NOT coalesce(tcp_flags LIKE '%S%', false)"),
    ("zero_window", "tcp_window = 0"),
    ("synack_zero_ack", "tcp_flags LIKE '%S%' AND tcp_flags LIKE '%A%' AND tcp_ack = 0"),
    ("syn_without_options", "tcp_flags LIKE '%S%' AND tcp_options_len = 0"),
]
UDP_CHECKS = [
    ("equal_ports", "udp_sport = udp_dport"),
    ("empty_service_payload", "udp_len = 8 AND udp_dport IN (53, 67, 123, 161)"),
    ("oversize_payload", "udp_len - 8 > 1472"),
]
TCP_PENALTY = 0.2
UDP_PENALTY = 0.25


def header_anomalies(packets: DataFrame) -> DataFrame:
    """Compliance issues and score per TCP or UDP row (needs a ``row_no`` column)."""
    def issues(checks, proto):
        return F.array_compact(F.array(*[
            F.when(F.col("transport_protocol") == proto, F.when(F.expr(f"coalesce({cond}, false)"), F.lit(name)))
            for name, cond in checks]))
    rows = packets.filter(F.col("transport_protocol").isin("TCP", "UDP"))
    found = F.when(F.col("transport_protocol") == "TCP", issues(TCP_CHECKS, "TCP")).otherwise(issues(UDP_CHECKS, "UDP"))
    penalty = F.when(F.col("transport_protocol") == "TCP", TCP_PENALTY).otherwise(UDP_PENALTY)
    out = rows.select("row_no", "transport_protocol", found.alias("issues"), penalty.alias("_p"))
    return out.select("row_no", "transport_protocol", "issues",
                      F.greatest(F.lit(0.0), F.lit(1.0) - F.size("issues") * F.col("_p")).alias("score"),
                      (F.size("issues") == 0).alias("valid"))


def tcp_issues(frames: DataFrame) -> DataFrame:
    """Per capture file: TCP frames, RST frames and retransmitted segments.

    A retransmission is any repeat of (src, dst, ports, sequence, payload
    length); counted as rows minus distinct keys, so no ordering is needed.
    """
    files = frames.select(*FILE_KEY).distinct()
    tcp = decode_headers(frames.select(*FILE_KEY, "frame_no", "ts_us", "link_type", "frame")) \
        .filter(F.col("transport_protocol") == "TCP")
    per_key = tcp.groupBy(*FILE_KEY, "ip_src", "ip_dst", "src_port", "dst_port", "tcp_seq", "payload_len").agg(
        F.count("*").alias("_n"),
        F.count_if(F.col("tcp_flag_bits").bitwiseAND(4) != 0).alias("_rst"))
    per_file = per_key.groupBy(*FILE_KEY).agg(
        F.sum("_n").alias("tcp_packets"), F.sum("_rst").alias("rst_packets"),
        F.sum(F.col("_n") - 1).alias("retransmissions"))
    out = files.join(per_file, on=FILE_KEY, how="left")
    return out.select(*FILE_KEY, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                  for c in ["tcp_packets", "rst_packets", "retransmissions"]])
