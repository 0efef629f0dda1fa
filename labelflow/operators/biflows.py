"""Two-way flows assembled from capture frames, and their 82 features.

Packets of one capture file with the same protocol and unordered pair of
(address, port) endpoints form a conversation; inside it a gap over 120 s
starts a new flow, and the flow's first packet fixes the forward direction.
Sequence work (gaps, flow numbers, carried first-packet data, direction of
the previous payload packet) runs through ``ordered_scan``, so a huge
conversation, even within one busy minute, is split over blocks of about
equally many packets rather than sent to one task.
Per-flow statistics are then plain grouped aggregations on the flow key.

Packet length in the size and byte features is the transport payload
length; header features count transport header bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.functions.decode import decode_headers
from labelflow.operators.labels import binary_label
from labelflow.operators.packets import class_of_file
from labelflow.operators.sequences import even_blocks, ordered_scan
from labelflow.schemas import BIFLOW_FEATURES, LABEL_CODES
from labelflow.session import materialize

FLOW_TIMEOUT_US = 120 * 1_000_000
IDLE_US = 5 * 1_000_000
SUBFLOW_GAP_US = 1 * 1_000_000
BULK_GAP_US = 1 * 1_000_000
BULK_MIN_PACKETS = 4

CONV = ["run_id", "source_file", "proto", "lo_ip", "lo_port", "hi_ip", "hi_port"]
FLOW = CONV + ["flow_seq"]

# TCP flag bit numbers.
FIN, SYN, RST, PSH, ACK, URG, ECE, CWR = range(8)


def flow_packets(frames: DataFrame, timeout_us: int = FLOW_TIMEOUT_US, bulk_gap_us: int = BULK_GAP_US) -> DataFrame:
    """Transport packets of every capture with their flow and sequence context.

    Columns: the conversation key, ``flow_seq``, ``seg_seq`` (active period
    number), ``fwd``, ``ts_us``, ``frame_no``, ``gap_us`` (to the previous
    packet of the flow), ``dir_gap_us`` (to the previous packet of the same
    direction in the flow), payload / header bytes, flag bits, window, the
    flow's first packet fields and start, and the previous payload packet.
    """
    p = decode_headers(frames.select("run_id", "source_file", "frame_no", "ts_us", "link_type", "frame"))
    p = p.filter(F.col("transport_protocol").isNotNull())
    icmp = F.col("transport_protocol") == "ICMP"
    sport = F.when(icmp, F.lit(-1)).otherwise(F.coalesce("src_port", "udp_sport"))
    dport = F.when(icmp, F.lit(-1)).otherwise(F.coalesce("dst_port", "udp_dport"))
    p = p.select("run_id", "source_file", "frame_no", "ts_us", F.col("ip_proto").alias("proto"),
                 "ip_src", "ip_dst", sport.cast("int").alias("sport"), dport.cast("int").alias("dport"),
                 F.coalesce("payload_len", F.lit(0)).cast("long").alias("payload"),
                 F.coalesce("header_len", F.lit(0)).cast("long").alias("hdr"),
                 F.coalesce("tcp_flag_bits", F.lit(0)).alias("bits"), "tcp_window")
    a = F.struct(F.col("ip_src").alias("ip"), F.col("sport").alias("port"))
    bb = F.struct(F.col("ip_dst").alias("ip"), F.col("dport").alias("port"))
    lo, hi = F.least(a, bb), F.greatest(a, bb)
    # Packets move with their endpoints once, in order, and whether the source is the lower one.
    p = p.select("run_id", "source_file", "frame_no", "ts_us", "proto", "payload", "hdr", "bits", "tcp_window",
                 lo["ip"].alias("lo_ip"), lo["port"].alias("lo_port"), hi["ip"].alias("hi_ip"), hi["port"].alias("hi_port"),
                 (a <= bb).alias("src_is_lo"))

    def endpoint(is_lo: Column) -> list[Column]:
        return [F.when(is_lo, F.col(f"lo_{part}")).otherwise(F.col(f"hi_{part}")) for part in ("ip", "port")]
    (src_ip, src_port), (dst_ip, dst_port) = endpoint(F.col("src_is_lo")), endpoint(~F.col("src_is_lo"))
    p = even_blocks(p, CONV).withColumn("from_lo", (src_ip == F.col("lo_ip")) & (src_port == F.col("lo_port")))
    # Pass 1: previous packet of the conversation, last packet from each endpoint,
    # and the previous payload packet.
    pay = F.col("payload") > 0
    p = ordered_scan(p, CONV, block_col="block", lags={"prev_ts": F.col("ts_us")}, carries={
        "prev_lo_ts": (F.when(F.col("from_lo"), F.col("ts_us")), False),
        "prev_hi_ts": (F.when(~F.col("from_lo"), F.col("ts_us")), False),
        "prev_pay": (F.when(pay, F.struct(F.col("ts_us").alias("ts"), F.col("from_lo").alias("from_lo"))), False),
    })
    gap = F.col("ts_us") - F.col("prev_ts")
    p = p.withColumn("new_flow", ~F.col("has_prev") | (gap > timeout_us))
    # Pass 2: flow and active-period numbers, and the flow's first packet.
    # A bulk run starts at a payload packet whose previous payload packet of the conversation is
    # missing, in the other direction or more than the bulk gap earlier (a new flow always starts
    # one, since its gap exceeds the flow timeout).
    new_run = pay & (F.col("prev_pay").isNull() | (F.col("prev_pay.from_lo") != F.col("from_lo"))
                     | (F.col("ts_us") - F.col("prev_pay.ts") > bulk_gap_us))
    p = ordered_scan(p.drop("has_prev"), CONV, block_col="block", sums={
        "flow_seq": F.col("new_flow").cast("long"),
        "seg_seq": (F.col("new_flow") | (gap > IDLE_US)).cast("long"),
        "run_seq": new_run.cast("long"),
    }, carries={"first": (F.when(F.col("new_flow"), F.struct(
        src_ip.alias("ip_src"), src_port.alias("sport"), dst_ip.alias("ip_dst"),
        dst_port.alias("dport"), F.col("ts_us").alias("ts_us"))), True)})
    start = F.col("first.ts_us")
    fwd = (src_ip == F.col("first.ip_src")) & (src_port == F.col("first.sport"))
    prev_dir = F.when(F.col("from_lo"), F.col("prev_lo_ts")).otherwise(F.col("prev_hi_ts"))
    return materialize(p.select(
        *FLOW, "seg_seq", "run_seq", "frame_no", "ts_us", fwd.alias("fwd"), "from_lo", "payload", "hdr", "bits", "tcp_window",
        F.when(~F.col("new_flow"), gap).alias("gap_us"),
        F.when(prev_dir >= start, F.col("ts_us") - prev_dir).alias("dir_gap_us"),
        F.col("first").alias("first"),
        F.when(F.col("prev_pay.ts") >= start, F.col("prev_pay")).alias("prev_pay")))


def _key_columns() -> list[Column]:
    return [F.col("run_id"), F.col("source_file"),
            F.col("first.ip_src").alias("src_ip"), F.col("first.ip_dst").alias("dst_ip"),
            F.col("first.sport").alias("src_port"), F.col("first.dport").alias("dst_port"),
            F.col("proto").cast("int").alias("protocol"),
            (F.col("first.ts_us") / F.lit(1e6)).alias("timestamp")]


def _stats(values: Column, prefix: str, scale: float = 1.0) -> list[Column]:
    """mean, max, min, population std (0 over no values) of ``values`` / ``scale``."""
    v = values / F.lit(scale)
    return [F.coalesce(F.avg(v), F.lit(0.0)).alias(f"{prefix}_mean"),
            F.coalesce(F.max(v), F.lit(0.0)).cast("double").alias(f"{prefix}_max"),
            F.coalesce(F.min(v), F.lit(0.0)).cast("double").alias(f"{prefix}_min"),
            F.coalesce(F.stddev_pop(v), F.lit(0.0)).alias(f"{prefix}_std")]


def _bit(i: int) -> Column:
    return F.col("bits").bitwiseAND(1 << i) != 0


def flow_core(fp: DataFrame) -> DataFrame:
    """Per flow: key, volumes, sizes, inter-arrival times, flags and subflows."""
    fwd, bwd = F.col("fwd"), ~F.col("fwd")
    pay, hdr = F.col("payload"), F.col("hdr")
    tcp = F.col("proto") == 6

    def first_win(cond):
        return F.min_by(F.struct(F.col("tcp_window").alias("w")), F.when(cond, F.struct("ts_us", "frame_no")))
    aggs = [
        F.first("first", True).alias("first"),
        F.count("*").alias("n"), F.count_if(fwd).alias("tot_fwd_pkts"), F.count_if(bwd).alias("tot_bwd_pkts"),
        F.min("ts_us").alias("t0"), F.max("ts_us").alias("t1"),
        F.coalesce(F.sum(F.when(fwd, pay)), F.lit(0)).alias("totlen_fwd_pkts"),
        F.coalesce(F.sum(F.when(bwd, pay)), F.lit(0)).alias("totlen_bwd_pkts"),
        F.coalesce(F.max(F.when(fwd, pay)), F.lit(0)).alias("fwd_pkt_len_max"),
        F.coalesce(F.min(F.when(fwd, pay)), F.lit(0)).alias("fwd_pkt_len_min"),
        F.coalesce(F.avg(F.when(fwd, pay)), F.lit(0.0)).alias("fwd_pkt_len_mean"),
        F.coalesce(F.stddev_pop(F.when(fwd, pay)), F.lit(0.0)).alias("fwd_pkt_len_std"),
        F.coalesce(F.max(F.when(bwd, pay)), F.lit(0)).alias("bwd_pkt_len_max"),
        F.coalesce(F.min(F.when(bwd, pay)), F.lit(0)).alias("bwd_pkt_len_min"),
        F.coalesce(F.avg(F.when(bwd, pay)), F.lit(0.0)).alias("bwd_pkt_len_mean"),
        F.coalesce(F.stddev_pop(F.when(bwd, pay)), F.lit(0.0)).alias("bwd_pkt_len_std"),
        F.max(pay).alias("pkt_len_max"), F.min(pay).alias("pkt_len_min"),
        F.avg(pay).alias("pkt_len_mean"), F.stddev_pop(pay).alias("pkt_len_std"), F.var_pop(pay).alias("pkt_len_var"),
        F.coalesce(F.sum(F.when(fwd, hdr)), F.lit(0)).alias("fwd_header_len"),
        F.coalesce(F.sum(F.when(bwd, hdr)), F.lit(0)).alias("bwd_header_len"),
        F.coalesce(F.min(F.when(fwd, hdr)), F.lit(0)).alias("fwd_seg_size_min"),
        F.count_if(fwd & (pay > 0)).alias("fwd_act_data_pkts"),
        *_stats(F.col("gap_us"), "flow_iat", 1e6),
        *_stats(F.when(fwd, F.col("dir_gap_us")), "fwd_iat", 1e6),
        F.coalesce(F.sum(F.when(fwd, F.col("dir_gap_us"))) / 1e6, F.lit(0.0)).alias("fwd_iat_tot"),
        *_stats(F.when(bwd, F.col("dir_gap_us")), "bwd_iat", 1e6),
        F.coalesce(F.sum(F.when(bwd, F.col("dir_gap_us"))) / 1e6, F.lit(0.0)).alias("bwd_iat_tot"),
        F.count_if(fwd & _bit(PSH)).alias("fwd_psh_flags"), F.count_if(bwd & _bit(PSH)).alias("bwd_psh_flags"),
        F.count_if(fwd & _bit(URG)).alias("fwd_urg_flags"), F.count_if(bwd & _bit(URG)).alias("bwd_urg_flags"),
        *[F.count_if(_bit(i)).alias(name) for i, name in
          [(FIN, "fin_flag_cnt"), (SYN, "syn_flag_cnt"), (RST, "rst_flag_cnt"), (PSH, "psh_flag_cnt"),
           (ACK, "ack_flag_cnt"), (URG, "urg_flag_cnt"), (ECE, "ece_flag_cnt"), (CWR, "cwr_flag_count")]],
        first_win(fwd).alias("_wf"), first_win(bwd).alias("_wb"),
        (1 + F.count_if(F.col("gap_us") > SUBFLOW_GAP_US)).alias("_subflows"),
    ]
    g = fp.groupBy(*FLOW).agg(*aggs)
    dur = (F.col("t1") - F.col("t0")) / F.lit(1e6)

    def per_s(x):
        return F.when(dur > 0, x / dur).otherwise(F.lit(0.0))

    def ratio(x, y):
        return F.when(y > 0, x / y).otherwise(F.lit(0.0))
    totb = F.col("totlen_fwd_pkts") + F.col("totlen_bwd_pkts")

    def win(c, has):
        return F.when(tcp & (has > 0), F.col(c)["w"]).otherwise(F.lit(-1)).cast("long")
    return g.select(
        *FLOW, *_key_columns(),
        dur.alias("flow_duration"), per_s(totb).alias("flow_byts_s"), per_s(F.col("n")).alias("flow_pkts_s"),
        per_s(F.col("tot_fwd_pkts")).alias("fwd_pkts_s"), per_s(F.col("tot_bwd_pkts")).alias("bwd_pkts_s"),
        "tot_fwd_pkts", "tot_bwd_pkts", "totlen_fwd_pkts", "totlen_bwd_pkts",
        "fwd_pkt_len_max", "fwd_pkt_len_min", "fwd_pkt_len_mean", "fwd_pkt_len_std",
        "bwd_pkt_len_max", "bwd_pkt_len_min", "bwd_pkt_len_mean", "bwd_pkt_len_std",
        "pkt_len_max", "pkt_len_min", "pkt_len_mean", "pkt_len_std", "pkt_len_var",
        "fwd_header_len", "bwd_header_len", "fwd_seg_size_min", "fwd_act_data_pkts",
        "flow_iat_mean", "flow_iat_max", "flow_iat_min", "flow_iat_std",
        "fwd_iat_tot", "fwd_iat_max", "fwd_iat_min", "fwd_iat_mean", "fwd_iat_std",
        "bwd_iat_tot", "bwd_iat_max", "bwd_iat_min", "bwd_iat_mean", "bwd_iat_std",
        "fwd_psh_flags", "bwd_psh_flags", "fwd_urg_flags", "bwd_urg_flags",
        "fin_flag_cnt", "syn_flag_cnt", "rst_flag_cnt", "psh_flag_cnt", "ack_flag_cnt", "urg_flag_cnt",
        "ece_flag_cnt", ratio(F.col("tot_bwd_pkts"), F.col("tot_fwd_pkts")).alias("down_up_ratio"),
        ratio(totb, F.col("n")).alias("pkt_size_avg"),
        win("_wf", F.col("tot_fwd_pkts")).alias("init_fwd_win_byts"),
        win("_wb", F.col("tot_bwd_pkts")).alias("init_bwd_win_byts"),
        "cwr_flag_count",
        (F.col("tot_fwd_pkts") / F.col("_subflows")).alias("subflow_fwd_pkts"),
        (F.col("tot_bwd_pkts") / F.col("_subflows")).alias("subflow_bwd_pkts"),
        (F.col("totlen_fwd_pkts") / F.col("_subflows")).alias("subflow_fwd_byts"),
        (F.col("totlen_bwd_pkts") / F.col("_subflows")).alias("subflow_bwd_byts"),
        F.col("n").alias("packets"),
    ).withColumn("fwd_seg_size_avg", F.col("fwd_pkt_len_mean")).withColumn("bwd_seg_size_avg", F.col("bwd_pkt_len_mean"))


def flow_activity(fp: DataFrame, idle_us: int = IDLE_US) -> DataFrame:
    """Per flow: statistics of active periods (lengths) and idle gaps (> ``idle_us``)."""
    periods = fp.groupBy(*FLOW, "seg_seq").agg(
        ((F.max("ts_us") - F.min("ts_us")) / F.lit(1e6)).alias("_len"),
        F.max(F.when(F.col("gap_us") > idle_us, F.col("gap_us"))).alias("_idle_in"))
    idle = fp.filter(F.col("gap_us") > idle_us).groupBy(*FLOW).agg(*_stats(F.col("gap_us"), "idle", 1e6))
    act = periods.groupBy(*FLOW).agg(*_stats(F.col("_len"), "active"))
    out = act.join(idle, on=FLOW, how="left").fillna(0.0, subset=["idle_mean", "idle_max", "idle_min", "idle_std"])
    return out.select(*FLOW, "active_max", "active_min", "active_mean", "active_std",
                      "idle_max", "idle_min", "idle_mean", "idle_std")


def flow_bulk(fp: DataFrame, min_packets: int = BULK_MIN_PACKETS) -> DataFrame:
    """Per flow and direction: bulk bytes, packets and rate averages.

    Over payload packets only, a run continues while the direction stays the
    same and the gap to the previous payload packet is at most the bulk gap
    given to ``flow_packets`` (``run_seq`` numbers the runs); runs of at
    least ``min_packets`` packets are bulks.
    """
    runs = fp.filter(F.col("payload") > 0)
    per_run = runs.groupBy(*FLOW, "run_seq").agg(
        F.first("fwd").alias("fwd"), F.count("*").alias("_pk"), F.sum("payload").alias("_by"),
        ((F.max("ts_us") - F.min("ts_us")) / F.lit(1e6)).alias("_dur"))
    bulks = per_run.filter(F.col("_pk") >= min_packets)

    def side(cond, tag):
        c = F.col("fwd") if cond else ~F.col("fwd")
        return [F.count_if(c).alias(f"_{tag}_n"), F.sum(F.when(c, F.col("_by"))).alias(f"_{tag}_by"),
                F.sum(F.when(c, F.col("_pk"))).alias(f"_{tag}_pk"), F.sum(F.when(c, F.col("_dur"))).alias(f"_{tag}_d")]
    g = bulks.groupBy(*FLOW).agg(*side(True, "f"), *side(False, "b"))

    def div(x, y):
        return F.when(F.coalesce(y, F.lit(0)) > 0, x / y).otherwise(F.lit(0.0))
    return g.select(*FLOW,
                    div(F.col("_f_by"), F.col("_f_n")).alias("fwd_byts_b_avg"),
                    div(F.col("_f_pk"), F.col("_f_n")).alias("fwd_pkts_b_avg"),
                    div(F.col("_b_by"), F.col("_b_n")).alias("bwd_byts_b_avg"),
                    div(F.col("_b_pk"), F.col("_b_n")).alias("bwd_pkts_b_avg"),
                    div(F.col("_f_by"), F.col("_f_d")).alias("fwd_blk_rate_avg"),
                    div(F.col("_b_by"), F.col("_b_d")).alias("bwd_blk_rate_avg"))


BULK_COLUMNS = ["fwd_byts_b_avg", "fwd_pkts_b_avg", "bwd_byts_b_avg", "bwd_pkts_b_avg",
                "fwd_blk_rate_avg", "bwd_blk_rate_avg"]


def biflow_features(frames: DataFrame, bulk_gap_us: int = BULK_GAP_US) -> DataFrame:
    """All 82 features per assembled flow (plus run_id and source_file)."""
    fp = flow_packets(frames, bulk_gap_us=bulk_gap_us)
    core = flow_core(fp)
    act = flow_activity(fp)
    bulk = flow_bulk(fp)
    out = core.join(act, on=FLOW, how="left").join(bulk, on=FLOW, how="left").fillna(0.0, subset=BULK_COLUMNS)
    return out


def build_biflow_dataset(frames: DataFrame, bulk_gap_us: int = BULK_GAP_US,
                         codes: dict[str, int] = LABEL_CODES) -> DataFrame:
    """The two-way flow table: 82 features in order, labelled by capture file name.

    Files whose name is not a known class are skipped before any work.
    """
    known = frames.filter(F.col("source_file").isin(*[f"{c}.pcap" for c in codes]))
    feats = biflow_features(known, bulk_gap_us)
    label = class_of_file(F.col("source_file"))
    return feats.select("run_id", "source_file", *BIFLOW_FEATURES, label.alias("Label_multi"),
                        binary_label(label).alias("Label_binary"))


# Output key of a flow: where it was captured, its 5-tuple and start time.
FLOW_KEY_OUT = ["run_id", "source_file", "src_ip", "dst_ip", "src_port", "dst_port", "protocol", "timestamp"]
