"""Column layouts of the tables the pipeline reads and writes, and label lists."""

# The 32 columns of the packet table, in the order the exporter writes them.
PACKET_COLUMNS = [
    "timestamp", "eth_type", "ip_src", "ip_dst", "ip_proto", "ip_ttl", "ip_id", "ip_flags",
    "ip_len", "ip_tos", "ip_version", "ip_frag_offset", "src_port", "dst_port", "tcp_flags",
    "tcp_seq", "tcp_ack", "tcp_window", "tcp_urgent", "udp_sport", "udp_dport", "udp_len",
    "udp_checksum", "icmp_type", "icmp_code", "icmp_id", "icmp_seq", "packet_length",
    "transport_protocol", "tcp_options_len", "Label_multi", "Label_binary",
]

# The 30 header features decoded from a frame (packet columns without labels).
PACKET_FEATURES = PACKET_COLUMNS[:-2]

# The 15-column basic packet layout.
PACKET_BASIC_COLUMNS = [
    "timestamp", "packet_length", "eth_type", "ip_src", "ip_dst", "ip_proto", "ip_ttl", "ip_id",
    "ip_flags", "ip_len", "src_port", "dst_port", "tcp_flags", "Label_multi", "Label_binary",
]

# The 18 columns of the flow-statistics table.
FLOW_STAT_COLUMNS = [
    "timestamp", "switch_id", "table_id", "cookie", "priority", "in_port", "eth_src", "eth_dst",
    "out_port", "packet_count", "byte_count", "duration_sec", "duration_nsec", "avg_pkt_size",
    "pkt_rate", "byte_rate", "Label_multi", "Label_binary",
]

# The 82 two-way flow features in the flow meter's published order.
BIFLOW_FEATURES = [
    "src_ip", "dst_ip", "src_port", "dst_port", "protocol", "timestamp", "flow_duration",
    "flow_byts_s", "flow_pkts_s", "fwd_pkts_s", "bwd_pkts_s", "tot_fwd_pkts", "tot_bwd_pkts",
    "totlen_fwd_pkts", "totlen_bwd_pkts", "fwd_pkt_len_max", "fwd_pkt_len_min",
    "fwd_pkt_len_mean", "fwd_pkt_len_std", "bwd_pkt_len_max", "bwd_pkt_len_min",
    "bwd_pkt_len_mean", "bwd_pkt_len_std", "pkt_len_max", "pkt_len_min", "pkt_len_mean",
    "pkt_len_std", "pkt_len_var", "fwd_header_len", "bwd_header_len", "fwd_seg_size_min",
    "fwd_act_data_pkts", "flow_iat_mean", "flow_iat_max", "flow_iat_min", "flow_iat_std",
    "fwd_iat_tot", "fwd_iat_max", "fwd_iat_min", "fwd_iat_mean", "fwd_iat_std", "bwd_iat_tot",
    "bwd_iat_max", "bwd_iat_min", "bwd_iat_mean", "bwd_iat_std", "fwd_psh_flags",
    "bwd_psh_flags", "fwd_urg_flags", "bwd_urg_flags", "fin_flag_cnt", "syn_flag_cnt",
    "rst_flag_cnt", "psh_flag_cnt", "ack_flag_cnt", "urg_flag_cnt", "ece_flag_cnt",
    "down_up_ratio", "pkt_size_avg", "init_fwd_win_byts", "init_bwd_win_byts", "active_max",
    "active_min", "active_mean", "active_std", "idle_max", "idle_min", "idle_mean", "idle_std",
    "fwd_byts_b_avg", "fwd_pkts_b_avg", "bwd_byts_b_avg", "bwd_pkts_b_avg", "fwd_blk_rate_avg",
    "bwd_blk_rate_avg", "fwd_seg_size_avg", "bwd_seg_size_avg", "cwr_flag_count",
    "subflow_fwd_pkts", "subflow_bwd_pkts", "subflow_fwd_byts", "subflow_bwd_byts",
]

BIFLOW_COLUMNS = BIFLOW_FEATURES + ["Label_multi", "Label_binary"]

# Key of one assembled two-way flow.
FLOW_KEY = ["run_id", "source_file", "src_ip", "dst_ip", "src_port", "dst_port", "protocol", "timestamp"]

# The label dictionary: class codes 0..6.
LABEL_CODES = {
    "normal": 0, "syn_flood": 1, "udp_flood": 2, "icmp_flood": 3,
    "ad_syn": 4, "ad_udp": 5, "ad_slow": 6,
}

# The four traffic classes the packet pipeline keeps and captures per phase.
TRAFFIC_CLASSES = ["normal", "syn_flood", "udp_flood", "icmp_flood"]

# Labels the cleaners remove.
DROPPED_LABELS = ["unknown", "cooldown"]

# Flood classes and their attack-specific port checks.
FLOOD_CLASSES = ["syn_flood", "udp_flood", "icmp_flood"]
SYN_CLASSES = ["syn_flood", "ad_syn"]
UDP_CLASSES = ["udp_flood", "ad_udp"]

# Identifier columns dropped before probing a table for leakage.
IDENTIFIER_COLUMNS = [
    "timestamp", "ip_src", "ip_dst", "src_port", "dst_port", "udp_sport", "udp_dport",
    "tcp_seq", "tcp_ack", "icmp_id", "icmp_seq", "ip_id",
]

# The imported feature tables and the short source names used in timeline audits.
IMPORTED_TABLES = ["packet_records", "flow_stat_rows", "biflow_records"]
SOURCE_NAMES = {"packet_records": "packet", "flow_stat_rows": "flow", "biflow_records": "biflow"}
