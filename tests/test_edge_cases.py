"""Hand-built rows pinning the definitions' edge cases (all rows here are made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from labelflow.operators import captures, flow_audit, flow_stats, labels, quality
from labelflow.operators.biflows import flow_bulk, flow_packets

PHASES = "run_id string, phase_no int, label string, start_us bigint, end_us bigint"
RULE = ("struct<switch_id:string,table_id:int,duration_sec:bigint,duration_nsec:bigint,priority:int,"
        "idle_timeout:int,hard_timeout:int,flags:int,cookie:decimal(20,0),packet_count:bigint,byte_count:bigint,"
        "match:string,instructions:string,actions:string>")


def test_shared_boundary_goes_to_later_phase(spark):
    phases = spark.createDataFrame([("r", 1, "normal", 0, 100), ("r", 2, "syn_flood", 100, None)], PHASES)
    rows = spark.createDataFrame([("r", 50), ("r", 100), ("r", 10**9), ("r", -1), ("other", 5), ("r", None)],
                                 "run_id string, t long")
    got = labels.label_by_timeline(rows, phases, F.col("t")).collect()
    assert sorted((r["run_id"], r["t"] if r["t"] is not None else -99, r["Label_multi"]) for r in got) == sorted([
        ("r", 50, "normal"), ("r", 100, "syn_flood"), ("r", 10**9, "syn_flood"), ("r", -1, "unknown"),
        ("other", 5, "unknown"), ("r", -99, "unknown")])


def test_build_timeline_ignores_stored_ends(spark):
    phases = spark.createDataFrame([("r", 2, "b", 10, 999), ("r", 1, "a", 0, 3), ("s", 1, "a", 7, None)], PHASES)
    got = {(r["run_id"], r["phase_no"]): r["end_us"] for r in labels.build_timeline(phases).collect()}
    assert got == {("r", 1): 10, ("r", 2): None, ("s", 1): None}


def test_empty_poll_streak_resets(spark):
    empty, full = [], [{"switch_id": "1", "packet_count": 1, "byte_count": 1, "match": "m"}]
    polls = [("r", i * 500_000, full if i in (0, 40) else (None if i == 5 else empty)) for i in range(100)]
    df = spark.createDataFrame(polls, f"run_id string, ts_us long, flows array<{RULE}>")
    phases = spark.createDataFrame([("r", 1, "normal", 0, None)], PHASES)
    got = sorted((r["streak"], r["ts_us"]) for r in flow_stats.empty_poll_streaks(df, phases).collect())
    # polls 1..39 are empty (poll 5 has no list at all), 41..99 are empty
    assert got == [(30, 30 * 500_000), (30, 70 * 500_000)]


def test_poll_placeholder_rows_and_rates(spark):
    rule = {"switch_id": "1", "packet_count": 10, "byte_count": 1000, "duration_sec": 2, "duration_nsec": 500_000_000,
            "match": "OFPMatch(oxm_fields={'in_port': 3, 'eth_src': 'aa:bb:cc:dd:ee:ff', 'eth_dst': '11:22:33:44:55:66'})",
            "instructions": "[OFPActionOutput(port=7)]"}
    reversed_match = dict(rule, match="OFPMatch(oxm_fields={'eth_dst': '11:22:33:44:55:66', 'in_port': 3, 'eth_src': 'aa:bb:cc:dd:ee:ff'})",
                          packet_count=0, duration_sec=0, duration_nsec=0)
    df = spark.createDataFrame([("r", 1_000_000, [rule, reversed_match]), ("r", 2_000_000, [])],
                               f"run_id string, ts_us long, flows array<{RULE}>")
    phases = spark.createDataFrame([("r", 1, "normal", 0, None)], PHASES)
    got = sorted(flow_stats.build_flow_stats_dataset(df, phases).collect(), key=lambda r: (r["timestamp"], r["packet_count"]))
    assert len(got) == 3
    a, b, placeholder = got[1], got[0], got[2]
    assert (a["in_port"], a["eth_src"], a["eth_dst"], a["out_port"]) == (3, "aa:bb:cc:dd:ee:ff", "11:22:33:44:55:66", 7)
    assert a["avg_pkt_size"] == 100.0 and a["pkt_rate"] == pytest.approx(4.0) and a["byte_rate"] == pytest.approx(400.0)
    assert (b["in_port"], b["eth_src"], b["eth_dst"]) == (None, None, None)
    assert (b["avg_pkt_size"], b["pkt_rate"], b["byte_rate"]) == (0.0, 0.0, 0.0)
    assert placeholder["switch_id"] is None and placeholder["packet_count"] == 0 and placeholder["Label_binary"] == 0


def test_inter_arrival_example(spark):
    frames = spark.createDataFrame([("r", "f", 1, 0), ("r", "f", 2, 1_000_000), ("r", "f", 3, 4_000_000),
                                    ("r", "g", 1, 5)], "run_id string, source_file string, frame_no long, ts_us long")
    got = {r["source_file"]: r for r in captures.inter_arrival_stats(frames).collect()}
    f = got["f"]
    assert (f["frames"], f["mean_s"], f["median_s"], f["std_s"]) == (3, 2.0, 2.0, 1.0)
    assert (got["g"]["frames"], got["g"]["mean_s"], got["g"]["median_s"], got["g"]["std_s"]) == (1, 0.0, 0.0, 0.0)


def _udp_frame(src, dst, sport, dport, payload):
    """An Ethernet + IPv4 + UDP frame (made up for the test)."""
    ip_total = 20 + 8 + payload
    ip = bytes([0x45, 0, ip_total >> 8, ip_total & 255, 0, 1, 0, 0, 64, 17, 0, 0]) + bytes(src) + bytes(dst)
    udp = bytes([sport >> 8, sport & 255, dport >> 8, dport & 255, (8 + payload) >> 8, (8 + payload) & 255, 0, 0])
    return bytes(12) + b"\x08\x00" + ip + udp + bytes(payload)


def test_bulk_example(spark):
    a, b = [10, 0, 0, 1], [10, 0, 0, 2]
    times = [0, 500_000, 1_000_000, 2_000_000]
    rows = [("r", "udp_flood.pcap", i + 1, t, 1, _udp_frame(a, b, 5000, 53, 100)) for i, t in enumerate(times)]
    frames = spark.createDataFrame(rows, "run_id string, source_file string, frame_no long, ts_us long, link_type int, frame binary")
    got = flow_bulk(flow_packets(frames)).collect()
    assert len(got) == 1
    g = got[0]
    assert (g["fwd_byts_b_avg"], g["fwd_pkts_b_avg"], g["fwd_blk_rate_avg"]) == (400.0, 4.0, 200.0)
    assert (g["bwd_byts_b_avg"], g["bwd_pkts_b_avg"], g["bwd_blk_rate_avg"]) == (0.0, 0.0, 0.0)


def test_health_imbalance_threshold(spark):
    def health(n_big):
        rows = [("normal", 6)] * n_big + [("syn_flood", 6)] * 10
        return flow_audit.dataset_health(spark.createDataFrame(rows, "Label_multi string, protocol int")).first()
    assert "class_imbalance" not in health(100)["issues"]
    assert "class_imbalance" in health(101)["issues"]


def test_common_labels_example(spark):
    def table(labels_):
        return spark.createDataFrame([(x,) for x in labels_], "Label_multi string")
    got = quality.common_labels({"p": table(["a", "b", "c", None, "unknown"]), "f": table(["a", "b"]),
                                 "b": table(["a", "b", "d"])}).first()
    assert (got["common"], got["common_count"], got["first_count"], got["score"]) == (["a", "b"], 2, 3, 0.67)


def test_cardinality_classes(spark):
    n = 200
    cols = {"c1": 1, "c4": 4, "c5": 5, "c10": 10, "c180": 180, "c181": 181}
    rows = [tuple(i % k for k in cols.values()) for i in range(n)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} int" for c in cols))
    got = {r["column"]: r["cardinality"] for r in quality.cardinality_profile({"t": df}).collect()}
    assert got == {"c1": "constant", "c4": "low", "c5": "near_constant", "c10": "unclassified",
                   "c180": "unclassified", "c181": "high"}


def test_label_codes_and_allow_list(spark):
    from labelflow.schemas import LABEL_CODES
    df = spark.createDataFrame([("normal",), ("ad_slow",), ("unknown",), (None,)], "Label_multi string")
    coded = df.select("Label_multi", labels.label_code(F.col("Label_multi"), LABEL_CODES).alias("code"),
                      labels.binary_label(F.col("Label_multi")).alias("b")).collect()
    assert {(r["Label_multi"], r["code"], r["b"]) for r in coded} == {
        ("normal", 0, 0), ("ad_slow", 6, 1), ("unknown", None, 1), (None, None, None)}
    kept = [r["Label_multi"] for r in labels.keep_valid_labels(df).collect()]
    dropped = sorted(r["Label_multi"] or "" for r in labels.drop_labels(df).collect())
    assert kept == ["normal"] and dropped == ["", "ad_slow", "normal"]
