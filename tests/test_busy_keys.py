"""One conversation that fills a minute is worked on in several blocks, with the same features."""

import random
import struct

import pytest
from pyspark.sql import functions as F
from labelflow.operators.biflows import biflow_features, flow_packets
from labelflow.operators.sequences import even_blocks, ordered_scan
from tests import brute

CLIENT, SERVER = (bytes([192, 168, 0, 1]), 40000), (bytes([192, 168, 0, 2]), 443)


def _frame(source, target, flags, payload):
    """An Ethernet frame with one TCP segment, made up for this test."""
    tcp = struct.pack(">HHIIBBHHH", source[1], target[1], 1, 1, 5 << 4, flags, 1000 + payload, 0, 0)
    ip = struct.pack(">BBHHHBBH4s4s", 0x45, 0, 40 + payload, 0, 0, 64, 6, 0, source[0], target[0])
    return bytes(12) + b"\x08\x00" + ip + tcp + bytes(payload)


@pytest.fixture()
def small_blocks(spark):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


def test_busy_minute_keeps_its_flow_features(spark, small_blocks):
    draw = random.Random(3)
    rows, now = [], 1_700_000_000_000_000
    for number in range(3000):
        now += draw.choice([100, 2_000, 9_000]) if number % 1000 else 130_000_000 if number == 2000 else 6_000_000
        ends = (CLIENT, SERVER) if draw.random() < 0.6 else (SERVER, CLIENT)
        rows.append(("010124-1", "normal.pcap", number + 1, now, 1,
                     bytearray(_frame(*ends, draw.choice([2, 16, 24]), draw.choice([0, 0, 10, 900])))))
    frames = spark.createDataFrame(rows, "run_id string, source_file string, frame_no long, ts_us long, link_type int, frame binary")
    expected = {f["timestamp"]: f for f in brute.flows(
        [{**r.asDict(), "frame": bytes(r.frame)} for r in frames.collect()])}
    found = {r.timestamp: r.asDict() for r in biflow_features(frames).collect()}
    assert len(found) == 2 and set(found) == set(expected)
    for start, flow in found.items():
        shared = set(flow) & set(expected[start]) - {"run_id", "source_file", "src_ip", "dst_ip"}
        assert len(shared) > 30
        for name in shared:
            assert float(flow[name]) == pytest.approx(float(expected[start][name]), rel=1e-6, abs=1e-6), name


def test_rows_of_a_busy_key_spread_over_blocks(spark, small_blocks):
    rows = spark.range(8000).select(F.when(F.col("id") % 10 > 0, "busy").otherwise(F.col("id").cast("string")).alias("k"),
                                    F.col("id").alias("ts_us"), F.col("id").alias("frame_no"))
    cut = even_blocks(rows, ["k"])
    sizes = [r["count"] for r in cut.where("k = 'busy'").groupBy("block").count().collect()]
    assert len(sizes) >= 5 and max(sizes) < 7200 / 3
    scanned = ordered_scan(cut, ["k"], block_col="block", lags={"before": F.col("ts_us")}, sums={"place": F.lit(1)})
    wrong = scanned.where("k = 'busy'").where(
        "place != ts_us - int(ts_us / 10) or before >= ts_us or ts_us - before > 2")
    assert wrong.count() == 0


def test_only_keys_cut_between_blocks_hand_values_on(spark, small_blocks):
    """Keys with missing parts are keys too, whether they are cut or lie in one block."""
    rows = spark.range(6000).select(
        F.when(F.col("id") % 3 > 0, F.lit("a")).alias("k"), F.when(F.col("id") % 2 > 0, F.col("id") % 500).alias("n"),
        F.col("id").alias("ts_us"), F.col("id").alias("frame_no"))
    cut = even_blocks(rows, ["k", "n"])
    blocks = {(r.k, r.n): r.blocks for r in cut.groupBy("k", "n").agg(F.collect_set("block").alias("blocks")).collect()}
    assert len(blocks[None, None]) > 1 and len(blocks["a", None]) > 1
    assert all((found == [0]) == (len(found) == 1) for found in blocks.values()) and sum(found == [0] for found in blocks.values()) > 400
    scanned = ordered_scan(cut, ["k", "n"], block_col="block", lags={"before": F.col("ts_us")},
                           carries={"first": (F.col("ts_us"), True)}, sums={"place": F.lit(1)})
    assert scanned._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin") == 0
    expected = {}
    for r in sorted(rows.collect(), key=lambda r: r.ts_us):
        expected.setdefault((r.k, r.n), []).append(r.ts_us)
    found = scanned.collect()
    assert len(found) == 6000
    for r in found:
        times = expected[r.k, r.n]
        assert times[r.place - 1] == r.first == r.ts_us
        assert r.has_prev == (r.place > 1) and r.before == (times[r.place - 2] if r.place > 1 else None)


def test_second_scan_finds_the_rows_in_place(spark, small_blocks):
    rows = spark.range(4000).select((F.col("id") % 7).alias("k"), F.col("id").alias("ts_us"), F.col("id").alias("frame_no"))
    once = ordered_scan(even_blocks(rows, ["k"]), ["k"], block_col="block", lags={"before": F.col("ts_us")})
    starts = F.coalesce(F.col("ts_us") - F.col("before") > 7, F.lit(True)).cast("int")
    twice = ordered_scan(once.drop("has_prev"), ["k"], block_col="block", sums={"starts": starts})
    assert twice.where("starts != 1").count() == 0 and twice.count() == 4000
    # All rows move once, and those of cut keys once more to find what their blocks hand on.
    assert twice._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_COL") == 2
