"""Jobs without a reference statement: invariants, round trips and plain-Python versions."""

import math
import os
import re
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from labelflow.operators import clean, leakage
from labelflow.plans import jobs
from labelflow.session import scratch_path
from labelflow.sources import files
from labelflow.sources.tables import load_table
from tests.brute import decode
from tests.support import data_dir

IDENTIFIERS = ["timestamp", "ip_src", "ip_dst", "src_port", "dst_port", "udp_sport", "udp_dport", "tcp_seq",
               "tcp_ack", "icmp_id", "icmp_seq", "ip_id"]


def _stored_rows(folder, name):
    """Rows of a table in stored order, read without Spark."""
    return pq.read_table(os.path.join(data_dir(folder), f"{name}.parquet")).to_pylist()


def _parse(s):
    if s is None:
        return None
    s = s.strip(" ")
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", s):
        whole, _, frac = s.lstrip("+-").partition(".")
        v = int(whole or 0) * 10**6 + int((frac + "000000")[:6])
        return -v if s.startswith("-") else v
    for pat in (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?", r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?"):
        if re.fullmatch(pat, s):
            base, _, frac = s.replace("T", " ").partition(".")
            try:
                dt = datetime.strptime(base, "%Y-%m-%d %H:%M:%S").replace(tzinfo=timezone.utc)
            except ValueError:
                return None
            return int(dt.timestamp()) * 10**6 + int((frac + "000000")[:6])
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_normalize_timestamps(spark, folder):
    rows = _stored_rows(folder, "biflow_records")
    exp = {i + 1: _parse(r["timestamp"]) for i, r in enumerate(rows)}
    exp = {k: v for k, v in exp.items() if v is not None}
    got = {r["row_no"]: r["ts_us"] for r in jobs.normalize_timestamps(spark, data_dir(folder)).collect()}
    assert got == exp


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_header_anomalies(spark, folder):
    rows = _stored_rows(folder, "packet_records")
    got = {r["row_no"]: r for r in jobs.header_anomalies(spark, data_dir(folder)).collect()}
    n = 0
    for i, r in enumerate(rows, 1):
        proto = r["transport_protocol"]
        if proto not in ("TCP", "UDP"):
            assert i not in got
            continue
        n += 1
        flags = r["tcp_flags"] or ""
        if proto == "TCP":
            checks = [("seq_zero_without_syn", r["tcp_seq"] == 0 and "S" not in flags),
                      ("zero_window", r["tcp_window"] == 0),
                      ("synack_zero_ack", "S" in flags and "A" in flags and r["tcp_ack"] == 0),
                      ("syn_without_options", "S" in flags and r["tcp_options_len"] == 0)]
            pen = 0.2
        else:
            checks = [("equal_ports", r["udp_sport"] is not None and r["udp_sport"] == r["udp_dport"]),
                      ("empty_service_payload", r["udp_len"] == 8 and r["udp_dport"] in (53, 67, 123, 161)),
                      ("oversize_payload", r["udp_len"] is not None and r["udp_len"] - 8 > 1472)]
            pen = 0.25
        issues = [name for name, hit in checks if hit]
        g = got[i]
        assert g["issues"] == issues and g["valid"] == (not issues)
        assert g["score"] == pytest.approx(max(0.0, 1 - pen * len(issues)))
    assert n == len(got)


def test_tcp_issues(spark):
    folder = "odd"
    frames = sorted(_stored_rows(folder, "capture_frames"), key=lambda f: (f["run_id"], f["source_file"], f["frame_no"]))
    exp = {}
    seen = set()
    for f in frames:
        k = (f["run_id"], f["source_file"])
        e = exp.setdefault(k, [0, 0, 0])
        d = decode(f["frame"], f["link_type"])
        if d["transport_protocol"] != "TCP":
            continue
        e[0] += 1
        if (d["bits"] or 0) & 4:
            e[1] += 1
        seg = (k, d["ip_src"], d["ip_dst"], d["src_port"], d["dst_port"], d["tcp_seq"], d["payload_len"])
        if seg in seen:
            e[2] += 1
        seen.add(seg)
    got = {(r["run_id"], r["source_file"]): [r["tcp_packets"], r["rst_packets"], r["retransmissions"]]
           for r in jobs.tcp_issues(spark, data_dir(folder)).collect()}
    assert got == exp


def test_encode_features(spark):
    rows = _stored_rows("odd", "packet_records")
    strings = ["eth_type", "ip_flags", "tcp_flags", "transport_protocol"]
    ranks = {c: {v: i for i, v in enumerate(sorted({r[c] if r[c] is not None else "nan" for r in rows}))} for c in strings}
    got = {r["row_no"]: r for r in jobs.encode_features(spark, data_dir("odd")).collect()}
    assert len(got) == len(rows)
    for i, r in enumerate(rows, 1):
        g = got[i]
        for c, v in g.asDict().items():
            if c == "row_no":
                continue
            if c in strings:
                assert v == ranks[c][r[c] if r[c] is not None else "nan"]
            elif c in ("Label_multi", "Label_binary"):
                assert v == r[c]
            else:
                x = r[c]
                assert v == (0 if x is None or (isinstance(x, float) and math.isnan(x)) else x)
        assert not set(IDENTIFIERS) & set(g.asDict())


def test_stratified_split_exact_and_repeatable(spark):
    path = data_dir("odd")
    a = jobs.stratified_split(spark, path)
    rows = a.collect()
    per = {}
    for r in rows:
        per.setdefault(r["label"], []).append(r["split"])
    for label, splits in per.items():
        assert splits.count("test") == math.floor(0.3 * len(splits) + 0.5)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r["row_no"]: r["split"] for r in jobs.stratified_split(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert b == {r["row_no"]: r["split"] for r in rows}
    other = {r["row_no"]: r["split"] for r in jobs.stratified_split(spark, path, seed=7).collect()}
    assert other != b


def test_probe_tree_reports(spark):
    path = data_dir("sf0.01")
    probe = jobs.Probe(spark, jobs._packets_with_row_no(spark, path), "Label_binary")
    preds = probe.predictions.collect()
    split = {r["row_no"]: r for r in jobs.stratified_split(spark, path).collect()}
    assert all(split[r["row_no"]]["split"] == "test" and split[r["row_no"]]["label"] == r["actual"] for r in preds)
    imps = [r["importance"] for r in probe.importances.collect()]
    assert sum(imps) == pytest.approx(1.0) or sum(imps) == 0
    assert probe.rules.strip()
    cm = leakage.confusion_matrix(probe.predictions).collect()
    assert sum(r["rows"] for r in cm) == len(preds)
    report = {r["class"]: r for r in leakage.classification_report(leakage.confusion_matrix(probe.predictions)).collect()}
    correct = sum(r["rows"] for r in cm if r["actual"] == r["prediction"])
    assert report["accuracy"]["precision"] == pytest.approx(correct / len(preds))
    risk = leakage.rank_feature_risk(probe.importances).collect()
    assert [r["rank"] for r in risk] == list(range(1, len(risk) + 1))
    for r in risk:
        i = r["importance"]
        assert r["risk"] == ("CRITICAL" if i > 0.8 else "HIGH" if i > 0.5 else "MEDIUM" if i > 0.2 else "LOW" if i > 0.05 else "MINIMAL")


def test_planted_leak_is_critical(spark):
    """A column that copies the label ranks first and the table is graded CRITICAL."""
    path = data_dir("sf0.01")
    table = jobs._packets_with_row_no(spark, path).withColumn("leak", F.col("Label_binary") * 7 + 3)
    probe = jobs.Probe(spark, table, "Label_binary")
    top = leakage.rank_feature_risk(probe.importances).orderBy("rank").first()
    assert top["feature"] == "leak" and top["risk"] == "CRITICAL"
    decisions = {r["feature"]: r for r in leakage.prune_decisions(probe.importances).collect()}
    assert decisions["leak"]["decision"] == "must_drop"
    assert "leak" not in leakage.drop_leaky(table, leakage.prune_decisions(probe.importances)).columns


def test_clean_twice_and_backup(spark):
    path = data_dir("odd")
    table_dir = os.path.join(scratch_path(spark, "test-clean"), "packet_records")
    clean.store_table(load_table(spark, path, "packet_records"), table_dir)
    dry = clean.clean_stored_table(spark, table_dir, "packet_records", dry_run=True).first()
    assert files.list_names(spark, table_dir) == ["v=0001"]
    first = clean.clean_stored_table(spark, table_dir, "packet_records").first()
    assert first.asDict() == dry.asDict() and first["changed"]
    second = clean.clean_stored_table(spark, table_dir, "packet_records").first()
    assert (second["duplicates"], second["unknown_rows"], second["changed"]) == (0, 0, False)
    assert files.list_names(spark, table_dir) == ["v=0001", "v=0002"]
    assert spark.read.parquet(os.path.join(table_dir, "v=0001")).count() == first["rows_before"]


def test_export_chunked_round_trip(spark):
    path = data_dir("odd")
    df = load_table(spark, path, "flow_stat_rows")
    out = scratch_path(spark, "test-export")
    manifest = clean.export_chunked(df, "flow_stat_rows", out, max_mb=0.3).orderBy("chunk_no").collect()
    assert len(manifest) > 1 and all(r["rows"] > 0 for r in manifest)
    names = files.list_names(spark, out)
    assert "flow_stat_rows_chunks.txt" in names
    back = None
    for r in manifest:
        f = os.path.join(out, r["file_name"])
        assert os.path.getsize(f) <= 0.3 * 2**20
        with open(f) as fh:
            assert fh.readline().strip() == ",".join(df.columns)
        part = spark.read.option("header", "true").schema(df.schema).csv(f)
        assert part.count() == r["rows"]
        back = part if back is None else back.unionByName(part)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_read_timeline_round_trip(spark):
    from labelflow.sources.files import read_timeline_csv
    path = data_dir("odd")
    phases = load_table(spark, path, "run_phases").collect()
    root = scratch_path(spark, "test-timelines")
    for run in {p["run_id"] for p in phases}:
        rows = sorted((p for p in phases if p["run_id"] == run), key=lambda p: p["phase_no"])
        os.makedirs(os.path.join(root, run))
        with open(os.path.join(root, run, "timeline.csv"), "w") as fh:
            fh.write("start_time,end_time,label\n")
            for p in rows:
                end = "" if p["end_us"] is None else f"{p['end_us'] / 1e6:.6f}"
                fh.write(f"{p['start_us'] / 1e6:.6f},{end},{p['label']}\n")
    got = {(r["run_id"], r["line_no"]): (r["start_us"], r["end_us"], r["label"])
           for r in read_timeline_csv(spark, os.path.join(root, "*", "timeline.csv")).collect()}
    exp = {}
    for run in {p["run_id"] for p in phases}:
        rows = sorted((p for p in phases if p["run_id"] == run), key=lambda p: p["phase_no"])
        for i, p in enumerate(rows, 1):
            exp[(run, i)] = (p["start_us"], p["end_us"], p["label"].strip(" "))
    assert got == exp


def test_approximate_profiles_within_bounds(spark):
    path = data_dir("odd")
    exact = {(r["dataset"], r["column"]): r for r in jobs.cardinality_profile(spark, path).collect()}
    for r in jobs.cardinality_profile_approx(spark, path).collect():
        e = exact[(r["dataset"], r["column"])]
        assert r["rows"] == e["rows"]
        if e["distinct"] < 5:
            assert r["distinct"] == e["distinct"]
        else:
            assert abs(r["distinct"] - e["distinct"]) <= 0.05 * e["distinct"]
    ex = {(r["run_id"], r["source_file"]): r for r in jobs.inter_arrival_stats(spark, path).collect()}
    frames = _stored_rows("odd", "capture_frames")
    gaps = {}
    for k in ex:
        fs = sorted((f for f in frames if (f["run_id"], f["source_file"]) == k), key=lambda f: f["frame_no"])
        gaps[k] = sorted((b["ts_us"] - a["ts_us"]) / 1e6 for a, b in zip(fs, fs[1:]))
    for r in jobs.inter_arrival_stats_approx(spark, path).collect():
        k = (r["run_id"], r["source_file"])
        e = ex[k]
        assert (r["frames"], r["mean_s"], r["std_s"]) == (e["frames"], pytest.approx(e["mean_s"]), pytest.approx(e["std_s"]))
        g = gaps[k]
        if g:
            true_rank = (len(g) - 1) / 2
            ranks = [i for i, v in enumerate(g) if v == r["median_s"]]
            assert ranks and min(abs(i - true_rank) for i in ranks) <= 0.01 * len(g) + 1


def test_combine_skips_existing_output(spark):
    path = data_dir("odd")
    out = scratch_path(spark, "test-combine")
    first = clean.write_combined(clean.combine_runs(load_table(spark, path, "flow_stat_rows")), out, "flow_stat_rows")
    n = first.count()
    again = clean.write_combined(clean.combine_runs(load_table(spark, path, "packet_records")), out, "flow_stat_rows")
    assert again.count() == n
    header = [x for x in files.list_names(spark, os.path.join(out, "flow_stat_rows_csv")) if x.endswith(".csv")]
    with open(os.path.join(out, "flow_stat_rows_csv", header[0])) as fh:
        assert fh.readline().strip() == ",".join(first.columns)


def test_leakage_validation_encodes_a_table_once_for_all_targets(spark, tmp_path, monkeypatch):
    rows = [("010126-1", i % 7, "tcp" if i % 2 else "udp", "attack" if i % 2 else "normal", i % 2) for i in range(60)]
    spark.createDataFrame(rows, "run_id string, size int, protocol string, Label_multi string, Label_binary int").write.parquet(str(tmp_path / "t"))
    encode, calls = leakage.encode_for_probe, []
    monkeypatch.setattr(leakage, "encode_for_probe", lambda df: calls.append(1) or encode(df))
    monkeypatch.setattr(jobs, "_imported", lambda spark, base_dir: {"t": spark.read.parquet(f"{base_dir}/t")})
    found = {(r.target, r.accuracy, r.top_feature) for r in jobs.leakage_validation(spark, str(tmp_path)).collect()}
    assert found == {("Label_binary", 1.0, "protocol"), ("Label_multi", 1.0, "protocol")} and len(calls) == 1


def test_stored_probe_is_reused(spark):
    path = data_dir("sf0.001")
    first = jobs._packet_probe(spark, path)
    again = jobs._packet_probe(spark, path)
    assert first.root == again.root
    assert sorted(map(tuple, first.predictions.collect())) == sorted(map(tuple, again.predictions.collect()))
    assert first.rules.strip() and sum(r["importance"] for r in first.importances.collect()) == pytest.approx(1.0)


def test_run_scorecard_agrees_with_its_parts(spark):
    path = data_dir("odd")
    card = {r["run_id"]: r for r in jobs.run_scorecard(spark, path).collect()}
    runs = set()
    for name in ["capture_frames", "flow_polls", "packet_records", "flow_stat_rows", "biflow_records"]:
        runs |= {r[0] for r in load_table(spark, path, name).select("run_id").distinct().collect() if r[0] is not None}
    assert set(card) == runs
    for r in jobs.labelling_yield(spark, path).groupBy("run_id").agg(F.sum("processed").alias("p"), F.sum("kept").alias("k")).collect():
        assert (card[r["run_id"]]["frames"], card[r["run_id"]]["kept_frames"]) == (r["p"], r["k"])
    for r in jobs.poll_health(spark, path).collect():
        assert card[r["run_id"]]["polls"] == r["polls"]
    for r in jobs.alignment_score_by_run(spark, path).collect():
        assert card[r["run_id"]]["alignment_grade"] == r["grade"]
    shifts = jobs.label_shift_by_run(spark, path).groupBy("run_id").agg(F.max(F.abs("shift_pct")).alias("m")).collect()
    for r in shifts:
        assert card[r["run_id"]]["max_class_shift_pct"] == pytest.approx(r["m"])


def test_publish_writes_one_folder_per_run(spark):
    path = data_dir("odd")
    out = scratch_path(spark, "test-publish")
    yields = jobs.publish_packet_dataset(spark, path, out)
    stats = jobs.publish_flow_stats_dataset(spark, path, out)
    packets = spark.read.parquet(os.path.join(out, "packets"))
    assert packets.count() == jobs.build_packet_dataset(spark, path).count()
    runs = {n.split("=", 1)[1] for n in files.list_names(spark, os.path.join(out, "packets")) if n.startswith("run_id=")}
    assert runs == {r[0] for r in packets.select("run_id").distinct().collect()}
    assert yields.count() == jobs.labelling_yield(spark, path).count()
    assert spark.read.parquet(os.path.join(out, "flow_stats")).count() == jobs.build_flow_stats_dataset(spark, path).count()
    assert stats.count() == jobs.poll_health(spark, path).count()


def test_command_line_runs_a_job(spark, tmp_path, capsys):
    from labelflow.__main__ import main
    assert main(["--list"]) == 0
    assert "build_packet_dataset" in capsys.readouterr().out
    out = str(tmp_path / "classes")
    assert main(["class_distribution", data_dir("odd"), out, "--format", "csv"]) == 0
    back = spark.read.option("header", "true").csv(out)
    assert back.count() == jobs.class_distribution(spark, data_dir("odd")).count()


def test_biflow_parity_matches_both_sides(spark):
    from labelflow.operators import biflows, flow_audit
    path = data_dir("sf0.001")
    got = {r["label"]: r for r in jobs.biflow_parity(spark, path).collect()}
    built = {r["label"]: r for r in flow_audit.flow_characteristics(
        biflows.build_biflow_dataset(load_table(spark, path, "capture_frames"))).collect()}
    imported = {r["label"]: r for r in jobs.flow_characteristics(spark, path).collect()}
    assert set(got) == set(built) | set(imported)
    for label, r in got.items():
        assert r["built_flows"] == (built[label]["flows"] if label in built else 0)
        assert r["imported_flows"] == (imported[label]["flows"] if label in imported else 0)
        if label in built and label in imported:
            assert r["median_duration_diff"] == pytest.approx(
                built[label]["median_duration"] - imported[label]["median_duration"])
