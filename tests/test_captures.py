"""Capture jobs against plain-Python versions written from their definitions."""

import math

import pytest

from labelflow.plans import jobs
from labelflow.sources.tables import load_table
from tests import brute
from tests.support import data_dir

KEY = ["run_id", "source_file", "frame_no"]


def _frames(spark, folder):
    return [r.asDict() for r in load_table(spark, data_dir(folder), "capture_frames").collect()]


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_packet_features_match_byte_level_decoding(spark, folder):
    frames = {tuple(f[k] for k in KEY): f for f in _frames(spark, folder)}
    got = jobs.packet_features(spark, data_dir(folder)).collect()
    assert len(got) == len(frames)
    for r in got:
        f = frames[tuple(r[k] for k in KEY)]
        exp = brute.decode(bytes(f["frame"]), f["link_type"])
        exp["timestamp"] = f["ts_us"] / 1e6
        for c in r.asDict():
            if c in KEY:
                continue
            assert _same(r[c], exp[c]), (c, r[c], exp[c], tuple(r[k] for k in KEY))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_packet_dataset_labels_and_yield(spark, folder):
    path = data_dir(folder)
    frames = _frames(spark, folder)
    phases = [r.asDict() for r in load_table(spark, path, "run_phases").collect()]
    kept, yields = brute.packet_dataset(frames, phases)
    got = {tuple(r[k] for k in KEY): (r["Label_multi"], r["Label_binary"])
           for r in jobs.build_packet_dataset(spark, path).collect()}
    assert got == {k: (v, 0 if v == "normal" else 1) for k, v in kept.items()}
    y = {(r["run_id"], r["source_file"]): r for r in jobs.labelling_yield(spark, path).collect()}
    assert set(y) == set(yields)
    for k, (processed, n_kept, fallback) in yields.items():
        r = y[k]
        assert (r["processed"], r["kept"], r["discarded"], r["fallback"]) == (processed, n_kept, processed - n_kept, fallback)
        assert r["status"] == ("success" if n_kept > 0 else "empty")


FEATURE_JOBS = ["flow_volume_features", "flow_size_features", "flow_iat_features", "flow_flag_features",
                "flow_activity_features", "flow_bulk_features", "flow_subflow_features"]
FLOW_KEY = ["run_id", "source_file", "src_ip", "src_port", "dst_ip", "dst_port", "protocol", "timestamp"]
OPEN = {"totlen_fwd_pkts", "totlen_bwd_pkts", "flow_byts_s", "subflow_fwd_byts", "subflow_bwd_byts"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_flow_features_match_plain_assembly(spark, folder):
    path = data_dir(folder)
    exp = {tuple(f[k] for k in FLOW_KEY): f for f in brute.flows(_frames(spark, folder))}
    got = {tuple(r[k] for k in FLOW_KEY): r for r in jobs.assemble_flows(spark, path).collect()}
    assert set(got) == set(exp)
    for k, r in got.items():
        assert r["packets"] == exp[k]["packets"]
    for name in FEATURE_JOBS:
        for r in getattr(jobs, name)(spark, path).collect():
            e = exp[tuple(r[k] for k in FLOW_KEY)]
            for c, v in r.asDict().items():
                if c in FLOW_KEY or c in OPEN:
                    continue
                assert _same(float(v), float(e[c])), (name, c, v, e[c])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_basic_packet_layout(spark, folder):
    path = data_dir(folder)
    phases = [r.asDict() for r in load_table(spark, path, "run_phases").collect()]
    by_run = {}
    for p in phases:
        by_run.setdefault(p["run_id"], []).append(p)
    frames = {tuple(f[k] for k in KEY): f for f in _frames(spark, folder) if f["ts_us"] != 0}
    got = jobs.build_packet_dataset_basic(spark, path).collect()
    assert len(got) == len(frames)
    for r in got:
        f = frames[tuple(r[k] for k in KEY)]
        d = brute.decode(bytes(f["frame"]), f["link_type"])
        label = brute.label_at(by_run.get(f["run_id"], []), f["ts_us"])
        exp = dict(d, timestamp=f["ts_us"] / 1e6, Label_multi=label,
                   Label_binary=0 if label in ("normal", "unknown") else 1,
                   src_port=d["src_port"] if d["src_port"] is not None else d["udp_sport"],
                   dst_port=d["dst_port"] if d["dst_port"] is not None else d["udp_dport"])
        for c, v in r.asDict().items():
            if c not in KEY:
                assert _same(v, exp[c]), (c, v, exp[c])
