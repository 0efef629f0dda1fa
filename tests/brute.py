"""Plain-Python versions of the capture jobs, written from their definitions, used as test oracles."""

from __future__ import annotations

import statistics

FLAG_LETTERS = "FSRPAUECN"
LINK = {1: (14, 12), 113: (16, 14), 276: (20, 0)}


def _u(b: bytes, off, n):
    if off is None or off < 0 or off + n > len(b):
        return None
    return int.from_bytes(b[off:off + n], "big")


def decode(frame: bytes, link_type: int) -> dict:
    """The 30 header features plus tcp flag bits, transport header and payload lengths."""
    out = {k: None for k in ["eth_type", "ip_src", "ip_dst", "ip_proto", "ip_ttl", "ip_id", "ip_flags", "ip_len",
                             "ip_tos", "ip_version", "ip_frag_offset", "src_port", "dst_port", "tcp_flags",
                             "tcp_seq", "tcp_ack", "tcp_window", "tcp_urgent", "udp_sport", "udp_dport", "udp_len",
                             "udp_checksum", "icmp_type", "icmp_code", "icmp_id", "icmp_seq", "transport_protocol",
                             "tcp_options_len", "bits", "header_len", "payload_len"]}
    out["packet_length"] = len(frame)
    if link_type not in LINK:
        return out
    l, po = LINK[link_type]
    et = _u(frame, po, 2)
    if et is None:
        return out
    out["eth_type"] = "0x%x" % et
    if et != 0x800:
        return out
    vihl = _u(frame, l, 1)
    ff = _u(frame, l + 6, 2)
    proto = _u(frame, l + 9, 1)
    iplen = _u(frame, l + 2, 2)
    out.update(ip_proto=proto, ip_len=iplen, ip_ttl=_u(frame, l + 8, 1), ip_id=_u(frame, l + 4, 2),
               ip_tos=_u(frame, l + 1, 1))
    if l + 16 <= len(frame):
        out["ip_src"] = ".".join(str(x) for x in frame[l + 12:l + 16])
    if l + 20 <= len(frame):
        out["ip_dst"] = ".".join(str(x) for x in frame[l + 16:l + 20])
    if vihl is not None:
        out["ip_version"] = vihl >> 4
    if ff is not None:
        out["ip_flags"] = {2: "DF", 1: "MF", 3: "MF+DF"}.get((ff >> 13) & 3)
        out["ip_frag_offset"] = ff & 8191
    if vihl is None or ff is None or proto is None or (ff & 8191) != 0:
        return out
    t = l + (vihl & 15) * 4
    if proto == 6:
        out["transport_protocol"] = "TCP"
        out.update(src_port=_u(frame, t, 2), dst_port=_u(frame, t + 2, 2), tcp_seq=_u(frame, t + 4, 4),
                   tcp_ack=_u(frame, t + 8, 4), tcp_window=_u(frame, t + 14, 2), tcp_urgent=_u(frame, t + 18, 2))
        fl = _u(frame, t + 12, 2)
        if fl is not None:
            bits = fl & 511
            out["bits"] = bits
            letters = "".join(ch for i, ch in enumerate(FLAG_LETTERS) if bits & (1 << i))
            out["tcp_flags"] = letters or None
            doff = fl >> 12
            out["header_len"] = doff * 4
            end = min(t + doff * 4, len(frame))
            pos, n = t + 20, 0
            while pos < end:
                kind = frame[pos]
                n += 1
                if kind == 0:
                    break
                if kind == 1:
                    pos += 1
                    continue
                ln = frame[pos + 1] if pos + 1 < end else 0
                pos += max(2, ln)
            out["tcp_options_len"] = n
    elif proto == 17:
        out["transport_protocol"] = "UDP"
        out.update(udp_sport=_u(frame, t, 2), udp_dport=_u(frame, t + 2, 2), udp_len=_u(frame, t + 4, 2),
                   udp_checksum=_u(frame, t + 6, 2), header_len=8)
    elif proto == 1:
        out["transport_protocol"] = "ICMP"
        out.update(icmp_type=_u(frame, t, 1), icmp_code=_u(frame, t + 1, 1), icmp_id=_u(frame, t + 4, 2),
                   icmp_seq=_u(frame, t + 6, 2), header_len=8)
    if out["header_len"] is not None and iplen is not None:
        out["payload_len"] = max(0, iplen - (vihl & 15) * 4 - out["header_len"])
    return out


def label_at(phases, t):
    """Label of the highest-numbered phase whose closed interval holds t; 'unknown' if none."""
    best = None
    for p in sorted(phases, key=lambda p: p["phase_no"]):
        if p["start_us"] <= t and (p["end_us"] is None or t <= p["end_us"]):
            best = p["label"]
    return best or "unknown"


CLASSES = ["normal", "syn_flood", "udp_flood", "icmp_flood"]


def packet_dataset(frames, phases):
    """(kept rows keyed by (run_id, source_file, frame_no) -> label, per-file yield)."""
    by_run = {}
    for p in phases:
        by_run.setdefault(p["run_id"], []).append(p)
    files = {}
    for f in frames:
        cls = f["source_file"][:-5] if f["source_file"].endswith(".pcap") else None
        if cls in CLASSES:
            files.setdefault((f["run_id"], f["source_file"], cls), []).append(f)
    kept, yields = {}, {}
    for (run, src, cls), fs in files.items():
        fs.sort(key=lambda f: f["frame_no"])
        first = fs[0]["ts_us"]
        ph = by_run.get(run, [])
        cands = sorted([p for p in ph if p["label"] == cls], key=lambda p: p["phase_no"])
        labels = None
        if cands:
            off = cands[0]["start_us"] - first
            labels = {f["frame_no"]: label_at(ph, f["ts_us"] + off) for f in fs}
            labels = {k: v for k, v in labels.items() if v in CLASSES}
        fallback = not labels
        if fallback:
            labels = {f["frame_no"]: cls for f in fs if first <= f["ts_us"] <= first + 3600 * 10**6}
        for k, v in labels.items():
            kept[(run, src, k)] = v
        yields[(run, src)] = (len(fs), len(labels), fallback)
    return kept, yields


def _stats(xs):
    if not xs:
        return 0.0, 0.0, 0.0, 0.0
    return (statistics.fmean(xs), float(max(xs)), float(min(xs)), statistics.pstdev(xs))


def flows(frames, timeout_us=120 * 10**6):
    """Assembled flows with volume, inter-arrival, flag, activity, subflow and bulk features."""
    convs = {}
    for f in frames:
        d = decode(f["frame"], f["link_type"])
        if d["transport_protocol"] is None:
            continue
        if d["transport_protocol"] == "ICMP":
            sp = dp = -1
        else:
            sp = d["src_port"] if d["src_port"] is not None else d["udp_sport"]
            dp = d["dst_port"] if d["dst_port"] is not None else d["udp_dport"]
        a, b = (d["ip_src"], sp), (d["ip_dst"], dp)
        key = (f["run_id"], f["source_file"], d["ip_proto"], min(a, b, key=_ep), max(a, b, key=_ep))
        convs.setdefault(key, []).append((f["ts_us"], f["frame_no"], d, a))
    out = []
    for key, pk in convs.items():
        pk.sort(key=lambda x: (x[0], x[1]))
        cur = []
        for p in pk:
            if cur and p[0] - cur[-1][0] > timeout_us:
                out.append(_flow(key, cur))
                cur = []
            cur.append(p)
        out.append(_flow(key, cur))
    return out


def _ep(e):
    return (e[0] is None, e[0] or "", e[1] is None, e[1] if e[1] is not None else 0)


def _flow(key, pk):
    run, src, proto = key[0], key[1], key[2]
    first = pk[0]
    fwd_ep = first[3]
    ts = [p[0] for p in pk]
    fwd = [p for p in pk if p[3] == fwd_ep]
    bwd = [p for p in pk if p[3] != fwd_ep]
    dur = (ts[-1] - ts[0]) / 1e6
    gaps = [(b - a) / 1e6 for a, b in zip(ts, ts[1:])]
    fg = [(b[0] - a[0]) / 1e6 for a, b in zip(fwd, fwd[1:])]
    bg = [(b[0] - a[0]) / 1e6 for a, b in zip(bwd, bwd[1:])]
    r = dict(run_id=run, source_file=src, src_ip=fwd_ep[0], src_port=fwd_ep[1], dst_ip=first[2]["ip_dst"],
             dst_port=(first[2]["dst_port"] if proto == 6 else first[2]["udp_dport"] if proto == 17 else -1),
             protocol=proto, timestamp=ts[0] / 1e6, packets=len(pk), flow_duration=dur,
             tot_fwd_pkts=len(fwd), tot_bwd_pkts=len(bwd))
    r["flow_pkts_s"] = len(pk) / dur if dur > 0 else 0.0
    r["fwd_pkts_s"] = len(fwd) / dur if dur > 0 else 0.0
    r["bwd_pkts_s"] = len(bwd) / dur if dur > 0 else 0.0
    r["down_up_ratio"] = len(bwd) / len(fwd) if fwd else 0.0
    m = _stats(gaps)
    r.update(flow_iat_mean=m[0], flow_iat_max=m[1], flow_iat_min=m[2], flow_iat_std=m[3])
    for tag, g in (("fwd", fg), ("bwd", bg)):
        m = _stats(g)
        r.update({f"{tag}_iat_tot": float(sum(g)), f"{tag}_iat_mean": m[0], f"{tag}_iat_max": m[1],
                  f"{tag}_iat_min": m[2], f"{tag}_iat_std": m[3]})
    bits = [p[2]["bits"] or 0 for p in pk]
    for i, name in enumerate(["fin_flag_cnt", "syn_flag_cnt", "rst_flag_cnt", "psh_flag_cnt", "ack_flag_cnt",
                              "urg_flag_cnt", "ece_flag_cnt", "cwr_flag_count"]):
        r[name] = sum(1 for b in bits if b & (1 << i))
    r["fwd_psh_flags"] = sum(1 for p in fwd if (p[2]["bits"] or 0) & 8)
    r["bwd_psh_flags"] = sum(1 for p in bwd if (p[2]["bits"] or 0) & 8)
    r["fwd_urg_flags"] = sum(1 for p in fwd if (p[2]["bits"] or 0) & 32)
    r["bwd_urg_flags"] = sum(1 for p in bwd if (p[2]["bits"] or 0) & 32)
    r["init_fwd_win_byts"] = (fwd[0][2]["tcp_window"] if proto == 6 and fwd else -1)
    r["init_bwd_win_byts"] = (bwd[0][2]["tcp_window"] if proto == 6 and bwd else -1)
    size = {tag: [p[2]["payload_len"] or 0 for p in part] for tag, part in (("pkt", pk), ("fwd", fwd), ("bwd", bwd))}
    for tag, values in size.items():
        m = _stats(values)
        name = "pkt_len" if tag == "pkt" else f"{tag}_pkt_len"
        r.update({f"{name}_mean": m[0], f"{name}_max": m[1], f"{name}_min": m[2], f"{name}_std": m[3]})
    r.update(pkt_len_var=r["pkt_len_std"] ** 2, pkt_size_avg=r["pkt_len_mean"],
             fwd_seg_size_avg=r["fwd_pkt_len_mean"], bwd_seg_size_avg=r["bwd_pkt_len_mean"],
             fwd_act_data_pkts=sum(v > 0 for v in size["fwd"]),
             fwd_header_len=sum(p[2]["header_len"] or 0 for p in fwd),
             bwd_header_len=sum(p[2]["header_len"] or 0 for p in bwd),
             fwd_seg_size_min=min(p[2]["header_len"] or 0 for p in fwd))
    # active periods and idle gaps (> 5 s)
    periods, start = [], ts[0]
    for a, b in zip(ts, ts[1:]):
        if b - a > 5 * 10**6:
            periods.append((a - start) / 1e6)
            start = b
    periods.append((ts[-1] - start) / 1e6)
    idle = [g for g in gaps if g > 5]
    m = _stats(periods)
    r.update(active_mean=m[0], active_max=m[1], active_min=m[2], active_std=m[3])
    m = _stats(idle)
    r.update(idle_mean=m[0], idle_max=m[1], idle_min=m[2], idle_std=m[3])
    sub = 1 + sum(1 for g in gaps if g > 1)
    r["subflow_fwd_pkts"] = len(fwd) / sub
    r["subflow_bwd_pkts"] = len(bwd) / sub
    # bulks over payload packets
    pay = [(p[0], p[3] == fwd_ep, p[2]["payload_len"] or 0) for p in pk if (p[2]["payload_len"] or 0) > 0]
    runs, cur = [], []
    for p in pay:
        if cur and (p[1] != cur[-1][1] or p[0] - cur[-1][0] > 10**6):
            runs.append(cur)
            cur = []
        cur.append(p)
    if cur:
        runs.append(cur)
    for tag, direction in (("fwd", True), ("bwd", False)):
        bulks = [x for x in runs if len(x) >= 4 and x[0][1] == direction]
        byts = sum(q[2] for x in bulks for q in x)
        pkts = sum(len(x) for x in bulks)
        durs = sum((x[-1][0] - x[0][0]) / 1e6 for x in bulks)
        r[f"{tag}_byts_b_avg"] = byts / len(bulks) if bulks else 0.0
        r[f"{tag}_pkts_b_avg"] = pkts / len(bulks) if bulks else 0.0
        r[f"{tag}_blk_rate_avg"] = byts / durs if durs > 0 else 0.0
    return r
