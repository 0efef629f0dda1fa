"""Capture files in all formats, whole and broken, and combined files that come back as they were.

All captures here are made up for the tests.
"""

import io
import struct

import pytest

from labelflow.operators.captures import write_combined_captures
from labelflow.sources.captures import (
    BrokenCapture, CaptureReader, Frame, capture_header, import_captures, packet_block, read_captures,
)

FRAMES = [Frame(1_700_000_000_123_456, 1, 60, b"first"), Frame(5, 1, 3, b"abc"), Frame(4_102_444_800_000_000, 1, 0, b"")]


def classic(order, magic, per_us, frames=FRAMES):
    head = struct.pack(order + "IHHiIII", magic, 2, 4, 0, 0, 65535, frames[0].link_type)
    return head + b"".join(struct.pack(order + "IIII", f.ts_us // 1_000_000, f.ts_us % 1_000_000 * per_us + per_us // 2,
                                       len(f.data), f.wire_length) + f.data for f in frames)


def blocks(order, frames=FRAMES):
    """A pcapng file with nanosecond times, seconds to add, a comment and a block of an unknown type."""
    def block(kind, body):
        size = struct.pack(order + "I", 12 + len(body))
        return struct.pack(order + "I", kind) + size + body + size

    options = struct.pack(order + "HHB3x", 9, 1, 9) + struct.pack(order + "HHq", 14, 8, 2) + struct.pack(order + "HH", 0, 0)
    made = block(0x0A0D0D0A, struct.pack(order + "IHHq", 0x1A2B3C4D, 1, 0, -1))
    made += block(1, struct.pack(order + "HHI", frames[0].link_type, 0, 0) + options) + block(77, b"note")
    for f in frames:
        ticks = (f.ts_us - 2_000_000) * 1000 + 999 if f.ts_us > 2_000_000 else None
        if ticks is not None:
            made += block(6, struct.pack(order + "IIIII", 0, ticks >> 32, ticks & 0xFFFFFFFF, len(f.data), f.wire_length)
                          + f.data + bytes(-len(f.data) % 4) + struct.pack(order + "HH", 0, 0))
    return made


def read(data):
    return list(CaptureReader(io.BytesIO(data)).frames())


@pytest.mark.parametrize("order", "<>")
def test_formats_give_the_same_frames(order):
    assert read(classic(order, 0xA1B2C3D4, 1)) == FRAMES
    assert read(classic(order, 0xA1B23C4D, 1000)) == FRAMES
    assert read(blocks(order)) == [f for f in FRAMES if f.ts_us > 5]
    # A second section starts anew.
    assert read(blocks("<") + blocks(">", [Frame(3_000_000, 113, 9, b"x")])) == [FRAMES[0], FRAMES[2], Frame(3_000_000, 113, 9, b"x")]


def test_written_blocks_keep_link_types_and_lengths():
    frames = [Frame(7, 113, 90, b"12345"), Frame(2 ** 40, 1, 4, b"1234")]
    assert read(capture_header([1, 113]) + packet_block(1, frames[0]) + packet_block(0, frames[1])) == frames


@pytest.mark.parametrize(("data", "reason"), [
    (b"", "empty"), (b"hello", "not a capture"), (b"\xd4\xc3", "not a capture"), (b"\xd4\xc3\xb2\xa1\x02", "file header"),
    (classic("<", 0xA1B2C3D4, 1)[:-20], "breaks off"), (blocks(">")[:-3], "breaks off"),
    (capture_header([]) + packet_block(0, FRAMES[0]), "unknown interface")])
def test_broken_files(data, reason):
    with pytest.raises(BrokenCapture, match=reason):
        read(data)


def test_import(spark, tmp_path):
    """Large and small files, in parts and whole, give the same rows; bad ones are listed and other folders skipped."""
    many = [Frame(i, 1, 100 + i, bytes([i % 256]) * (i % 50)) for i in range(3_000_000, 3_002_000)]
    for run in ("010126-1", "010126-22", "notes"):
        (tmp_path / run).mkdir()
        (tmp_path / run / "a.pcap").write_bytes(classic(">", 0xA1B23C4D, 1000, many))
        (tmp_path / run / "b.pcapng").write_bytes(blocks("<", many))
    (tmp_path / "010126-1" / "cut.pcap").write_bytes(classic("<", 0xA1B2C3D4, 1, many)[:-1])
    (tmp_path / "010126-1" / "junk.pcap").write_bytes(b"hello")
    (tmp_path / "010126-1" / "empty.pcap").write_bytes(b"")
    got = import_captures(spark, str(tmp_path), str(tmp_path / "out"))
    assert got.columns == ["run_id", "source_file", "frame_no", "ts_us", "link_type", "wire_length", "frame"]
    rows = {tuple(r) for r in got.collect()}
    expected = {(run, name, i, *f) for run in ("010126-1", "010126-22") for name in ("a.pcap", "b.pcapng") for i, f in enumerate(many, 1)}
    assert rows == expected | {("010126-1", "cut.pcap", i, *f) for i, f in enumerate(many[:-1], 1)}
    bad = {r.source_file: r.reason for r in spark.read.parquet(str(tmp_path / "out" / "unreadable_files")).collect()}
    assert bad == {"cut.pcap": "breaks off in a frame", "junk.pcap": "not a capture file", "empty.pcap": "empty file"}
    parts = read_captures(spark, str(tmp_path / "*" / "*"), whole_bytes=5000)
    assert {tuple(r)[:-1] for r in parts.where("error is null").collect()} == rows
    assert {r.source_file: r.error for r in parts.where("error is not null").collect()} == bad


def test_combined_captures_come_back(spark, tmp_path):
    """Written twice, in parts, with two link types in one file; read back in order with times and original lengths."""
    rows = [(run, "normal.pcap", i, 3_000_000 + 7 * i % 5, link, 500 + i, bytes([i]) * i)
            for run, link in (("010126-1", 1), ("010126-2", 113)) for i in range(1, 40)]
    frames = spark.createDataFrame(rows + [("010126-1", "warmup.pcap", 1, 9, 1, 9, b"x")],
                                   "run_id string, source_file string, frame_no long, ts_us long, link_type int, wire_length int, frame binary")
    for _ in range(2):
        report = write_combined_captures(frames, str(tmp_path / "010126-9")).collect()
    assert [p.name for p in (tmp_path / "010126-9").iterdir()] == ["normal_combined.pcap"]
    size = (tmp_path / "010126-9" / "normal_combined.pcap").stat().st_size
    times = [r[3] for r in rows]
    assert [tuple(r) for r in report] == [("normal_combined.pcap", 2, 78, sum(len(r[6]) for r in rows), sum(r[5] for r in rows),
                                           min(times), max(times), size)]
    back = read_captures(spark, str(tmp_path / "010126-9" / "*")).orderBy("frame_no").collect()
    ordered = sorted(rows, key=lambda r: (r[3], r[0], r[2]))
    assert [(r.ts_us, r.link_type, r.wire_length, bytes(r.frame)) for r in back] == [r[3:] for r in ordered]
