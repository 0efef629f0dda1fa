"""Capture files as rows, one per frame in file order, and back to files.

Classic pcap (either byte order, micro- or nanoseconds) and pcapng are read.
Files of a moderate size come through Spark's own file reader, so any store
that Spark can open will do.  Larger ones are walked once for places to split
them at, and every part is read by its own task; these need a path that the
executors can open, such as a mounted shared folder.  A file that can't be
read, or breaks off, gives its good frames and one row with the reason.
"""

from __future__ import annotations

import io
import json
import os
import struct
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.session import materialize
from labelflow.sources.files import empty_files

RUN_FILE = "(?:^|/)([0-9]{6}-[0-9]+)/([^/]+)$"
SCHEMA = ("run_id string, source_file string, frame_no bigint, ts_us bigint, link_type int, wire_length int, "
          "frame binary, error string")
WHOLE_BYTES = 128 << 20
FRAMES_PER_BATCH = 4096

# The first bytes of classic captures: byte order and parts of a microsecond.
CLASSIC = {
    b"\xd4\xc3\xb2\xa1": ("<", 1),
    b"\xa1\xb2\xc3\xd4": (">", 1),
    b"\x4d\x3c\xb2\xa1": ("<", 1000),
    b"\xa1\xb2\x3c\x4d": (">", 1000),
}

# Block types of pcapng.
SECTION, INTERFACE, OLD_PACKET, SIMPLE_PACKET, PACKET = 0x0A0D0D0A, 1, 2, 3, 6
BYTE_ORDER = 0x1A2B3C4D
RESOLUTION, TIME_OFFSET = 9, 14  # options of an interface


class BrokenCapture(ValueError):
    """The file is no capture, or breaks off."""


class Frame(NamedTuple):
    ts_us: int | None
    link_type: int
    wire_length: int
    data: bytes


class CaptureReader:
    """Reads frames from an open file, from its start or from a place where another reader stood.

    ``layout`` is what the bytes before that place tell about the frames
    after it.
    """

    def __init__(self, file: BinaryIO, layout: dict | None = None, skip_data: bool = False):
        self.file = file
        self.skip_data = skip_data
        self.layout = layout or self._open()

    def _take(self, size: int, what: str) -> bytes:
        data = self.file.read(size)
        if len(data) < size:
            raise BrokenCapture(f"breaks off in {what}")
        return data

    def _data(self, size: int, padding: int = 0) -> bytes:
        if self.skip_data:
            self.file.seek(size + padding, 1)
            return b""
        data = self._take(size, "a frame")
        self.file.seek(padding, 1)
        return data

    def _open(self) -> dict:
        first = self.file.read(4)
        if not first:
            raise BrokenCapture("empty file")
        if first in CLASSIC:
            order, per_us = CLASSIC[first]
            link = struct.unpack(order + "I", self._take(20, "the file header")[-4:])[0]
            return {"order": order, "per_us": per_us, "link": link & 0xFFFF}
        if first == struct.pack("<I", SECTION):
            self.file.seek(-4, 1)
            return {"order": "<", "interfaces": []}
        raise BrokenCapture("not a capture file")

    def frames(self, stop: int | None = None) -> Iterator[Frame]:
        """Frames up to the end of the file or the one that ends at ``stop``."""
        read = self._classic if "per_us" in self.layout else self._block
        while stop is None or self.file.tell() < stop:
            head = self.file.read(8)
            if not head:
                return
            if len(head) < 8:
                raise BrokenCapture("breaks off in a header")
            frame = read(head)
            if frame:
                yield frame

    def _classic(self, head: bytes) -> Frame:
        order = self.layout["order"]
        seconds, fraction = struct.unpack(order + "II", head)
        captured, wire = struct.unpack(order + "II", self._take(8, "a header"))
        return Frame(seconds * 1_000_000 + fraction // self.layout["per_us"], self.layout["link"], wire, self._data(captured))

    def _block(self, head: bytes) -> Frame | None:
        order = self.layout["order"]
        kind = struct.unpack(order + "I", head[:4])[0]
        if kind == SECTION:
            magic = self._take(4, "a section")
            order = "<" if struct.unpack("<I", magic)[0] == BYTE_ORDER else ">"
            self.layout = {"order": order, "interfaces": []}
            self._rest(struct.unpack(order + "I", head[4:])[0] - 12)
            return None
        size = struct.unpack(order + "I", head[4:])[0] - 12  # without the length at either end and the type
        if size < 0 or size % 4:
            raise BrokenCapture("a block has an impossible length")
        if kind == PACKET or kind == OLD_PACKET:
            shape = "IIIII" if kind == PACKET else "HHIIII"
            number, *_, high, low, captured, wire = struct.unpack(order + shape, self._take(20, "a packet"))
            link, ticks, offset, _ = self._interface(number)
            data = self._data(captured, -captured % 4)
            self._rest(size - 20 - captured - (-captured % 4) + 4)
            return Frame(((high << 32 | low) * 1_000_000) // ticks + offset * 1_000_000, link, wire, data)
        if kind == SIMPLE_PACKET:
            wire = struct.unpack(order + "I", self._take(4, "a packet"))[0]
            link, _, _, longest = self._interface(0)
            captured = min(wire, longest) if longest else wire
            data = self._data(captured, -captured % 4)
            self._rest(size - 4 - captured - (-captured % 4) + 4)
            return Frame(None, link, wire, data)  # such packets have no time
        if kind == INTERFACE:
            body = self._take(size + 4, "an interface")[:-4]
            self.layout["interfaces"].append(self._described(body, order))
        else:
            self._rest(size + 4)
        return None

    def _rest(self, size: int) -> None:
        if size < 0:
            raise BrokenCapture("a block is shorter than its content")
        self._take(size, "a block")

    def _interface(self, number: int) -> list[int]:
        if number >= len(self.layout["interfaces"]):
            raise BrokenCapture("a packet names an unknown interface")
        return self.layout["interfaces"][number]

    @staticmethod
    def _described(body: bytes, order: str) -> list[int]:
        """Link type, ticks a second, seconds to add and longest capture of an interface."""
        link, _, longest = struct.unpack(order + "HHI", body[:8])
        ticks, offset, at = 1_000_000, 0, 8
        while at + 4 <= len(body):
            code, size = struct.unpack(order + "HH", body[at:at + 4])
            value = body[at + 4:at + 4 + size]
            if code == RESOLUTION and size == 1:
                ticks = 2 ** (value[0] & 127) if value[0] & 128 else 10 ** value[0]
            elif code == TIME_OFFSET and size == 8:
                offset = struct.unpack(order + "q", value)[0]
            at += 4 + size + -size % 4
        return [link, ticks, offset, longest]


def capture_header(link_types: list[int]) -> bytes:
    """The start of a pcapng file whose interfaces have these link types, in order, and times in microseconds."""
    section = struct.pack("<IIIHHqI", SECTION, 28, BYTE_ORDER, 1, 0, -1, 28)
    return section + b"".join(struct.pack("<IIHHII", INTERFACE, 20, link, 0, 0, 20) for link in link_types)


def packet_block(interface: int, frame: Frame) -> bytes:
    size = len(frame.data)
    total = 32 + size + -size % 4
    return b"".join((struct.pack("<IIIIIII", PACKET, total, interface, frame.ts_us >> 32, frame.ts_us & 0xFFFFFFFF, size,
                                 frame.wire_length), frame.data, bytes(-size % 4), struct.pack("<I", total)))


def _as_rows(path: str, frames: Iterable[Frame], first: int) -> Iterator[pa.RecordBatch]:
    """Batches of (path, frame_no, ...), the last one with the reason if the file breaks off."""
    kinds = pa.schema([("path", pa.string()), ("frame_no", pa.int64()), ("ts_us", pa.int64()), ("link_type", pa.int32()),
                       ("wire_length", pa.int32()), ("frame", pa.binary()), ("error", pa.string())])

    def numbered() -> Iterator[tuple]:
        number = first
        try:
            for frame in frames:
                yield path, number, *frame, None
                number += 1
        except (BrokenCapture, OSError, struct.error) as problem:
            yield path, None, None, None, None, None, str(problem)

    for rows in batched(numbered(), FRAMES_PER_BATCH):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kinds, strict=True)], schema=kinds)


FOUND = "path string, frame_no bigint, ts_us bigint, link_type int, wire_length int, frame binary, error string"


def _opened(file: BinaryIO) -> Iterator[Frame]:
    yield from CaptureReader(file).frames()


def _whole_files(batches):
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1), strict=True):
            yield from _as_rows(path.as_py(), _opened(io.BytesIO(content.as_py())), 1)


def _mounted(path: str) -> str:
    """The path as the operating system knows it."""
    return "/" + path.removeprefix("file:").lstrip("/") if path.startswith("file:") else path


def _split_points(split_bytes: int):
    """Where each large file can be split: the place, the number of the next frame and the layout there."""
    def run(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                starts, problem = [], None
                try:
                    with open(_mounted(path), "rb") as file:
                        reader = CaptureReader(file, skip_data=True)
                        starts.append((file.tell(), 1, json.dumps(reader.layout)))
                        for number, _ in enumerate(reader.frames(), 2):
                            if file.tell() - starts[-1][0] >= split_bytes:
                                starts.append((file.tell(), number, json.dumps(reader.layout)))
                except (BrokenCapture, OSError, struct.error) as caught:
                    problem = None if starts else str(caught)  # the task that reads the last part meets it too
                stops = [start for start, *_ in starts[1:]] + [None]
                rows = [(path, start, stop, number, layout, None) for (start, number, layout), stop in
                        zip(starts, stops, strict=True)] or [(path, None, None, None, None, problem)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()), strict=True)],
                    names=["path", "start", "stop", "first", "layout", "error"])
    return run


def _parts(batches):
    for batch in batches:
        for part in batch.to_pylist():
            if part["error"] is not None:
                yield from _as_rows(part["path"], _failing(part["error"]), 1)
                continue
            with open(_mounted(part["path"]), "rb") as file:
                file.seek(part["start"])
                reader = CaptureReader(file, json.loads(part["layout"]))
                yield from _as_rows(part["path"], reader.frames(part["stop"]), part["first"])


def _failing(reason: str) -> Iterator[Frame]:
    raise BrokenCapture(reason)
    yield


def read_captures(spark: SparkSession, pattern: str, whole_bytes: int = WHOLE_BYTES) -> DataFrame:
    """All files that match ``pattern`` inside run folders (six digits, a hyphen, digits), as rows of frames.

    ``run_id`` is the folder, ``source_file`` the file name and ``frame_no``
    the place in the file.  Rows with an ``error`` have no frame.  Files
    over ``whole_bytes`` are read in parts of that size.
    """
    listed = spark.read.format("binaryFile").load(pattern).where(F.col("path").rlike(RUN_FILE))
    small = listed.where(F.col("length") <= whole_bytes).select("path", "content").mapInArrow(_whole_files, FOUND)
    paths = materialize(listed.where(F.col("length") > whole_bytes).select("path"))
    found = small
    if n_large := paths.count():
        parts = materialize(paths.repartition(n_large, "path").mapInArrow(
            _split_points(whole_bytes), "path string, start long, stop long, first long, layout string, error string"))
        found = small.unionByName(parts.repartition(max(1, parts.count()), "path", "start").mapInArrow(_parts, FOUND))
    nothing = [(path, "empty file") for path in empty_files(spark, pattern)]
    found = found.unionByName(spark.createDataFrame(nothing, "path string, error string").where(F.col("path").rlike(RUN_FILE)),
                              allowMissingColumns=True)
    return found.select(F.regexp_extract("path", RUN_FILE, 1).alias("run_id"),
                        F.regexp_extract("path", RUN_FILE, 2).alias("source_file"),
                        "frame_no", "ts_us", "link_type", "wire_length", "frame", "error")


def import_captures(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Store the frames of all captures in the run folders under ``root`` and list the files that can't be used.

    Writes ``capture_frames`` and ``unreadable_files`` (with the reason; a
    file that breaks off is listed too, and its good frames stay) and
    returns the frames.
    """
    rows = materialize(read_captures(spark, os.path.join(root, "*", "*")))
    rows.where("error is null").drop("error").write.parquet(os.path.join(out_dir, "capture_frames"))
    rows.where("error is not null").select("run_id", "source_file", F.col("error").alias("reason")).write.parquet(
        os.path.join(out_dir, "unreadable_files"))
    return spark.read.parquet(os.path.join(out_dir, "capture_frames"))


def write_combined(merged: DataFrame, out_dir: str, part_frames: int = 1 << 17) -> DataFrame:
    """Write each ``combined_file`` of ``merged`` as one pcapng file in ``merged_no`` order, and describe the files.

    A packet takes a known number of bytes, so every part of a file has its
    place before anything is written, and tasks write their parts into the
    same file side by side; a task that runs again writes the same bytes.
    Finished files replace earlier ones.  The description comes from reading
    the parts back.  ``out_dir`` must be a folder that all executors and the
    caller can open, such as a mounted shared one.
    """
    out_dir = _mounted(out_dir)
    os.makedirs(out_dir, exist_ok=True)
    length = F.octet_length("frame")
    size = F.lit(32) + length + F.pmod(-length, F.lit(4))
    rows = merged.withColumn("part", F.floor((F.col("merged_no") - 1) / part_frames)).withColumn("size", size.cast("long"))
    sized = rows.groupBy("combined_file", "part").agg(F.sum("size").alias("size"), F.collect_set("link_type").alias("links"))
    # One row per part; a file's parts fit in a task.
    files = sized.groupBy("combined_file").agg(
        F.sort_array(F.collect_list(F.struct("part", "size"))).alias("parts"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("links")))).alias("links"))
    started = F.size("links") * 20 + 28
    before = F.aggregate(F.slice("parts", 1, F.col("place")), F.lit(0).cast("long"), lambda total, p: total + p["size"])
    parts = files.select("*", F.posexplode("parts").alias("place", "own")).select(
        "combined_file", F.col("own.part").alias("part"), "links", (started + before).alias("start"),
        (started + before + F.col("own.size")).alias("stop"))
    parts = materialize(parts)
    token = f".{os.getpid()}-{id(parts)}"

    def write(batches):
        file, key = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if key != (row["combined_file"], row["part"]):
                    if file:
                        file.close()
                    key = row["combined_file"], row["part"]
                    handle = os.open(os.path.join(out_dir, row["combined_file"] + token), os.O_CREAT | os.O_WRONLY, 0o644)
                    file = os.fdopen(handle, "wb", 1 << 20)
                    if row["part"] == 0:
                        file.write(capture_header(row["links"]))
                    file.seek(row["start"])
                file.write(packet_block(row["links"].index(row["link_type"]), Frame(
                    row["ts_us"], row["link_type"], row["wire_length"], row["frame"])))
        if file:
            file.close()
        yield pa.RecordBatch.from_pydict({"done": pa.array([1], pa.int32())})

    columns = ["combined_file", "part", "links", "start", "merged_no", "ts_us", "link_type", "wire_length", "frame"]
    placed = rows.join(parts, ["combined_file", "part"]).select(*columns)
    n_parts = max(1, parts.count())
    placed.repartition(n_parts, "combined_file", "part").sortWithinPartitions("combined_file", "part", "merged_no").mapInArrow(
        write, "done int").count()
    names = [r.combined_file for r in parts.select("combined_file").distinct().collect()]  # one per class
    for name in names:
        os.replace(os.path.join(out_dir, name + token), os.path.join(out_dir, name))

    def read_back(batches):
        for batch in batches:
            for part in batch.to_pylist():
                path = os.path.join(out_dir, part["combined_file"])
                frames = captured = wire = 0
                times = []
                with open(path, "rb") as file:
                    reader = CaptureReader(file)
                    if part["part"]:
                        reader.layout = {"order": "<", "interfaces": [[link, 1_000_000, 0, 0] for link in part["links"]]}
                        file.seek(part["start"])
                    for frame in reader.frames(part["stop"]):
                        frames, captured, wire = frames + 1, captured + len(frame.data), wire + frame.wire_length
                        times = [min([*times, frame.ts_us]), max([*times, frame.ts_us])]
                yield pa.RecordBatch.from_pylist([{
                    "combined_file": part["combined_file"], "frames": frames, "captured_bytes": captured, "wire_bytes": wire,
                    "first_ts_us": times[0], "last_ts_us": times[1], "size_bytes": os.path.getsize(path)}])

    read = parts.repartition(n_parts, "combined_file", "part").mapInArrow(
        read_back, "combined_file string, frames long, captured_bytes long, wire_bytes long, first_ts_us long, "
                   "last_ts_us long, size_bytes long")
    return read.groupBy("combined_file").agg(
        *[F.sum(c).alias(c) for c in ("frames", "captured_bytes", "wire_bytes")], F.min("first_ts_us").alias("first_ts_us"),
        F.max("last_ts_us").alias("last_ts_us"), F.max("size_bytes").alias("size_bytes"))
