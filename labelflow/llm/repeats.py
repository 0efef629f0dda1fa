"""Repeated stretches of a corpus: which parts of which texts occur more than once.

Every stretch of ``window`` symbols (bytes or words) is sent to the place named
by its anchor, the smallest hashed gram inside it, so equal stretches always
meet whatever surrounds them.  Neighbouring stretches around the same anchor
travel as one segment.  Anchors seen once are dropped, equal segments are
merged by name, and only segments that share an anchor but differ reach the
indexes, in shards of bounded size.
An anchor with very many different segments is settled window by window
instead, as a group of any size can then be summed in parts.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.llm.batches import byte_slices, column, split_words, texts_of
from labelflow.session import materialize

CROWDED = 20_000
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_PLACE = np.uint64((1 << 26) - 1)
_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))


class Symbols(NamedTuple):
    """The symbols of several texts as numbers that are equal for equal symbols, with offsets."""

    values: np.ndarray
    offsets: np.ndarray


class Unit(NamedTuple):
    """What counts as a symbol: how to read it, the gram length of anchors and the symbols in one shard."""

    read: Callable[[pa.Array], Symbols]
    gram: int
    shard: int


def read_bytes(texts: pa.Array) -> Symbols:
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return Symbols(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def read_words(texts: pa.Array) -> Symbols:
    words = split_words(texts)
    names = pd.util.hash_array(words.vocabulary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    return Symbols(names[words.codes] if len(names) else np.empty(0, np.uint64), words.offsets)


BYTES = Unit(read_bytes, 32, 1 << 20)
WORDS = Unit(read_words, 8, 1 << 19)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MULTIPLIER
    return values ^ (values >> np.uint64(29))


def _hashed_grams(values: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` symbols (a power of two) from each position on."""
    grams = _mix(values.astype(np.uint64) + np.uint64(0x51ED27))
    step = 1
    while step < gram:
        grams = _mix(grams[:-step] * np.uint64(3) + grams[step:]) if len(grams) > step else grams[:0]
        step *= 2
    return grams


class _Names:
    """Names of arbitrary stretches from running sums: equal content, equal name."""

    def __init__(self, values: np.ndarray):
        terms = _mix(_mix(values.astype(np.uint64) + np.uint64(0x9E37)))
        powers = np.full(len(terms) + 1, _MULTIPLIER)
        powers[0] = 1
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms * np.multiply.accumulate(powers)[:-1],
                                                                     dtype=np.uint64)))
        powers[1:] = _INVERSE
        self.back = np.multiply.accumulate(powers)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix((self.sums[ends] - self.sums[starts]) * self.back[starts]).view(np.int64)


def _segments(symbols: Symbols, window: int, gram: int):
    """Segments of windows with a common anchor: text, start within it, length, anchor and name."""
    lengths = np.diff(symbols.offsets)
    counts = np.maximum(lengths - window + 1, 0)
    n = int(counts.sum())
    if not n:
        return (np.empty(0, np.int64),) * 5
    grams = _hashed_grams(symbols.values, gram)
    # The place of a gram fills its low bits, so the first of equal grams is the smallest.
    least = (grams & ~_PLACE) | (np.arange(len(grams), dtype=np.uint64) & _PLACE)
    span, width = window - gram + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    docs = np.repeat(np.arange(len(lengths)), counts)
    at = np.arange(n) - (np.cumsum(counts) - counts)[docs] + symbols.offsets[docs]
    places = at + ((least[at] - at.astype(np.uint64)) & _PLACE).astype(np.int64)
    new = np.ones(n, bool)
    new[1:] = (places[1:] != places[:-1]) | (docs[1:] != docs[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], n) - 1
    starts, ends = at[first], at[last] + window
    return (docs[first], starts - symbols.offsets[docs[first]], ends - starts, grams[places[first]].view(np.int64),
            _Names(symbols.values).of(starts, ends))


def _find_segments(unit: Unit, window: int):
    def run(batches):
        for batch in batches:
            for part in byte_slices(batch, 1, 1 << 19):  # small enough to stay in a core's cache
                docs, starts, sizes, anchors, names = _segments(unit.read(texts_of(part.column(1))), window, unit.gram)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(docs)), pa.array(starts.astype(np.int32)),
                     pa.array(sizes.astype(np.int32)), pa.array(anchors), pa.array(names)],
                    names=["id", "start", "size", "anchor", "name"])
    return run


def _cut_segments(unit: Unit, window: int):
    """The symbols of the listed segments of each text; of crowded anchors, the name of every window."""
    def run(batches):
        for batch in batches:
            for part in byte_slices(batch, 1, 4 << 20):
                symbols = unit.read(texts_of(part.column(1)))
                lists = part.column(2)
                docs = np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()))
                fields = lists.flatten()
                start, size, anchor, n, crowded = (fields.field(i).to_numpy(zero_copy_only=False) for i in range(5))
                begin = symbols.offsets[docs] + start
                ids = part.column(0).take(pa.array(docs)).to_numpy()
                few = np.flatnonzero(~crowded)
                data = pa.array([symbols.values[b:b + s].tobytes() for b, s in zip(begin[few], size[few], strict=True)],
                                pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[few]), pa.array(ids[few]), pa.array(start[few]), pa.array(n[few]), data],
                    names=["anchor", "id", "start", "n", "data"])
                many = np.flatnonzero(crowded)
                if len(many):
                    counts = size[many] - window + 1
                    of = np.repeat(many, counts)
                    step = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
                    names = _Names(symbols.values).of(begin[of] + step, begin[of] + step + window)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(names), pa.array(ids[of]), pa.array((start[of] + step).astype(np.int32)), pa.array(n[of]),
                         pa.nulls(len(of), pa.binary())], names=["anchor", "id", "start", "n", "data"])
    return run


def merged(ids: np.ndarray, starts: np.ndarray, window: int) -> pa.RecordBatch:
    """Spans (id, start, stop) covered by windows."""
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order].astype(np.int64)
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + window)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(ids)) - 1 if len(ids) else first
    return pa.RecordBatch.from_arrays([pa.array(ids[first]), pa.array(starts[first]), pa.array(starts[last] + window)],
                                      names=["id", "start", "stop"])


def repeated_spans(texts: DataFrame, unit: Unit, window: int, keep_first: bool,
                   search: Callable[[pa.Table, int], pa.RecordBatch], crowded: int = CROWDED) -> DataFrame:
    """Spans (id, start, stop) of ``texts`` (id, text) covered by repeated windows; they may overlap.

    With ``keep_first`` the earliest copy of a window, by id and start, is
    not part of the result.  ``search`` gets the differing segments of one
    shard (anchor, id, start, n, data), where n counts equal segments, and
    returns such spans for the windows that they have in common.
    """
    found = texts.mapInArrow(_find_segments(unit, window), "id long, start int, size int, anchor long, name long")
    shared = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    found = materialize(found.join(shared, "anchor"))
    same = ["anchor", "name", "size"]
    distinct = materialize(found.groupBy(*same).agg(F.count("*").cast("int").alias("n"),
                                                    F.min(F.struct("id", "start")).alias("first")))
    copies = found.join(distinct.where("n > 1"), same).where(
        F.struct("id", "start") != F.col("first") if keep_first else F.lit(True))
    settled = copies.select("id", F.col("start").cast("long"), (F.col("start") + F.col("size")).cast("long").alias("stop"))

    variants = distinct.groupBy("anchor").agg(F.count("*").alias("variants"), F.sum("size").alias("symbols")).where("variants > 1")
    listed = distinct.join(variants, "anchor").groupBy(F.col("first.id").alias("id")).agg(F.collect_list(F.struct(
        "first.start", "size", "anchor", "n", (F.col("variants") > crowded).alias("crowded"))).alias("segments"))
    cut = materialize(texts.join(listed, "id").select("id", "text", "segments").mapInArrow(
        _cut_segments(unit, window), "anchor long, id long, start int, n int, data binary"))
    total = variants.where(F.col("variants") <= crowded).agg(F.sum("symbols")).first()[0] or 0
    shards = -(-total // unit.shard) or 1
    searched = (cut.where("data is not null").groupBy(F.pmod("anchor", F.lit(shards)).alias("shard"))
                .applyInArrow(lambda table: pa.Table.from_batches([search(table, window)]), "id long, start long, stop long"))

    windows = cut.where("data is null")
    counted = windows.groupBy("anchor").agg(F.sum("n").alias("all"), F.min(F.struct("id", "start")).alias("first")).where("all > 1")
    single = windows.join(counted, "anchor").where(F.struct("id", "start") != F.col("first") if keep_first else F.lit(True))
    return settled.unionByName(searched).unionByName(
        single.select("id", F.col("start").cast("long"), (F.col("start") + window).cast("long").alias("stop")))


def with_spans(docs: DataFrame, spans: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each document's id and text with the list of its spans, null if it has none."""
    listed = spans.distinct().groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return docs.select(column(id_col).cast("long").alias("id"), column(text_col).alias("text")).join(
        listed, "id", "left").select("id", "text", "spans")


def covered(symbols: Symbols, spans: pa.Array) -> np.ndarray:
    """Which symbols lie in the spans listed for their text."""
    lists = spans.offsets.to_numpy()
    fields = spans.flatten()
    docs = np.repeat(np.arange(len(spans)), np.diff(lists))
    change = np.zeros(len(symbols.values) + 1, np.int64)
    np.add.at(change, symbols.offsets[docs] + fields.field(0).to_numpy(), 1)
    np.add.at(change, symbols.offsets[docs] + fields.field(1).to_numpy(), -1)
    return np.cumsum(change)[:-1] > 0
