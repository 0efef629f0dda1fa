"""Near-duplicate texts: shingle sets with a Jaccard similarity above a threshold, grouped.

Candidates come from MinHash tables whose keys pair two short bands, one from
each of two collections: ``bands`` + ``bands`` bands give ``bands`` x
``bands`` tables, so the hashing costs about the square root of independent
tables.  A table key can only be shared if both of its bands are, so bands
that no other set has are dropped before keys are formed.

Equal sets are merged first.  Each key then links its members to one of them
and those links are checked on the full sets, so a key shared by a large group of
copies costs one comparison per member.  Only members that still lie in
different groups are compared with each other: in blocks of bounded size, which
give back the groups they find and never the pairs.  No group is dropped.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.llm.batches import byte_slices, column, split_words, texts_of
from labelflow.llm.components import connected_components
from labelflow.session import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BAND_HASHES = 2
BANDS = 16
BLOCK_SETS = 512
BLOCK_SHINGLES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    values = values * _ODD
    return values ^ (values >> np.uint64(32))


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed word shingles of each text, sorted, with offsets.

    Letters A to Z count as lower case.  A text with fewer words has its whole
    sequence as its one shingle; a text without words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = pd.util.hash_array(words.vocabulary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    hashes = hashes[words.codes] if len(hashes) else np.empty(0, np.uint64)
    lengths = np.diff(words.offsets)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    docs = np.repeat(np.arange(len(texts)), counts)
    first = np.concatenate(([0], np.cumsum(counts)))
    at = words.offsets[docs] + np.arange(first[-1]) - first[docs]
    grams = np.zeros(len(at), np.uint64)
    for step in range(size):
        inside = at + step < words.offsets[docs + 1]
        grams = np.where(inside, _mix(grams ^ hashes[np.where(inside, at + step, at)]) + np.uint64(step + 1), grams)
    order = np.lexsort((grams, docs))
    grams, docs = grams[order], docs[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (docs[1:] != docs[:-1])
    return grams[new], np.concatenate(([0], np.cumsum(np.bincount(docs[new], minlength=len(texts)))))


def _band_hashes(grams: np.ndarray, starts: np.ndarray, bands: int, hashes: int) -> np.ndarray:
    """The 2 x ``bands`` band hashes of each set; no set is empty, and ``starts`` is where they begin."""
    folded = (grams >> np.uint64(32)).astype(np.uint32) ^ grams.astype(np.uint32)
    seeds = np.random.default_rng(20240229).integers(1, 1 << 31, 2 * bands * hashes, dtype=np.uint64) * np.uint64(2)
    found = np.zeros((2 * bands, len(starts)), np.uint64)
    for i, seed in enumerate(seeds):
        turned = folded * np.uint32(seed + np.uint64(1))
        turned ^= turned >> np.uint32(15)
        turned *= np.uint32(0x2C1B3C6D)
        least = _mix(np.minimum.reduceat(turned, starts).astype(np.uint64))
        found[i // hashes] = _mix(found[i // hashes] ^ least)
    return _mix(found + np.arange(2 * bands, dtype=np.uint64)[:, None]).T


def _lists(offsets: np.ndarray, values: np.ndarray, absent: np.ndarray | None = None) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32), mask=absent), pa.array(values.view(np.int64)))


def _describe(make: Callable[[np.ndarray, np.ndarray], list[pa.Array]], names: list[str]):
    """A ``mapInArrow`` function over (id, text) that turns the texts' shingle sets into columns."""
    def run(batches):
        for batch in batches:
            for part in byte_slices(batch, 1, 8 << 20):
                arrays = make(*shingle_sets(texts_of(part.column(1))))
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], names=["id", *names])
    return run


def _sketch(bands: int, hashes: int):
    """The size of each set, a name that equal sets share and its band hashes (null if empty)."""
    def make(grams: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        sizes = np.diff(offsets)
        full = np.flatnonzero(sizes)
        starts = offsets[full]
        names = np.zeros((2, len(sizes)), np.uint64)
        found = np.empty((0, 2 * bands), np.uint64)
        if len(full):
            names[0, full] = np.add.reduceat(_mix(grams), starts)
            names[1, full] = np.add.reduceat(_mix(_mix(grams) + _ODD), starts)
            found = _band_hashes(grams, starts, bands, hashes)
        ends, absent = np.concatenate(([0], np.cumsum(sizes > 0))), np.append(sizes == 0, False)
        return [pa.array(sizes), *(pa.array(name.view(np.int64)) for name in names),
                _lists(ends * 2 * bands, found.ravel(), absent)]
    return make


def _check(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs ``a``-``b`` whose full sets are similar enough."""
    joined = (pairs.join(sets.select(F.col("id").alias("a"), F.col("grams").alias("left")), "a")
              .join(sets.select(F.col("id").alias("b"), F.col("grams").alias("right")), "b"))

    def similar(batches):
        for batch in batches:
            left, right = batch.column(2), batch.column(3)
            kept = []
            for x, y in zip(left, right, strict=True):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                both = len(np.intersect1d(x, y, assume_unique=True))
                kept.append(100 * both >= min_percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return joined.select("a", "b", "left", "right").mapInArrow(similar, "a long, b long")


def _links_in_block(sets: pa.ListArray, min_percent: int) -> np.ndarray:
    """Which sets of a block are similar enough, as a square of booleans."""
    sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
    _, columns, counts = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = counts[columns] > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[shared]
    columns = (np.cumsum(counts > 1) - 1)[columns[shared]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    both = np.zeros((len(sets), len(sets)), np.int64)
    width = (1 << 23) // len(sets) + 1
    for low in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        start, stop = np.searchsorted(columns, (low, low + width))
        holds = np.zeros((len(sets), columns[stop - 1] - low + 1), np.float32)
        holds[rows[start:stop], columns[start:stop] - low] = 1
        both += (holds @ holds.T).astype(np.int64)
    return 100 * both >= min_percent * (sizes[:, None] + sizes - both)


def _join_block(min_percent: int):
    """Every set of a block that links connect to an earlier one, with the first set of its group."""
    def run(block: pa.Table) -> pa.Table:
        linked = _links_in_block(block["grams"].combine_chunks(), min_percent)
        first = np.full(len(linked), -1)
        for i in range(len(linked)):
            reached = np.array([i] if first[i] < 0 else [], np.int64)
            while len(reached):
                first[reached] = i
                reached = np.flatnonzero(linked[reached].any(axis=0) & (first < 0))
        reps = block["rep"].to_numpy()
        return pa.table({"a": reps[first], "b": reps}).filter(pa.array(first != np.arange(len(first))))
    return run


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_percent: int = MIN_PERCENT, bands: int = BANDS,
                          band_hashes: int = BAND_HASHES) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` and ``component_id``, the smallest id linked to it.

    Ids are unique longs.  Texts are linked if their sets of five-word
    shingles have a Jaccard similarity of at least ``min_percent``; links
    chain.  Null and empty texts have no shingles and stay alone.  With the
    default bands a pair at exactly 75 % is missed about once in 100,000.
    """
    texts = docs.select(column(id_col).cast("long").alias("id"), column(text_col).alias("text"))
    sketched = materialize(texts.mapInArrow(_describe(_sketch(bands, band_hashes), ["size", "name", "name2", "bands"]),
                                            "id long, size long, name long, name2 long, bands array<long>"))
    sets = sketched.where("size > 0 and id is not null").groupBy("size", "name", "name2").agg(
        F.min("id").alias("rep"), F.first("bands").alias("bands"))
    tables = materialize(_tables(sets, bands))

    linked = tables.select(F.col("hub").alias("a"), F.col("rep").alias("b")).where(
        (F.col("a") != F.col("b")) & _sizes_allow("size", "hub_size", min_percent)).distinct()
    involved = tables.select(F.col("rep").alias("id")).distinct()
    grams = materialize(texts.join(involved, "id").select("id", "text").mapInArrow(
        _describe(lambda grams, offsets: [_lists(offsets, grams)], ["grams"]), "id long, grams array<long>"))
    stars = materialize(_check(linked, grams, min_percent))

    blocks = _blocks(_unsettled(tables, stars)).join(grams.withColumnRenamed("id", "rep"), "rep")
    links = stars.unionByName(blocks.groupBy("one", "low", "high").applyInArrow(_join_block(min_percent), "a long, b long"))

    named = sets.select("size", "name", "name2", "rep").join(
        connected_components(links).withColumnRenamed("node", "rep"), "rep", "left")
    return (sketched.join(named, ["size", "name", "name2"], "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.coalesce("component", "rep", "id").alias("component_id")))


def _unsettled(tables: DataFrame, links: DataFrame) -> DataFrame:
    """The members of keys that the links to the hubs leave in more than one group, by the first band of the key.

    The hubs themselves have been compared with all others of their key.
    """
    grouped = tables.where("rep != hub").select("one", "key", "rep", "size").join(
        connected_components(links).withColumnRenamed("node", "rep"), "rep", "left").withColumn(
        "part", F.coalesce("component", "rep"))
    split = grouped.groupBy("key").agg(F.min("part").alias("least"), F.max("part").alias("most")).where("least != most")
    return grouped.join(split.select("key"), "key").select("one", "rep", "size").distinct()


def _blocks(members: DataFrame) -> DataFrame:
    """Each member once for every pair of blocks (``low``, ``high``) of its band that it takes part in."""
    counts = members.groupBy("one").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).alias("n"))
    return (members.join(counts, "one").withColumn("block", F.pmod(F.xxhash64("rep"), "n"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)))
            .where("n = 1 or other != block")
            .select("one", "rep", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))


def _sizes_allow(left: str, right: str, min_percent: int):
    """Sets whose sizes differ more than this can't be similar enough."""
    return 100 * F.least(left, right) >= min_percent * F.greatest(left, right)


def _tables(sets: DataFrame, bands: int) -> DataFrame:
    """Members of every table key that at least two sets share, with the key's smallest member as its hub."""
    halves = sets.select("rep", "size", F.posexplode("bands").alias("band", "hash"))
    shared = halves.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    kept = materialize(halves.join(shared, "hash").groupBy("rep", "size").agg(
        F.collect_list(F.when(F.col("band") < bands, F.col("hash"))).alias("first"),
        F.collect_list(F.when(F.col("band") >= bands, F.col("hash"))).alias("second")))
    keys = (kept.select("rep", "size", "second", F.explode("first").alias("one"))
            .select("rep", "size", "one", F.explode("second").alias("two"))
            .select("rep", "size", "one", F.xxhash64("one", "two").alias("key")))
    hubs = keys.groupBy("key").agg(F.min(F.struct("rep", "size")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    return keys.join(hubs, "key").select("one", "key", "rep", "size", F.col("hub.rep").alias("hub"),
                                         F.col("hub.size").alias("hub_size"))
