"""Near-duplicate vectors by sorted projection passes.

In every pass the vectors of a label are put in the order of a string of
random projection signs, so vectors at a small angle tend to lie close
together; each is compared with its next neighbours only.  Links found in any
pass are merged into groups.  Links are then counted inside each group: two
vectors that are both within half the angle limit of the group's first one
must be linked, so a dense group of copies needs one comparison per member.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.llm.batches import column
from labelflow.llm.components import connected_components
from labelflow.session import materialize

MIN_COSINE = 0.93
WINDOW = 1024
CROWDING = 64  # so many times more vectors than in an even spread may lie between two that are linked
MISS_RATE = 1e-4
BLOCK = 512


def passes_needed(n: int, min_cosine: float, window: int, miss_rate: float) -> int:
    """Passes after which a pair at the angle limit was neighbours at least once, but for ``miss_rate``.

    Among ``n`` evenly spread vectors a pair is within the window if it
    agrees in about log2(n / window) signs; where vectors crowd it takes more.
    """
    agree = 1 - math.acos(min_cosine) / math.pi
    together = agree ** max(1.0, math.log2(max(n, 2) * CROWDING / window))
    return math.ceil(math.log(miss_rate) / math.log(1 - together))


def _matrix(array: pa.Array) -> np.ndarray:
    """Vectors of one length as rows."""
    return array.flatten().to_numpy().reshape(len(array), -1)


def _signs(passes: int):
    """Every vector once per pass, with its projection signs as a sort key."""
    def run(batches):
        for batch in batches:
            sizes = batch.column(2).to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                for low in range(0, len(part), 2048):
                    some = part.slice(low, 2048)
                    unit = _matrix(some.column(3))
                    for number in range(passes):
                        planes = np.random.default_rng((number, size)).standard_normal((size, 63))
                        keys = (unit @ planes > 0) @ (1 << np.arange(62, -1, -1, dtype=np.int64))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(some), number, np.int32)), pa.array(keys), *some.columns],
                            names=["pass", "key", "id", "label", "size", "unit"])
    return run


def _neighbour_links(min_cosine: float, window: int):
    """Links between neighbours of a sorted partition, without those that follow from others of the batch."""
    def run(batches):
        tail = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if tail is None else [tail, batch]).combine_chunks().to_batches()[0]
            tail = rows.slice(max(0, len(rows) - window))
            run_of = np.stack([rows.column(i).to_numpy() for i in (0, 2, 3)])
            edges = np.concatenate(([0], np.flatnonzero((run_of[:, 1:] != run_of[:, :-1]).any(axis=0)) + 1, [len(rows)]))
            ids = rows.column(1).to_numpy()
            for low, high in zip(edges[:-1], edges[1:], strict=True):
                for start in range(low, high, 1 << 14):
                    stop = min(high, start + (1 << 14) + window)
                    unit = _matrix(rows.column(4).slice(start, stop - start))
                    a, b = _forest(unit, min_cosine, window)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[start + a]), pa.array(ids[start + b])], names=["a", "b"])
    return run


def _forest(unit: np.ndarray, min_cosine: float, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row that links within the window connect to an earlier one: the first row it is connected to, and itself."""
    root = np.arange(len(unit))
    for low in range(0, len(unit), BLOCK):
        near = unit[low:low + BLOCK] @ unit[low:low + BLOCK + window].T >= min_cosine
        a, b = np.nonzero(near)
        ahead = (b > a) & (b - a <= window)
        a, b = a[ahead] + low, b[ahead] + low
        while len(apart := np.flatnonzero(root[a] != root[b])):
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
            while (root[root] != root).any():
                root = root[root]
    joined = np.flatnonzero(root != np.arange(len(unit)))
    return root[joined], joined


def _count_links(min_cosine: float):
    """Links between two blocks of a group: per vector outside the core, and per core vector with those outside."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                outer, all_ = row["outer"], row["members"]
                linked = (np.array([x["unit"] for x in outer]) @ np.array([x["unit"] for x in all_]).T) >= min_cosine
                ids = np.array([x["id"] for x in all_])
                own = np.array([x["id"] for x in outer])
                linked &= own[:, None] != ids
                core = np.array([x["core"] for x in all_])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate((own, ids[core]))),
                     pa.array(np.concatenate((linked.sum(axis=1), linked[:, core].sum(axis=0))).astype(np.int64))],
                    names=["id", "links"])
    return run


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", min_cosine: float = MIN_COSINE, window: int = WINDOW,
                           miss_rate: float = MISS_RATE) -> DataFrame:
    """One row per vector: ``id_col``, ``n_links`` and ``component_id``, the smallest id it is linked to.

    Ids are unique longs.  Vectors of one label and length are linked if their
    cosine, in double precision, is at least ``min_cosine``.  Vectors without
    a label, and those that are null, zero or hold null or non-finite
    components, are linked with nothing.
    """
    given = vectors.select(column(id_col).cast("long").alias("id"), column(label_col).cast("long").alias("label"),
                           column(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    top = F.array_max(F.transform("v", F.abs))
    scaled = F.transform("v", lambda x: x / F.col("top"))  # keeps squares of extreme components finite
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x))
    units = materialize(given.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
                        .withColumn("top", top).where("top > 0").withColumn("v", scaled).withColumn("norm", norm)
                        .select("id", "label", F.size("v").alias("size"),
                                F.transform("v", lambda x: x / F.col("norm")).alias("unit")))
    passes = passes_needed(units.count(), min_cosine, window, miss_rate)
    order = ["pass", "size", "label", "key", "id"]
    ordered = (units.mapInArrow(_signs(passes), "pass int, key long, id long, label long, size int, unit array<double>")
               .repartitionByRange(*order).sortWithinPartitions(*order))
    links = ordered.select("pass", "id", "label", "size", "unit").mapInArrow(
        _neighbour_links(min_cosine, window), "a long, b long")
    groups = materialize(connected_components(materialize(links.distinct())))

    members = groups.join(units.select(F.col("id").alias("node"), "unit"), "node")
    hubs = members.where("node = component").select("component", F.col("unit").alias("hub"))
    cosine = F.aggregate(F.zip_with("unit", "hub", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    # Two angles of at most half the limit can't add up to more than it.
    inner = math.cos(math.acos(min_cosine) / 2) + 1e-9
    members = materialize(members.join(hubs, "component").select(
        "component", F.col("node").alias("id"), "unit", (cosine >= inner).alias("core")))
    sizes = members.groupBy("component").agg(F.count("*").alias("n"), F.count_if("core").alias("n_core"))
    loose = members.join(sizes.where("n_core < n"), "component").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / BLOCK)))
    blocks = loose.groupBy("component", "block").agg(F.collect_list(F.struct("id", "unit", "core")).alias("members"))
    outer = blocks.select("component", F.filter("members", lambda m: ~m["core"]).alias("outer")).where("size(outer) > 0")
    counted = (outer.join(blocks.select("component", "members"), "component").select("outer", "members")
               .mapInArrow(_count_links(min_cosine), "id long, links long").groupBy("id").agg(F.sum("links").alias("links")))
    linked = (members.select("component", "id", "core").join(sizes, "component").join(counted, "id", "left")
              .select("id", "component", (F.coalesce("links", F.lit(0)) + F.when(F.col("core"), F.col("n_core") - 1)
                                          .otherwise(0)).alias("n_links")))
    return given.select("id").join(linked, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
