"""Benchmark items inside a corpus, found by latent semantic retrieval.

Documents are cut into overlapping passages, of a width for each group of items of like length.
A randomised SVD of the TF-IDF weights of passages and items gives a small
latent space; passages near an item there are candidates.  A candidate counts
as a leak if the item's words occur in it in order (longest common
subsequence) and the item's telling words, which carry its answer, are there
too.  So edited copies are found, and texts on the same subject are left alone.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField

from labelflow.llm.batches import SLICE_BYTES, Words, byte_slices, column, split_words, texts_of, with_text_results

BLOCK_ITEMS = 2000
RANK = 96
MAX_SPREAD = 2  # the longest item of a group has at most so many times the words of its shortest
STOP_WEIGHT = 2.0  # words found in more than about one block in seven tell nothing
REGISTERS = 256  # of each distinct count; its error is about 6 %
FREQUENT = 0.003  # occurrences a block from which a word's counts are multiplied as a dense column
DENSE_BLOCKS = 1024
MIN_COSINE = 0.5
MIN_IN_ORDER = 0.6
MIN_TELLING = 0.6


@dataclass
class LatentSpace:
    """A block of benchmark items with the weights and latent directions of their words."""

    ids: list[int]
    items: list[list[int]]  # the words of each item, as features
    index: pa.Array  # the words of all groups
    features: np.ndarray  # the feature of each of them, -1 if the group lacks it
    stride: int
    weights: np.ndarray
    directions: np.ndarray

    def __post_init__(self):
        self.squares = (self.weights ** 2).tolist()  # what a word adds to a TF-IDF product
        self.telling = [sum(self.squares[w] for w in set(words)) for words in self.items]
        self.directions = (self.weights[:, None] * self.directions).astype(np.float32)
        latent = np.stack([self.directions[words].sum(axis=0) for words in self.items])
        self.latent = latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)


def longest_common_subsequence(left: list[int], right: list[int]) -> int:
    """Its length, with one big integer as the row of the dynamic programme."""
    places: dict[int, int] = {}
    for i, word in enumerate(left):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(left)) - 1
    row = full
    for word in right:
        met = row & places.get(word, 0)
        row = ((row + met) | (row - met)) & full
    return len(left) - row.bit_count()


def _surroundings(words: Words) -> np.ndarray:
    """A hash of every word together with the two words before and after it in its text."""
    hashes = pd.util.hash_array(words.vocabulary.to_numpy(zero_copy_only=False), categorize=False)[words.codes]
    lengths = np.diff(words.offsets)
    docs = np.repeat(np.arange(len(lengths)), lengths)
    mixed = hashes.copy()
    for step, before, after in ((1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F), (2, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)):
        same = docs[step:] == docs[:-step]
        mixed[step:] += np.where(same, hashes[:-step], 0) * np.uint64(before)
        mixed[:-step] += np.where(same, hashes[step:], 0) * np.uint64(after)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ mixed >> np.uint64(32)


def _register(registers: np.ndarray, rows: np.ndarray | int, hashes: np.ndarray) -> None:
    """Add hashes to the HyperLogLog counts in the given rows."""
    places = rows * REGISTERS + (hashes % np.uint64(REGISTERS)).astype(np.int64)
    _, bits = np.frexp((hashes // np.uint64(REGISTERS)).astype(np.float64))
    np.maximum.at(registers.reshape(-1), places, (57 - np.minimum(bits, 56)).astype(np.uint8))


def _distinct(registers: np.ndarray) -> np.ndarray:
    """How many different hashes each row has seen."""
    raw = 0.7213 / (1 + 1.079 / REGISTERS) * REGISTERS ** 2 / np.exp2(-registers.astype(np.float64)).sum(axis=1)
    empty = (registers == 0).sum(axis=1)
    few = (raw <= 2.5 * REGISTERS) & (empty > 0)
    return np.where(few, REGISTERS * np.log(REGISTERS / np.maximum(empty, 1)), raw)


def word_weights(items: list[list[int]], counts: np.ndarray, blocks: float) -> np.ndarray:
    """Inverse frequencies, 0 for words that tell nothing; every item keeps those of the rarer half of its words."""
    weights = np.log1p(blocks / (counts + 1))
    dropped = weights < STOP_WEIGHT
    for item in items:
        words = np.unique(item)
        dropped[words[np.argsort(-weights[words], kind="stable")[:-(-len(words) // 2)]]] = False
    weights[dropped] = 0.0
    return weights


def _look_up(words: Words, index: pa.Array) -> np.ndarray:
    """The place of each word of the vocabulary in the index of all groups, -1 if it has none."""
    return pc.index_in(words.vocabulary, index).fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)


def _passages(words: Words, places: np.ndarray, features: np.ndarray, stride: int):
    """The feature and the block of every word that items have too, the text each block belongs to, and which words."""
    known = features[places][words.codes]
    lengths = np.diff(words.offsets)
    blocks = -(-lengths // stride)
    first = np.concatenate(([0], np.cumsum(blocks)))
    docs = np.repeat(np.arange(len(lengths)), lengths)
    block = first[docs] + (np.arange(len(known)) - words.offsets[docs]) // stride
    owner = np.repeat(np.arange(len(lengths)), blocks)
    kept = known >= 0
    return known[kept], block[kept], owner, kept


@dataclass
class ItemGroup:
    """Items of like length, their words as features, and the random matrix that starts their sketch."""

    ids: list[int]
    items: list[list[int]]
    index: pa.Array
    features: np.ndarray
    stride: int
    start: np.ndarray


def group_items(ids: list[int], texts: list[str], rank: int = RANK) -> list[ItemGroup]:
    """Groups by length, so that no item drowns in passages made for a much longer one."""
    grouped: list[list[tuple[int, list[str]]]] = []
    for item in sorted(((i, text.lower().split()) for i, text in zip(ids, texts, strict=True)), key=lambda item: len(item[1])):
        if not grouped or len(item[1]) > MAX_SPREAD * len(grouped[-1][0][1]):
            grouped.append([])
        grouped[-1].append(item)
    index = {word: i for i, word in enumerate(dict.fromkeys(w for group in grouped for _, words in group for w in words))}
    found = []
    for group in grouped:
        features = {word: i for i, word in enumerate(dict.fromkeys(w for _, words in group for w in words))}
        own = np.full(len(index) + 1, -1, np.int64)  # the last entry is for words that no group has
        own[[index[word] for word in features]] = range(len(features))
        start = np.random.default_rng(7).standard_normal((len(features), min(rank, len(features))), np.float32)
        found.append(ItemGroup([i for i, _ in group], [[features[w] for w in words] for _, words in group], pa.array(index), own,
                               -(-len(group[-1][1]) // 2), start))
    return found


def _stretches(known: np.ndarray, block: np.ndarray, n_blocks: int, n_features: int):
    """Stretches of blocks: the first one, frequent words with a table of their counts, and the other words with their blocks."""
    frequent = np.flatnonzero(np.bincount(known, minlength=n_features) > FREQUENT * n_blocks)
    column = np.full(n_features, -1)
    column[frequent] = range(len(frequent))
    for low in range(0, n_blocks, DENSE_BLOCKS):
        size = min(DENSE_BLOCKS, n_blocks - low)
        first, last = np.searchsorted(block, (low, low + size))
        words, where = known[first:last], block[first:last] - low
        at = column[words]
        dense = at >= 0
        counts = np.bincount(where[dense] * len(frequent) + at[dense], minlength=size * len(frequent))
        yield low, frequent, counts.reshape(size, len(frequent)).astype(np.float32), words[~dense], where[~dense]


def _block_sums(vectors: np.ndarray, frequent: np.ndarray, counts: np.ndarray, words: np.ndarray, where: np.ndarray) -> np.ndarray:
    """The sum of the vectors of each block's words."""
    sums = counts @ vectors[frequent]
    edges = np.flatnonzero(np.diff(where, prepend=-1))
    sums[where[edges]] += np.add.reduceat(vectors[words], edges)
    return sums


def _add_sketch(sketch: np.ndarray, start: np.ndarray, known: np.ndarray, block: np.ndarray, n_blocks: int) -> None:
    """Multiply the blocks' word counts with ``start`` and back."""
    for _, frequent, counts, words, where in _stretches(known, block, n_blocks, len(start)):
        rows = _block_sums(start, frequent, counts, words, where)
        sketch[frequent] += counts.T @ rows
        order = np.argsort(words, kind="stable")
        heads = np.flatnonzero(np.diff(words[order], prepend=-1))
        sketch[words[order][heads]] += np.add.reduceat(rows[where[order]], heads)


class _Sums:
    """In how many surroundings each feature and any word occurs, how many words and blocks there are, and the sketch."""

    SCHEMA = "place int, seen binary, sizes binary, sketch binary"

    def __init__(self, shape: tuple[int, int]):
        self.seen = np.zeros((shape[0] + 1, REGISTERS), np.uint8)
        self.sizes = np.zeros(2, np.int64)
        self.sketch = np.zeros(shape)

    def add(self, row) -> None:
        np.maximum(self.seen, np.frombuffer(row["seen"], np.uint8).reshape(self.seen.shape), out=self.seen)
        self.sizes += np.frombuffer(row["sizes"], np.int64)
        self.sketch += np.frombuffer(row["sketch"]).reshape(self.sketch.shape)

    def packed(self, place: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([place], pa.int32()), *(pa.array([part.tobytes()]) for part in (self.seen, self.sizes, self.sketch))],
            names=["place", "seen", "sizes", "sketch"])


def _corpus_sums(groups: list[ItemGroup]):
    def run(batches):
        sums = [_Sums(group.start.shape) for group in groups]
        for batch in batches:
            for part in byte_slices(batch, 0):
                words = split_words(pc.utf8_lower(texts_of(part.column(0))))
                around = _surroundings(words)
                places = _look_up(words, groups[0].index)
                everything = np.zeros((1, REGISTERS), np.uint8)
                _register(everything, 0, around)
                for group, own in zip(groups, sums, strict=True):
                    known, block, owner, kept = _passages(words, places, group.features, group.stride)
                    _register(own.seen, known, around[kept])
                    np.maximum(own.seen[-1], everything[0], out=own.seen[-1])
                    own.sizes += len(around), len(owner)
                    _add_sketch(own.sketch, group.start, known, block, len(owner))
        yield from (own.packed(place) for place, own in enumerate(sums))
    return run


def _added(shapes: list[tuple[int, int]]):
    def run(batches: Iterator[pa.RecordBatch]):
        sums = [_Sums(shape) for shape in shapes]
        for batch in batches:
            for row in batch.to_pylist():
                sums[row["place"]].add(row)
        yield from (own.packed(place) for place, own in enumerate(sums))
    return run


def fit_latent_spaces(docs: DataFrame, ids: list[int], texts: list[str], text_col: str = "text",
                      rank: int = RANK) -> list[LatentSpace]:
    """The latent spaces of a block of items and the corpus, one for each group of items of like length.

    Word weights and the SVD cover the items and all documents.  A word counts
    once for each of its surroundings, so text that is repeated very often, such
    as a leaked item, doesn't make its own words look common.  It is a one-pass
    randomised SVD: every task multiplies its passages' word counts with a
    random matrix and back, and the small sums meet in two steps.  Items weigh
    as much as all passages together, so the space keeps what tells the items
    apart.
    """
    groups = group_items(ids, texts, rank)
    shapes = [group.start.shape for group in groups]
    parts = docs.select(column(text_col)).mapInArrow(_corpus_sums(groups), _Sums.SCHEMA)
    sums = [_Sums(shape) for shape in shapes]
    for row in parts.repartition(8).mapInArrow(_added(shapes), _Sums.SCHEMA).toLocalIterator():
        sums[row["place"]].add(row)
    return [_latent_space(group, own) for group, own in zip(groups, sums, strict=True)]


def _latent_space(group: ItemGroup, sums: _Sums) -> LatentSpace:
    *counts, different = _distinct(sums.seen)
    n_words, n_blocks = sums.sizes
    weights = word_weights(group.items, np.array(counts), n_blocks * min(1.0, different / max(n_words, 1)))
    of_items = np.zeros(group.start.shape)
    for item in group.items:
        np.add.at(of_items, item, group.start[item].sum(axis=0))
    balance = max(1.0, np.linalg.norm(sums.sketch) / max(np.linalg.norm(of_items), 1e-12))
    # Weighting the rows turns the sketch of word counts into one of TF-IDF weights.
    directions, _ = np.linalg.qr(weights[:, None] * (sums.sketch + balance * of_items))
    return LatentSpace(group.ids, group.items, group.index, group.features, group.stride, weights, directions)


def _near_passages(space: LatentSpace, known: np.ndarray, block: np.ndarray, owner: np.ndarray, min_cosine: float):
    """Pairs (passage, item) that are near in the latent space; passage i is the blocks i to i + 2 of its text."""
    n = len(owner)
    sums = np.zeros((n + 2, space.latent.shape[1]), np.float32)
    for low, *stretch in _stretches(known, block, n, len(space.directions)):
        part = _block_sums(space.directions, *stretch)
        sums[low:low + len(part)] = part
    for low in range(0, n, 1 << 14):
        at = np.arange(low, min(n, low + (1 << 14)))
        latent = sums[at]
        for later in (1, 2):
            same = owner[np.minimum(at + later, n - 1)] == owner[at]
            latent = latent + sums[at + later] * same[:, None]
        lengths = np.maximum(np.sqrt(np.einsum("ij,ij->i", latent, latent)), 1e-12)
        products = latent @ space.latent.T
        for passage, item in zip(*np.nonzero(products >= min_cosine * lengths[:, None]), strict=True):
            yield low + passage, item, float(products[passage, item] / lengths[passage])


def _leaks(space: LatentSpace, split: Words, places: np.ndarray, min_cosine: float, min_in_order: float, min_telling: float):
    """Every (text, item id, share in order, cosine) of the items of one latent space."""
    known, block, owner, _ = _passages(split, places, space.features, space.stride)
    found: dict[tuple[int, int], tuple[float, float]] = {}
    last = None
    for passage, i, cosine in _near_passages(space, known, block, owner, min_cosine):
        if passage != last:
            last, end = passage, np.searchsorted(owner, owner[passage], side="right")
            low, high = np.searchsorted(block, (passage, min(passage + 3, end)))
            words = known[low:high].tolist()
            present = set(words)
        item = space.items[i]
        if sum(space.squares[w] for w in present.intersection(item)) < min_telling * space.telling[i]:
            continue
        in_order = longest_common_subsequence(item, words) / len(item)
        if in_order >= min_in_order:
            at = owner[passage], i
            found[at] = max(found.get(at, (0.0, 0.0)), (in_order, cosine))
    return [(text, space.ids[i], *best) for (text, i), best in found.items()]


def _finder(spaces: list[LatentSpace], min_cosine: float, min_in_order: float, min_telling: float):
    def find(texts: pa.Array) -> list[pa.Array]:
        split = split_words(pc.utf8_lower(texts))
        places = _look_up(split, spaces[0].index)
        lists: list[list[tuple[int, float, float]]] = [[] for _ in range(len(texts))]
        for space in spaces:
            for text, *leak in _leaks(space, split, places, min_cosine, min_in_order, min_telling):
                lists[text].append(tuple(leak))
        return [pa.array([[row[part] for row in sorted(hits)] for hits in lists], pa.list_(kind))
                for part, kind in enumerate((pa.int64(), pa.float64(), pa.float64()))]

    return find


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                         item_text_col: str = "text", keep: Collection[str] | None = None,
                         min_cosine: float = MIN_COSINE, min_in_order: float = MIN_IN_ORDER,
                         min_telling: float = MIN_TELLING, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``docs`` with the array ``leaks`` of (item_id, in_order, cosine) for the benchmark items in each text.

    ``in_order`` is the share of the item's words found in order.  Items
    without words or id are ignored; texts without words hold none.  The benchmark
    is searched in blocks of ``block_items``, so its size is not limited.
    """
    items = (benchmark.select(column(item_id_col).cast("long").alias("id"), column(item_text_col).alias("text"))
             .where("id is not null and text rlike '[^ \\t-\\r]'").distinct().orderBy(F.size(F.split("text", "[ \\t-\\r]+")), "id"))
    fields = [StructField(n, ArrayType(t)) for n, t in (("leak_items", LongType()), ("leak_order", DoubleType()),
                                                        ("leak_cosine", DoubleType()))]
    carried = [c for c in docs.columns if c != "leaks" and (keep is None or c in keep)]
    sources, empty = docs, F.array().cast("array<struct<item_id:long,in_order:double,cosine:double>>")
    found = docs.withColumn("leaks", empty)
    for block in batched(items.toLocalIterator(), block_items):
        spaces = fit_latent_spaces(sources, [r.id for r in block], [r.text for r in block], text_col)
        # Narrow passages are many, so they get smaller slices of the texts.
        limit = min(SLICE_BYTES, min(space.stride for space in spaces) << 21)
        found = with_text_results(found, text_col, fields, lambda s=spaces: _finder(s, min_cosine, min_in_order, min_telling),
                                  keep={*carried, text_col, "leaks"}, limit=limit)
        found = found.withColumn("leaks", F.array_sort(F.concat("leaks", F.transform(
            F.arrays_zip("leak_items", "leak_order", "leak_cosine"), lambda x: F.struct(
                x["leak_items"].alias("item_id"), x["leak_order"].alias("in_order"),
                x["leak_cosine"].alias("cosine")))))).drop("leak_items", "leak_order", "leak_cosine")
    return found.select(*map(column, carried), "leaks")
