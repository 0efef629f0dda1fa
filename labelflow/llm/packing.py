"""Packs the tokens of texts into as few training sequences of a fixed length as it can.

A text longer than a sequence is cut into full pieces and a rest; every piece
then stays whole.  Pieces are dealt at random to groups of bounded size, and a
grouping genetic algorithm packs each group: a child takes whole well-filled
sequences from one parent, keeps those of the other that hold none of their
pieces, and best-fits the pieces left over.  Several islands evolve each group
as separate tasks and exchange their best packings between epochs; a group
that reaches the lower bound is finished.  The emptiest sequence of each group
is then taken apart and its pieces are packed again across groups, so what
stays empty doesn't grow with the number of groups.
"""

from __future__ import annotations

import os
import random
import zlib
from functools import lru_cache
from itertools import batched, pairwise
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from labelflow.llm.batches import column, split_words, with_text_results
from labelflow.session import materialize

GROUP_PIECES = 4096
ISLANDS = 3
EPOCHS = 3
POPULATION = 8
GENERATIONS = 40  # of each epoch
MEMO_BYTES = 48 << 20
SIGNS = ".,!?;:"
MARK = "|"  # stands between words that are encoded as one text
JOINED_WORDS = 1 << 12


class Packing:
    """Sequences as lists of pieces, and how full each is."""

    def __init__(self, bins: list[list[int]], fills: list[int]):
        self.bins = bins
        self.fills = fills
        # Lower is better: fewer sequences, then fuller ones.
        self.key = len(bins), -sum(map(mul, fills, fills))

    def rank(self) -> tuple[int, int]:
        return self.key


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """So many sequences are needed at least, also where many pieces exceed half of one (Martello and Toth)."""
    counts = np.bincount(sizes, minlength=capacity + 1)
    number = np.concatenate((np.cumsum(counts[::-1])[::-1], [0]))  # of pieces at least so long
    total = np.concatenate((np.cumsum((counts * np.arange(capacity + 1))[::-1])[::-1], [0]))
    half = capacity // 2 + 1
    small = np.arange(half)  # pieces shorter than this are left out
    own = number[capacity - small + 1]  # can share with none of the others
    large, filled = number[half] - own, total[half] - total[capacity - small + 1]
    rest = total[small] - total[half] - (large * capacity - filled)
    return int((own + large + np.maximum(0, -(-rest // capacity))).max(initial=0))


def best_fit(packing: Packing, loose: list[int], sizes: list[int], capacity: int) -> Packing:
    """Put each loose piece, in order, where it leaves the least room; ``sizes`` fall, so the longest come first."""
    bins, fills = [*packing.bins], [*packing.fills]
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    some = 0  # a bit for every size of room that is there
    for i, fill in enumerate(fills):
        if fill < capacity:
            rooms[capacity - fill].append(i)
    for room, there in enumerate(rooms):
        if there:
            some |= 1 << room
    for piece in sorted(loose):
        size = sizes[piece]
        fitting = some >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            at = rooms[room].pop()
            if not rooms[room]:
                some ^= 1 << room
            bins[at] = [*bins[at], piece]  # parents keep their lists
            fills[at] += size
        else:
            at, room = len(bins), capacity
            bins.append([piece])
            fills.append(size)
        if room > size:
            if not rooms[room - size]:
                some |= 1 << room - size
            rooms[room - size].append(at)
    return Packing(bins, fills)


def crossover(left: Packing, right: Packing, sizes: list[int], capacity: int, chance: random.Random) -> Packing:
    """A child with whole well-filled sequences of ``right``, and of ``left`` what they leave."""
    middle = sorted(right.fills)[len(right.fills) // 2]
    kept = [(b, fill) for b, fill in zip(right.bins, right.fills, strict=True) if fill >= middle and chance.random() < 0.5]
    taken = {piece for b, _ in kept for piece in b}
    # Some of the emptier sequences are taken apart too, which lets the best fit find new partners.
    spared = sorted(left.fills)[len(left.fills) // 10]
    loose = []
    for b, fill in zip(left.bins, left.fills, strict=True):
        if taken.isdisjoint(b) and (fill > spared or chance.random() < 0.3):
            kept.append((b, fill))
        else:
            loose += [piece for piece in b if piece not in taken]
    return best_fit(Packing([b for b, _ in kept], [fill for _, fill in kept]), loose, sizes, capacity)


def evolve(lengths: list[int], guests: list[list[int]], capacity: int, seed: int) -> tuple[list[int], bool]:
    """The sequence of each piece after one epoch of one island, and whether no packing can have fewer.

    ``guests`` are packings of the epoch before, from all islands.
    """
    chance = random.Random(seed)
    bound = lower_bound(np.array(lengths, np.int64), capacity)
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])  # pieces go by length from here on
    sizes = [lengths[i] for i in order]
    nothing = Packing([], [])
    population = []
    for guest in guests:
        bins: list[list[int]] = [[] for _ in range(max(guest, default=-1) + 1)]
        for piece, i in enumerate(order):
            bins[guest[i]].append(piece)
        population.append(Packing(bins, [sum(map(sizes.__getitem__, b)) for b in bins]))
    if not population:
        population.append(best_fit(nothing, [*range(len(sizes))], sizes, capacity))
    best = min(population, key=Packing.rank)
    while len(best.bins) > bound and len(population) < POPULATION:
        # Others start from a random part packed first.
        first = set(chance.sample(range(len(sizes)), len(sizes) // 2))
        start = best_fit(nothing, [*first], sizes, capacity)
        population.append(best_fit(start, [i for i in range(len(sizes)) if i not in first], sizes, capacity))
        best = min(best, population[-1], key=Packing.rank)
    for _ in range(GENERATIONS):
        if len(best.bins) <= bound:
            break
        left, right = (min(chance.sample(population, 2), key=Packing.rank) for _ in range(2))
        child = crossover(left, right, sizes, capacity, chance)
        worst = max(range(len(population)), key=lambda i: population[i].rank())
        if child.rank() < population[worst].rank():
            population[worst] = child
            best = min(best, child, key=Packing.rank)
    found = [0] * len(sizes)
    for b, pieces in enumerate(best.bins):
        for piece in pieces:
            found[order[piece]] = b
    return found, len(best.bins) <= bound


def _evolved(capacity: int):
    """Rows (group, island, epoch, sizes, guests) to (group, sizes, packing, sequences, closed)."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                packing, closed = evolve(row["sizes"], row["guests"], capacity, hash((row["group"], row["island"], row["epoch"])))
                yield pa.RecordBatch.from_pylist(
                    [{"group": row["group"], "sizes": row["sizes"], "packing": packing,
                      "sequences": max(packing, default=-1) + 1, "closed": closed}],
                    pa.schema([("group", pa.int64()), ("sizes", pa.list_(pa.int32())), ("packing", pa.list_(pa.int32())),
                               ("sequences", pa.int64()), ("closed", pa.bool_())]))
    return run


def _pack_groups(groups: DataFrame, n_groups: int, capacity: int) -> DataFrame:
    """The best ``packing`` of each group (``group``, ``sizes``) that its islands find."""
    state = groups.select("group", "sizes", F.array().cast("array<array<int>>").alias("guests"))
    done = []
    for epoch in range(EPOCHS):
        tasks = state.select("group", "sizes", "guests", F.lit(epoch).alias("epoch"),
                             F.explode(F.sequence(F.lit(1), F.lit(ISLANDS))).alias("island"))
        # By number, as the few bytes of a group say nothing of the work in it.
        cores = groups.sparkSession.sparkContext.defaultParallelism
        spread = tasks.repartition(min(n_groups * ISLANDS, max(4 * cores, n_groups // 16)), "group", "island")
        tried = spread.mapInArrow(_evolved(capacity), "group long, sizes array<int>, packing array<int>, sequences long, "
                                                      "closed boolean")
        best = materialize(tried.groupBy("group").agg(
            F.first("sizes").alias("sizes"), F.min_by("packing", F.struct("sequences", "packing")).alias("packing"),
            F.max("closed").alias("closed"), F.collect_list("packing").alias("guests")))
        last = epoch == EPOCHS - 1
        done.append(best.select("group", "packing") if last else best.where("closed").select("group", "packing"))
        state = best.where("not closed").select("group", "sizes", "guests")
        if last or state.isEmpty():
            break
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found


def _placed(batches):
    """Each piece's sequence within its group, its place there, and whether the sequence is the group's emptiest."""
    for batch in batches:
        sizes, packing, places, emptiest = batch.column("sizes"), batch.column("packing"), [], []
        for lengths, bins in zip(sizes.to_pylist(), packing.to_pylist(), strict=True):
            fills = [0] * (max(bins) + 1)
            for length, b in zip(lengths, bins, strict=True):
                places.append(fills[b])
                fills[b] += length
            least = fills.index(min(fills)) if len(fills) > 1 else -1  # so each level has at most half the pieces
            emptiest += [b == least for b in bins]
        offsets = np.concatenate(([0], np.cumsum(packing.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("group"), batch.column("pieces"), packing,
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(places, pa.int64())),
             pa.ListArray.from_arrays(pa.array(offsets), pa.array(emptiest, pa.bool_()))],
            names=["group", "pieces", "packing", "places", "emptiest"])


def pack_pieces(pieces: DataFrame, capacity: int, length_col: str = "length",
                group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in that sequence, gapless from 0.

    Lengths are from 1 to ``capacity``.  Equal rows are different pieces.
    """
    names = pieces.columns
    carried = F.struct(*[column(name).alias(f"c{i}") for i, name in enumerate(names)])
    loose = materialize(pieces.select(carried.alias("piece"), column(length_col).cast("int").alias("size")))
    packed, level = [], 0
    while True:
        n_groups = max(1, -(-loose.count() // group_pieces))
        groups = materialize(loose.withColumn("group", F.floor(F.rand(level) * n_groups)).groupBy("group").agg(
            F.collect_list("piece").alias("pieces"), F.collect_list("size").alias("sizes")))
        shape = groups.schema["pieces"].simpleString().removeprefix("pieces:")
        placed = groups.join(_pack_groups(groups, n_groups, capacity), "group").mapInArrow(
            _placed, f"group long, pieces {shape}, packing array<int>, places array<long>, emptiest array<boolean>")
        rows = placed.select("group", F.inline(F.arrays_zip("pieces", "packing", "places", "emptiest")))
        # Sequences are numbered by level, group and place in the group.
        number = F.lit(level << 57) + F.shiftleft("group", 20) + F.col("packing")
        rows = materialize(rows.select("pieces", number.alias("sequence_id"), "places", "emptiest"))
        packed.append(rows if n_groups == 1 else rows.where("not emptiest"))
        if n_groups == 1:
            break
        loose = materialize(rows.where("emptiest").select(
            F.col("pieces").alias("piece"), F.col(f"pieces.c{names.index(length_col)}").cast("int").alias("size")))
        level += 1
    found = packed[0]
    for more in packed[1:]:
        found = found.unionByName(more)
    return found.select(*[F.col(f"pieces.c{i}").alias(name) for i, name in enumerate(names)], "sequence_id",
                        F.col("places").alias("offset"))


def _packed(ids: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Ids as the bytes of 32-bit numbers, one value up to each stop."""
    offsets = np.concatenate(([0], 4 * stops)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(stops), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])


def _word_encoder(tokenizer):
    """From different words to the ids of each, by as few calls and texts as the tokenizer allows."""
    mark = tokenizer.encode(MARK, add_special_tokens=False).ids
    # In models that mark the end of a word, every word of letters ends with one of these ids.
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    last = np.ones(tokenizer.get_vocab_size(), bool)
    tokens = tokenizer.get_vocab(with_added_tokens=False)
    last[[i for token, i in tokens.items() if not suffix or not token.endswith(suffix)]] = False
    spelled = bool(suffix) and sum(len(token) == len(suffix) + 1 and token.endswith(suffix) for token in tokens) >= 256

    def encode(texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, np.int64) for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_part(words: list[str]) -> pa.Array:
        # One long text costs much less than a text for each word.
        if spelled and all(map(str.isalpha, words)):
            ids = encode([" ".join(words)])[0]
            stops = np.flatnonzero(last[ids]) + 1
            if len(stops) == len(words):
                return _packed(ids, stops)
        if len(mark) == 1 and not any(MARK in word for word in words):
            ids = encode([f" {MARK} ".join(words)])[0]
            marks = np.flatnonzero(ids == mark[0])
            if len(marks) == len(words) - 1:
                return _packed(np.delete(ids, marks), np.append(marks, len(ids)) - np.arange(len(words)))
        found = encode(words)
        return _packed(np.concatenate(found), np.cumsum([*map(len, found)]))

    def encode_words(words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The words, in another order, and their ids."""
        marked, letters = pc.match_substring(words, MARK), pc.utf8_is_alpha(words)
        kinds = letters, marked, pc.invert(pc.or_(letters, marked))
        sorted_words = [words.filter(kind) for kind in kinds]
        parts = [_packed(np.array([], np.int64), np.array([], np.int64))]
        parts += [encode_part([*part]) for some in sorted_words for part in batched(some.to_pylist(), JOINED_WORDS)]
        return pa.concat_arrays(sorted_words), pa.concat_arrays(parts)

    return encode_words


@lru_cache(maxsize=1)
def _piecer(definition: str, capacity: int, end_id: int):
    """From an array of texts to the number of tokens of each and the checksums of its pieces.

    Tasks that share a Python process share the words it remembers, at most
    about ``MEMO_BYTES`` besides those of the texts at hand.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode_words = _word_encoder(tokenizer)
    normalized = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * capacity
    known, known_ids = pa.array([], pa.string()), pa.array([], pa.binary())
    checked = False

    def ids_of(words: pa.Array) -> pa.Array:
        nonlocal known, known_ids
        coded = words.dictionary_encode()
        different = coded.dictionary
        at = pc.index_in(different, known)
        if at.null_count:
            if known.nbytes + known_ids.nbytes > MEMO_BYTES:
                known, known_ids, at = known[:0], known_ids[:0], pa.nulls(len(different), pa.int32())
            new, ids = encode_words(different.filter(at.is_null()))
            at = pc.coalesce(at, pc.add(pc.index_in(different, new), len(known)))
            known, known_ids = pa.concat_arrays([known, new]), pa.concat_arrays([known_ids, ids])
        return known_ids.take(at.take(coded.indices))

    def ids_of_vocabulary(words: pa.Array) -> pa.Array:
        """Sentence signs behind the last letter or digit of a word are looked up apart from it."""
        bare = pc.ascii_rtrim(words, SIGNS)
        before = pc.utf8_slice_codeunits(bare, -1).dictionary_encode()
        # Some letters are normalized to a letter and an accent, which would stay with the signs.
        parts = pa.array([normalized(sign)[-1:].isalnum() for sign in before.dictionary.to_pylist()], pa.bool_())
        stems = pc.if_else(parts.take(before.indices), bare, words)
        signed = pc.not_equal(pc.binary_length(stems), pc.binary_length(words))
        lengths = pc.utf8_length(stems.filter(signed)).to_pylist()
        signs = [word[n:] for word, n in zip(words.filter(signed).to_pylist(), lengths, strict=True)]
        ids = ids_of(pa.concat_arrays([stems, pa.array(signs, pa.string())]))
        behind = pc.replace_with_mask(pa.repeat(b"", len(words)), signed, ids[len(words):])
        return pc.binary_join_element_wise(ids[:len(words)], behind, b"")

    def cut(texts: pa.Array) -> list[pa.Array]:
        nonlocal checked
        words = split_words(texts)
        found = ids_of_vocabulary(words.vocabulary).cast(pa.large_binary()).take(pa.array(words.codes))
        _, offsets, data = found.buffers()
        places = np.frombuffer(offsets, np.int64)[words.offsets] if len(found) else words.offsets
        view = memoryview(data or b"").cast("B")
        counts, checksums = [], []
        for start, stop in pairwise(places.tolist()):
            ids = view[start:stop]
            if not checked and stop > start:
                checked = True
                whole = tokenizer.encode(texts[len(counts)].as_py(), add_special_tokens=False).ids
                if np.array(whole, "<u4").tobytes() != ids:
                    raise ValueError("the tokenizer doesn't split texts at white space and before sentence signs")
            counts.append(len(ids) // 4 + 1)
            sums = [zlib.crc32(ids[at:at + step]) for at in range(0, len(ids) + 4, step)]
            checksums.append([*sums[:-1], zlib.crc32(end, sums[-1])])
        return [pa.array(counts, pa.int64()), pa.array(checksums, pa.list_(pa.int64()))]

    return cut


def pack_texts(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Where each piece of each whole text stands in training sequences of ``capacity`` tokens.

    Every text, a null one like an empty one, ends with ``end_id``.  One row
    per piece: ``id_col``, ``piece`` (from 0), ``start`` in its text's tokens,
    ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``sequence_id`` and ``offset``.  The tokenizer is a ``tokenizers`` JSON
    file that splits texts at white space and between a letter and a sentence
    sign; each task checks that on its first text.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    fields = [StructField("n_ids", LongType()), StructField("checksums", ArrayType(LongType()))]
    cut = with_text_results(docs.select(column(id_col).alias("id"), column(text_col).alias("text")), "text", fields,
                            lambda: _piecer(definition, capacity, end_id), keep=["id"])
    pieces = cut.select("id", "n_ids", F.posexplode("checksums").alias("piece", "ids_crc32")).withColumn(
        "start", F.col("piece").cast("long") * capacity)
    pieces = pieces.select("id", "piece", "start", F.least(F.lit(capacity), F.col("n_ids") - F.col("start")).alias("length"),
                           "ids_crc32")
    return pack_pieces(pieces, capacity).withColumnRenamed("id", id_col)
