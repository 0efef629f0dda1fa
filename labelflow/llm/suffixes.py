"""Suffix order and indexes over the segments of one shard.

* ``repeats_by_interval_expansion`` finds common prefixes by breadth-first
  backward extension over the Burrows-Wheeler transform.
* ``FMIndex`` is a compressed full-text index: a wavelet matrix of packed bits
  that answers backward search for many patterns at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from labelflow.llm.repeats import merged


class Segments:
    """Segments as one sequence in which a separator of its own ends each of them."""

    def __init__(self, table: pa.Table, kind: type):
        table = table.combine_chunks().sort_by([("id", "ascending"), ("start", "ascending")])
        data = table["data"].to_pylist()
        self.n_segments = len(data)
        sizes = np.array([len(d) for d in data]) // np.dtype(kind).itemsize
        names, symbols = np.unique(np.frombuffer(b"".join(data), kind), return_inverse=True)
        ends = np.cumsum(sizes + 1) - 1
        self.text = np.empty(len(symbols) + len(data), np.int64)
        inside = np.ones(len(self.text), bool)
        inside[ends] = False
        self.text[inside] = symbols + len(data)
        self.text[ends] = np.arange(len(data))
        self.n_symbols = len(data) + len(names)
        owner = np.repeat(np.arange(len(data)), sizes + 1)
        self.left = ends[owner] - np.arange(len(self.text))  # symbols until the separator
        self.id = table["id"].to_numpy()[owner]
        self.start = table["start"].to_numpy()[owner] + sizes[owner] - self.left
        self.copies = table["n"].to_numpy()[owner]

    def suffix_array(self) -> np.ndarray:
        """Positions in the order of what follows them.

        Sorts by the first few symbols, then only what still looks equal by
        twice the length each time.  As separators differ, equal stretches
        never reach the end of the text.
        """
        n, length = len(self.text), max(1, 62 // self.n_symbols.bit_length())
        key = np.zeros(n, np.int64)
        for step in range(length):
            key *= self.n_symbols
            key[:max(0, n - step)] += self.text[step:]
        order, rank, rows = np.arange(n), np.empty(n, np.int64), np.arange(n)
        while len(rows):
            by = np.argsort(key, kind="stable")
            key, at = key[by], order[rows][by]
            order[rows] = at
            new = np.ones(len(rows) + 1, bool)
            new[1:-1] = key[1:] != key[:-1]
            rank[at] = rows[np.maximum.accumulate(np.where(new[:-1], np.arange(len(rows)), 0))]
            tied = ~(new[:-1] & new[1:])
            rows, at = rows[tied], at[tied]
            key = rank[at] * n + rank[at + length]
            length *= 2
        return order


def repeats_by_interval_expansion(table: pa.Table, window: int) -> pa.RecordBatch:
    """Spans covered by windows of bytes that occur earlier in the shard as well.

    Two neighbours in suffix order part after 0 symbols if they begin
    differently.  Going backwards by one symbol, they part after one more than
    what lies between them did.  So each round settles the neighbours with the
    next larger common prefix; after ``window`` rounds the rest have at least
    that much in common, and nothing longer is worked out.
    """
    text = Segments(table, np.uint8)
    suffixes = text.suffix_array()
    transform = text.text[suffixes - 1]
    row = np.argsort(transform, kind="stable")  # the row that each row comes from, one symbol later
    apart = np.ones(len(row), bool)
    apart[1:] = transform[row][1:] != transform[row][:-1]
    unsettled = np.flatnonzero(~apart)
    low, high = row[unsettled - 1], row[unsettled]
    for _ in range(window - 1):
        before = np.cumsum(apart, dtype=np.int32)
        parted = before[high] > before[low]
        if not parted.any():
            break
        apart[unsettled[parted]] = True
        unsettled, low, high = unsettled[~parted], low[~parted], high[~parted]
    group = np.cumsum(apart)
    whole = text.left[suffixes] >= window
    suffixes, group = suffixes[whole], group[whole]
    order = np.lexsort((suffixes, group))  # segments lie in the order of id and start
    suffixes, group = suffixes[order], group[order]
    later = np.zeros(len(group), bool)
    later[1:] = group[1:] == group[:-1]
    at = suffixes[later]
    return merged(text.id[at], text.start[at], window)


class FMIndex:
    """Backward search over a sequence of integers below ``n_symbols``."""

    def __init__(self, transform: np.ndarray, n_symbols: int):
        self.first = np.concatenate(([0], np.cumsum(np.bincount(transform, minlength=n_symbols))))
        self.levels = []
        for shift in range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1):
            bits = (transform >> shift) & 1
            packed = np.packbits(np.append(bits, np.zeros(-len(bits) % 64 + 64, np.int64)).astype(np.uint8), bitorder="little")
            words = packed.view(np.uint64)
            counts = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)))
            self.levels.append((shift, words, counts, len(bits) - int(bits.sum())))
            transform = np.concatenate((transform[bits == 0], transform[bits == 1]))
        # Where each symbol's occurrences begin on the last level.
        self.base = self._descend(np.arange(n_symbols), np.zeros(n_symbols, np.int64))

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for shift, words, counts, zeros in self.levels:
            ones = counts[positions >> 6] + np.bitwise_count(
                words[positions >> 6] & ((np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)))
            positions = np.where((symbols >> shift) & 1, zeros + ones, positions - ones)
        return positions

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows that begin with each symbol followed by what its interval's rows begin with."""
        start = self.first[symbols] - self.base[symbols]
        return start + self._descend(symbols, low), start + self._descend(symbols, high)


def repeats_by_backward_search(table: pa.Table, window: int) -> pa.RecordBatch:
    """Spans covered by windows of words that occur anywhere else in the shard.

    The segments are streamed against the index of their shard.  A search
    ends as soon as only the window itself matches, so what remains after
    ``window`` steps has a matching statistic of at least that length.
    Segments with copies elsewhere are settled already and only indexed.
    """
    text = Segments(table, np.uint64)
    index = FMIndex(text.text[text.suffix_array() - 1], text.n_symbols)
    found = []
    asked = np.flatnonzero((text.left >= window) & (text.copies == 1))
    for part in np.array_split(asked, len(asked) // (1 << 18) + 1):
        low, high = np.zeros(len(part), np.int64), np.full(len(part), len(text.text))
        for step in range(window - 1, -1, -1):
            low, high = index.extend(text.text[part + step], low, high)
            more = high - low > 1
            part, low, high = part[more], low[more], high[more]
        found.append(part)
    at = np.concatenate(found)
    return merged(text.id[at], text.start[at], window)
