"""SentencePiece encoding as the model's type asks for it, and decoding.

The scores of a BPE model rank its merges: the best ranked pair of neighbours
is joined until no pair is a piece.  No merge crosses two characters that
stand side by side in no piece, so each stretch between such places is merged
on its own.  The stretches of many texts are merged together, one merge of each
at a time, as rows of a table.

For a unigram model a streaming Viterbi search maximises the sum of the piece
scores.  It keeps only the boundaries a future piece can still start from (the
longest piece bounds them) and commits ids as soon as the best paths to all of
those boundaries run through one common boundary, so texts of any length need
a small window.

Characters without a piece become their UTF-8 bytes' pieces.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Collection, Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField

from labelflow.llm.batches import byte_slices, column, with_text_results

SPACE = "▁"
CODE_POINTS = 0x110000
SLICE_BYTES = 2 << 20  # texts encoded together
CHUNK_BYTES = 1 << 18  # different chunks merged together
SHORT = 64  # characters merged without a heap


class PieceModel:
    """Pieces, scores and byte pieces of a SentencePiece model with byte fallback."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

        library = SentencePieceProcessor(model_proto=model)
        self.pieces: dict[str, tuple[int, float]] = {}
        self.byte_ids = [0] * 256
        self.surface: list[bytes] = []
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.byte_ids[int(piece[1:-1], 16)] = i
                self.surface.append(bytes([int(piece[1:-1], 16)]))
            elif library.is_control(i) or library.is_unknown(i) or library.is_unused(i):
                self.surface.append(b"")
            else:
                self.pieces[piece] = (i, library.get_score(i))
                self.surface.append(piece.replace(SPACE, " ").encode())
        self.splits_at_spaces = not any(SPACE in piece.lstrip(SPACE) for piece in self.pieces)
        definition = ModelProto.FromString(model)
        kind = definition.trainer_spec.model_type
        if kind == TrainerSpec.BPE:
            self._prepare_merges(definition)
            self.encode_chunks = self._merge
        elif kind == TrainerSpec.UNIGRAM:
            self._prepare_search()
            self.encode_chunks = self._search
        else:
            raise ValueError(f"only BPE and unigram models are supported, not {TrainerSpec.ModelType.Name(kind)}")

    def _prepare_merges(self, definition) -> None:
        kinds = definition.SentencePiece
        if any(piece.type == kinds.UNUSED for piece in definition.pieces):
            raise ValueError("BPE models with unused pieces are not supported")
        # Symbols are numbers: a piece's place among all or, for a character without a piece, its code point after them.
        self.none = len(self.pieces)
        self.edge = self.none + CODE_POINTS
        self.numbers = {piece: number for number, piece in enumerate(self.pieces)}
        self.piece_ids = np.array([i for i, _ in self.pieces.values()], np.int32)
        order = {score: rank for rank, score in enumerate(sorted({s for _, s in self.pieces.values()}, reverse=True))}
        self.ranks = np.array([*(order[score] for _, score in self.pieces.values()), self.none], np.int32)
        self.characters = np.arange(self.none, self.edge, dtype=np.int32)
        for piece, number in self.numbers.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = number
        symbols = {c: int(self.characters[ord(c)]) for c in set("".join(self.pieces))} | self.numbers
        self.joined = {self._pair(symbols[piece[:i]], symbols[piece[i:]]): number
                       for piece, number in self.numbers.items() for i in range(1, len(piece))
                       if piece[:i] in symbols and piece[i:] in symbols}
        self.pairs = pd.Index(self.joined, dtype="int64")
        self.made = np.array([*self.joined.values(), self.none], np.int32)  # the last one is for pairs not found
        self.neighbours = {piece[i:i + 2] for piece in self.pieces for i in range(len(piece) - 1)}
        self.neighbour_pairs = pd.Index([self._pair(symbols[left], symbols[right]) for left, right in self.neighbours],
                                        dtype="int64")
        # Pieces that the model's user defined are found first, the longest one at each place, and never merged.
        fixed = sorted((p.piece for p in definition.pieces if p.type == kinds.USER_DEFINED), key=len, reverse=True)
        self.fixed = re.compile("|".join(map(re.escape, fixed))) if fixed else None

    def _pair(self, left, right):
        """One number for two neighbouring symbols, or for each two of two arrays."""
        return left * (self.edge + 1) + right

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The pieces that neighbours make, ``none`` where they make none."""
        found = self.pairs.get_indexer(self._pair(left.astype(np.int64), right).ravel())
        return self.made[found].reshape(left.shape)

    def _merge(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids left by the merges, chunk by chunk, and how many each chunk has."""
        texts = chunks.to_pylist()
        if len(texts) != 1:
            return self._merge_texts(texts)
        found = [self._merge_texts([part])[0] for part in self._parts(texts[0])]
        return np.concatenate(found), np.array([sum(map(len, found))])

    def _parts(self, text: str) -> Iterator[str]:
        """A text that may be very long, cut about every ``CHUNK_BYTES`` characters where no merge crosses."""
        start = 0
        while True:
            end = start + CHUNK_BYTES
            while text[end - 1:end + 1] in self.neighbours:
                end += 1
            yield text[start:end]
            start = end
            if start >= len(text):
                return

    def _merge_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        owners = np.repeat(np.arange(len(texts)), sizes)
        symbols = self.characters[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
        opens = np.diff(owners, prepend=-1) > 0  # where a stretch begins
        inside = np.flatnonzero(~opens & (sizes > SHORT)[owners])
        opens[inside] = self.neighbour_pairs.get_indexer(
            self._pair(symbols[inside - 1].astype(np.int64), symbols[inside])) < 0
        if self.fixed:
            kept = np.ones(len(symbols), bool)
            for start, text in zip(np.cumsum(sizes) - sizes, texts, strict=True):
                for match in self.fixed.finditer(text):
                    first, end = start + match.start(), start + match.end()
                    symbols[first] = self.numbers[match[0]]
                    kept[first + 1:end] = False
                    opens[first] = True
                    opens[end:end + 1] = True
            symbols, owners, opens = symbols[kept], owners[kept], opens[kept]
        kept = self._merge_stretches(symbols, np.flatnonzero(opens))
        symbols, owners = symbols[kept], owners[kept]
        # A character without a piece becomes its UTF-8 bytes.
        points = symbols - self.none
        plain = points >= 0
        widths = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
        ids = np.repeat(self.piece_ids[np.where(plain, 0, symbols)], widths)
        data = points[plain].astype(np.uint32).tobytes().decode("utf-32-le").encode()
        ids[np.repeat(plain, widths)] = np.array(self.byte_ids, np.int32)[np.frombuffer(data, np.uint8)]
        return ids, np.bincount(owners, widths, len(texts)).astype(np.int64)

    def _merge_stretches(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Merges each stretch in its own place and returns where a symbol is left.

        Stretches of one length are the rows of a table.  A merge shortens a
        row by one symbol, so the rows still at work join those of the next
        length.
        """
        left = np.zeros(len(symbols), bool)
        sizes = np.diff(starts, append=len(symbols))
        for start, size in zip(starts[sizes > SHORT], sizes[sizes > SHORT], strict=True):
            symbols[start:start + size], left[start:start + size] = self._merge_long(symbols[start:start + size])
        at = np.empty(0, np.int64)
        rows, made = np.empty((0, SHORT + 2), np.int32), np.empty((0, SHORT + 1), np.int32)
        for size in range(SHORT, 0, -1):
            more = starts[sizes == size]
            fresh = np.full((len(more), size + 2), self.edge, np.int32)
            fresh[:, 1:-1] = symbols[more[:, None] + np.arange(size)]
            at, rows = np.concatenate((at, more)), np.concatenate((rows, fresh))
            made = np.concatenate((made, self._join(fresh[:, :-1], fresh[:, 1:])))
            best = self.ranks[made].argmin(axis=1)  # the first one of equal rank
            piece = made[np.arange(len(at)), best]
            done = piece == self.none
            places = at[done, None] + np.arange(size)
            symbols[places] = rows[done, 1:-1]
            left[places] = True
            at, rows, made, best, piece = (values[~done] for values in (at, rows, made, best, piece))
            each, columns = np.arange(len(at)), np.arange(size + 2)
            rows[each, best] = piece
            rows = rows[columns != best[:, None] + 1].reshape(-1, size + 1)
            made = made[columns[:-1] != best[:, None]].reshape(-1, size)
            made[each, best - 1] = self._join(rows[each, best - 1], piece)
            made[each, best] = self._join(piece, rows[each, best + 1])
        return left

    def _merge_long(self, stretch: np.ndarray) -> tuple[list[int], np.ndarray]:
        """Keeps the pairs in a heap, so the time hardly grows faster than the stretch."""
        symbols, ranks, n = stretch.tolist(), self.ranks.tolist(), len(stretch)
        after, before = array("q", range(1, n + 1)), array("q", range(-1, n - 1))  # the neighbours of each symbol

        def joined(i: int) -> int:
            return self.joined.get(self._pair(symbols[i], symbols[after[i]]), self.none)

        # Pairs by rank, then place, each as one number.
        pairs = [ranks[piece] * n + i for i in range(n - 1) if (piece := joined(i)) != self.none]
        heapify(pairs)
        while pairs:
            rank, i = divmod(heappop(pairs), n)
            middle = after[i]
            if not 0 < middle < n:
                continue
            piece = joined(i)
            if ranks[piece] != rank:  # one of the two has been merged since
                continue
            end = after[middle]
            symbols[i] = piece
            after[i], after[middle] = end, 0
            if end < n:
                before[end] = i
                if (piece := joined(i)) != self.none:
                    heappush(pairs, ranks[piece] * n + i)
            if i and (piece := joined(before[i])) != self.none:
                heappush(pairs, ranks[piece] * n + before[i])
        return symbols, np.array(after) > 0

    def _prepare_search(self) -> None:
        self.longest = max(map(len, self.pieces))
        self.finder = ahocorasick.Automaton()
        for piece, (i, score) in self.pieces.items():
            self.finder.add_word(piece, (len(piece), i, score))
        self.finder.make_automaton()
        self.unknown = min(score for _, score in self.pieces.values()) - 10

    def _search(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the best segmentations, chunk by chunk, and how many each chunk has."""
        found, ends = array("i"), [0]
        for chunk in chunks.to_pylist():
            for ids in self.stream(chunk):
                found.extend(ids)
            ends.append(len(found))
        return np.array(found, np.int32), np.diff(ends)

    def stream(self, text: str) -> Iterator[list[int]]:
        """Ids of the best segmentation, in order, as soon as they are certain."""
        unknown, limit = self.unknown, 2 * self.longest
        done = end = 0  # the last committed boundary and the last one reached
        scores, lasts = [0.0], [None]  # per boundary from ``done`` on: best score, and the last piece on the way there
        # Pieces come by their end, of those the longest first, so it wins among equal ways.
        for at, piece in self.finder.iter(text):
            while end <= at:
                if end - done >= limit:
                    shared = self._meeting(lasts, limit - self.longest + 1)
                    if shared:
                        yield self._path(text, done, lasts, shared)
                        done += shared
                        scores = [score - scores[shared] for score in scores[shared:]]
                        lasts = lasts[shared:]
                    limit = end - done + self.longest
                scores.append(scores[-1] + unknown)  # the character as bytes, unless a piece does better
                lasts.append(None)
                end += 1
            score = scores[-1 - piece[0]] + piece[2]
            if score > scores[-1]:
                scores[-1] = score
                lasts[-1] = piece
        if end > done:
            yield self._path(text, done, lasts, end - done)
        if end < len(text):
            yield [self.byte_ids[b] for b in text[end:].encode()]

    @staticmethod
    def _meeting(lasts: list[tuple | None], first: int) -> int:
        """The last boundary that the best paths to all boundaries from ``first`` on share; 0 if none."""
        alive = set(range(first, len(lasts)))
        while len(alive) > 1:
            latest = max(alive)
            alive.remove(latest)
            alive.add(latest - (lasts[latest][0] if lasts[latest] else 1))
        return alive.pop()

    def _path(self, text: str, done: int, lasts: list[tuple | None], end: int) -> list[int]:
        found = []
        while end:
            piece = lasts[end]
            if piece:
                found.append(piece[1])
                end -= piece[0]
            else:
                end -= 1
                found.extend(self.byte_ids[b] for b in reversed(text[done + end].encode()))
        found.reverse()
        return found

    def encode(self, text: str) -> list[int]:
        """Ids of one text; a space is put before it, as the model expects."""
        return self.encode_chunks(pa.array([marked(text)]))[0].tolist()

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids made by ``encode``."""
        text = b"".join(map(self.surface.__getitem__, ids)).decode(errors="replace")
        return text.removeprefix(" ")


def marked(text: str) -> str:
    return SPACE + text.replace(" ", SPACE) if text else ""


def split_chunks(texts: pa.Array, at_spaces: bool) -> tuple[pa.Array, np.ndarray]:
    """Texts with a space before each, cut where a space follows another character, and where each text's chunks end.

    No piece holds a space after another character, unless ``at_spaces`` is
    false: then each text is one chunk.
    """
    spaced = pc.binary_join_element_wise(pc.if_else(pc.equal(texts, ""), "", " "), texts, "")
    ends = np.concatenate(([0], np.cumsum(pc.binary_length(spaced).to_numpy(zero_copy_only=False), dtype=np.int64)))
    data = np.frombuffer(spaced.buffers()[2] or b"", np.uint8)[:ends[-1]]
    blank = data == ord(" ")
    opens = np.zeros(len(data) + 1, bool)
    if at_spaces:
        opens[1:-1] = blank[1:] & ~blank[:-1]
    opens[ends] = True
    starts = np.flatnonzero(opens).astype(np.int32)
    chunks = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
    return chunks, np.searchsorted(starts, ends)


@lru_cache(maxsize=1)
def _model(definition: bytes) -> PieceModel:
    """The model, read once by each Python process."""
    return PieceModel(definition)


def _encoder(definition: bytes):
    """The function that encodes an array of texts, each different chunk once."""
    model = _model(definition)
    surface = pa.array(model.surface, pa.binary())

    def encode(texts: pa.Array) -> list[pa.Array]:
        chunks, ends = split_chunks(pc.replace_substring(texts, SPACE, " "), model.splits_at_spaces)
        chunks = chunks.dictionary_encode()
        different = pa.record_batch([chunks.dictionary], ["chunk"])
        found, same = [], []
        for part in byte_slices(different, 0, CHUNK_BYTES):
            ids, sizes = model.encode_chunks(pc.replace_substring(part["chunk"], " ", SPACE))
            found.append(pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), ids))
            back = pc.binary_join(pa.ListArray.from_arrays(found[-1].offsets, surface.take(pa.array(ids))), b"")
            same.append(pc.equal(back, part["chunk"].cast(pa.binary())))
        ids = pa.chunked_array(found, pa.list_(pa.int32())).combine_chunks().take(chunks.indices)
        offsets = ids.offsets.to_numpy()[ends]
        # A text is given back if its chunks are; the model's own space sign reads back as a space.
        lost = ~pa.chunked_array(same, pa.bool_()).to_numpy()[chunks.indices.to_numpy()]
        lost = np.diff(np.concatenate(([0], np.cumsum(lost)))[ends]) > 0
        return [pa.ListArray.from_arrays(offsets, ids.values), pa.array(np.diff(offsets), pa.int64()),
                pc.invert(pc.or_(pa.array(lost), pc.match_substring(texts, SPACE)))]

    return encode


def encode_pieces(docs: DataFrame, model_path: str, text_col: str = "text",
                  keep: Collection[str] | None = None) -> DataFrame:
    """``docs`` with ``piece_ids``, ``n_pieces`` and ``round_trip`` (the ids decode to the text).

    A null or empty text has no ids and counts as a round trip.  The only
    texts that don't come back are those that hold the model's space sign
    (U+2581) itself.  BPE models with unused pieces are refused.
    """
    with open(model_path, "rb") as file:
        definition = file.read()
    fields = [StructField("piece_ids", ArrayType(IntegerType())), StructField("n_pieces", LongType()),
              StructField("round_trip", BooleanType())]
    return with_text_results(docs, text_col, fields, lambda: _encoder(definition), keep, SLICE_BYTES)


def decode_pieces(encoded: DataFrame, model_path: str, ids_col: str = "piece_ids") -> DataFrame:
    """``encoded`` with the column ``text`` made from its ids; null ids give a null text."""
    with open(model_path, "rb") as file:
        definition = file.read()

    @F.pandas_udf(StringType())
    def decoded(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = _model(definition)
        for ids in parts:
            yield ids.map(model.decode, na_action="ignore")

    return encoded.withColumn("text", decoded(column(ids_col)))
