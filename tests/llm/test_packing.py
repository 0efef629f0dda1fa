"""Packing against the tokenizer library and the rules of a packing, on texts made up for the tests."""

import random
import zlib
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import tokenizers

from labelflow.llm.packing import Packing, _piecer, best_fit, crossover, evolve, lower_bound, pack_pieces, pack_texts
from labelflow.llm.queries import tokenizer_file

CAPACITY = 16
PATH = tokenizer_file("word_bpe_49k.json")


def encoded(text):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def check_places(rows, capacity):
    """Every sequence is filled from 0 on without a gap, up to its capacity at most."""
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        places.sort()
        assert places[0][0] == 0 and sum(places[-1]) <= capacity
        assert all(sum(a) == b[0] for a, b in pairwise(places))
    return len(sequences)


def test_pieces_hold_the_librarys_tokens(spark):
    texts = ["one two three", None, "", "  spaced \t out\n", "<|endoftext|> inside", "Ünïcödé ́ 汉字 🙂", "long words " * 40, "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "length")
    rows = pack_texts(docs, PATH, CAPACITY, id_col="length").toDF(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset").collect()
    expected = set()
    for i, text in enumerate(texts):
        ids = encoded(text)
        for piece, start in enumerate(range(0, len(ids), CAPACITY)):
            part = ids[start:start + CAPACITY]
            expected.add((i, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())))
    assert {tuple(r)[:5] for r in rows} == expected and len(rows) == len(expected)
    assert check_places(rows, CAPACITY) == -(-sum(r["length"] for r in rows) // CAPACITY)


def test_many_words_are_encoded_as_one_text(monkeypatch):
    """The library gets far fewer texts than there are words, and the ids stay those of the whole text."""
    words = [f"{'abcdefgh'[i % 8]}{'klmnoprst'[i % 9]}{'uvwxyz'[i % 6]}É{i}" for i in range(500)]
    text = " ".join([*words, "a|b", "|", "||.", "｜", "İx", "<|endoftext|>", "e\u0301", "\u0301e", "don't"])
    ids, sent = encoded(text), []
    with open(PATH, encoding="utf-8") as file:
        definition = file.read()
    library = tokenizers.Tokenizer.from_str(definition)

    class Watched:
        def __getattr__(self, name):
            return getattr(library, name)

        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return library.encode_batch_fast(texts, **options)

    monkeypatch.setattr(tokenizers, "Tokenizer", SimpleNamespace(from_str=lambda _: Watched()))
    counts, checksums = _piecer.__wrapped__(definition, len(ids), 0)(pa.array([text]))
    assert counts.to_pylist() == [len(ids)] and checksums.to_pylist() == [[zlib.crc32(np.array(ids, "<u4").tobytes())]]
    assert len(sent) < len(words) / 10


def checked_piecer(texts, capacity=CAPACITY):
    """The checksums of all texts' pieces, compared with the library's own encoding."""
    with open(PATH, encoding="utf-8") as file:
        definition = file.read()
    counts, checksums = _piecer.__wrapped__(definition, capacity, 0)(pa.array(texts, pa.string()))
    whole = tokenizers.Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    for text, encoding, count, found in zip(texts, whole, counts.to_pylist(), checksums.to_pylist(), strict=True):
        ids = [*encoding.ids, 0]
        assert count == len(ids), text
        assert found == [zlib.crc32(np.array(ids[at:at + capacity], "<u4").tobytes()) for at in range(0, len(ids), capacity)], text


def test_letters_that_are_normalized_apart_keep_their_signs():
    """The accent that these letters leave behind is one token with the sign after it."""
    checked_piecer(["plain text, first.", "\u0958, \u0958", "x\u0130? \u0130!", "\u0958 \u0130 abc"])


def test_random_texts_get_the_librarys_tokens():
    """Texts made up of letters, accents, signs and white space that normalizers and word patterns treat specially."""
    letters = "abcDEÉéİıßΣσς\ufb01ǅ|｜'’,.!?;:1²½ \t\n\u2003 \u0331\u0301\u0307\u0345\u0958汉🙂\u200d<|>endoftextH٣ªⅣ"
    chance = random.Random(3)
    checked_piecer(["plain text, first.", *("".join(chance.choices(letters, k=chance.randint(0, 60))) for _ in range(5000))])


def test_words_of_letters_are_encoded_without_marks(monkeypatch):
    """Known words aren't sent again, and new ones go together with nothing between them but a space."""
    sent = []
    with open(PATH, encoding="utf-8") as file:
        definition = file.read()
    library = tokenizers.Tokenizer.from_str(definition)

    class Watched:
        def __getattr__(self, name):
            return getattr(library, name)

        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return library.encode_batch_fast(texts, **options)

    monkeypatch.setattr(tokenizers, "Tokenizer", SimpleNamespace(from_str=lambda _: Watched()))
    cut = _piecer.__wrapped__(definition, CAPACITY, 0)
    cut(pa.array(["one two three", "three four"]))
    assert "one two three four" in sent
    sent.clear()
    cut(pa.array(["four five", "one"]))
    assert sent == ["five"]


def test_words_are_forgotten_when_there_are_too_many(monkeypatch):
    monkeypatch.setattr("labelflow.llm.packing.MEMO_BYTES", 0)
    with open(PATH, encoding="utf-8") as file:
        cut = _piecer.__wrapped__(file.read(), CAPACITY, 0)
    for text in ("one two, three", "three four5.", "one two, three"):
        counts, checksums = cut(pa.array([text]))
        assert checksums.to_pylist() == [[zlib.crc32(np.array(encoded(text), "<u4").tobytes())]]


def test_pieces_of_full_length_stand_alone():
    sizes = [12, 5, 12, 7, 6, 12, 6]
    packing, closed = evolve(sizes, [], 12, 1)
    assert closed and sorted(np.bincount(packing, weights=sizes)) == [12] * 5


def test_empty_table(spark):
    assert pack_texts(spark.createDataFrame([], "doc_id long, text string"), PATH, CAPACITY).count() == 0


def test_groups_share_what_their_emptiest_sequences_hold(spark):
    """Packed in groups of 50, the pieces still fill nearly every sequence; rows that are equal all stay."""
    sizes = [int(size) for size in np.random.default_rng(3).integers(1, 41, 2000)]
    pieces = spark.createDataFrame([(None, size) for size in sizes], "doc_id long, length int")
    rows = pack_pieces(pieces, 100, group_pieces=50).collect()
    assert sorted(r["length"] for r in rows) == sorted(sizes)
    assert check_places(rows, 100) <= -(-sum(sizes) // 100) + 3


def least(sizes, capacity):
    """The fewest sequences, by trying every place for every piece."""
    best = len(sizes)

    def place(i, fills):
        nonlocal best
        if len(fills) >= best:
            return
        if i == len(sizes):
            best = len(fills)
            return
        for b in range(len(fills)):
            if fills[b] + sizes[i] <= capacity:
                place(i + 1, [*fills[:b], fills[b] + sizes[i], *fills[b + 1:]])
        place(i + 1, [*fills, sizes[i]])

    place(0, [])
    return best


@pytest.mark.parametrize("seed", range(20))
def test_few_pieces_are_packed_as_well_as_possible(seed):
    sizes = random.Random(seed).choices(range(1, 13), k=8)
    packing, closed = evolve(sizes, [], 12, seed)
    packing, closed = evolve(sizes, [packing], 12, seed + 1) if not closed else (packing, closed)
    assert lower_bound(np.array(sizes), 12) <= least(sizes, 12) == max(packing) + 1


def test_evolution_beats_the_best_fit():
    """Best fit puts 6 beside 4 and needs a fifth sequence here; four are enough."""
    sizes = [6, 6, 5, 5, 4, 4, 3, 3, 2, 2]
    plain = best_fit(Packing([], []), list(range(len(sizes))), sizes, 10)
    packing, closed = evolve(sizes, [], 10, 1)
    assert closed and max(packing) + 1 == 4 <= len(plain.bins)


def test_a_child_holds_every_piece_once():
    sizes = sorted(random.Random(5).choices(range(1, 60), k=300), reverse=True)
    halves = [random.Random(i).sample(range(300), 150) for i in range(2)]
    parents = [best_fit(best_fit(Packing([], []), half, sizes, 64), [*set(range(300)).difference(half)], sizes, 64)
               for half in halves]
    child: Packing = crossover(*parents, sizes, 64, random.Random(1))
    assert sorted(i for b in child.bins for i in b) == list(range(300))
    assert child.fills == [sum(sizes[i] for i in b) for b in child.bins] and max(child.fills) <= 64
