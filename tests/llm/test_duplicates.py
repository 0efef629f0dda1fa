"""Repeated passages, near-duplicate texts and vectors against brute force, on small rows made up for these tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from labelflow.llm import near_duplicates
from labelflow.llm.components import connected_components
from labelflow.llm.near_duplicates import near_duplicate_groups
from labelflow.llm.repeats import BYTES, repeated_spans
from labelflow.llm.substrings import drop_repeated_bytes, drop_repeated_words
from labelflow.llm.suffixes import repeats_by_interval_expansion
from labelflow.llm.vector_groups import near_duplicate_vectors


def grouped(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = [f"w{i}é" for i in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    base = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(60)]
    texts = base + base[:5] + [passage + " " + t for t in base[5:25]] + [t + "\n" + passage for t in base[25:30]]
    for t in base[:20]:
        parts = t.split()
        for _ in range(rng.randint(1, 6)):
            parts[rng.randrange(len(parts))] = rng.choice(words)
        texts.append("  ".join(parts).upper())
    return texts + [None, "", " \t", "one", "ONE", "line of text\n" * 40, "a" * 700, passage]


@pytest.fixture
def docs(spark, texts):
    return spark.createDataFrame([(i * 3, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, size int")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_words(docs, texts):
    words = [words_of(t) for t in texts]
    seen = Counter(tuple(w[i:i + 12]) for w in words for i in range(len(w) - 11))
    found = {r.doc_id // 3: r for r in drop_repeated_words(docs, min_words=12).collect()}
    for i, w in enumerate(words):
        gone = {k for s in range(len(w) - 11) if seen[tuple(w[s:s + 12])] > 1 for k in range(s, s + 12)}
        assert (found[i].n_words, found[i].n_removed) == (len(w), len(gone))
        assert found[i].kept == " ".join(x for k, x in enumerate(w) if k not in gone)
    assert drop_repeated_words(docs.limit(0)).count() == 0


def expected_bytes(texts, size):
    seen = set()
    for text in texts:
        data, gone = (text or "").encode(), set()
        for s in range(len(data) - size + 1):
            part = data[s:s + size]
            gone |= set(range(s, s + size)) if part in seen else set()
            seen.add(part)
        yield data, gone


def test_repeated_bytes(docs, texts):
    found = {r.doc_id // 3: r for r in drop_repeated_bytes(docs, min_bytes=60).collect()}
    for i, (data, gone) in enumerate(expected_bytes(texts, 60)):
        assert bytes(found[i].kept) == bytes(b for k, b in enumerate(data) if k not in gone)
        assert (found[i].n_bytes, found[i].n_removed) == (len(data), len(gone))
        assert found[i].n_spans == sum(k - 1 not in gone for k in gone)


def test_crowded_anchors_give_the_same_spans(docs, texts):
    rows = docs.selectExpr("doc_id id", "text")
    spans = repeated_spans(rows, BYTES, 60, True, repeats_by_interval_expansion, crowded=2).collect()
    found = {}
    for s in spans:
        found.setdefault(s.id // 3, set()).update(range(s.start, s.stop))
    assert found == {i: gone for i, (_, gone) in enumerate(expected_bytes(texts, 60)) if gone}


def test_near_duplicates(docs, texts):
    sets = []
    for text in texts:
        w = words_of("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [(a, b) for a in range(len(sets)) for b in range(a)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    groups = grouped(range(len(sets)), links)
    found = near_duplicate_groups(docs).collect()
    assert {r.doc_id // 3: (r.n_shingles, r.component_id // 3) for r in found} == {i: (len(s), groups[i]) for i, s in enumerate(sets)}
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_links_apart_from_the_first_text_of_a_key(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 4)
    rng = random.Random(8)
    base = [f"b{i}" for i in range(200)]
    rows = []
    for family in range(6):  # about 55 % alike between families, nearly the same within one
        own = base[:140] + [f"f{family}x{i}" for i in range(60)]
        for _ in range(4):
            at = rng.randrange(150, 195)
            rows.append((len(rows), " ".join(own[:at] + [f"n{len(rows)}"] + own[at + 1:])))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 4 for i in range(len(rows))}


def test_vectors(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(30):
        centre = [rng.gauss(0, 1) for _ in range(8)]
        rows += [[x + rng.gauss(0, 0.25) for x in centre] for _ in range(rng.randint(1, 6))]
    rows = [(i, v, i % 2) for i, v in enumerate(rows)]
    n = len(rows)
    rows += [(n, None, 1), (n + 1, [0.0] * 8, 1), (n + 2, [math.nan] * 8, 1), (n + 3, rows[0][1], None), (n + 4, [None] * 8, 0),
             (n + 5, rows[0][1], 0), (n + 6, rows[0][1][:4], 0)]

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b, strict=True)) / math.hypot(*a) / math.hypot(*b)
    good = [r for r in rows if r[0] < n or r[0] in (n + 5, n + 6)]
    links = [(a[0], b[0]) for a in good for b in good if a[0] < b[0] and a[2] == b[2] and len(a[1]) == len(b[1]) and cosine(a[1], b[1]) >= 0.93]
    groups = grouped([r[0] for r in rows], links)
    counts = Counter(x for link in links for x in link)
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (counts[i], g) for i, g in groups.items()}


def test_components_of_long_paths(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 100), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 99: 99, 100: 99}


def test_vectors_in_a_crowded_label(spark):
    """Pairs at the limit are found although thousands of vectors that aren't linked lie close by."""
    rng = np.random.default_rng(9)
    n, size = 12_000, 64
    centre = rng.standard_normal(size)
    units = centre / np.linalg.norm(centre) * 2.38 + rng.standard_normal((n, size)) / np.sqrt(size)  # a typical cosine of 0.85
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    noise = rng.standard_normal((300, size))
    noise -= (noise * units[:300]).sum(axis=1, keepdims=True) * units[:300]
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    rows = np.concatenate((units, 0.94 * units[:300] + np.sqrt(1 - 0.94 ** 2) * noise))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    links = [np.count_nonzero(rows[low:low + 1000] @ rows.T >= 0.93, axis=1) - 1 for low in range(0, len(rows), 1000)]
    table = spark.createDataFrame([(i, row.tolist(), 1) for i, row in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in near_duplicate_vectors(table).collect()}
    expected = np.concatenate(links)
    assert expected.sum() >= 600 and sum(found[i] != e for i, e in enumerate(expected)) <= 2
