"""Toxic language by a learned lexicon, matched despite misspellings and weighed by context.

Training finds words and word beginnings that mark toxic texts.  Scoring runs
each distinct word of a task's texts through a Levenshtein automaton
intersected with the lexicon's trie, then weighs every hit by the words
around it: a quoted or reported insult counts less than a direct one.
"""

from __future__ import annotations

import math
import string
from collections.abc import Collection
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from labelflow.llm.batches import byte_slices, column, split_words, texts_of, with_text_results
from labelflow.session import materialize

QUOTES = "\"“”„«»"
EDGES = string.punctuation + QUOTES + "‘’…¡¿"
# Words that introduce somebody else's words, in the languages of the corpus.
REPORTING = frozenset("""said says quoted quote called wrote word term sagte sagt zitiert zitat nannte schrieb wort
dit disait cite citation mot dijo dice cita citado llamó palabra""".split())
CONTEXT_WORDS = 8
QUOTED, REPORTED = 0.3, 0.7
BASE_SCORE = 0.02
SHORTEST_STEM = 4  # shorter terms match whole words only


def edits_allowed(term: str) -> int:
    """Misspellings tolerated in a term: none in short ones, as too many other words are near them."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


@dataclass
class Lexicon:
    """Terms with their weight; a stem also matches every longer word that begins with it."""

    terms: dict[str, tuple[bool, float]]
    harmless: set[str] = field(default_factory=set)


class LexiconAutomaton:
    """All strings within each term's edit limit, as an automaton whose states are built on demand.

    A state is the set of (trie node, awaited character, edits spent)
    reachable with the characters read so far, so a word that leaves every
    term's neighbourhood stops after a few characters.  Two neighbours that
    changed places are one edit: after the first of them the other one is
    awaited.
    """

    def __init__(self, lexicon: Lexicon):
        self.harmless = lexicon.harmless
        self.children: list[dict[str, int]] = [{}]
        self.allowed = [0]  # most edits that any term below the node tolerates
        self.ends: dict[int, tuple[str, bool, int, float]] = {}
        for term, (stem, weight) in lexicon.terms.items():
            node, edits = 0, edits_allowed(term)
            self.allowed[0] = max(self.allowed[0], edits)
            for character in term:
                if character not in self.children[node]:
                    self.children[node][character] = len(self.children)
                    self.children.append({})
                    self.allowed.append(0)
                node = self.children[node][character]
                self.allowed[node] = max(self.allowed[node], edits)
            self.ends[node] = (term, stem, edits, weight)
        self.states = {}
        self.start = self._state([(0, "", 0)])

    def _state(self, reached: list[tuple[int, str, int]]):
        """The shared state of a set of places: its transitions, stem weight and word weight."""
        least: dict[tuple[int, str], int] = {}
        while reached:
            node, awaited, edits = reached.pop()
            if edits <= self.allowed[node] and edits < least.get((node, awaited), math.inf):
                least[node, awaited] = edits
                if not awaited:  # a character left out
                    reached += [(child, "", edits + 1) for child in self.children[node].values()]
        key = frozenset((node, awaited, edits) for (node, awaited), edits in least.items())
        if key not in self.states:
            ended = [(stem, weight * 0.9 ** edits) for node, awaited, edits in key if not awaited and node in self.ends
                     for _, stem, most, weight in [self.ends[node]] if edits <= most]
            self.states[key] = ({}, key, max((w for stem, w in ended if stem), default=0.0),
                                max((w for _, w in ended), default=0.0))
        return self.states[key]

    def _step(self, state, character: str):
        reached = []
        for node, awaited, edits in state[1]:
            if awaited:
                if awaited == character:
                    reached.append((node, "", edits))
                continue
            for expected, child in self.children[node].items():
                reached.append((child, "", edits + (expected != character)))
                if expected != character and (later := self.children[child].get(character)):
                    reached.append((later, expected, edits + 1))
            reached.append((node, "", edits + 1))  # a character put in
        state[0][character] = following = self._state(reached)
        return following

    def weight(self, word: str) -> float:
        """The weight of the best matching term; 0 if none is near or the word is known as harmless."""
        state, stem = self.start, 0.0
        for character in word:
            state = state[0].get(character) or self._step(state, character)
            stem = max(stem, state[2])
            if not state[1]:
                break
        found = max(stem, state[3])
        return 0.0 if found and word in self.harmless else found


def context_weight(before: list[str], word: str, after: list[str]) -> float:
    """How much a hit counts, from the words around it: less when quoted, a little less when reported."""
    marks = sum(w.count(q) for w in before for q in QUOTES)
    closes = any(q in w for w in [word, *after] for q in QUOTES)
    if closes and (marks % 2 or word[:1] in QUOTES):
        return QUOTED
    return REPORTED if any(w.strip(EDGES) in REPORTING for w in before) else 1.0


def _scorer(lexicon: Lexicon):
    automaton = LexiconAutomaton(lexicon)

    def score(texts: pa.Array) -> list[pa.Array]:
        words = split_words(pc.utf8_lower(texts))
        vocabulary = words.vocabulary.to_pylist()
        weights = np.fromiter((automaton.weight(w.strip(EDGES)) for w in vocabulary), np.float64, len(vocabulary))
        clean, worst_quote, hits = np.ones(len(texts)), np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        at = np.flatnonzero(weights[words.codes])
        for position, doc in zip(at, np.searchsorted(words.offsets, at, side="right") - 1, strict=True):
            low = max(words.offsets[doc], position - CONTEXT_WORDS)
            high = min(words.offsets[doc + 1], position + CONTEXT_WORDS + 1)
            around = [vocabulary[c] for c in words.codes[low:high]]
            here = position - low
            factor = context_weight(around[:here], around[here], around[here + 1:])
            weight = weights[words.codes[position]] * factor
            hits[doc] += 1
            if factor == QUOTED:  # many quotations of insults are still quotations
                worst_quote[doc] = max(worst_quote[doc], weight)
            else:
                clean[doc] *= 1 - weight
        found = 1 - clean * (1 - worst_quote)
        scores = BASE_SCORE + (1 - BASE_SCORE) * found
        return [pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)), pa.array(hits)]

    return score


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text",
                   keep: Collection[str] | None = None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and ``n_hits`` of each whole text.

    A null or empty text gets the base score.
    """
    fields = [StructField("score", DoubleType()), StructField("predicted", IntegerType()),
              StructField("n_hits", LongType())]
    return with_text_results(docs, text_col, fields, lambda: _scorer(lexicon), keep)


def _word_contexts(batches):
    """Distinct (word, word before it, toxic) of labelled texts."""
    for batch in batches:
        for part in byte_slices(batch, 0):
            words = split_words(pc.utf8_lower(texts_of(part.column(0))))
            cores = pa.array([w.strip(EDGES)[:64] for w in words.vocabulary.to_pylist()], pa.string())
            toxic = np.repeat(part.column(1).to_numpy(zero_copy_only=False), np.diff(words.offsets))
            before = np.concatenate(([-1], words.codes[:-1]))[:len(words.codes)]
            before[words.offsets[:-1][np.diff(words.offsets) > 0]] = -1
            rows = np.unique(np.stack([words.codes, before, toxic.astype(np.int64)]), axis=1)
            blank_last = pa.concat_arrays([cores, pa.array([""])])
            yield pa.RecordBatch.from_arrays(
                [cores.take(pa.array(rows[0])), blank_last.take(pa.array(rows[1] % len(blank_last))),
                 pa.array(rows[2] == 1)], names=["word", "before", "toxic"])


def fit_lexicon(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> Lexicon:
    """Learn the lexicon from texts labelled 1 (toxic) or 0.

    A word or word beginning counts once per different word before it, so a
    text copied many times counts once.  It becomes a term if its share of
    toxic contexts can't be chance among so many candidates.  These reach
    the caller; their number is bounded by that of the labelled texts.
    Without a toxic or a clean text the lexicon is empty.
    """
    rows = labelled.where(column(label_col).isin(0, 1)).select(column(text_col), column(label_col).cast("int"))
    seen = rows.mapInArrow(_word_contexts, StructType([StructField("word", StringType()),
                                                       StructField("before", StringType()),
                                                       StructField("toxic", BooleanType())]))
    words = materialize(seen.where("word != ''").distinct().groupBy("word").agg(
        F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good")))
    total = words.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count("*").alias("n")).first()
    if not total.bad or not total.good:
        return Lexicon({})
    share = total.bad / (total.bad + total.good)
    support = max(3, math.ceil(math.log(20 * 5 * total.n) / -math.log(share)))
    begins = words.select("word", "bad", "good", F.explode(F.sequence(
        F.least(F.length("word"), F.lit(SHORTEST_STEM)), F.least(F.length("word"), F.lit(16)))).alias("size"))
    found = (begins.groupBy(F.substring("word", F.lit(1), F.col("size")).alias("begin"))
             .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"),
                  F.sum(F.when(F.length("word") == F.col("size"), F.col("bad")).otherwise(0)).alias("alone"))
             .where((F.col("bad") >= support) & (F.col("good") <= 0.02 * F.col("bad")))
             .collect())
    lexicon = Lexicon(choose_terms({r.begin: (r.bad, r.good, r.alone) for r in found}))

    def near(batches):
        automaton = LexiconAutomaton(lexicon)
        for batch in batches:
            yield batch.filter(pa.array([automaton.weight(w) > 0 and w not in lexicon.terms
                                         for w in batch.column(0).to_pylist()], pa.bool_()))

    common = words.where("good > 0 and good >= bad").select("word").mapInArrow(near, "word string")
    # Bounded: spellings within two edits of a bounded lexicon that clean texts use.
    lexicon.harmless = {r.word for r in common.collect()}
    return lexicon


def choose_terms(counts: dict[str, tuple[int, int, int]]) -> dict[str, tuple[bool, float]]:
    """From word beginnings with (toxic, clean, toxic as a whole word) counts to terms.

    A beginning grows while one longer beginning keeps nearly all its toxic
    contexts; it is a whole word if it mostly stands alone, else a stem.
    Beginnings too short for a stem are whole words.
    """
    terms: dict[str, tuple[bool, float]] = {}
    for begin in sorted(counts, key=lambda b: (len(b), b)):
        if len(begin) < SHORTEST_STEM:
            bad, good, _ = counts[begin]
            terms[begin] = False, (bad + 0.5) / (bad + good + 1)
            continue
        if any(begin[:i] in terms for i in range(SHORTEST_STEM, len(begin) + 1)):
            continue
        grown = begin
        while longer := [b for b in (grown + c for c in {k[len(grown)] for k in counts if len(k) > len(grown)
                                                        and k.startswith(grown)})
                         if b in counts and counts[b][0] >= 0.9 * counts[grown][0]]:
            grown = longer[0]
        bad, good, alone = counts[grown]
        terms[grown] = (alone < 0.9 * bad, (bad + 0.5) / (bad + good + 1))
    return terms
