"""Text quality by a word n-gram language model of trusted text.

The model is an interpolated modified Kneser-Ney model over pairs of
neighbouring words.  Words too rare for the vocabulary stand for their shape
(case, closing punctuation, symbols, script, length) and pay for being one of
the many words of that shape, so made-up words and wrong word order both cost.
Spark counts the word pairs and joins the counts to the documents' own pairs;
only tables whose size is bounded by ``MIN_SHARE`` go out with the tasks.
The limit for a language is a quantile of trusted texts kept out of the model;
it is wider for short texts, whose perplexity is less certain.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.llm.batches import byte_slices, column, split_words, texts_of
from labelflow.session import materialize

# Words and pairs with at least this share of the trusted ones are held by every task: 500,000 each at most.
MIN_SHARE = 1 / 500_000
RAREST = 3  # words seen less often never enter the vocabulary
HELD_OUT = 10  # one trusted text in so many sets the limits
LIMIT_QUANTILE = 0.99
SURE_WORDS = 200  # chance in the choice of words matters as much as differences between texts at this length
LENGTHS = 8
SHAPES = 3 * 3 * 2 * 2 * LENGTHS
SPREAD = 4096
TURNS = 8  # word pairs take more disk than their texts, so they are looked up for a share of the documents at a time


def shapes_of(words: pa.Array) -> np.ndarray:
    """A number from 1 to SHAPES for each word, by everything but its letters."""
    def flag(array):
        return array.to_numpy(zero_copy_only=False).astype(np.int64)
    last = pc.utf8_slice_codeunits(words, -1)
    end = flag(pc.is_in(last, pa.array(list(".!?。！？")))) + 2 * flag(pc.is_in(last, pa.array(list(",;:，；："))))
    case = flag(pc.utf8_is_upper(pc.utf8_slice_codeunits(words, 0, 1))) + flag(pc.utf8_is_upper(pc.utf8_slice_codeunits(words, 0, 2)))
    odd = flag(pc.match_substring_regex(words, r"[^\pL\pM.!?,;:'’()\"-]"))
    latin = flag(pc.match_substring_regex(words, r"\p{Latin}"))
    length = np.minimum(flag(pc.utf8_length(words)) // 3, LENGTHS - 1)
    return 1 + (((end * 3 + case) * 2 + odd) * 2 + latin) * LENGTHS + length


def word_pairs(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word of the texts the number before it (0 at a text's start) and its own; where each text's words start and end."""
    words = split_words(texts)
    places = pc.index_in(words.vocabulary, vocabulary)
    numbers = np.where(places.is_valid().to_numpy(zero_copy_only=False),
                       places.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) + SHAPES + 1,
                       shapes_of(words.vocabulary))
    own = numbers[words.codes]
    before = np.concatenate(([0], own[:-1]))[:len(own)]
    starts = words.offsets[:-1]
    before[starts[starts < words.offsets[1:]]] = 0
    return before, own, words.offsets


def discounts(counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes from counts of 0, 1, 2 and more, given how many counts are 1, 2, 3 and 4."""
    times = np.maximum(counts.astype(np.float64), 1)
    ratio = times[0] / (times[0] + 2 * times[1])
    return np.array([0.0] + [min(k, max(0.1, k - (k + 1) * ratio * times[k] / times[k - 1])) for k in (1, 2, 3)])


class Model(NamedTuple):
    """What every task holds: the vocabulary, log weights of unseen pairs by their words, and gains of frequent pairs."""

    vocabulary: pa.Array
    context: np.ndarray
    word: np.ndarray
    pairs: np.ndarray
    gains: np.ndarray


def _count_words(batches):
    for batch in batches:
        for part in byte_slices(batch, 0):
            words = split_words(texts_of(part.column(0)))
            counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            seen = np.flatnonzero(counts)
            found = words.vocabulary.take(pa.array(seen))
            yield pa.RecordBatch.from_arrays([found, pa.array(shapes_of(found)), pa.array(counts[seen])], names=["word", "shape", "n"])


def fit_language_model(trusted: DataFrame, text_col: str = "text", min_share: float = MIN_SHARE) -> tuple[Model, DataFrame]:
    """The tables for the tasks, and all other pairs as rows ``pair``, ``gain``.

    ``gain`` is what a pair seen in trusted text adds to the log probability
    it would have as an unseen one.
    """
    texts = trusted.select(column(text_col).alias("text"))
    words = materialize(texts.mapInArrow(_count_words, "word string, shape long, n long")
                        .groupBy("word", "shape").agg(F.sum("n").alias("n")))
    least = max(RAREST, (words.agg(F.sum("n")).first()[0] or 0) * min_share)
    vocabulary = texts_of(words.where(F.col("n") >= least).select("word").orderBy("word").toArrow()["word"].combine_chunks())
    size = len(vocabulary) + SHAPES + 1
    spelling = np.zeros(size)
    for shape, n in words.where(F.col("n") < least).groupBy("shape").count().collect():
        spelling[shape] = n
    spelling[1:SHAPES + 1] = -np.log(spelling[1:SHAPES + 1] + 1)

    def count_pairs(batches):
        for batch in batches:
            for part in byte_slices(batch, 0):
                before, own, _ = word_pairs(texts_of(part.column(0)), vocabulary)
                pairs, counts = np.unique(before * size + own, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "n"])

    counted = materialize(texts.mapInArrow(count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))

    def totals(key):
        rows = counted.groupBy(F.expr(key).alias("key")).agg(
            F.sum("n"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2), F.count_if(F.col("n") > 2)).toArrow()
        table = np.zeros((4, size))
        for place in range(4):
            table[place][rows["key"].to_numpy()] = rows.column(place + 1).to_numpy()
        return table

    taken = discounts(np.array(counted.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()))
    total, *kinds = totals(f"pair div {size}")
    spare = np.where(total > 0, taken[1:] @ np.array(kinds) / np.maximum(total, 1), 1.0)
    # How likely a word is after an unseen context follows from the number of different words it was seen after.
    after = np.array(totals(f"pair % {size}")[1:]).sum(axis=0)
    lower = discounts(np.array([(after == k).sum() for k in (1, 2, 3, 4)]))[np.minimum(after, 3).astype(int)]
    everything = max(after.sum(), 1)
    alone = (after - lower) / everything + (lower.sum() / everything if after.any() else 1.0) / size
    context, word = np.log(spare), np.log(alone)

    def weigh(batches):
        for batch in batches:
            pairs, n = (batch.column(place).to_numpy() for place in (0, 1))
            first, second = pairs // size, pairs % size
            seen = (n - taken[np.minimum(n, 3)]) / total[first]
            gains = np.log1p(seen / np.exp(context[first] + word[second]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(gains)], names=["pair", "n", "gain"])

    weighed = counted.mapInArrow(weigh, "pair long, n long, gain double")
    common = F.col("n") >= max(1.0, total.sum() * min_share)
    frequent = weighed.where(common).orderBy("pair").toArrow()
    model = Model(vocabulary, context, word + spelling, frequent["pair"].to_numpy(), frequent["gain"].to_numpy())
    return model, weighed.where(~common).select("pair", "gain")


def score_fluency(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  quantile: float = LIMIT_QUANTILE, min_share: float = MIN_SHARE) -> DataFrame:
    """One row per document: ``id_col``, ``lang``, ``perplexity``, ``max_perplexity`` for its language and length, and ``kept``.

    ``trusted`` holds ids of documents to learn from.  Texts without words
    have no perplexity and are not kept; those of a language without trusted
    text outside the model have no limit and are kept.  A null language counts
    as one of its own.  Rows that share an id share the mean of their scores.
    """
    texts = docs.select(column(id_col).alias("id"), column(lang_col).alias("lang"), column(text_col).alias("text"))
    known = trusted.select(column(id_col).alias("id")).distinct()
    held_out = F.pmod(F.xxhash64("id"), F.lit(HELD_OUT)) == 0
    # Trusted ids grow with the corpus, so they are dealt out with the texts at every size, never broadcast.
    # They are written once, so the shuffle of all texts is gone before word pairs are counted.
    chosen = materialize(texts.join(known.where(~held_out).hint("shuffle_hash"), "id", "left_semi").select("text"))
    model, rare = fit_language_model(chosen, "text", min_share)
    size, names = len(model.word), ["id", "pair", "part", "words"]

    def score(batches):
        for batch in batches:
            for part in byte_slices(batch, 1):
                before, own, offsets = word_pairs(texts_of(part.column(1)), model.vocabulary)
                pairs, lengths = before * size + own, np.diff(offsets)
                text = np.repeat(np.arange(len(part)), lengths)
                places = np.minimum(np.searchsorted(model.pairs, pairs), max(len(model.pairs) - 1, 0))
                common = model.pairs[places] == pairs if len(model.pairs) else np.zeros(len(pairs), bool)
                logs = model.context[before] + model.word[own]
                logs[common] += model.gains[places[common]]
                sums = np.bincount(text, logs, len(part))
                means = np.where(lengths > 0, sums / np.maximum(lengths, 1), np.nan)
                # Each text has one row of a negative pair for what is known here, and one for each pair left to look up.
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(-1 - np.arange(len(part)) % SPREAD),
                                                  pa.array(means.astype(np.float32), from_pandas=True), pa.array(lengths)], names=names)
                text, pairs = text[~common], pairs[~common]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(text)), pa.array(pairs),
                                                  pa.array((1 / lengths[text]).astype(np.float32)), pa.nulls(len(text), pa.int64())], names=names)

    kind = texts.schema["id"].dataType.simpleString()
    local = docs.sparkSession.range(1, SPREAD + 1).select((-F.col("id")).alias("pair"), F.lit(1.0).alias("gain"))

    def look_up(share):
        parts = share.select("id", "text").mapInArrow(score, f"id {kind}, pair long, part float, words long")
        return parts.join(rare.unionByName(local), "pair").groupBy(F.col("id").alias("of")).agg(
            F.exp(-F.sum(F.col("part") * F.col("gain")) / F.count_if(F.col("pair") < 0)).alias("perplexity"),
            F.sqrt(1 + SURE_WORDS / F.nullif(F.max("words"), F.lit(0))).alias("spread"))

    turn = F.pmod(F.xxhash64("id"), F.lit(TURNS))
    means = reduce(DataFrame.unionByName, [materialize(look_up(texts.where(turn == n))) for n in range(TURNS)])
    scored = materialize(texts.select("id", "lang").join(means, F.col("id").eqNullSafe(F.col("of")), "left").drop("of"))
    own = scored.join(known.where(held_out), "id", "left_semi").where("perplexity is not null")
    typical = own.groupBy(F.col("lang").alias("of")).agg(F.percentile_approx(F.ln("perplexity"), 0.5, 100_000).alias("typical"))
    limits = (own.join(typical, F.col("lang").eqNullSafe(F.col("of"))).groupBy("of", "typical")
              .agg(F.percentile_approx((F.ln("perplexity") - F.col("typical")) / F.col("spread"), quantile, 100_000).alias("excess")))
    highest = F.exp(F.col("typical") + F.col("excess") * F.col("spread"))
    return (scored.join(limits, F.col("lang").eqNullSafe(F.col("of")), "left")
            .select(F.col("id").alias(id_col), "lang", "perplexity", highest.alias("max_perplexity"),
                    (F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= highest * (1 + 1e-9), F.lit(True))).alias("kept")))
