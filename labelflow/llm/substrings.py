"""Removal of long passages that a corpus repeats, by bytes or by words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from labelflow.llm.batches import byte_slices, column, split_words, texts_of
from labelflow.llm.repeats import BYTES, WORDS, Symbols, covered, read_bytes, repeated_spans, with_spans
from labelflow.llm.suffixes import repeats_by_backward_search, repeats_by_interval_expansion

MIN_BYTES = 100
MIN_WORDS = 35


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(column(id_col).cast("long").alias("id"), column(text_col).alias("text")).where("id is not null")


def drop_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_bytes: int = MIN_BYTES) -> DataFrame:
    """One row per document without the bytes covered by an earlier string of ``min_bytes`` bytes.

    Earlier means in a document with a smaller id, or further up in the same
    one; overlapping copies count, and no match crosses documents.  Returns ``id_col``, ``n_bytes``, ``n_removed``,
    ``n_spans`` and the bytes left as ``kept`` (they may cut a character in two).
    Ids are unique longs; null texts count as empty.
    """
    spans = repeated_spans(_texts(docs, id_col, text_col), BYTES, min_bytes, True, repeats_by_interval_expansion)

    def cut(batches):
        for batch in batches:
            for part in byte_slices(batch, 1):
                symbols = read_bytes(texts_of(part.column(1)))
                gone = covered(symbols, part.column(2))
                sums = np.concatenate(([0], np.cumsum(gone)))[symbols.offsets]
                starts = gone.copy()
                starts[1:] &= ~gone[:-1]
                edge = symbols.offsets[:-1][np.diff(symbols.offsets) > 0]
                starts[edge] = gone[edge]
                runs = np.concatenate(([0], np.cumsum(starts)))[symbols.offsets]
                lengths, removed = np.diff(symbols.offsets), np.diff(sums)
                left = np.concatenate(([0], np.cumsum(lengths - removed))).astype(np.int32)
                kept = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(left), pa.py_buffer(symbols.values[~gone])])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(lengths), pa.array(removed), pa.array(np.diff(runs)), kept],
                                                 names=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return with_spans(docs, spans, id_col, text_col).mapInArrow(
        cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)


def drop_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document without the words of any ``min_words`` words in a row that occur elsewhere too.

    All copies go, the first one included.  Returns ``id_col``, ``n_words``,
    ``n_removed`` and the words left, joined by one space, as ``kept``.  Ids
    are unique longs; null texts have no words.
    """
    spans = repeated_spans(_texts(docs, id_col, text_col), WORDS, min_words, False, repeats_by_backward_search)

    def cut(batches):
        for batch in batches:
            for part in byte_slices(batch, 1):
                words = split_words(texts_of(part.column(1)))
                gone = covered(Symbols(words.codes, words.offsets), part.column(2))
                sums = np.concatenate(([0], np.cumsum(~gone)))[words.offsets]
                left = pa.ListArray.from_arrays(pa.array(sums.astype(np.int32)), words.vocabulary.take(pa.array(words.codes[~gone])))
                counts = np.diff(words.offsets)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts), pa.array(counts - np.diff(sums)), pc.binary_join(left, " ")],
                    names=["id", "n_words", "n_removed", "kept"])

    return with_spans(docs, spans, id_col, text_col).mapInArrow(
        cut, "id long, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col)
