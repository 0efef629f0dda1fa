"""Arrow helpers shared by the text operators: byte-bounded slices, words and added columns.

Spark partitions and ships the rows; these helpers only shape the work
inside one task so that its memory follows a byte limit, not a row count.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 16 << 20


def column(name: str):
    """A column by its literal name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def texts_of(array: pa.Array) -> pa.Array:
    """The array as plain strings, nulls as empty texts."""
    return pc.fill_null(array.cast(pa.string()), "")


def byte_slices(batch: pa.RecordBatch, index: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch whose texts hold about ``limit`` bytes (a longer text stands alone)."""
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.binary_length(texts_of(batch.column(index))).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


class Words(NamedTuple):
    """Words of several texts: codes into a vocabulary, and where each text's words start and end."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Maximal runs of characters other than space and U+0009 to U+000D."""
    lists = pc.ascii_split_whitespace(texts)
    values = lists.flatten().dictionary_encode()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    codes = values.indices.to_numpy()
    blank = pc.index(values.dictionary, "").as_py()
    if blank >= 0:  # what stands before leading and after trailing white space
        kept = codes != blank
        offsets = np.concatenate(([0], np.cumsum(kept)))[offsets]
        codes = codes[kept]
    return Words(codes, offsets, values.dictionary)


def with_text_results(docs: DataFrame, text_col: str, fields: list[StructField],
                      start: Callable[[], Callable[[pa.Array], list[pa.Array]]],
                      keep: Collection[str] | None = None, limit: int = SLICE_BYTES) -> DataFrame:
    """``docs`` with columns computed from each text; columns of the same names are replaced.

    ``start`` runs once per task and returns the function that turns an
    array of texts into one array per field.  ``keep`` names the columns to
    carry over, all by default.
    """
    names = {f.name for f in fields}
    kept = [f for f in docs.schema if f.name not in names and (keep is None or f.name in keep)]
    sent = [f.name for f in kept]
    if text_col not in sent:
        sent.append(text_col)
    at, n_kept = sent.index(text_col), len(kept)
    labels = [f.name for f in kept] + [f.name for f in fields]

    def run(batches):
        compute = start()
        for batch in batches:
            for part in byte_slices(batch, at, limit):
                made = compute(texts_of(part.column(at)))
                yield pa.RecordBatch.from_arrays([*part.columns[:n_kept], *made], names=labels)

    return docs.select(*map(column, sent)).mapInArrow(run, StructType([*kept, *fields]))
