"""Token counts of whole texts under a given tokenizer, without keeping any token.

Texts are cut at ASCII white space, where neither the tokenizer's split
pattern nor its normaliser nor its special strings can reach across, so the
count of a text is the sum over its words.  Each word is encoded once per
task while the memo has room, in batches balanced by bytes, and only the
lengths are kept.
"""

from __future__ import annotations

import os
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField

from labelflow.llm.batches import split_words, with_text_results

BATCH_BYTES = 1 << 20
MEMO_WORDS = 1_000_000


def _counter(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    memo: dict[str, int] = {}

    def lengths(words: list[str]) -> list[int]:
        found, batch, size = [], [], 0
        for word in words:
            batch.append(word)
            size += len(word)
            if size >= BATCH_BYTES:
                found += map(len, tokenizer.encode_batch_fast(batch, add_special_tokens=False))
                batch, size = [], 0
        return found + [len(e) for e in tokenizer.encode_batch_fast(batch, add_special_tokens=False)]

    def count(texts: pa.Array) -> list[pa.Array]:
        words = split_words(texts)
        vocabulary = words.vocabulary.to_pylist()
        new = [w for w in vocabulary if w not in memo]
        if len(memo) + len(new) > MEMO_WORDS:
            memo.clear()
            new = vocabulary
        memo.update(zip(new, lengths(new), strict=True))
        sizes = np.fromiter(map(memo.__getitem__, vocabulary), np.int64, len(vocabulary))
        sums = np.concatenate(([0], np.cumsum(sizes[words.codes])))[words.offsets]
        return [pc.binary_length(texts).cast(pa.int64()), pa.array(np.diff(sums))]

    return count


def count_tokens(docs: DataFrame, tokenizer_path: str, text_col: str = "text",
                 keep: Collection[str] | None = None) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text; a null text counts as empty.

    The tokenizer is a ``tokenizers`` JSON file that splits texts at white
    space.  No begin, end or padding tokens are added and nothing is cut.
    The file is read once, by the calling process, and sent with the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    fields = [StructField("n_bytes", LongType()), StructField("n_tokens", LongType())]
    return with_text_results(docs, text_col, fields, lambda: _counter(definition), keep)
