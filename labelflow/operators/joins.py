"""Join helpers that broadcast a side only behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.session import materialize

# Largest dimension (rows) shipped to every executor.  Per-run and per-file
# tables grow with the number of runs and capture files, not with packets,
# so they stay far below this; beyond it the join stays a shuffle join.
BROADCAST_ROW_LIMIT = 1_000_000


def maybe_broadcast(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``small`` written once to the shared folder, with a broadcast hint if it has at most ``limit`` rows.

    Writing it first means the (often aggregated) small side is computed
    once: the size check counts the written rows, and the join reads the
    same rows instead of recomputing them, even when the small side is not
    deterministic (row numbers over a sort).
    """
    small = materialize(small)
    if small.limit(limit + 1).count() <= limit:
        return F.broadcast(small)
    return small
