"""Joins of a small, bounded-per-run side (one night of extracts, one run of forecasts) against a
large history.

The small side is broadcast only after its row count was checked against a limit; above the
limit the join falls back to a shuffled join. Matching the small side's keys against the
history first (a broadcast semi join) means the history is scanned once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast: a few tens of MB of keys.
BROADCAST_ROW_LIMIT = 2_000_000


def checked_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``limit`` rows, else unchanged."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def stored_keys(history: DataFrame, candidates: DataFrame, keys: Sequence[str], limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The distinct ``keys`` of ``candidates`` that already occur in ``history``."""
    wanted = checked_broadcast(candidates.select(*keys).distinct(), limit)
    return history.select(*keys).join(wanted, list(keys), "left_semi").distinct()


def not_stored(candidates: DataFrame, history: DataFrame, keys: Sequence[str], limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Rows of ``candidates`` whose ``keys`` do not occur in ``history``."""
    return candidates.join(stored_keys(history, candidates, keys, limit), list(keys), "left_anti")
