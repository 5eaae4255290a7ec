"""Joins against a side that is usually small, with its size checked first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a small side is broadcast to every task instead of shuffled.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast when a count proves it has at most ``max_rows`` rows.

    Beyond the bound it is returned unmarked and joins against it shuffle.
    """
    return F.broadcast(small) if small.count() <= max_rows else small


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its row count is bounded.

    The count is one cheap job over the small side (its filters are pushed to
    the scan). Beyond ``max_rows`` the join is left to the planner, which
    shuffles both sides, so a side that turns out large never lands in memory
    on every executor.
    """
    return big.join(broadcast_if_small(small, max_rows), on, how)
