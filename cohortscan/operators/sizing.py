"""Broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most rows a side may have to be broadcast; beyond it the join shuffles instead.
DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows, else leave it to a shuffle.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap on any input. Use it for
    sides that are small by nature (code sets, report dates); sides that grow with the data are
    left to adaptive execution, which measures them at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def broadcast_side(df: DataFrame, known_rows: int | None = None, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` if its size is within bounds: from ``known_rows`` when the caller has
    already counted it (such as a code set's size), else by :func:`broadcast_if_bounded`."""
    if known_rows is None:
        return broadcast_if_bounded(df, max_rows)
    return F.broadcast(df) if known_rows <= max_rows else df
