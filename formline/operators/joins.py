"""Joins against lookup tables whose size is checked before broadcasting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.config import BROADCAST_ROW_LIMIT


def lookup_join(
    left: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join ``left`` to a lookup table, broadcasting it only when it is provably small.

    The lookup is counted first (a cheap job on a dimension table); above
    ``row_limit`` rows the join stays a shuffle join, which adaptive execution
    may still convert at run time from measured sizes.
    """
    if lookup.count() <= row_limit:
        lookup = F.broadcast(lookup)
    return left.join(lookup, on, how)
