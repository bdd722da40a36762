"""Small numbers of a row sent through a shuffle as one.

Shuffled rows are compressed, but every number that differs from the row before
costs several bytes, however small it is.  The goals and points of a row together
fit into one number that costs little more than one of them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits of one value.  Rows with a null or with a value that needs more are sent as they are.
BITS = 6
_IN_WORD = 63 // BITS


def sent_packed(rows: DataFrame, columns: Sequence[str], send: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``send(rows)``, a shuffle by other columns, with the whole numbers ``columns`` of each row as one on the way.

    Columns that later steps filter by should not be among them: such filters move before
    the shuffle and take the packing along.
    """
    types = dict(rows.dtypes)
    place = {c: (f"_word{i // _IN_WORD}", BITS * (i % _IN_WORD)) for i, c in enumerate(columns)}
    either = Column.bitwiseOR
    words = {
        word: reduce(either, (F.shiftleft(f"_{c}", at) for c, (w, at) in place.items() if w == word))
        for word in dict.fromkeys(w for w, _ in place.values())
    }
    numbers = rows.select("*", *(F.coalesce(F.col(c).cast("bigint"), F.lit(-1)).alias(f"_{c}") for c in columns))
    small = reduce(either, (F.col(f"_{c}") for c in columns)).between(0, 2**BITS - 1)
    coded = numbers.select(*rows.columns, *(v.alias(w) for w, v in words.items()), small.alias("_small"))
    sent = send(coded.select(
        *(c for c in rows.columns if c not in place), *(F.when(F.col("_small"), F.col(w)).alias(w) for w in words),
        F.when(~F.col("_small"), F.struct(*columns)).alias("_whole"),
    ))

    def value(c: str) -> Column:
        word, at = place[c]
        number = F.shiftright(word, at).bitwiseAND(F.lit(2**BITS - 1)).cast(types[c])
        return F.when(F.col("_whole").isNull(), number).otherwise(F.col(f"_whole.{c}")).alias(c)

    return sent.select(*(value(c) if c in place else c for c in rows.columns))
