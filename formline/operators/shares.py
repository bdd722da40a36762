"""How many tasks share the rows of a shuffle.

Adaptive execution merges shuffle partitions by their compressed size.  Rows of
one team or season file compress so well that a merged partition can hold many
times the rows that fit in a task's memory, which then sorts them on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from formline.config import ROWS_PER_TASK


def tasks_for(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """Enough tasks for ``rows`` at ``rows_per_task`` each, and at least one per core; ``rows`` should come from storage."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // rows_per_task + 1)
