"""How rows are dealt to tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task gets when whole sessions are brought together.
ROWS_PER_TASK = 100_000


def by_session(events: DataFrame) -> DataFrame:
    """The rows with those of one session in one task.

    There are as many tasks as the rows need, so the memory of each stays the same
    however long the history is.
    """
    return events.repartition(1 + events.count() // ROWS_PER_TASK, "session_id")
