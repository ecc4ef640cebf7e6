"""The staff directory: validation into the ``employees`` dimension.

A directory row is kept when all five fields are present (an empty string is
a value); a row with a missing field is a broken copy and is skipped. Values
are kept exactly as given. Among kept rows ``email`` is a key: a repeated
email aborts the load.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetry_spark.schemas import STAFF_FIELDS


log = logging.getLogger(__name__)


class DuplicateEmployeeError(ValueError):
    """Two complete directory rows share an email."""


def complete_rows(staff: DataFrame) -> DataFrame:
    """Directory rows with no missing field, in the five declared columns."""
    present = reduce(and_, [F.col(f).isNotNull() for f in STAFF_FIELDS])
    return staff.select(*STAFF_FIELDS).filter(present)


def skipped_rows(staff: DataFrame) -> DataFrame:
    """Directory rows that the load skips because a field is missing."""
    return staff.filter(reduce(or_, [F.col(f).isNull() for f in STAFF_FIELDS]))


def employee_key_check(staff: DataFrame) -> DataFrame:
    """Emails on two or more complete rows (exact text), with their number of rows.

    Empty when the directory is clean.
    """
    return (
        complete_rows(staff)
        .groupBy("email")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .orderBy("email")
    )


def employees_dim(staff: DataFrame) -> DataFrame:
    """The employee dimension as a lazy plan that fails when an email repeats.

    The key check is part of the plan itself (a count per email that raises),
    so every query joining the dimension refuses a directory the load would
    refuse, without a separate pass.
    """
    rows = complete_rows(staff)
    n = F.count(F.lit(1)).over(Window.partitionBy("email"))
    checked = F.when(n > 1, F.raise_error(F.concat(F.lit("duplicate employee email: "), F.col("email")))).otherwise(
        F.col("email")
    )
    return rows.select(checked.cast("string").alias("email"), *STAFF_FIELDS[1:])


@dataclass
class StaffLoad:
    employees: DataFrame
    skipped: int


def load_staff_directory(staff: DataFrame) -> StaffLoad:
    """Validates the directory eagerly: counts skipped rows, fails on a repeated email."""
    dup = employee_key_check(staff).limit(1).collect()
    if dup:
        raise DuplicateEmployeeError(f"duplicate employee email: {dup[0]['email']!r}")
    skipped = skipped_rows(staff).count()
    if skipped:
        log.warning("staff directory: %d rows skipped for a missing field", skipped)
    return StaffLoad(employees=complete_rows(staff), skipped=skipped)


EMPLOYEE_KEY_CHECK_SQL = """
SELECT email, COUNT(*) AS occurrences FROM staff_directory
WHERE email IS NOT NULL AND full_name IS NOT NULL AND practice IS NOT NULL
  AND level IS NOT NULL AND location IS NOT NULL
GROUP BY email HAVING COUNT(*) > 1 ORDER BY email
"""

STAFF_DIRECTORY_LOAD_SQL = """
SELECT email, full_name, practice, level, location FROM staff_directory
WHERE email IS NOT NULL AND full_name IS NOT NULL AND practice IS NOT NULL
  AND level IS NOT NULL AND location IS NOT NULL
"""
