"""The kept table of sessions: equal to the statistics over everything, however the drop arrives."""

import pytest
from pyspark.sql import functions as F

from telemetry_spark.operators.sessions import STATS_COLUMNS, session_stats_rows
from telemetry_spark.schemas import TELEMETRY_LINES
from telemetry_spark.sources import session_table, telemetry
from telemetry_spark.tables import Tables, load_tables


@pytest.fixture(scope="module")
def history(spark, sf0001):
    return load_tables(spark, sf0001)


@pytest.fixture(scope="module")
def lines(spark, sf0001):
    """The drop dealt to three files."""
    stored = spark.read.schema(TELEMETRY_LINES).parquet(f"{sf0001}/telemetry_lines.parquet")
    return stored.withColumn("file_name", F.concat(F.lit("part-"), F.col("line_no") % 3))


@pytest.fixture(scope="module")
def expected(history, lines):
    decoded = telemetry.decode(lines)
    facts = {name: history.fact(name).unionByName(telemetry.fact_rows(decoded, name)) for name in session_table.SOURCES}
    return _rows(session_stats_rows(Tables(**facts, staff_directory=history.staff_directory)))


def _rows(df):
    return sorted(tuple(row) for row in df.select(*STATS_COLUMNS).collect())


def _part(lines, number):
    return lines.where(F.col("file_name") == f"part-{number}")


def test_files_in_any_order_and_twice(history, lines, expected, tmp_path, monkeypatch):
    monkeypatch.setattr(session_table, "MAX_FOLDERS", 2)  # the second file already merges
    root = str(tmp_path / "sessions")
    for number in (2, 0, 2):
        session_table.session_table_update(history, _part(lines, number), root)
    done = session_table.session_table_update(history, lines, root)
    assert _rows(done) == expected
    again = session_table.session_table_update(history, lines, root)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, done.collect()))


def test_stopped_update_is_applied_once(history, lines, expected, tmp_path, monkeypatch):
    root = str(tmp_path / "sessions")
    session_table.session_table_update(history, _part(lines, 1), root)

    def crash(*args):
        raise RuntimeError("stopped before the version was published")

    with monkeypatch.context() as m:
        m.setattr(session_table, "publish", crash)
        with pytest.raises(RuntimeError):
            session_table.session_table_update(history, lines, root)
    assert _rows(session_table.session_table_update(history, lines, root)) == expected


def test_history_is_read_once(history, lines, expected, tmp_path):
    root = str(tmp_path / "sessions")
    session_table.session_table_update(history, _part(lines, 0), root)
    only_directory = Tables(staff_directory=history.staff_directory)  # asking for another table would fail
    assert _rows(session_table.session_table_update(only_directory, lines, root)) == expected
