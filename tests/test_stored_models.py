"""Kept feature tables, stored models, and store versions."""

import os
import shutil

import pandas as pd
import pytest

from telemetry_spark import jobs
from telemetry_spark.models import  pipeline
from telemetry_spark.sources import ingest, versions
from telemetry_spark.tables import load_tables, read_table, table_path


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return load_tables(spark, sf0001)


def _rows(frame):
    return frame.toPandas().sort_values("session_id", ignore_index=True)


def test_new_sessions_are_those_without_a_stored_request(spark, sf0001, tables):
    scored = jobs.score_new_sessions(spark, sf0001).toPandas()
    known = {row.session_id for row in tables.api_requests.select("session_id").distinct().collect()}
    drop = {row.session_id for row in jobs.decoded_events(spark, sf0001).where("event_type = 'api_request'").collect()}
    assert set(scored.session_id) <= drop - known and scored.session_id.is_unique and len(scored)


def test_features_are_built_once_until_the_store_changes(spark, sf0001, tmp_path, monkeypatch):
    store = str(tmp_path / "store")
    shutil.copytree(sf0001, store, copy_function=shutil.copyfile)
    os.chmod(store, 0o755)
    built, build = [], pipeline.session_features
    monkeypatch.setattr(pipeline, "session_features", lambda t: built.append(1) or build(t))
    first = jobs.session_features(spark, store).count()
    assert jobs.standardize_features(spark, store).count() == first and len(built) == 1
    prompts = read_table(spark, sf0001, "user_prompts")
    prompts.limit(1).write.parquet(str(tmp_path / "less"))
    part = next((tmp_path / "less").glob("part-*.parquet"))
    shutil.copyfile(part, table_path(store, "user_prompts"))
    changed = jobs.session_features(spark, store)
    assert len(built) == 2 and changed.agg({"prompt_count": "sum"}).first()[0] <= 1


def test_a_load_that_stops_half_way_leaves_the_old_store(spark, sf0001, tmp_path, monkeypatch):
    out, lines, staff = str(tmp_path), read_table(spark, sf0001, "telemetry_lines"), read_table(spark, sf0001, "staff_directory")
    before = ingest.telemetry_ingest(staff, lines.where("line_no % 2 = 0"), out).collect()
    monkeypatch.setattr(ingest, "staged_rejects", lambda staged: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError, match="stopped"):
        ingest.telemetry_ingest(staff, lines, out)
    assert ingest.load_reconciliation(ingest.written_store(spark, out)).collect() == before


def test_versions_are_found_by_what_they_were_made_from(spark, tmp_path):
    root = str(tmp_path)
    assert versions.current_version(spark, root) is None
    first, second = versions.new_version(root), versions.new_version(root)
    versions.publish(spark, first, "a")
    versions.publish(spark, second, "b")
    found = [versions.current_version(spark, root, state) for state in (None, "a", "b", "c")]
    assert found == [second, first, second, None]
