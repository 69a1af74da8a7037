"""Archive monitoring jobs against DuckDB statements, and the laws that their results keep."""

import math

import pytest
from pyspark.sql import functions as F
from squall.plans import monitoring as m
from squall.plans import monitoring_sql as sql
from squall.plans.tables import processed_events
from squall.sources.landed import read_detail_rows
from squall.testing import assert_same_rows, duckdb_frame

CASES = [(m.revision_changes, sql.REVISION_CHANGES_SQL, ["new_file", "EVENT_ID"]),
         (m.landed_data_quality, sql.LANDED_DATA_QUALITY_SQL, ["source_file", "rule"]),
         (m.episode_impacts, sql.EPISODE_IMPACTS_SQL, ["EPISODE_ID"]), (m.annual_loss_by_state, sql.ANNUAL_LOSS_BY_STATE_SQL, ["STATE"]),
         (m.escalation_backtest, sql.ESCALATION_BACKTEST_SQL, ["from_type"]), (m.refresh_labels, sql.REFRESHED_LABELS_SQL, ["event_id"])]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,statement,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, statement, key):
    root = f"{data_root}/{folder}"
    assert_same_rows(job(spark, root).toPandas(), duckdb_frame(statement, root), key=key)


@pytest.mark.parametrize("eps,min_pts", [(0.015, 20), (0.03, 3)])
def test_new_events_fall_in_existing_zones(spark, data_root, eps, min_pts):
    root = f"{data_root}/sf0.01"
    found = m.new_event_zones(spark, root, eps, min_pts).toPandas()
    assert_same_rows(found, duckdb_frame(sql.new_event_zones_sql(eps, min_pts), root), key=["EVENT_ID"])
    assert min_pts > 3 or found["cluster_id"].notna().any()


def test_every_landed_row_is_accepted_or_quarantined_once(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.01"
    m.landed_data_quality(spark, root, str(tmp_path / "rows"))
    accepted, bad = (spark.read.parquet(str(tmp_path / "rows" / name)) for name in ("accepted", "quarantined"))
    rows = read_detail_rows(spark, root)
    assert bad.where(F.size("faults") == 0).isEmpty() and not bad.isEmpty()
    assert rows.exceptAll(accepted.unionByName(bad.drop("faults"))).isEmpty() and accepted.count() + bad.count() == rows.count()


def test_refreshed_labels_keep_stored_splits(spark, data_root, tmp_path):
    root = f"{data_root}/sf0.01"
    found = m.refresh_labels(spark, root, str(tmp_path / "labels"))
    stored = spark.read.parquet(f"{root}/labelled_events.parquet").select("event_id", F.col("split").alias("stored"))
    assert found.join(stored, "event_id").where("split <> stored").isEmpty() and found.where("split is null").isEmpty()
    for r in found.where("change = 'added'").groupBy("new_label").agg(F.count("*").alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect():
        assert math.floor(0.2 * r["n"]) <= r["t"] <= math.ceil(0.2 * r["n"])
    written = spark.read.parquet(str(tmp_path / "labels"))
    assert written.columns == ["event_id", "label", "damage_class", "split"] and written.count() == found.where("new_label is not null").count()


def test_episode_records_hold_every_event(spark, data_root):
    root = f"{data_root}/sf0.01"
    total = m.episode_impacts(spark, root).agg(F.sum("n_events")).first()[0]
    assert total == processed_events(spark, root).where("EPISODE_ID is not null").count()
