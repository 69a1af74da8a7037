"""Streaming upserts: restarts, late older revisions, ignored years, retracted totals."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from squall.streaming import upserts as up
from squall.streaming.upserts_sql import STREAM_DETAIL_UPSERTS_SQL
from squall.testing import assert_same_rows, duckdb_frame

_SCHEMA = pa.schema([("EVENT_ID", pa.int64()), ("EPISODE_ID", pa.int64()), ("STATE", pa.string()),
                     ("EVENT_TYPE", pa.string()), ("BEGIN_DATE_TIME", pa.string()),
                     ("DAMAGE_PROPERTY", pa.string()), ("DAMAGE_CROPS", pa.string()),
                     ("source_file", pa.string()), ("landed_at", pa.timestamp("us"))])


def _land(folder, name, rows):
    # Made-up detail rows standing in for one landed archive file.
    cols = list(zip(*rows))
    pq.write_table(pa.table([list(c) for c in cols], schema=_SCHEMA), os.path.join(folder, name))


def _row(eid, etype, damage, source, day):
    return (eid, 7, "KANSAS", etype, "01-MAY-19 10:00:00", damage, None, source, dt.datetime(2021, 1, day))


def _current(spark, base):
    return {r["EVENT_ID"]: r for r in up.current_table(spark, base).collect()}


def test_restart_late_revision_and_retraction(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    base = os.path.join(work, "state")
    first = "details_d2019_c20200101.csv.gz"
    newer = "details_d2019_c20210101.csv.gz"
    older = "details_d2019_c20190101.csv.gz"
    ignored = "details_d1990_c20210101.csv.gz"
    _land(landing, "a.parquet", [_row(1, "hail ", "1K", first, 1), _row(2, "hail", "1K", first, 1),
                                 _row(2, "hail", "1K", first, 1), _row(3, "hail", "0", first, 1)])
    up.run_upserts(spark, landing, base)
    assert sorted(_current(spark, base)) == [1, 2, 3]
    # The job stops; more files land, one an older revision arriving late.
    _land(landing, "b.parquet", [_row(1, "tornado", "2M", newer, 2)])
    _land(landing, "c.parquet", [_row(3, "flood", "5K", older, 3), _row(2, "hail", "1K", first, 1)])
    _land(landing, "d.parquet", [_row(4, "hail", "9K", ignored, 4)])
    up.run_upserts(spark, landing, base)
    up.run_upserts(spark, landing, base)  # nothing new: no change
    cur = _current(spark, base)
    assert sorted(cur) == [1, 2, 3]
    assert cur[1]["source_file"] == newer and cur[1]["EVENT_TYPE"] == "tornado"
    assert cur[3]["source_file"] == first and cur[3]["EVENT_TYPE"] == "hail"
    totals = {r["EVENT_TYPE"]: (r["count"], r["total_damage"], r["positive"])
              for r in up.type_totals(spark, base).collect()}
    assert totals == {"Hail": (2, 1000.0, 1), "Tornado": (1, 2e6, 1)}


def test_small_files_share_a_batch(spark, monkeypatch):
    """A batch takes many small files, no more than its bytes allow, and counts each file by itself."""
    landing, base = tempfile.mkdtemp(prefix="stream-test-"), tempfile.mkdtemp(prefix="stream-test-")
    names = [f"details_d2019_c202001{day:02d}.csv.gz" for day in range(1, 7)]
    for day, name in enumerate(names, 1):
        _land(landing, f"{day}.parquet", [_row(day, "hail", "1K", name, day), _row(99, "flood", f"{day}K", name, day)])
    up.run_upserts(spark, landing, f"{base}/all")
    monkeypatch.setattr(up, "BATCH_BYTES", os.path.getsize(f"{landing}/1.parquet") * 5 // 2)
    up.run_upserts(spark, landing, f"{base}/some")
    for name, batches in (("all", 1), ("some", 3)):
        totals = spark.read.parquet(f"{base}/{name}/totals")
        assert totals.select("batch").distinct().count() == batches
        assert {r["source_file"]: r["n"] for r in totals.groupBy("source_file").agg(F.sum("count").alias("n")).collect()} == dict.fromkeys(names[:-1], 1) | {names[-1]: 2}
        assert {r["EVENT_TYPE"]: (r["count"], r["total_damage"]) for r in up.type_totals(spark, f"{base}/{name}").collect()} == {
            "Hail": (6, 6000.0), "Flood": (1, 6000.0)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_upserts_match_sql_and_totals_match_table(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    got = up.stream_detail_upserts(spark, root)
    expected = duckdb_frame(STREAM_DETAIL_UPSERTS_SQL, root)
    assert_same_rows(got.toPandas(), expected, ["EVENT_ID"])
    totals = up.stream_event_type_totals(spark, root)
    table = up.current_table(spark, up.stream_folder(spark, root, "detail_upserts"))
    again = up._contributions(table.select(F.struct("*").alias("row")), 1)
    assert_same_rows(totals.toPandas(), again.toPandas(), ["EVENT_TYPE"])
