"""One row for each event of the newest files, and what the shared table keeps of them."""

from datetime import datetime

from pyspark.sql import functions as F

from squall.plans.tables import processed_events
from squall.sources.landed import DETAIL_SCHEMA, FILE_LISTING_SCHEMA, newest_revision_rows

LANDED = datetime(2024, 1, 1)


def landed(spark, folder, rows):
    """Writes invented detail rows (event, episode, damage, file) and a listing of two years, one of them revised."""
    files = [("d_d2001_c20200101", 2001, "20200101"), ("d_d2001_c20210101", 2001, "20210101"), ("d_d2002_c20200101", 2002, "20200101")]
    spark.createDataFrame([(name, "details", year, created, LANDED, 1, "") for name, year, created in files], FILE_LISTING_SCHEMA) \
        .write.parquet(f"{folder}/detail_files.parquet")
    known = spark.createDataFrame([(*row, LANDED) for row in rows], "EVENT_ID long, EPISODE_ID long, DAMAGE_PROPERTY string, source_file string, landed_at timestamp_ntz")
    known.select(*[F.col(f.name) if f.name in known.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in DETAIL_SCHEMA.fields]) \
        .write.parquet(f"{folder}/storm_details.parquet")
    return str(folder)


def test_repeated_events_are_kept_once_and_the_newer_file_wins(spark, tmp_path):
    old, new, other = "d_d2001_c20200101", "d_d2001_c20210101", "d_d2002_c20200101"
    root = landed(spark, tmp_path, [(1, 7, "1K", new), (2, 7, "2K", new), (2, 7, "2K", new), (3, 7, "3K", other), (3, 7, "4K", new),
                                    (4, 7, "5K", old), (5, None, "6K", other), (None, None, "7K", new), (None, None, "7K", new)])
    found = newest_revision_rows(spark, root)
    assert found.columns == [f.name for f in DETAIL_SCHEMA.fields]
    assert sorted((r.EVENT_ID or 0, r.DAMAGE_PROPERTY) for r in found.collect()) == [(0, "7K"), (1, "1K"), (2, "2K"), (3, "4K"), (5, "6K")]
    events = processed_events(spark, root)
    assert {r.EVENT_ID: r.EPISODE_SIZE for r in events.collect()} == {None: 1, 1: 3, 2: 3, 3: 3, 5: 1}


def test_wide_event_rows_are_stored_once_and_not_cached_beside_that(spark, tmp_path):
    root = landed(spark, tmp_path, [(1, 7, "1K", "d_d2002_c20200101")])
    level = processed_events(spark, root).storageLevel
    assert not level.useMemory and not level.useDisk
