"""Jobs that watch the archive as it grows: revisions, faulty rows, new events, zones and labels over time.

Every job takes the session and the folder holding the landed tables.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.functions.labels import title_case
from squall.operators import episodes, revisions, spatial, zones
from squall.operators.patterns import adjacent_types
from squall.plans.evaluation import read_labelled
from squall.plans.tables import numbered_episode_events, processed_events, processed_with_cuts
from squall.plans.zoning import DEFAULT_EPS, DEFAULT_MIN_PTS, dbscan_zones, hazard_score
from squall.session import scratch_path
from squall.sources.ingest import clean_coordinates
from squall.sources.landed import LAST_YEAR, latest_revision_files, read_detail_rows, read_file_listing


def revision_changes(spark: SparkSession, root: str) -> DataFrame:
    """Events that each newer revision of a year's file added, removed or changed."""
    return revisions.revision_changes(read_detail_rows(spark, root), read_file_listing(spark, root))


def landed_data_quality(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Faults of each landed file by rule.

    Writes the tables ``quarantined`` (with the names of the rules that a row fails) and ``accepted`` to ``folder``, by default a new
    one under the output root. Together they hold every landed row once.
    """
    folder = folder or scratch_path(spark, "landed-rows")
    rows = read_detail_rows(spark, root)
    place = {"_path": "_metadata.file_path", "_row": "_metadata.row_index"}
    placed = rows.select("*", *[F.col(source).alias(name) for name, source in place.items()])
    checked = revisions.with_faults(placed, list(place)).drop(*place)
    checked.where(F.size("faults") > 0).select(*rows.columns, "faults").write.parquet(f"{folder}/quarantined")
    checked.where(F.size("faults") == 0).select(*rows.columns).write.parquet(f"{folder}/accepted")
    return revisions.fault_counts(rows, spark.read.parquet(f"{folder}/quarantined"))


def new_event_zones(spark: SparkSession, root: str, eps: float = DEFAULT_EPS, min_pts: int = DEFAULT_MIN_PTS) -> DataFrame:
    """Events of years after the zoning's last one, each with the existing zone it falls in and that zone's rank and tier."""
    newest = latest_revision_files(read_file_listing(spark, root), LAST_YEAR + 1, 9999)  # one row for each year
    rows = clean_coordinates(read_detail_rows(spark, root)).join(
        F.broadcast(newest.select("data_year", F.col("file_name").alias("source_file"))), "source_file")
    kept = F.max_by(F.struct(title_case(F.col("EVENT_TYPE")).alias("EVENT_TYPE"), "BEGIN_LAT", "BEGIN_LON"), "data_year").alias("r")
    events = rows.groupBy("EVENT_ID").agg(kept).select("EVENT_ID", "r.*")
    placed = zones.nearest_zones(events, dbscan_zones(spark, root, eps, min_pts), eps)
    scores = hazard_score(spark, root, eps, min_pts).select("cluster_id", "hazard_rank", "hazard_tier")
    return placed.join(scores, "cluster_id", "left").select(
        "EVENT_ID", "EVENT_TYPE", "BEGIN_LAT", "BEGIN_LON", "cluster_id", "hazard_rank", "hazard_tier")


def zone_changes(spark: SparkSession, root: str, last_early_year: int = 2010, eps: float = DEFAULT_EPS,
                 min_pts: int = DEFAULT_MIN_PTS) -> DataFrame:
    """Hazard zones of an earlier and a later period, and which of them persisted, vanished or emerged."""
    events, cuts = processed_with_cuts(spark, root)
    clustered = []
    for period in (F.col("YEAR") <= last_early_year, F.col("YEAR") > last_early_year):
        points = zones.high_damage_points(events.where(period), cuts.q3)
        labels = spatial.dbscan(points, eps, min_pts).join(points.select("EVENT_ID", "TOTAL_DAMAGE"), "EVENT_ID")
        clustered.append(labels.persist(StorageLevel.MEMORY_AND_DISK))
    return zones.zone_changes(*clustered, eps)


def episode_impacts(spark: SparkSession, root: str) -> DataFrame:
    return episodes.episode_impacts(processed_events(spark, root))


def annual_loss_by_state(spark: SparkSession, root: str) -> DataFrame:
    return episodes.annual_loss_by_state(processed_events(spark, root))


def escalation_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Whether past escalation patterns foretell the next event type of later episodes."""
    return episodes.escalation_backtest(processed_events(spark, root), adjacent_types(numbered_episode_events(spark, root), 1))


def refresh_labels(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stored damage labels against those of the present rows.

    Writes the refreshed labels to ``folder``, by default a new one under the output root, in the form of the stored table.
    """
    found = episodes.refresh_labels(read_labelled(spark, root), processed_events(spark, root))
    tiers = F.array(*map(F.lit, episodes.LABELLED_TIERS))
    found.where("new_label is not null").select(
        "event_id", F.col("new_label").alias("label"), F.get(tiers, F.col("new_label")).alias("damage_class"), "split",
    ).write.parquet(folder or scratch_path(spark, "labelled-events"))
    return found
