"""Zoning stage jobs: high-damage points, spatial clusters, hazard zones."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.operators import patterns as pt
from squall.operators import spatial, zones
from squall.plans.tables import numbered_episode_events, processed_events, processed_with_cuts
from squall.plans.typology import morans_i, ward_type_clusters
from squall.session import output_root
from squall.sinks import save_results

DEFAULT_EPS = 0.015
DEFAULT_MIN_PTS = 20

_LABELS: dict[tuple, DataFrame] = {}
_SWEEPS: dict[tuple, DataFrame] = {}


def high_damage_points(spark: SparkSession, root: str) -> DataFrame:
    events, cuts = processed_with_cuts(spark, root)
    return zones.high_damage_points(events, cuts.q3)


def _labels(spark: SparkSession, root: str, eps: float, min_pts: int) -> DataFrame:
    key = (spark.sparkContext.applicationId, root.rstrip("/"), float(eps), int(min_pts))
    if key not in _LABELS:
        labels = spatial.dbscan(high_damage_points(spark, root), eps, min_pts)
        _LABELS[key] = labels.persist(StorageLevel.MEMORY_AND_DISK)
    return _LABELS[key]


def dbscan_zones(spark: SparkSession, root: str, eps: float = DEFAULT_EPS,
                 min_pts: int = DEFAULT_MIN_PTS) -> DataFrame:
    return _labels(spark, root, eps, min_pts)


def dbscan_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Clusters, noise and silhouette over the radius and density grid (computed once per run)."""
    key = (spark.sparkContext.applicationId, root.rstrip("/"))
    if key not in _SWEEPS:
        sweep = spatial.dbscan_sweep(high_damage_points(spark, root))
        _SWEEPS[key] = sweep.persist(StorageLevel.MEMORY_AND_DISK)
    return _SWEEPS[key]


def dbscan_auto_select(spark: SparkSession, root: str) -> DataFrame:
    """Pick the setting from the sweep, then label all high-damage points with it."""
    chosen = spatial.choose_setting(dbscan_sweep(spark, root)).persist(StorageLevel.MEMORY_AND_DISK)
    row = chosen.first()
    if row is not None:
        _labels(spark, root, row["eps"], row["minPts"]).count()
    return chosen


def _auto_setting(spark: SparkSession, root: str) -> tuple[float, int]:
    row = dbscan_auto_select(spark, root).first()
    return (row["eps"], row["minPts"]) if row is not None else (DEFAULT_EPS, DEFAULT_MIN_PTS)


def cluster_profiles(spark: SparkSession, root: str, eps: float = DEFAULT_EPS,
                     min_pts: int = DEFAULT_MIN_PTS) -> DataFrame:
    members = zones.zone_members(_labels(spark, root, eps, min_pts), processed_events(spark, root))
    return zones.cluster_profiles(members)


def silhouette_scores(spark: SparkSession, root: str) -> DataFrame:
    return spatial.point_silhouettes(dbscan_zones(spark, root))


def zone_profiles(spark: SparkSession, root: str, eps: float = DEFAULT_EPS,
                  min_pts: int = DEFAULT_MIN_PTS) -> DataFrame:
    members = zones.zone_members(_labels(spark, root, eps, min_pts), processed_events(spark, root))
    return zones.zone_profiles(members)


def hazard_score(spark: SparkSession, root: str, eps: float = DEFAULT_EPS,
                 min_pts: int = DEFAULT_MIN_PTS) -> DataFrame:
    return zones.hazard_score(zone_profiles(spark, root, eps, min_pts))


def _transitions(spark: SparkSession, root: str) -> DataFrame:
    return zones.episode_transitions(pt.adjacent_types(numbered_episode_events(spark, root), 1))


def zone_escalation(spark: SparkSession, root: str, eps: float = DEFAULT_EPS,
                    min_pts: int = DEFAULT_MIN_PTS) -> DataFrame:
    return zones.zone_escalation(_labels(spark, root, eps, min_pts), processed_events(spark, root),
                                 _transitions(spark, root))


def zone_summary(spark: SparkSession, root: str, eps: float = DEFAULT_EPS,
                 min_pts: int = DEFAULT_MIN_PTS) -> DataFrame:
    profiles = zone_profiles(spark, root, eps, min_pts)
    return zones.zone_summary(profiles, zones.hazard_score(profiles))


def _full_zone_table(spark: SparkSession, root: str, eps: float, min_pts: int) -> DataFrame:
    profiles = zone_profiles(spark, root, eps, min_pts).persist(StorageLevel.MEMORY_AND_DISK)
    scores = zones.hazard_score(profiles)
    escalation = zone_escalation(spark, root, eps, min_pts)
    return profiles.join(scores, "cluster_id").join(escalation, "cluster_id", "left")


ENRICHED_COLUMNS = ["cluster_id", "n_events", "primary_state", "dominant_event", "hazard_score", "hazard_rank",
                    "hazard_tier", "top_escalation", "escalation_count", "n_unique_transitions"]


def enriched_zone_profiles(spark: SparkSession, root: str, eps: float = DEFAULT_EPS,
                           min_pts: int = DEFAULT_MIN_PTS) -> DataFrame:
    """Profiles, scores and escalations of the zones in one table, also written out."""
    table = _full_zone_table(spark, root, eps, min_pts)
    table.write.mode("overwrite").parquet(f"{output_root(spark)}/hazard_zone_profiles_enriched")
    return table.select(*ENRICHED_COLUMNS)


def hazard_zone_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Whole zoning job: tune the clustering on all points, then profile, score and enrich."""
    eps, min_pts = _auto_setting(spark, root)
    table = _full_zone_table(spark, root, eps, min_pts)
    return table.withColumns({"eps": F.lit(float(eps)), "minPts": F.lit(int(min_pts))}).orderBy(
        "hazard_rank", "cluster_id")


def clustering_report(spark: SparkSession, root: str) -> DataFrame:
    """Save the sweep, the auto-selected cluster profiles, type clusters and Moran's I."""
    eps, min_pts = _auto_setting(spark, root)
    return save_results({
        "dbscan_parameter_sensitivity": dbscan_sweep(spark, root),
        "dbscan_cluster_profiles": cluster_profiles(spark, root, eps, min_pts),
        "hierarchical_cluster_profiles": ward_type_clusters(spark, root),
        "morans_i_result": morans_i(spark, root),
    }, f"{output_root(spark)}/results")
