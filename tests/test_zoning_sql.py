"""Zoning jobs against DuckDB statements (DBSCAN written as a recursive CTE)."""

import functools

import pytest

from squall.plans import zoning
from squall.plans import zoning_sql as Z
from squall.testing import assert_same_rows, duckdb_frame

SETTINGS = [(0.015, 20), (0.015, 5), (0.01, 3)]

CASES = [
    (zoning.dbscan_zones, Z.dbscan_zones_sql, ["EVENT_ID"]),
    (zoning.cluster_profiles, Z.cluster_profiles_sql, ["CLUSTER"]),
    (zoning.zone_profiles, Z.zone_profiles_sql, ["cluster_id"]),
    (zoning.hazard_score, Z.hazard_score_sql, ["cluster_id"]),
    (zoning.zone_escalation, Z.zone_escalation_sql, ["cluster_id"]),
    (zoning.zone_summary, Z.zone_summary_sql, ["cluster_id"]),
    (zoning.enriched_zone_profiles, Z.enriched_zone_profiles_sql, ["cluster_id"]),
]


@pytest.mark.parametrize("eps,min_pts", SETTINGS)
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_zoning_matches_sql(spark, data_root, eps, min_pts, job, sql, key):
    root = f"{data_root}/sf0.01"
    actual = job(spark, root, eps=eps, min_pts=min_pts).toPandas()
    expected = duckdb_frame(sql(eps, min_pts), root)
    assert_same_rows(actual, expected, key=key, rel=1e-9, abs_tol=1e-9)
