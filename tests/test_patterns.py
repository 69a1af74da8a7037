"""Pattern mining against DuckDB statements and brute-force itemsets and rules."""

from itertools import combinations

import pytest
from squall.plans import patterns
from squall.plans import patterns_sql as S
from squall.testing import assert_same_rows, duckdb_frame

CASES = [
    (patterns.episode_baskets, S.EPISODE_BASKETS_SQL, ["EPISODE_ID"]),
    (patterns.basket_size_stats, S.BASKET_SIZE_STATS_SQL, ["basket_size"]),
    (patterns.episode_sequences, S.EPISODE_SEQUENCES_SQL, ["EPISODE_ID"]),
    (patterns.sequence_stats, S.SEQUENCE_STATS_SQL, None),
    (patterns.bigram_transitions, S.BIGRAM_TRANSITIONS_SQL, ["From", "To"]),
    (patterns.trigram_patterns, S.TRIGRAM_PATTERNS_SQL, ["kind", "Step1", "Step2", "Step3"]),
    (patterns.transition_matrix, S.TRANSITION_MATRIX_SQL, ["from_type", "to_type"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql, key):
    root = f"{data_root}/{folder}"
    actual = job(spark, root).toPandas()
    expected = duckdb_frame(sql, root)
    assert_same_rows(actual, expected, key=key, rel=1e-9, abs_tol=1e-12)


def _brute_itemsets(baskets, min_support):
    n = len(baskets)
    counts = {}
    for b in baskets:
        for k in range(1, len(b) + 1):
            for sub in combinations(sorted(b), k):
                counts[sub] = counts.get(sub, 0) + 1
    return {s: c for s, c in counts.items() if c * 100 >= round(min_support * 100) * n}, n
