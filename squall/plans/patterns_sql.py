"""DuckDB statements of the pattern-mining results, used to check the Spark jobs."""

from __future__ import annotations

from squall.sources.ingest_sql import over_processed

_EVENTS = """
, ev AS (SELECT EPISODE_ID, EVENT_ID, BEGIN_DATE_TIME, EVENT_TYPE FROM processed
         WHERE EPISODE_ID IS NOT NULL AND EVENT_TYPE IS NOT NULL),
seqs AS (
  SELECT EPISODE_ID, list(EVENT_TYPE ORDER BY BEGIN_DATE_TIME ASC NULLS LAST, EVENT_ID) AS SEQUENCE,
         CAST(count(*) AS INTEGER) AS SEQ_LENGTH, CAST(count(DISTINCT EVENT_TYPE) AS INTEGER) AS N_DISTINCT
  FROM ev GROUP BY EPISODE_ID HAVING count(*) >= 2
),
ordered AS (
  SELECT EPISODE_ID, EVENT_TYPE AS a,
         lead(EVENT_TYPE, 1) OVER w AS b, lead(EVENT_TYPE, 2) OVER w AS c
  FROM ev WINDOW w AS (PARTITION BY EPISODE_ID ORDER BY BEGIN_DATE_TIME ASC NULLS LAST, EVENT_ID)
),
s AS (SELECT count(*) AS S FROM seqs)"""

EPISODE_BASKETS_SQL = over_processed(_EVENTS + """
SELECT EPISODE_ID, list_sort(list(DISTINCT EVENT_TYPE)) AS ITEMS, CAST(count(DISTINCT EVENT_TYPE) AS INTEGER) AS BASKET_SIZE
FROM ev GROUP BY EPISODE_ID HAVING count(DISTINCT EVENT_TYPE) >= 2""")

BASKET_SIZE_STATS_SQL = over_processed(_EVENTS + """
, sizes AS (SELECT EPISODE_ID, CAST(count(DISTINCT EVENT_TYPE) AS INTEGER) AS basket_size FROM ev GROUP BY EPISODE_ID)
SELECT basket_size, count(*) AS n_episodes, 100.0 * count(*) / sum(count(*)) OVER () AS pct_episodes
FROM sizes GROUP BY basket_size""")

EPISODE_SEQUENCES_SQL = over_processed(_EVENTS + """
SELECT * FROM seqs""")

SEQUENCE_STATS_SQL = over_processed(_EVENTS + """
SELECT count(*) AS n_sequences, avg(SEQ_LENGTH) AS mean_length, quantile_cont(SEQ_LENGTH, 0.5) AS median_length,
       max(SEQ_LENGTH) AS max_length, 100.0 * avg(CASE WHEN SEQ_LENGTH <= 3 THEN 1.0 ELSE 0.0 END) AS pct_len_le_3,
       100.0 * avg(CASE WHEN N_DISTINCT = 1 THEN 1.0 ELSE 0.0 END) AS pct_single_type
FROM seqs""")

BIGRAM_TRANSITIONS_SQL = over_processed(_EVENTS + """
, c AS (SELECT a AS "From", b AS "To", count(*) AS "Count" FROM ordered WHERE b IS NOT NULL AND a <> b GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY "Count" DESC, "From", "To") AS INTEGER) AS rank, "From", "To", "Count",
       "Count" / greatest((SELECT S FROM s), 1) AS Support
FROM c ORDER BY "Count" DESC, "From", "To" LIMIT 50""")

TRIGRAM_PATTERNS_SQL = over_processed(_EVENTS + """
, c AS (SELECT a AS Step1, b AS Step2, c AS Step3, count(*) AS "Count" FROM ordered WHERE c IS NOT NULL GROUP BY 1, 2, 3),
k AS (
  SELECT 'strict' AS kind, * FROM c WHERE Step1 <> Step2 AND Step2 <> Step3
  UNION ALL SELECT 'loose', * FROM c WHERE NOT (Step1 = Step2 AND Step2 = Step3)
), r AS (
  SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY "Count" DESC, Step1, Step2, Step3) AS INTEGER) AS rank,
         Step1, Step2, Step3, "Count", "Count" / greatest((SELECT S FROM s), 1) AS Support,
         count(*) OVER (PARTITION BY kind) AS n_unique
  FROM k
)
SELECT * FROM r WHERE rank <= 30""")

TRANSITION_MATRIX_SQL = over_processed(_EVENTS + """
, pairs AS (SELECT a, b, count(*) AS n FROM ordered WHERE b IS NOT NULL GROUP BY 1, 2),
p AS (SELECT a, b, n / sum(n) OVER (PARTITION BY a) AS probability FROM pairs),
leaders AS (SELECT t, count(*) AS c FROM (SELECT unnest(SEQUENCE) AS t FROM seqs) GROUP BY t
            ORDER BY c DESC, t LIMIT 12)
SELECT f.t AS from_type, g.t AS to_type, coalesce(p.probability, 0.0) AS probability
FROM leaders f CROSS JOIN leaders g LEFT JOIN p ON p.a = f.t AND p.b = g.t""")
