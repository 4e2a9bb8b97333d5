"""DuckDB SQL for the observed columns of :mod:`keyloom.queries.models`. Predictions can vary and are omitted."""

from keyloom.queries._captures import JOB_INPUTS
from keyloom.queries._captures_sql import ALL_INPUTS_CTE, SNAPSHOTS_CTE

DEPARTURE_OUTCOMES = f"""
WITH {SNAPSHOTS_CTE}, steps AS (
    SELECT *, lead(members) OVER (PARTITION BY family_id ORDER BY record_ts, seq) AS successor
    FROM snapshots WHERE record_ts >= TIMESTAMP '2025-02-17'
)
SELECT seq, member_id, family_id, NOT list_contains(successor, member_id) AS departed
FROM (SELECT *, unnest(members) AS member_id FROM steps) WHERE successor IS NOT NULL
"""

HOURLY_RECORDS = f"""
WITH {ALL_INPUTS_CTE}, hours AS (
    SELECT source_table, unnest(range(TIMESTAMP '2025-02-24', TIMESTAMP '2025-03-03', INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT unnest({list(JOB_INPUTS)}) AS source_table)
)
SELECT source_table, hour_start, count(DISTINCT seq) AS actual_records
FROM hours
LEFT JOIN (SELECT *, date_trunc('hour', record_ts) AS hour_start FROM pooled) USING (source_table, hour_start)
GROUP BY ALL
"""

FAMILY_ACTIVITY = f"""
WITH {SNAPSHOTS_CTE}
SELECT family_id, count(*) AS n_snapshots, count(DISTINCT members) AS n_distinct_sets, max(len(members)) AS max_size
FROM snapshots GROUP BY ALL
"""
