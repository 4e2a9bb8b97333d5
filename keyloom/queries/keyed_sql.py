"""DuckDB SQL equivalents of the queries in :mod:`keyloom.queries.keyed`."""

from keyloom.queries._captures_sql import OPERANDS_CTE, SNAPSHOTS_CTE, TEXTS_CTE

KEYED_FLAT_MAP = f"""
WITH {SNAPSHOTS_CTE}, steps AS (
    SELECT *, coalesce(lag(members) OVER (PARTITION BY family_id ORDER BY seq), []) AS previous FROM snapshots
)
SELECT seq, member_id, family_id,
       CASE WHEN list_contains(previous, member_id) THEN 'left'
            WHEN seq = min(seq) OVER (PARTITION BY family_id, member_id) THEN 'joined'
            ELSE 'rejoined' END AS change_kind
FROM (SELECT *, unnest(members || previous) AS member_id FROM steps)
WHERE list_contains(members, member_id) != list_contains(previous, member_id)
"""

KEYED_MAP = f"""
WITH {OPERANDS_CTE}
SELECT seq, key_text, count(*) OVER so_far AS n_seen, coalesce(sum(a) OVER so_far, 0)::DECIMAL(38, 0) AS sum_a,
       last_value(b IGNORE NULLS) OVER so_far AS last_b
FROM (SELECT DISTINCT seq, key_text, a, b FROM operands WHERE key_text IS NOT NULL)
WINDOW so_far AS (PARTITION BY key_text ORDER BY seq)
"""

KEYED_CO_PROCESS = f"""
WITH {TEXTS_CTE}, assigned AS (
    SELECT *, min(seq) FILTER (side = 'right') OVER (PARTITION BY key_text ORDER BY seq DESC, side DESC) AS collector
    FROM texts
)
SELECT collector AS seq, key_text, max(value_text) FILTER (side = 'right') AS right_value,
       count(*) - 1 AS n_waiting, arg_max(value_text, assigned.seq) FILTER (side = 'left') AS left_value
FROM assigned WHERE collector IS NOT NULL GROUP BY collector, key_text
"""
