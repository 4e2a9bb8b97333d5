"""DuckDB SQL equivalents of the queries in :mod:`keyloom.queries.membership`."""

from keyloom.queries._captures_sql import NEWEST_FIRST, SNAPSHOTS_CTE


def _build_deltas_cte(source: str) -> str:
    return f"""{SNAPSHOTS_CTE},
steps AS (
    SELECT *, lag(seq) OVER arrival AS previous_seq, lag(members) OVER arrival AS previous
    FROM {source} WINDOW arrival AS (PARTITION BY family_id ORDER BY seq)
), removed AS (
    FROM (SELECT *, unnest(previous) AS member_id FROM steps) WHERE NOT list_contains(members, member_id)
), deltas AS (
    SELECT seq, unnest(members) AS member_id, family_id, record_ts, members FROM steps
    UNION ALL SELECT seq, member_id, family_id, record_ts, NULL FROM removed
), winners AS (
    FROM deltas QUALIFY row_number() OVER (PARTITION BY member_id, family_id ORDER BY {NEWEST_FIRST}) = 1
)"""


def _view_aggregates_sql(members_col: str) -> str:
    states_sql = f"coalesce(list({members_col} ORDER BY {members_col}) FILTER ({members_col} IS NOT NULL), [])"
    return f"count({members_col}) AS n_families, to_json({states_sql})::VARCHAR AS family_states"


_DELTAS_CTE = _build_deltas_cte("snapshots")

_VIEWS_CTE = f"""{_DELTAS_CTE},
contested AS (
    SELECT *, record_ts IS NOT DISTINCT FROM max(record_ts) OVER entry AS applied
    FROM deltas WINDOW entry AS (PARTITION BY member_id, family_id ORDER BY seq)
), views AS (
    SELECT d.member_id, d.seq, d.family_id, d.applied, {_view_aggregates_sql("held.members")}
    FROM contested d JOIN winners known ON d.member_id = known.member_id
    ASOF LEFT JOIN (FROM contested WHERE applied) held
        ON held.member_id = d.member_id AND held.family_id = known.family_id AND d.seq >= held.seq
    GROUP BY ALL
)"""

_MOVES_CTE = f"""{SNAPSHOTS_CTE},
steps AS (
    SELECT *, coalesce(lag(members) OVER (PARTITION BY family_id ORDER BY record_ts, seq), []) AS previous
    FROM snapshots WHERE record_ts IS NOT NULL
), joins AS (
    FROM (SELECT *, unnest(members) AS member_id FROM steps) WHERE NOT list_contains(previous, member_id)
), leaves AS (
    FROM (SELECT *, unnest(previous) AS member_id FROM steps) WHERE NOT list_contains(members, member_id)
)"""

_UNREAD_SNAPSHOTS = """(
    FROM snapshots WHERE seq NOT IN (
        SELECT seq FROM family_log JOIN consumer_offsets USING (topic, partition_id)
        WHERE consumer_group = 'membership' AND record_offset < next_offset))"""

REMOVED_MEMBERS = f"WITH {_DELTAS_CTE} SELECT seq, member_id, family_id, record_ts, previous_seq FROM removed"

MEMBERSHIP_DELTAS = f"WITH {_DELTAS_CTE} SELECT * REPLACE (to_json(members)::VARCHAR AS members) FROM deltas"

LAST_WRITE_WINS = f"""
WITH {_DELTAS_CTE} SELECT member_id, family_id, seq, record_ts, to_json(members)::VARCHAR AS members FROM winners
"""

MEMBER_GROUPS_HISTORY = f"WITH {_VIEWS_CTE} FROM views"

MEMBER_GROUPS_EVENT_TIME = f"""
WITH {SNAPSHOTS_CTE}, stated AS (
    SELECT member_id, {_view_aggregates_sql("members")},
           coalesce(list(family_id ORDER BY family_id) FILTER (family_id IS NOT NULL), []) AS ids
    FROM (SELECT DISTINCT member_id FROM listings) LEFT JOIN memberships USING (member_id) GROUP BY ALL
)
SELECT member_id, n_families, to_json(ids)::VARCHAR AS family_ids, family_states FROM stated
"""

MEMBERSHIP_JOB = f"""
WITH {_VIEWS_CTE}
SELECT seq, member_id AS out_key,
       '{{"id":' || to_json(member_id) || ',"familyStates":' || family_states || '}}' AS out_value
FROM views
"""

STREAM_MEMBERSHIP_CHANGES = f"""
WITH {_VIEWS_CTE}
SELECT member_id, seq, n_families, family_states FROM views
QUALIFY family_states != lag(family_states, 1, '[]') OVER (PARTITION BY member_id ORDER BY seq)
"""

MEMBERSHIP_LATE_START_JOB = f"""
WITH {_build_deltas_cte(_UNREAD_SNAPSHOTS)} SELECT member_id, {_view_aggregates_sql("members")} FROM winners GROUP BY ALL
"""

MEMBERSHIP_BACKFILL_JOB = f"WITH {_DELTAS_CTE} SELECT member_id, {_view_aggregates_sql('members')} FROM winners GROUP BY ALL"

MEMBERSHIP_HANDOVER_JOB = f"""
WITH {_VIEWS_CTE}
SELECT member_id, seq, n_families, family_states FROM views
WHERE seq >= (SELECT min(seq) FROM snapshots WHERE record_ts >= TIMESTAMP '2025-02-17')
"""

STALE_MEMBERSHIP_AUDIT = f"""
WITH {_DELTAS_CTE}
SELECT member_id, family_id, w.seq AS stale_seq, w.record_ts AS stale_ts,
       c.seq AS current_seq, c.record_ts AS current_ts
FROM winners w JOIN current_sets c USING (family_id)
WHERE w.members IS NOT NULL AND NOT list_contains(c.members, member_id)
"""

MEMBERSHIP_REPAIR_JOB = f"""
SELECT member_id, n_families, family_states FROM ({MEMBER_GROUPS_EVENT_TIME}) EXCEPT ({MEMBERSHIP_BACKFILL_JOB})
"""

MEMBERSHIP_FANOUT_TOP = f"""
WITH {_DELTAS_CTE}, published AS (
    SELECT family_id, count(*) AS n_snapshots, count(*) FILTER (members = previous) AS n_unchanged
    FROM steps GROUP BY ALL
), traffic AS (
    SELECT published.*, count(members) AS n_sets, count(member_id) - count(members) AS n_tombstones,
           coalesce(sum(len(members)), 0)::BIGINT AS n_ids
    FROM published LEFT JOIN deltas USING (family_id) GROUP BY ALL
)
SELECT family_id, row_number() OVER (ORDER BY n_ids DESC, family_id) AS fanout_rank, * EXCLUDE (family_id)
FROM traffic QUALIFY fanout_rank <= 100
"""

MEMBERSHIP_STATE_GROWTH = f"""
WITH {SNAPSHOTS_CTE}, entries AS (SELECT member_id, family_id, min(record_ts)::DATE AS since FROM listings GROUP BY ALL)
SELECT event_date,
       (SELECT count(DISTINCT family_id) FROM snapshots WHERE record_ts::DATE <= event_date) AS total_families,
       (SELECT count(DISTINCT member_id) FROM entries WHERE since <= event_date) AS total_members,
       (SELECT count(*) FROM entries WHERE since <= event_date) AS total_entries,
       (SELECT count(*) FROM entries WHERE since = event_date) AS new_entries
FROM (SELECT DISTINCT record_ts::DATE AS event_date FROM snapshots WHERE record_ts IS NOT NULL)
"""

MEMBERSHIP_INTERVALS = f"""
WITH {_MOVES_CTE}
SELECT j.member_id, j.family_id, j.seq AS from_seq, j.record_ts AS valid_from, l.seq AS to_seq, l.record_ts AS valid_to
FROM joins j LEFT JOIN leaves l
    ON j.member_id = l.member_id AND j.family_id = l.family_id AND (l.record_ts, l.seq) > (j.record_ts, j.seq)
QUALIFY row_number() OVER (PARTITION BY j.member_id, j.seq ORDER BY l.record_ts, l.seq) = 1
"""

MEMBERSHIP_AS_OF = f"""
WITH {SNAPSHOTS_CTE}, past AS (
    SELECT *, unnest(members) AS member_id FROM snapshots WHERE record_ts <= TIMESTAMP '2025-02-01'
    QUALIFY row_number() OVER (PARTITION BY family_id ORDER BY {NEWEST_FIRST}) = 1
)
SELECT member_id, family_id, past.seq, past.record_ts, len(past.members) AS family_size,
       list_contains(current_sets.members, member_id) AS still_member
FROM past JOIN current_sets USING (family_id)
"""

FAMILY_CHURN_DAILY = f"""
WITH {_MOVES_CTE}, days AS (
    SELECT record_ts::DATE AS event_date, count(*) AS n_snapshots, count(DISTINCT family_id) AS n_families,
           count(*) FILTER (members = [] AND previous != []) AS n_emptied
    FROM steps GROUP BY ALL
)
SELECT event_date, n_snapshots, n_families,
       (SELECT count(*) FROM joins WHERE record_ts::DATE = event_date) AS n_joins,
       (SELECT count(*) FROM leaves WHERE record_ts::DATE = event_date) AS n_leaves,
       n_emptied,
       (SELECT count(*) FROM joins WHERE record_ts::DATE <= event_date)
           - (SELECT count(*) FROM leaves WHERE record_ts::DATE <= event_date) AS n_memberships
FROM days
"""

MEMBER_MOVES = f"""
WITH {_MOVES_CTE}
SELECT member_id, l.seq AS leave_seq, l.family_id AS from_family, l.record_ts AS left_at,
       j.family_id AS to_family, j.record_ts AS joined_at
FROM leaves l JOIN joins j USING (member_id)
WHERE j.family_id != l.family_id AND j.record_ts BETWEEN l.record_ts AND l.record_ts + INTERVAL 168 HOURS
QUALIFY row_number() OVER (PARTITION BY member_id, l.seq ORDER BY j.record_ts, j.seq) = 1
"""

STREAM_FAMILY_TABLE = f"""
WITH {SNAPSHOTS_CTE}
SELECT family_id, seq, record_ts, to_json(members)::VARCHAR AS members, len(current_sets.members) AS n_members
FROM current_sets
"""

STREAM_FAMILY_SIZE_COUNTS = f"""
WITH {SNAPSHOTS_CTE} SELECT len(members) AS family_size, count(*) AS n_families FROM current_sets GROUP BY ALL
"""

STREAM_FAMILY_EDIT_SESSIONS = f"""
WITH {SNAPSHOTS_CTE}, spaced AS (
    SELECT *, record_ts - lag(record_ts) OVER (PARTITION BY family_id ORDER BY record_ts, seq) AS pause
    FROM snapshots WHERE record_ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES) OVER (PARTITION BY family_id ORDER BY record_ts, seq) AS n
    FROM spaced
)
SELECT family_id, min(record_ts) AS session_start, max(record_ts) AS session_end, count(*) AS n_snapshots,
       to_json(last(members ORDER BY record_ts, seq))::VARCHAR AS members
FROM numbered GROUP BY family_id, n
"""
