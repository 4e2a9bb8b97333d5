"""DuckDB SQL equivalents of the queries in :mod:`keyloom.queries.joins`."""

from keyloom.queries._captures_sql import (
    FACTORS_CTE,
    TEXTS_CTE,
    UPSERTS_CTE,
    checked,
    integer,
)

_JOIN_MATCHES_CTE = f"""{TEXTS_CTE},
partners AS (
    SELECT *, CASE side WHEN 'left' THEN last_right ELSE last_left END AS partner FROM (
        SELECT *,
               last_value(CASE WHEN side = 'left' THEN texts END IGNORE NULLS) OVER so_far AS last_left,
               last_value(CASE WHEN side = 'right' THEN texts END IGNORE NULLS) OVER so_far AS last_right
        FROM texts WINDOW so_far AS (PARTITION BY key_text ORDER BY seq, side))
), pairs AS (
    SELECT side, seq, key_text, partner.seq AS partner_seq,
           last_left.value_text AS left_value, last_right.value_text AS right_value
    FROM partners WHERE partner IS NOT NULL
)"""

_PRODUCT_CHANGES_CTE = f"""{FACTORS_CTE},
accepted AS (
    FROM factors QUALIFY record_ts IS NOT DISTINCT FROM max(record_ts) OVER (PARTITION BY key_text, side ORDER BY seq)
), changes AS (
    SELECT side, seq, key_text, row_number() OVER (PARTITION BY key_text ORDER BY seq, side) AS change_no,
           x[1] AS a, y[1] AS b, {checked("x[1]", "*", "y[1]")} AS product
    FROM (SELECT *, last_value(CASE WHEN side = 'a' THEN [number] END IGNORE NULLS) OVER so_far AS x,
                    last_value(CASE WHEN side = 'b' THEN [number] END IGNORE NULLS) OVER so_far AS y
          FROM accepted WINDOW so_far AS (PARTITION BY key_text ORDER BY seq, side))
    WHERE x IS NOT NULL AND y IS NOT NULL
)"""

LATEST_EVENT_PRODUCT = f"""
WITH newest AS (
    SELECT user_id, event_type, {integer("k")} AS k
    FROM (SELECT *, CASE WHEN json_valid(props) THEN props END AS object FROM events)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, event_type ORDER BY ts DESC NULLS LAST, event_id DESC, k DESC NULLS LAST) = 1
)
SELECT user_id, c.k AS click_k, p.k AS purchase_k, {checked("c.k", "*", "p.k")} AS product
FROM newest c JOIN newest p USING (user_id) WHERE c.event_type = 'click' AND p.event_type = 'purchase'
"""

JOIN_COMBINER = """
WITH arrivals AS (
    SELECT DISTINCT user_id, event_id, event_type, ts, value FROM events
    WHERE user_id IS NOT NULL AND event_type IN ('click', 'purchase')
)
SELECT user_id, event_id, event_type, p.value - c.value AS value_gap, epoch_us(p.ts) - epoch_us(c.ts) AS gap_micros
FROM (SELECT *, last_value(CASE WHEN event_type = 'click' THEN arrivals END IGNORE NULLS) OVER so_far AS c,
                last_value(CASE WHEN event_type = 'purchase' THEN arrivals END IGNORE NULLS) OVER so_far AS p
      FROM arrivals
      WINDOW so_far AS (PARTITION BY user_id ORDER BY event_id, event_type, ts NULLS FIRST, value NULLS FIRST))
WHERE c IS NOT NULL AND p IS NOT NULL
"""

LATEST_VALUE_JOIN = f"WITH {_JOIN_MATCHES_CTE} FROM pairs"

UNPAIRED_RECORDS = f"""
WITH {_JOIN_MATCHES_CTE}, paired AS (
    SELECT side, seq FROM pairs UNION SELECT partner.side, partner.seq FROM partners
)
SELECT *, CASE WHEN replaced_by IS NULL THEN 'waiting' ELSE 'replaced' END AS fate
FROM (SELECT side, seq, key_text, value_text, lead(seq) OVER (PARTITION BY key_text, side ORDER BY seq) AS replaced_by
      FROM texts)
ANTI JOIN paired USING (side, seq)
"""

REPLAY_ORDER = f"""
WITH {TEXTS_CTE}, timed AS (
    SELECT *, max(record_ts) OVER (PARTITION BY key_text, side ORDER BY partition_id, record_offset, seq) effective_ts
    FROM (SELECT DISTINCT * FROM text_rows WHERE key_text IS NOT NULL)
)
SELECT side, seq, key_text, effective_ts, row_number() OVER (
    PARTITION BY key_text ORDER BY effective_ts NULLS FIRST, side, partition_id, record_offset, seq) AS replay_rank
FROM timed
"""

MIRRORED_JOIN_JOB = f"""
WITH {_JOIN_MATCHES_CTE}
SELECT side, seq, 1 AS direction, key_text AS out_key,
       to_json('Join1: ' || left_value || ' ' || right_value)::VARCHAR AS out_value FROM pairs
UNION ALL
SELECT side, seq, 2, key_text, to_json('Join 2:' || right_value || ' ' || left_value)::VARCHAR FROM pairs
"""

STREAM_FRESH_VALUE_JOIN = f"""
WITH {_JOIN_MATCHES_CTE}
SELECT side, seq, key_text, value_text,
       CASE WHEN partner IS NULL THEN 'none'
            WHEN partner.record_ts BETWEEN record_ts - INTERVAL 24 HOURS AND record_ts + INTERVAL 24 HOURS THEN 'fresh'
            ELSE 'stale' END AS match_state,
       CASE WHEN match_state = 'fresh' THEN partner.seq END AS partner_seq,
       CASE WHEN match_state = 'fresh' THEN partner.value_text END AS partner_value
FROM partners
"""

_STATE_LIFETIMES_CTE = f"""{_JOIN_MATCHES_CTE},
triples AS (
    SELECT side, seq, min(record_ts) OVER three AS low FROM texts WHERE record_ts IS NOT NULL
    WINDOW three AS (ORDER BY seq, side ROWS 2 PRECEDING) QUALIFY count(*) OVER three = 3
), timed AS (
    SELECT side, seq, key_text, coalesce(reading, min(reading) OVER (), TIMESTAMP '1970-01-01') AS clock
    FROM (SELECT *, max(low) OVER (ORDER BY seq, side) AS reading FROM texts LEFT JOIN triples USING (side, seq))
), limits AS (
    SELECT unnest([1, 6, 24, 168, 672])::BIGINT AS idle_hours
), lives AS (
    SELECT *, count(*) FILTER (reopens) OVER (PARTITION BY idle_hours, key_text ORDER BY seq, side) AS life
    FROM (SELECT *, clock > lag(clock) OVER own + to_hours(idle_hours) AS reopens, lead((seq, side)) OVER own AS next
          FROM timed, limits WINDOW own AS (PARTITION BY idle_hours, key_text ORDER BY seq, side))
), fates AS (
    SELECT pairs.*, own.idle_hours, own.life = other.life AS kept FROM pairs
    JOIN lives own ON own.side = pairs.side AND own.seq = pairs.seq
    JOIN lives other ON other.side != pairs.side AND other.seq = pairs.partner_seq AND other.idle_hours = own.idle_hours
)"""

STREAM_STATE_EXPIRY = f"WITH {_STATE_LIFETIMES_CTE} SELECT * EXCLUDE (idle_hours, kept) FROM fates WHERE idle_hours = 168 AND kept"

IDLE_LIMIT_REPORT = f"""
WITH {_STATE_LIFETIMES_CTE}, held AS (
    SELECT now.idle_hours, count(*) AS n_keys FROM lives now JOIN lives last USING (idle_hours)
    WHERE (last.seq, last.side) <= (now.seq, now.side) AND (last.next IS NULL OR last.next > (now.seq, now.side))
      AND now.clock <= last.clock + to_hours(idle_hours)
    GROUP BY now.idle_hours, now.seq, now.side
)
SELECT idle_hours, count(*) FILTER (kept) AS n_pairs, count(*) FILTER (NOT kept) AS n_lost,
       (SELECT coalesce(max(n_keys), 0) FROM held WHERE held.idle_hours = limits.idle_hours) AS peak_keys
FROM limits LEFT JOIN fates USING (idle_hours) GROUP BY limits.idle_hours
"""

LATEST_TABLE_JOIN = f"WITH {FACTORS_CTE} SELECT * EXCLUDE (changed_at) FROM products"

LATEST_TABLE_JOIN_CHANGES = f"WITH {_PRODUCT_CHANGES_CTE} FROM changes"

EVENT_TIME_ASOF_JOIN = f"""
WITH {FACTORS_CTE}
SELECT x.seq, x.key_text, x.record_ts, x.number AS a, y.seq AS b_seq, y.number AS b,
       {checked("x.number", "*", "y.number")} AS product
FROM (FROM factors WHERE side = 'a') x
LEFT JOIN (FROM factors WHERE side = 'b') y ON x.key_text = y.key_text AND y.record_ts <= x.record_ts
QUALIFY row_number() OVER (PARTITION BY x.seq ORDER BY y.record_ts DESC, y.seq DESC) = 1
"""

PRODUCT_INTERVALS = f"""
WITH {FACTORS_CTE}, settled AS (
    FROM factors WHERE record_ts IS NOT NULL QUALIFY seq = max(seq) OVER (PARTITION BY key_text, side, record_ts)
), instants AS (
    SELECT i.key_text, i.record_ts AS valid_from, {checked("x.number", "*", "y.number")} AS product
    FROM (SELECT DISTINCT key_text, record_ts FROM settled) i
    ASOF JOIN (FROM settled WHERE side = 'a') x ON i.key_text = x.key_text AND i.record_ts >= x.record_ts
    ASOF JOIN (FROM settled WHERE side = 'b') y ON i.key_text = y.key_text AND i.record_ts >= y.record_ts
), starts AS (
    FROM instants WINDOW history AS (PARTITION BY key_text ORDER BY valid_from)
    QUALIFY row_number() OVER history = 1 OR product IS DISTINCT FROM lag(product) OVER history
)
SELECT key_text, valid_from, lead(valid_from) OVER (PARTITION BY key_text ORDER BY valid_from) AS valid_to, product
FROM starts
"""

UNMATCHED_JOIN_KEYS = f"""
WITH {FACTORS_CTE}
SELECT key_text, n.side, count(*) AS n_records, n.number AS newest_value, n.record_ts AS newest_ts,
       min(f.record_ts) AS waiting_since
FROM newest_factors n JOIN factors f USING (key_text) ANTI JOIN products USING (key_text) GROUP BY ALL
"""

ARRIVAL_ORDER_CONFLICTS = f"""
WITH {FACTORS_CTE}, last_arrived AS (FROM factors QUALIFY seq = max(seq) OVER (PARTITION BY key_text, side))
SELECT key_text, {checked("x.number", "*", "y.number")} AS arrival_product, product AS timestamp_product
FROM last_arrived x JOIN last_arrived y USING (key_text) JOIN products USING (key_text)
WHERE x.side = 'a' AND y.side = 'b' AND arrival_product IS DISTINCT FROM product
"""

LATEST_PRODUCT_JOB = f"""
WITH {_PRODUCT_CHANGES_CTE} SELECT side, seq, key_text AS out_key, to_json(struct_pack(product))::VARCHAR AS out_value FROM changes
"""

STEPWISE_PRODUCT_REPLAY = LATEST_PRODUCT_JOB

PRODUCT_CHAIN_JOB = f"""
WITH {_PRODUCT_CHANGES_CTE} SELECT key_text, product, change_no AS n_upserts FROM changes
QUALIFY change_no = max(change_no) OVER (PARTITION BY key_text)
"""

PRODUCT_MERGE_JOB = f"""
WITH {FACTORS_CTE}, {UPSERTS_CTE}
SELECT key_text, CASE WHEN a_seq IS NULL THEN upserted.product ELSE products.product END AS product,
       CASE WHEN live IS NULL THEN 'inserted' WHEN a_seq IS NULL THEN 'kept'
            WHEN upserted.product IS DISTINCT FROM products.product THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM upserted FULL JOIN products USING (key_text)
"""

STREAM_PRODUCT_TOTALS = f"""
WITH {FACTORS_CTE}
SELECT changed_at::DATE AS changed_date, count(*) AS n_keys, count(*) - count(product) AS n_null,
       coalesce(sum(product), 0)::DECIMAL(38, 0) AS total_product
FROM products GROUP BY ALL
"""

STREAM_JOIN_TIMEOUTS = f"""
WITH {FACTORS_CTE}, deadlines AS (
    SELECT key_text, min(record_ts) AS first_ts, first_ts + INTERVAL 24 HOURS AS deadline, unnest(['a', 'b']) AS side
    FROM factors GROUP BY key_text
)
SELECT key_text, first_ts, side AS missing_side, resolved_ts
FROM deadlines
LEFT JOIN (SELECT key_text, side, min(record_ts) AS resolved_ts FROM factors GROUP BY ALL) USING (key_text, side)
WHERE deadline < (SELECT max(record_ts) FROM factors) AND (resolved_ts IS NULL OR resolved_ts > deadline)
"""
