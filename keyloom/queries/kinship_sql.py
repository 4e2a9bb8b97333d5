"""DuckDB SQL equivalents of the queries in :mod:`keyloom.queries.kinship`."""

from keyloom.queries._captures_sql import SNAPSHOTS_CTE


def _build_edges_cte(source: str) -> str:
    return f"""{SNAPSHOTS_CTE},
rosters AS (
    SELECT DISTINCT family_id, member_id FROM {source}
), links AS MATERIALIZED (
    SELECT DISTINCT x.member_id, y.member_id AS other FROM rosters x JOIN rosters y USING (family_id)
)"""


_COMPONENTS_CTE = """
components(member_id, component_id) USING KEY (member_id) AS (
    SELECT member_id, min(other) FROM links GROUP BY member_id
    UNION ALL
    SELECT links.other, min(changed.component_id)
    FROM components changed JOIN links USING (member_id) JOIN recurring.components held ON held.member_id = links.other
    WHERE changed.component_id < held.component_id GROUP BY links.other
)"""

MEMBER_RELATIVES = f"""
WITH {_build_edges_cte("memberships")}
SELECT member_id, n_families, count(*) - 1 AS n_relatives,
       to_json(coalesce(list(other ORDER BY other) FILTER (other != member_id), []))::VARCHAR AS relatives
FROM links JOIN (SELECT member_id, count(*) AS n_families FROM rosters GROUP BY ALL) USING (member_id) GROUP BY ALL
"""

EXTENDED_RELATIVES = f"""
WITH {_build_edges_cte("memberships")},
two AS (SELECT DISTINCT x.member_id, y.other FROM links x JOIN links y ON x.other = y.member_id),
three AS (SELECT DISTINCT x.member_id, y.other FROM two x JOIN links y ON x.other = y.member_id)
SELECT member_id, n1 - 1 AS n_step1, n2 - n1 AS n_step2, n3 - n2 AS n_step3
FROM (SELECT member_id, count(*) AS n1 FROM links GROUP BY ALL)
JOIN (SELECT member_id, count(*) AS n2 FROM two GROUP BY ALL) USING (member_id)
JOIN (SELECT member_id, count(*) AS n3 FROM three GROUP BY ALL) USING (member_id)
"""

KINSHIP_COMPONENTS = f"""
WITH RECURSIVE {_build_edges_cte("memberships")}, {_COMPONENTS_CTE}, sizes AS (
    SELECT component_id, count(DISTINCT member_id) AS n_members, count(DISTINCT family_id) AS n_families
    FROM components JOIN rosters USING (member_id) GROUP BY ALL
)
FROM components JOIN sizes USING (component_id)
"""

KINSHIP_DISTANCE = f"""
WITH RECURSIVE {_build_edges_cte("memberships")}, {_COMPONENTS_CTE}, anchors AS (
    SELECT member_id FROM components JOIN rosters USING (member_id) GROUP BY component_id, member_id
    QUALIFY row_number() OVER (PARTITION BY component_id ORDER BY count(*) DESC, member_id) = 1
), chains(member_id, anchor_id, hops, via_member) USING KEY (member_id) AS (
    SELECT member_id, member_id, 0::BIGINT, NULL::VARCHAR FROM anchors
    UNION ALL
    SELECT other, anchor_id, hops + 1, min(member_id) FROM chains JOIN links USING (member_id)
    WHERE other NOT IN (SELECT member_id FROM recurring.chains) GROUP BY other, anchor_id, hops
)
FROM chains
"""

STREAM_KINSHIP_COMPONENTS = f"""
WITH RECURSIVE {_build_edges_cte("listings")}, {_COMPONENTS_CTE}
SELECT *, count(*) OVER (PARTITION BY component_id) AS n_members FROM components
"""

FAMILY_OVERLAPS = f"""
WITH {SNAPSHOTS_CTE}
SELECT x.family_id AS family_a, y.family_id AS family_b, len(x.members) AS size_a, len(y.members) AS size_b,
       count(*) AS n_shared, n_shared / (size_a + size_b - n_shared) AS jaccard
FROM memberships x JOIN memberships y USING (member_id) WHERE x.family_id < y.family_id GROUP BY 1, 2, 3, 4
"""

DUPLICATE_FAMILIES = f"""
WITH {SNAPSHOTS_CTE}
SELECT family_id, min(family_id) OVER alike AS canonical_id, count(*) OVER alike AS n_copies,
       len(members) AS family_size
FROM current_sets WHERE members != [] WINDOW alike AS (PARTITION BY members) QUALIFY n_copies > 1
"""

APPROX_SIMILAR_FAMILIES = f"""
WITH {SNAPSHOTS_CTE}, rosters AS (
    SELECT *, count(*) OVER (PARTITION BY family_id) AS size FROM (SELECT DISTINCT family_id, member_id FROM listings)
)
SELECT x.family_id AS family_a, y.family_id AS family_b, count(*) / (x.size + y.size - count(*)) AS jaccard
FROM rosters x JOIN rosters y USING (member_id) WHERE x.family_id < y.family_id
GROUP BY x.family_id, y.family_id, x.size, y.size HAVING jaccard >= 0.5
"""
