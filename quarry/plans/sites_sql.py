"""DuckDB statements that state what the site reports return, over a view named
``site_visits``."""

from __future__ import annotations

_VALID = """v AS (
  SELECT TRY_CAST(site_id AS BIGINT) AS site_id, user_id, visited_at, logged_at
  FROM site_visits
  WHERE regexp_full_match(site_id, '[+-]?[0-9]+') AND TRY_CAST(site_id AS BIGINT) IS NOT NULL
    AND user_id IS NOT NULL
), c AS (
  SELECT site_id, user_id, count(*) AS n FROM v GROUP BY 1, 2
)"""

_OVERLAP = f"""WITH {_VALID}, s AS (
  SELECT site_id, count(*) AS size FROM c GROUP BY 1
), p AS (
  SELECT a.site_id AS left_id, b.site_id AS right_id, count(*) AS n_shared
  FROM c a JOIN c b ON a.user_id = b.user_id AND a.site_id <> b.site_id
  GROUP BY 1, 2
), o AS (
  SELECT p.*, sl.size AS left_size, sr.size AS right_size,
         n_shared / (sl.size + sr.size - n_shared) AS jaccard
  FROM p JOIN s sl ON sl.site_id = p.left_id JOIN s sr ON sr.site_id = p.right_id
)"""

SITE_VISITS_CLEAN_SQL = f"WITH {_VALID} SELECT site_id, user_id, visited_at, logged_at FROM v"

SITE_USER_VISIT_COUNTS_SQL = f"WITH {_VALID} SELECT site_id, user_id, n AS n_visits FROM c"

SITE_VISITOR_COUNTS_SQL = f"""WITH {_VALID}
SELECT site_id, sum(n)::BIGINT AS n_visits, count(*) AS n_users,
       count(*) FILTER (WHERE n = 1) AS n_once_users
FROM c GROUP BY 1"""

SITE_CANDIDATE_PAIRS_SQL = f"{_OVERLAP} SELECT left_id, right_id, n_shared FROM p"

SITE_SIMILARITY_OVERLAP_SQL = f"{_OVERLAP} SELECT left_id, right_id, jaccard FROM o"

SITE_PAIRS_ABOVE_THRESHOLD_SQL = f"""{_OVERLAP}
SELECT left_id, right_id, jaccard FROM o
WHERE left_id < right_id AND 2 * n_shared >= left_size + right_size - n_shared"""

SITE_TOP_SIMILAR_SQL = f"""{_OVERLAP}, r AS (
  SELECT left_id AS site_id,
         row_number() OVER (PARTITION BY left_id ORDER BY jaccard DESC, right_id) AS rank,
         right_id AS similar_id, jaccard
  FROM o
)
SELECT site_id, CAST(rank AS INTEGER) AS rank, similar_id, jaccard FROM r WHERE rank <= 10"""

SITE_SIMILARITY_SQL = f"""WITH {_VALID}, s AS (
  SELECT site_id, count(*) FILTER (WHERE n = 1) AS size FROM c GROUP BY 1
), once AS (
  SELECT site_id, user_id FROM c WHERE n = 1
), p AS (
  SELECT a.site_id AS left_id, b.site_id AS right_id, count(*) AS k
  FROM once a JOIN once b ON a.user_id = b.user_id AND a.site_id <> b.site_id
  GROUP BY 1, 2
)
SELECT a.site_id AS left_id, b.site_id AS right_id,
       CASE WHEN a.size + b.size - coalesce(p.k, 0) = 0 THEN 'NaN'::DOUBLE
            ELSE coalesce(p.k, 0) / (a.size + b.size - coalesce(p.k, 0)) END AS jaccard
FROM s a JOIN s b ON a.site_id <> b.site_id
LEFT JOIN p ON p.left_id = a.site_id AND p.right_id = b.site_id"""

_INDEX = """u AS (
  SELECT user_id, CAST(dense_rank() OVER (ORDER BY user_id) - 1 AS INTEGER) AS user_index
  FROM (SELECT DISTINCT user_id FROM c)
)"""

SITE_USER_POSTINGS_SQL = f"""WITH {_VALID}, {_INDEX}
SELECT c.site_id, u.user_index, c.user_id FROM c JOIN u USING (user_id) WHERE c.n = 1"""

SITE_FEATURE_VECTORS_SQL = f"""WITH {_VALID}, {_INDEX}, f AS (
  SELECT c.site_id, list(u.user_index ORDER BY u.user_index) FILTER (WHERE c.n = 1) AS indices
  FROM c JOIN u USING (user_id) GROUP BY 1
)
SELECT site_id, CAST((SELECT count(*) FROM u) AS INTEGER) AS size,
       coalesce(indices, []::INTEGER[]) AS indices,
       list_transform(coalesce(indices, []::INTEGER[]), lambda x: 1.0::DOUBLE) AS "values"
FROM f"""

SITE_RECOMMENDATIONS_SQL = f"""{_OVERLAP}, vis AS (
  SELECT DISTINCT user_id, site_id FROM c
), sc AS (
  SELECT vis.user_id, o.right_id AS site_id, sum(o.jaccard) AS score
  FROM vis JOIN o ON o.left_id = vis.site_id GROUP BY 1, 2
), fr AS (
  SELECT * FROM sc WHERE score > 0
    AND NOT EXISTS (SELECT 1 FROM vis WHERE vis.user_id = sc.user_id AND vis.site_id = sc.site_id)
), r AS (
  SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, site_id) AS rank,
         site_id, score FROM fr
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, site_id, score FROM r WHERE rank <= 10"""

# A site's core is the limit of a repeated step: the largest k such that k of its similar sites
# had at least k before. It is reached within as many steps as there are sites.
SITE_CORES_SQL = f"""{_OVERLAP.replace("WITH", "WITH RECURSIVE", 1)}, e AS MATERIALIZED (
  SELECT left_id, right_id FROM o WHERE 10 * n_shared >= left_size + right_size - n_shared
), d AS MATERIALIZED (
  SELECT s.site_id, count(e.right_id) AS n_similar FROM s LEFT JOIN e ON e.left_id = s.site_id GROUP BY 1
), h AS (
  SELECT 0 AS step, site_id, n_similar AS core FROM d
  UNION ALL
  SELECT step, site_id, max(least(core, place)) FROM (
    SELECT h.step + 1 AS step, e.left_id AS site_id, h.core,
           row_number() OVER (PARTITION BY e.left_id ORDER BY h.core DESC) AS place
    FROM h JOIN e ON e.right_id = h.site_id WHERE h.step < (SELECT count(*) FROM d)
  ) GROUP BY 1, 2
)
SELECT d.site_id, d.n_similar, coalesce(h.core, 0) AS core
FROM d LEFT JOIN h ON h.site_id = d.site_id AND h.step = (SELECT count(*) FROM d)"""
