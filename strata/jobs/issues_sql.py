"""Reference SQL (DuckDB dialect) stating what the issue jobs return."""

# Unicode white space plus U+001C..U+001F, as stripped from typed inputs and statuses.
WS = "[\\t\\n\\x0b\\f\\r\\x{85}\\x{1C}-\\x{1F}\\p{Z}]"
STRIP = f"'^{WS}+|{WS}+$'"

PAGE_JSON = '{"issues":[{"key":"VARCHAR","fields":{"status":{"name":"VARCHAR"}}}]}'

FLAT_CTE = f"""
pages AS (
  SELECT export_id, project_key, page_no, body FROM (
    SELECT *, row_number() OVER (PARTITION BY export_id, page_no ORDER BY fetched_at, body) AS rn FROM issue_pages)
  WHERE rn = 1
),
parsed AS (
  SELECT export_id, project_key, page_no, from_json(body, '{PAGE_JSON}') AS p FROM pages WHERE json_valid(body)
),
listed AS (
  SELECT export_id, project_key, page_no, unnest(p.issues) AS issue,
         unnest(generate_series(0, len(p.issues) - 1)) AS pos
  FROM parsed WHERE p.issues IS NOT NULL AND len(p.issues) > 0
),
flat AS (
  SELECT export_id, project_key, page_no, CAST(pos AS INTEGER) AS pos, issue.key AS issue_key,
         coalesce(issue.fields.status.name, '') AS status
  FROM listed WHERE issue.key IS NOT NULL AND issue.key <> ''
)"""

FLATTEN_SQL = f"WITH {FLAT_CTE} SELECT * FROM flat"

PROJECT_SUMMARY_SQL = f"""WITH {FLAT_CTE}
SELECT project_key, count(*) AS issues, count(DISTINCT issue_key) AS distinct_issues,
       array_to_string(list_slice(list(issue_key ORDER BY export_id, page_no, pos), 1, 5), ', ') AS first_keys
FROM flat GROUP BY project_key"""

_CANON = ("CASE lower(s) WHEN 'to do' THEN 'To Do' WHEN 'in progress' THEN 'In Progress' "
          "WHEN 'in review' THEN 'In Review' WHEN 'done' THEN 'Done' WHEN 'blocked' THEN 'Blocked' ELSE s END")

PROJECT_STATUS_COUNTS_SQL = f"""WITH {FLAT_CTE},
latest AS (
  SELECT project_key, regexp_replace(status, {STRIP}, '', 'g') AS s FROM (
    SELECT *, row_number() OVER (PARTITION BY project_key, issue_key ORDER BY export_id DESC, page_no DESC,
                                 pos DESC) AS rn FROM flat) WHERE rn = 1
)
SELECT project_key, {_CANON} AS status, count(*) AS issues FROM latest GROUP BY 1, 2"""

RESOLVE_CTE = f"""
req AS (SELECT request_id, lower(regexp_replace(project_input, {STRIP}, '', 'g')) AS q FROM issue_batches),
cand AS (
  SELECT r.request_id, r.q, p.key, p.name, p.ord FROM req r JOIN projects p
    ON r.q IS NOT NULL AND r.q <> '' AND (contains(lower(p.key), r.q) OR contains(lower(p.name), r.q))
),
cagg AS (
  SELECT request_id, min(key) FILTER (WHERE lower(key) = q) AS by_key,
         arg_min(key, ord) FILTER (WHERE lower(name) = q) AS by_name, count(*) AS n,
         list(key ORDER BY ord) AS keys
  FROM cand GROUP BY request_id
),
resolved AS (
  SELECT r.request_id, coalesce(a.by_key, a.by_name, CASE WHEN a.n = 1 THEN a.keys[1] END) AS project_key,
         CASE WHEN coalesce(a.by_key, a.by_name, CASE WHEN a.n = 1 THEN a.keys[1] END) IS NOT NULL THEN 'resolved'
              WHEN a.n > 1 THEN 'ambiguous' ELSE 'not_found' END AS outcome,
         a.keys
  FROM req r LEFT JOIN cagg a USING (request_id)
)"""

PROJECT_RESOLVE_SQL = (f"WITH {RESOLVE_CTE} SELECT request_id, project_key, outcome, "
                       "CASE WHEN outcome = 'ambiguous' THEN keys END AS candidates FROM resolved")

TRANSITIONS_CTE = """
statuses AS (SELECT from_status AS s FROM workflow_transitions UNION SELECT to_status FROM workflow_transitions),
pairs AS (SELECT a.s AS current_status, b.s AS target_status FROM statuses a, statuses b WHERE a.s <> b.s),
matched AS (
  SELECT p.current_status, p.target_status, t.id, t.to_status AS to_s, t.ord,
         CASE WHEN lower(t.to_status) = lower(p.target_status) THEN 0 ELSE 1 END AS tier
  FROM pairs p JOIN workflow_transitions t ON t.from_status = p.current_status
   AND (lower(t.to_status) = lower(p.target_status) OR lower(t.name) = lower(p.target_status))
),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY current_status, target_status ORDER BY tier, ord, id)
                 AS rn FROM matched) WHERE rn = 1
),
resolved_transitions AS (
  SELECT p.current_status, p.target_status, b.id AS transition_id, b.to_s AS to_status,
         CASE b.tier WHEN 0 THEN 'to_status' WHEN 1 THEN 'name' ELSE 'none' END AS match
  FROM pairs p LEFT JOIN best b USING (current_status, target_status)
),
routes AS (
  SELECT lower(current_status) AS f, lower(target_status) AS t, min(to_status) AS to_status
  FROM resolved_transitions WHERE to_status IS NOT NULL GROUP BY 1, 2
)"""

TRANSITION_RESOLVE_SQL = f"WITH {TRANSITIONS_CTE} SELECT * FROM resolved_transitions"


def _quota_cte(seed: int = 42, p1: str = "0.20e0", p2: str = "0.15e0") -> str:
    return f"""
current_issues AS (
  SELECT issue_key, status FROM (
    SELECT *, row_number() OVER (PARTITION BY issue_key ORDER BY export_id DESC, page_no DESC, pos DESC) AS rn
    FROM flat) WHERE rn = 1
),
hashed AS (
  SELECT *, CAST(('0x' || substr(md5('{seed}:quota:' || issue_key), 1, 13)) AS BIGINT) AS h FROM current_issues
),
placed AS (SELECT *, row_number() OVER (ORDER BY h, issue_key) AS p, count(*) OVER () AS n FROM hashed),
quotas AS (
  SELECT issue_key, status, n,
         CASE WHEN p <= round_even(n * {p1}, 0) THEN 'In Progress'
              WHEN p <= least(n, round_even(n * {p1}, 0) + round_even(n * {p2}, 0)) THEN 'Done' END AS target_status
  FROM placed
)"""


QUOTA_SQL = f"WITH {FLAT_CTE}, {_quota_cte()} SELECT issue_key, target_status FROM quotas"

APPLY_CTE = FLAT_CTE + "," + _quota_cte() + "," + TRANSITIONS_CTE + """,
applied AS (
  SELECT q.issue_key, q.status AS old_status, q.target_status, q.n, d.to_status AS d_to, h1.to_status AS h1_to,
         h2.to_status AS h2_to
  FROM quotas q
  LEFT JOIN routes d ON d.f = lower(q.status) AND d.t = lower(q.target_status)
  LEFT JOIN routes h1 ON h1.f = lower(q.status) AND h1.t = 'in progress' AND lower(q.target_status) = 'done'
  LEFT JOIN routes h2 ON h2.f = lower(h1.to_status) AND h2.t = 'done'
),
outcomes AS (
  SELECT issue_key, old_status, target_status, n,
         CASE WHEN target_status IS NULL OR lower(old_status) = lower(target_status) THEN old_status
              WHEN d_to IS NOT NULL THEN d_to
              WHEN lower(target_status) = 'done' AND h1_to IS NOT NULL AND h2_to IS NOT NULL THEN h2_to
              WHEN lower(target_status) = 'done' AND h1_to IS NOT NULL THEN h1_to
              ELSE old_status END AS new_status,
         CASE WHEN target_status IS NULL THEN 'untouched'
              WHEN lower(old_status) = lower(target_status) THEN 'skipped'
              WHEN d_to IS NOT NULL THEN 'direct'
              WHEN lower(target_status) = 'done' AND h1_to IS NOT NULL AND h2_to IS NOT NULL THEN 'two_hop'
              ELSE 'failed' END AS outcome
  FROM applied
)"""

STATUS_APPLY_SQL = f"WITH {APPLY_CTE} SELECT issue_key, old_status, target_status, new_status, outcome FROM outcomes"

STATUS_RUN_SQL = f"""WITH {APPLY_CTE},
total AS (SELECT count(*) AS n FROM outcomes),
plan AS (
  SELECT 'In Progress' AS target_status, CAST(round_even(n * 0.20e0, 0) AS BIGINT) AS planned FROM total
  UNION ALL SELECT 'Done', CAST(round_even(n * 0.15e0, 0) AS BIGINT) FROM total
)
SELECT p.target_status, p.planned, count(o.issue_key) AS assigned,
       count(o.issue_key) FILTER (WHERE o.outcome IN ('skipped', 'direct', 'two_hop')) AS succeeded
FROM plan p LEFT JOIN outcomes o ON o.target_status = p.target_status
GROUP BY p.target_status, p.planned"""

STATUS_SUMMARY_SQL = f"SELECT target_status, planned, succeeded FROM ({STATUS_RUN_SQL})"

GENERATED_KEYS_CTE = RESOLVE_CTE + """,
made AS (
  SELECT b.request_id, r.project_key, b.issue_count AS n FROM issue_batches b JOIN resolved r USING (request_id)
  WHERE r.outcome = 'resolved' AND b.issue_count >= 1
)"""


def _key(seq: str) -> str:
    return f"project_key || '-' || CAST(request_id AS VARCHAR) || '-' || CAST({seq} AS VARCHAR)"


FAN_OUT_SQL = f"""WITH {GENERATED_KEYS_CTE}
SELECT request_id, 'Blocks' AS link_type, {_key('1')} AS outward_key, {_key('s')} AS inward_key
FROM made, generate_series(2, 6) g(s) WHERE n >= 6"""

FAN_IN_SQL = f"""WITH {GENERATED_KEYS_CTE}
SELECT request_id, 'Blocks' AS link_type, {_key('s')} AS outward_key, {_key('n')} AS inward_key
FROM made, generate_series(7, 11) g(s) WHERE n >= 12"""
