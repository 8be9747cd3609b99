"""SQL fragments shared by the check queries (DuckDB dialect)."""

# One row per row_id: the copy from the smallest batch_id.
FIRST_ATTEMPTS = """first_attempts AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY batch_id) AS _rn
    FROM payment_attempts) WHERE _rn = 1)"""

# Purchase attempts: first deliveries with key and label, plus the minute.
KEYED_ATTEMPTS = FIRST_ATTEMPTS + """,
keyed AS (
  SELECT *, date_trunc('minute', tmsp) AS minute FROM first_attempts
  WHERE tmsp IS NOT NULL AND country IS NOT NULL AND amount IS NOT NULL AND success IS NOT NULL)"""

PURCHASES = KEYED_ATTEMPTS + """,
purchases AS (
  SELECT minute, country, amount, min(row_id) AS first_row_id, count(*) AS attempt_count,
         max(success) AS success,
         arg_min(psp, row_id) FILTER (WHERE psp IS NOT NULL) AS psp,
         arg_min(secured_3d, row_id) FILTER (WHERE secured_3d IS NOT NULL) AS secured_3d,
         arg_min(card, row_id) FILTER (WHERE card IS NOT NULL) AS card
  FROM keyed GROUP BY minute, country, amount)"""

GROUP_KEY = ("strftime(minute, '%Y-%m-%d %H:%M:%S') || '_' || country || '_' || CAST(amount AS VARCHAR)")

# Scored rows: first-delivered attempt with success and psp, joined to the
# score of its own provider.
SCORED = FIRST_ATTEMPTS + """,
scored AS (
  SELECT a.row_id, a.psp, a.success, s.p, s.model_version
  FROM first_attempts a JOIN provider_scores s ON s.row_id = a.row_id AND s.psp = a.psp
  WHERE a.success IS NOT NULL AND a.psp IS NOT NULL AND s.p IS NOT NULL)"""

# Routing of every row_id of provider_scores by the tolerance rule.
ROUTED = """cand AS (
  SELECT s.row_id, s.psp, s.p, f.priority
  FROM provider_scores s JOIN psp_fees f ON s.psp = f.psp WHERE s.p IS NOT NULL),
best AS (
  SELECT row_id, count(*) AS n, max(p) AS best_p, bool_and(p = 0) AS all_zero FROM cand GROUP BY row_id),
pick AS (
  SELECT c.row_id, arg_min(c.psp, c.priority) AS psp
  FROM cand c JOIN best b USING (row_id)
  WHERE c.p = b.best_p OR b.best_p - c.p < CAST(0.1 AS DOUBLE)
  GROUP BY c.row_id),
ids AS (SELECT DISTINCT row_id FROM provider_scores),
routed AS (
  SELECT ids.row_id, CAST(coalesce(b.n, 0) AS INTEGER) AS n_candidates, b.best_p,
         CASE WHEN b.n IS NULL OR b.all_zero THEN 'Simplecard' ELSE pk.psp END AS chosen_psp
  FROM ids LEFT JOIN best b USING (row_id) LEFT JOIN pick pk USING (row_id)),
routed_p AS (
  SELECT r.*, c.p AS chosen_p FROM routed r LEFT JOIN cand c ON c.row_id = r.row_id AND c.psp = r.chosen_psp)"""
