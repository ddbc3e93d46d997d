-- Opened, closed, extended or re-assigned accounts per snapshot day.
WITH days AS (
  SELECT d, lead(d) OVER (ORDER BY d) AS nd FROM (SELECT DISTINCT snapshot_date AS d FROM account_snapshot)
), per AS (
  SELECT snapshot_date AS d, account AS k,
    count(DISTINCT {'valid_to': valid_to, 'client': client}) AS n,
    any_value({'valid_to': valid_to, 'client': client}) AS v
  FROM account_snapshot GROUP BY 1, 2
), prev AS (SELECT days.nd AS d, k, n, v FROM per JOIN days USING (d) WHERE days.nd IS NOT NULL),
j AS (
  SELECT coalesce(c.d, p.d) AS d, coalesce(c.k, p.k) AS k, c.n AS n_new, c.v AS v_new, p.n AS n_old, p.v AS v_old
  FROM per c FULL OUTER JOIN prev p ON c.d = p.d AND c.k = p.k
), labelled AS (
  SELECT d, k, v_new, v_old,
    CASE WHEN n_new > 1 OR n_old > 1 THEN 'ambiguous'
         WHEN n_old IS NULL THEN 'new'
         WHEN n_new IS NULL THEN 'deleted'
         WHEN v_new IS DISTINCT FROM v_old THEN 'changed' END AS change
  FROM j
)
SELECT d AS snapshot_date, k AS account, change,
  CASE WHEN change = 'changed' THEN list_filter([
    CASE WHEN v_old.valid_to IS DISTINCT FROM v_new.valid_to THEN 'valid_to' END,
    CASE WHEN v_old.client IS DISTINCT FROM v_new.client THEN 'client' END
  ], lambda x: x IS NOT NULL) ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM labelled WHERE change IS NOT NULL
