-- Issued, removed and moved cards per snapshot day, keyed without spaces.
WITH days AS (
  SELECT d, lead(d) OVER (ORDER BY d) AS nd FROM (SELECT DISTINCT snapshot_date AS d FROM card_snapshot)
), per AS (
  SELECT snapshot_date AS d, replace(card_num, ' ', '') AS k,
    count(DISTINCT {'account': account}) AS n, any_value({'account': account}) AS v
  FROM card_snapshot GROUP BY 1, 2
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
SELECT d AS snapshot_date, k AS card_num, change,
  CASE WHEN change <> 'ambiguous' THEN v_old.account END AS old_account,
  CASE WHEN change <> 'ambiguous' THEN v_new.account END AS new_account
FROM labelled WHERE change IS NOT NULL
