-- Installed, removed and relocated terminals per list day.
WITH t AS (
  SELECT *, CAST(strptime(regexp_extract(feed_file, '_([0-9]{8})', 1), '%d%m%Y') AS DATE) AS fd FROM terminal_feed
), days AS (
  SELECT d, lead(d) OVER (ORDER BY d) AS nd FROM (SELECT DISTINCT fd AS d FROM t)
), per AS (
  SELECT fd AS d, terminal_id AS k,
    count(DISTINCT {'terminal_type': terminal_type, 'terminal_city': terminal_city, 'terminal_address': terminal_address}) AS n,
    any_value({'terminal_type': terminal_type, 'terminal_city': terminal_city, 'terminal_address': terminal_address}) AS v
  FROM t GROUP BY 1, 2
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
SELECT d AS feed_date, k AS terminal_id, change,
  CASE WHEN change = 'changed' THEN list_filter([
    CASE WHEN v_old.terminal_type IS DISTINCT FROM v_new.terminal_type THEN 'terminal_type' END,
    CASE WHEN v_old.terminal_city IS DISTINCT FROM v_new.terminal_city THEN 'terminal_city' END,
    CASE WHEN v_old.terminal_address IS DISTINCT FROM v_new.terminal_address THEN 'terminal_address' END
  ], lambda x: x IS NOT NULL) ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM labelled WHERE change IS NOT NULL
