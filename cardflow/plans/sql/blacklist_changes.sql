-- Listings, delistings and corrected entry dates per blacklist day.
WITH b AS (
  SELECT *, CAST(strptime(regexp_extract(feed_file, '_([0-9]{8})', 1), '%d%m%Y') AS DATE) AS fd
  FROM passport_blacklist_feed
), days AS (
  SELECT d, lead(d) OVER (ORDER BY d) AS nd FROM (SELECT DISTINCT fd AS d FROM b)
), per AS (
  SELECT fd AS d, passport_num AS k, count(DISTINCT {'entry_dt': entry_dt}) AS n, any_value({'entry_dt': entry_dt}) AS v
  FROM b GROUP BY 1, 2
), prev AS (SELECT days.nd AS d, k, n, v FROM per JOIN days USING (d) WHERE days.nd IS NOT NULL),
j AS (
  SELECT coalesce(c.d, p.d) AS d, coalesce(c.k, p.k) AS k, c.n AS n_new, c.v AS v_new, p.n AS n_old, p.v AS v_old
  FROM per c FULL OUTER JOIN prev p ON c.d = p.d AND c.k = p.k
), labelled AS (
  SELECT d, k, v_new, v_old,
    CASE WHEN n_new > 1 OR n_old > 1 THEN 'ambiguous'
         WHEN n_old IS NULL THEN 'listed'
         WHEN n_new IS NULL THEN 'delisted'
         WHEN v_new IS DISTINCT FROM v_old THEN 'changed' END AS change
  FROM j
)
SELECT d AS feed_date, k AS passport_num, change,
  CASE WHEN change = 'ambiguous' THEN NULL WHEN change = 'delisted' THEN v_old.entry_dt ELSE v_new.entry_dt END AS entry_dt
FROM labelled WHERE change IS NOT NULL
