-- New, deleted, changed and ambiguous clients per snapshot day against the latest earlier day.
WITH days AS (
  SELECT d, lead(d) OVER (ORDER BY d) AS nd FROM (SELECT DISTINCT snapshot_date AS d FROM client_snapshot)
), per AS (
  SELECT snapshot_date AS d, client_id AS k,
    count(DISTINCT {'last_name': last_name, 'first_name': first_name, 'patronymic': patronymic,
      'date_of_birth': date_of_birth, 'passport_num': passport_num, 'passport_valid_to': passport_valid_to,
      'phone': phone}) AS n,
    any_value({'last_name': last_name, 'first_name': first_name, 'patronymic': patronymic,
      'date_of_birth': date_of_birth, 'passport_num': passport_num, 'passport_valid_to': passport_valid_to,
      'phone': phone}) AS v
  FROM client_snapshot GROUP BY 1, 2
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
SELECT d AS snapshot_date, k AS client_id, change,
  CASE WHEN change = 'changed' THEN list_filter([
    CASE WHEN v_old.last_name IS DISTINCT FROM v_new.last_name THEN 'last_name' END,
    CASE WHEN v_old.first_name IS DISTINCT FROM v_new.first_name THEN 'first_name' END,
    CASE WHEN v_old.patronymic IS DISTINCT FROM v_new.patronymic THEN 'patronymic' END,
    CASE WHEN v_old.date_of_birth IS DISTINCT FROM v_new.date_of_birth THEN 'date_of_birth' END,
    CASE WHEN v_old.passport_num IS DISTINCT FROM v_new.passport_num THEN 'passport_num' END,
    CASE WHEN v_old.passport_valid_to IS DISTINCT FROM v_new.passport_valid_to THEN 'passport_valid_to' END,
    CASE WHEN v_old.phone IS DISTINCT FROM v_new.phone THEN 'phone' END
  ], lambda x: x IS NOT NULL) ELSE CAST([] AS VARCHAR[]) END AS changed_columns
FROM labelled WHERE change IS NOT NULL
