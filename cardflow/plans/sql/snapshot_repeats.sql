-- Keys on two or more rows of one day's client, account or card snapshot.
SELECT 'client_snapshot' AS source, snapshot_date, client_id AS key_value, count(*) AS n_rows,
  count(DISTINCT (client_id, last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone)) AS n_versions
FROM client_snapshot GROUP BY snapshot_date, client_id HAVING count(*) >= 2
UNION ALL
SELECT 'account_snapshot', snapshot_date, account, count(*),
  count(DISTINCT (account, valid_to, client))
FROM account_snapshot GROUP BY snapshot_date, account HAVING count(*) >= 2
UNION ALL
SELECT 'card_snapshot', snapshot_date, replace(card_num, ' ', ''), count(*),
  count(DISTINCT (card_num, account))
FROM card_snapshot GROUP BY snapshot_date, replace(card_num, ' ', '') HAVING count(*) >= 2
