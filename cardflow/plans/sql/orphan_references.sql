-- Cards whose account, and accounts whose client, the same day's snapshot lacks.
SELECT DISTINCT 'card_snapshot' AS source, c.snapshot_date, replace(c.card_num, ' ', '') AS key_value, c.account AS ref_value
FROM card_snapshot c
WHERE NOT EXISTS (SELECT 1 FROM account_snapshot a WHERE a.snapshot_date = c.snapshot_date AND a.account = c.account)
UNION
SELECT DISTINCT 'account_snapshot', a.snapshot_date, a.account, a.client
FROM account_snapshot a
WHERE NOT EXISTS (SELECT 1 FROM client_snapshot k WHERE k.snapshot_date = a.snapshot_date AND k.client_id = a.client)
