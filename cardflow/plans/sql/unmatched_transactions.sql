-- Feed rows that cannot be enriched, with the first reason.
WITH cards AS (SELECT DISTINCT replace(card_num, ' ', '') AS card_key, account FROM card_snapshot),
acc AS (SELECT DISTINCT account, client FROM account_snapshot),
cli AS (SELECT DISTINCT client_id FROM client_snapshot),
reach AS (
  SELECT c.card_key,
         bool_or(a.account IS NOT NULL) AS has_account,
         bool_or(k.client_id IS NOT NULL) AS has_client
  FROM cards c LEFT JOIN acc a ON a.account = c.account
  LEFT JOIN cli k ON k.client_id = a.client
  GROUP BY c.card_key
), term AS (SELECT DISTINCT terminal_id FROM terminal_feed)
SELECT * FROM (
  SELECT t.transaction_id, replace(t.card_num, ' ', '') AS card_num, t.terminal, t.feed_file,
    CASE WHEN r.card_key IS NULL THEN 'unknown_card'
         WHEN m.terminal_id IS NULL THEN 'unknown_terminal'
         WHEN NOT r.has_account THEN 'unknown_account'
         WHEN NOT r.has_client THEN 'unknown_client' END AS reason
  FROM card_txn_feed t
  LEFT JOIN reach r ON r.card_key = replace(t.card_num, ' ', '')
  LEFT JOIN term m ON m.terminal_id = t.terminal
) WHERE reason IS NOT NULL
