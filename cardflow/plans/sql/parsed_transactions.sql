-- Typed transaction feed: one row per feed row.
SELECT
  transaction_id,
  CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') END AS transaction_ts,
  CASE WHEN regexp_full_match(replace(amount, ',', '.'), '-?[0-9]+(\.[0-9]{1,2})?')
       THEN TRY_CAST(replace(amount, ',', '.') AS DECIMAL(18,2)) END AS amount,
  replace(amount, ',', '.') AS amount_text,
  replace(card_num, ' ', '') AS card_num,
  oper_type, oper_result, terminal, feed_file,
  CAST(strptime(regexp_extract(feed_file, '_([0-9]{8})', 1), '%d%m%Y') AS DATE) AS feed_date
FROM card_txn_feed
