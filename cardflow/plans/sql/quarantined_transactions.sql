-- Feed rows with an unusable time, amount, result or terminal, with the first reason.
SELECT * FROM (
  SELECT transaction_id, transaction_date, amount, card_num, oper_result, terminal, feed_file,
    CASE
      WHEN transaction_date IS NULL
        OR NOT regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        OR try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
      WHEN amount IS NOT NULL
        AND NOT regexp_full_match(replace(amount, ',', '.'), '-?[0-9]+(\.[0-9]{1,2})?') THEN 'bad_amount'
      WHEN oper_result IS NULL OR oper_result NOT IN ('SUCCESS', 'REJECT') THEN 'bad_result'
      WHEN terminal IS NULL THEN 'no_terminal'
    END AS reason
  FROM card_txn_feed
) WHERE reason IS NOT NULL
