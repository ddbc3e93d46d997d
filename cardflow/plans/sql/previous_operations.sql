-- Amounts and results of each card's three preceding timed transactions.
WITH p AS (
  SELECT DISTINCT
    transaction_id,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') END AS transaction_ts,
    CASE WHEN regexp_full_match(replace(amount, ',', '.'), '-?[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(replace(amount, ',', '.') AS DECIMAL(18,2)) END AS amount,
    replace(amount, ',', '.') AS amount_text,
    replace(card_num, ' ', '') AS card_num,
    oper_type, oper_result, terminal
  FROM card_txn_feed
)
SELECT transaction_id, card_num, transaction_ts, amount, oper_result,
  lag(amount, 1) OVER w AS prev1_amount, lag(oper_result, 1) OVER w AS prev1_result,
  lag(amount, 2) OVER w AS prev2_amount, lag(oper_result, 2) OVER w AS prev2_result,
  lag(amount, 3) OVER w AS prev3_amount, lag(oper_result, 3) OVER w AS prev3_result
FROM p WHERE transaction_ts IS NOT NULL
WINDOW w AS (PARTITION BY card_num ORDER BY transaction_ts NULLS FIRST, transaction_id NULLS FIRST,
             amount_text NULLS FIRST, oper_result NULLS FIRST)
