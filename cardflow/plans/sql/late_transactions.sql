-- Rows delivered in a file of a later day than their event date.
SELECT transaction_id, feed_file, ts AS transaction_ts, CAST(fd - CAST(ts AS DATE) AS INTEGER) AS days_late
FROM (
  SELECT transaction_id, feed_file,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') END AS ts,
    CAST(strptime(regexp_extract(feed_file, '_([0-9]{8})', 1), '%d%m%Y') AS DATE) AS fd
  FROM card_txn_feed
) WHERE ts IS NOT NULL AND CAST(ts AS DATE) < fd
