-- Every delivered feed file with kind, day, resend flag, rows and whether a daily run picks it.
WITH files AS (
  SELECT feed_file, count(*) AS n_rows FROM (
    SELECT feed_file FROM card_txn_feed
    UNION ALL SELECT feed_file FROM terminal_feed
    UNION ALL SELECT feed_file FROM passport_blacklist_feed
  ) GROUP BY feed_file
), typed AS (
  SELECT feed_file,
    regexp_extract(feed_file, '^(.*)_[0-9]{8}', 1) AS kind,
    CAST(strptime(regexp_extract(feed_file, '_([0-9]{8})', 1), '%d%m%Y') AS DATE) AS feed_date,
    regexp_matches(feed_file, '_resend\.[^.]*$') AS is_resend,
    n_rows
  FROM files
)
SELECT feed_file, kind, feed_date, is_resend, n_rows,
  feed_file = max(feed_file) OVER (PARTITION BY kind, feed_date) AS chosen
FROM typed
