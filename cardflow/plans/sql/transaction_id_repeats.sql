-- Transaction ids on two or more feed rows, with files and distinct versions.
SELECT transaction_id,
       count(*) AS n_rows,
       count(DISTINCT feed_file) AS n_files,
       count(DISTINCT (transaction_date, amount, card_num, oper_type, oper_result, terminal)) AS n_versions
FROM card_txn_feed
GROUP BY transaction_id
HAVING count(*) >= 2
