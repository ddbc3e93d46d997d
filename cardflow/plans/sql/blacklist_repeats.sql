-- Passports on two or more lines of one blacklist file; new when no earlier day lists them.
WITH b AS (
  SELECT *, CAST(strptime(regexp_extract(feed_file, '_([0-9]{8})', 1), '%d%m%Y') AS DATE) AS d
  FROM passport_blacklist_feed
), first_day AS (SELECT passport_num, min(d) AS fd FROM b GROUP BY passport_num)
SELECT b.feed_file, b.passport_num, count(*) AS n_rows, count(DISTINCT b.entry_dt) AS n_entry_dates,
       min(f.fd) >= min(b.d) AS is_new
FROM b JOIN first_day f USING (passport_num)
GROUP BY b.feed_file, b.passport_num
HAVING count(*) >= 2
