-- uses: purchases
WITH by_member AS (
  SELECT m.member_id, member_source,
         min(CAST(transaction_datetime AS DATE) - CAST(created_datetime AS DATE)) AS wait,
         count(DISTINCT CAST(transaction_datetime AS DATE)) AS n_days
  FROM members m LEFT JOIN purchases p ON p.member_id = m.member_id AND transaction_datetime >= created_datetime
  WHERE created_datetime IS NOT NULL
  GROUP BY ALL
)
SELECT member_source, count(*) AS n_members, count(wait) AS n_buyers, count(*) FILTER (wait = 0) AS n_same_day,
       count(*) FILTER (wait <= 30) AS n_within_30_days, count(*) FILTER (n_days > 1) AS n_repeat_buyers,
       median(wait) AS median_wait_days
FROM by_member
GROUP BY ALL
