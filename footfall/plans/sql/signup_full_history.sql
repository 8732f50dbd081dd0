-- uses: daily_signups
WITH days AS (
  SELECT member_source, CAST(unnest(generate_series(min(mydate), max(mydate), INTERVAL 1 DAY)) AS DATE) AS mydate
  FROM daily_signups GROUP BY member_source
)
SELECT member_source, mydate, coalesce(s.member_count, 0) AS member_count,
       CAST(sum(s.member_count) OVER (PARTITION BY member_source ORDER BY mydate) AS BIGINT) AS cum_sum
FROM days LEFT JOIN daily_signups s USING (member_source, mydate)
