-- uses: daily_signups
SELECT *, CAST(sum(member_count) OVER (PARTITION BY member_source ORDER BY mydate) AS BIGINT) AS cum_sum
FROM daily_signups
WHERE member_source IN ('08', '03', '09', '02', '07', '05')
