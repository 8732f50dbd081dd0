-- uses: gap_free_signups
SELECT *, CAST(sum(member_count) OVER (PARTITION BY member_source ORDER BY mydate) AS BIGINT) AS cum_sum
FROM gap_free_signups
