SELECT member_source, CAST(created_datetime AS DATE) AS mydate, count(*) AS member_count
FROM members
WHERE member_source IS NOT NULL AND created_datetime IS NOT NULL
GROUP BY ALL
