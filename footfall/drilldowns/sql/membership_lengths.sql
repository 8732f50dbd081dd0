SELECT member_id, CAST(DATE '2016-02-13' - CAST(created_datetime AS DATE) AS INT) AS member_days
FROM members
WHERE member_source IS NOT NULL AND created_datetime < '2016-02-13'
