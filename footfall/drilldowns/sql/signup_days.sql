SELECT member_id, member_source, CASE WHEN member_source IS NOT NULL THEN CAST(created_datetime AS DATE) END AS mydate
FROM members
