SELECT member_id, CAST(created_datetime AS DATE) AS mydate, coalesce(point, 0) AS earned, 0 AS spent
FROM point_issues WHERE created_datetime IS NOT NULL
UNION ALL
SELECT member_id, CAST(issue_datetime AS DATE), 0, coalesce(point_cost, 0)
FROM coupons WHERE issue_datetime IS NOT NULL
