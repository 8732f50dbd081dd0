-- uses: purchases
SELECT p.sales_id, p.member_id, transaction_datetime, count(created_datetime) AS n_grants,
       CAST(coalesce(sum(point), 0) AS BIGINT) AS points, min(created_datetime) AS first_grant_time
FROM purchases p
LEFT JOIN point_issues g
  ON g.sales_id = p.sales_id
 AND created_datetime BETWEEN transaction_datetime AND transaction_datetime + INTERVAL 24 HOUR
WHERE p.member_id IS NOT NULL
GROUP BY ALL
