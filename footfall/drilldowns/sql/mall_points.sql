-- uses: counted_week_sales, period_grants
SELECT mall_id, CAST(coalesce(sum(point_issue), 0) AS BIGINT) AS total_point_issue
FROM counted_week_sales JOIN period_grants USING (sales_id)
GROUP BY ALL
