-- uses: period_grants, counted_week_sales
SELECT sales_id, point_issue, mall_name, n_copies
FROM period_grants
JOIN (SELECT sales_id, mall_name, count(*) AS n_copies FROM counted_week_sales GROUP BY ALL) USING (sales_id)
