-- uses: counted_week_sales
SELECT mall_id, count(DISTINCT member_id) AS n_uniq_member FROM counted_week_sales GROUP BY ALL
