WITH times (table_name, happened) AS (
  SELECT 'shop_sales', transaction_datetime FROM shop_sales
  UNION ALL SELECT 'point_issues', created_datetime FROM point_issues
  UNION ALL SELECT 'coupons', coupon_redeem_datetime FROM coupons
  UNION ALL SELECT 'member_changes', changed_datetime FROM member_changes
  UNION ALL SELECT 'till_lines', received_datetime FROM till_lines
)
SELECT table_name, CAST(date_trunc('month', happened) AS DATE) AS month_start, count(*) AS n_rows,
       min(happened) AS first_time, max(happened) AS last_time
FROM times
GROUP BY ALL
