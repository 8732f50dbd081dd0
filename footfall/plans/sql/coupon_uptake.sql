SELECT CAST(date_trunc('month', issue_datetime) AS DATE) AS issue_month, point_cost, count(*) AS n_issued,
       count(waited) AS n_redeemed, count(*) FILTER (waited <= 7) AS n_within_7_days,
       count(waited) / count(*) AS redemption_rate, median(waited) AS median_wait_days
FROM (SELECT *, CAST(coupon_redeem_datetime AS DATE) - CAST(issue_datetime AS DATE) AS waited FROM coupons)
WHERE issue_datetime IS NOT NULL
GROUP BY ALL
