WITH sale_malls AS (
  SELECT DISTINCT sales_id, mall_id FROM shop_sales JOIN shops USING (shop_id)
), grants AS (
  FROM point_issues WHERE member_id IS NOT NULL AND created_datetime IS NOT NULL
), earned AS (
  SELECT member_id, mall_id, point,
         sum(point) OVER (PARTITION BY member_id ORDER BY created_datetime, sales_id NULLS FIRST
                          ROWS UNBOUNDED PRECEDING) AS reached
  FROM grants LEFT JOIN sale_malls USING (sales_id) WHERE point > 0
), used AS (
  SELECT *, sum(cost) OVER (PARTITION BY member_id ORDER BY used_at, coupon_id NULLS FIRST
                            ROWS UNBOUNDED PRECEDING) AS reached
  FROM (
    SELECT member_id, issue_datetime AS used_at, coupon_id, point_cost AS cost, mall_id
    FROM coupons LEFT JOIN sale_malls ON sales_id = redeem_sales_id
    WHERE member_id IS NOT NULL AND issue_datetime IS NOT NULL AND point_cost > 0
    UNION ALL SELECT member_id, created_datetime, NULL, -point, NULL FROM grants WHERE point < 0
  )
  QUALIFY coupon_id IS NOT NULL
), flows AS (
  SELECT used_at, e.mall_id AS from_mall_id, u.mall_id AS to_mall_id, true AS funded,
         least(u.reached, e.reached) - greatest(u.reached - cost, e.reached - point) AS units
  FROM used u JOIN earned e USING (member_id)
  UNION ALL
  SELECT used_at, NULL, mall_id, false,
         least(cost, reached - coalesce((SELECT sum(point) FROM earned e WHERE e.member_id = u.member_id), 0))
  FROM used u
)
SELECT CAST(date_trunc('month', used_at) AS DATE) AS issue_month, from_mall_id, to_mall_id, funded,
       CAST(sum(units) AS BIGINT) AS points
FROM flows
WHERE units > 0
GROUP BY ALL
