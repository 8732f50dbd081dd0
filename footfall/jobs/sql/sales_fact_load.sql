-- uses: block_list
SELECT sales_id, CAST(transaction_datetime AS DATE) AS sale_date, s.shop_id, shops.mall_id, category_id, member_id,
       sales_settlement_amount,
       (SELECT CAST(coalesce(sum(point), 0) AS BIGINT) FROM point_issues g WHERE g.sales_id = s.sales_id) AS points,
       (SELECT count(*) FROM coupons WHERE redeem_sales_id = s.sales_id) AS n_coupons,
       n_copies,
       CASE WHEN transaction_datetime IS NULL THEN 'no_time'
            WHEN coalesce(invoice_original_amount, 0) <= 0 THEN 'not_positive'
            WHEN s.shop_id IN (49, 58, 160, 161) THEN 'non_shop'
            WHEN malls.mall_id IS NULL THEN 'no_mall'
            WHEN member_id IN (FROM block_list) THEN 'frozen'
            ELSE 'counted' END AS outcome
FROM (SELECT *, count(*) AS n_copies FROM shop_sales GROUP BY ALL) s
LEFT JOIN shops ON shops.shop_id = s.shop_id
LEFT JOIN malls ON malls.mall_id = shops.mall_id
