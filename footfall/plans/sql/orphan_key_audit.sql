WITH pointers (reference, n_rows, n_null, orphans) AS (
  SELECT 'shop_sales.shop_id', count(*), count(*) - count(t.shop_id),
         list(t.shop_id) FILTER (known IS NULL AND t.shop_id IS NOT NULL)
  FROM shop_sales t LEFT JOIN (SELECT DISTINCT shop_id AS known FROM shops) ON known = t.shop_id
  UNION ALL
  SELECT 'shop_sales.member_id', count(*), count(*) - count(t.member_id),
         list(t.member_id) FILTER (known IS NULL AND t.member_id IS NOT NULL)
  FROM shop_sales t LEFT JOIN (SELECT DISTINCT member_id AS known FROM members) ON known = t.member_id
  UNION ALL
  SELECT 'point_issues.sales_id', count(*), count(*) - count(t.sales_id),
         list(t.sales_id) FILTER (known IS NULL AND t.sales_id IS NOT NULL)
  FROM point_issues t LEFT JOIN (SELECT DISTINCT sales_id AS known FROM shop_sales) ON known = t.sales_id
  UNION ALL
  SELECT 'point_issues.member_id', count(*), count(*) - count(t.member_id),
         list(t.member_id) FILTER (known IS NULL AND t.member_id IS NOT NULL)
  FROM point_issues t LEFT JOIN (SELECT DISTINCT member_id AS known FROM members) ON known = t.member_id
  UNION ALL
  SELECT 'coupons.member_id', count(*), count(*) - count(t.member_id),
         list(t.member_id) FILTER (known IS NULL AND t.member_id IS NOT NULL)
  FROM coupons t LEFT JOIN (SELECT DISTINCT member_id AS known FROM members) ON known = t.member_id
  UNION ALL
  SELECT 'coupons.redeem_sales_id', count(*), count(*) - count(t.redeem_sales_id),
         list(t.redeem_sales_id) FILTER (known IS NULL AND t.redeem_sales_id IS NOT NULL)
  FROM coupons t LEFT JOIN (SELECT DISTINCT sales_id AS known FROM shop_sales) ON known = t.redeem_sales_id
  UNION ALL
  SELECT 'shops.mall_id', count(*), count(*) - count(t.mall_id),
         list(t.mall_id) FILTER (known IS NULL AND t.mall_id IS NOT NULL)
  FROM shops t LEFT JOIN (SELECT DISTINCT mall_id AS known FROM malls) ON known = t.mall_id
  UNION ALL
  SELECT 'shops.category_id', count(*), count(*) - count(t.category_id),
         list(t.category_id) FILTER (known IS NULL AND t.category_id IS NOT NULL)
  FROM shops t LEFT JOIN (SELECT DISTINCT category_id AS known FROM shop_categories) ON known = t.category_id
  UNION ALL
  SELECT 'contract_shops.contract_id', count(*), count(*) - count(t.contract_id),
         list(t.contract_id) FILTER (known IS NULL AND t.contract_id IS NOT NULL)
  FROM contract_shops t LEFT JOIN (SELECT DISTINCT contract_id AS known FROM contracts) ON known = t.contract_id
  UNION ALL
  SELECT 'contract_shops.shop_id', count(*), count(*) - count(t.shop_id),
         list(t.shop_id) FILTER (known IS NULL AND t.shop_id IS NOT NULL)
  FROM contract_shops t LEFT JOIN (SELECT DISTINCT shop_id AS known FROM shops) ON known = t.shop_id
)
SELECT reference, n_rows, n_null, coalesce(len(orphans), 0) AS n_orphan_rows,
       coalesce(len(list_distinct(orphans)), 0) AS n_orphan_keys
FROM pointers
