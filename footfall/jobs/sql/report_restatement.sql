-- uses: sale_rows, till_sales_upsert, member_upsert, tenant_directory
WITH editions (edition) AS (VALUES ('old'), ('new')),
people AS (
  SELECT 'old' AS edition, member_id, member_source, status, created_datetime FROM members
  UNION ALL SELECT 'new', member_id, member_source, status, created_datetime FROM member_upsert
), frozen AS (
  SELECT edition, member_id FROM people WHERE status <> 0
), sales AS (
  FROM (SELECT 'old' AS edition, * FROM sale_rows UNION ALL SELECT 'new', * EXCLUDE origin FROM till_sales_upsert)
  WHERE invoice_original_amount > 0
), counted AS (
  SELECT *, transaction_datetime >= '2016-02-27' AS in_week
  FROM sales ANTI JOIN frozen USING (edition, member_id) WHERE transaction_datetime < '2016-03-05'
), readmitted AS (
  SELECT *, false AS in_week FROM sales SEMI JOIN frozen USING (edition, member_id)
  WHERE shop_id = 144 AND transaction_datetime >= '2015-12-07' AND transaction_datetime < '2015-12-12'
), points AS (
  SELECT edition, sales_id, sum(point) AS points
  FROM (FROM editions, point_issues) ANTI JOIN frozen USING (edition, member_id)
  WHERE created_datetime >= '2016-02-27' AND created_datetime < '2016-03-05'
  GROUP BY ALL
), signups AS (
  SELECT e.edition, CAST(mydate AS VARCHAR) AS row_key, label || '_' AS prefix,
         count(*) FILTER (CAST(created_datetime AS DATE) = mydate) AS member,
         count(*) FILTER (CAST(created_datetime AS DATE) <= mydate) AS cum
  FROM editions e
  CROSS JOIN (SELECT DATE '2016-02-27' + CAST(range AS INT) AS mydate FROM range(7))
  CROSS JOIN (VALUES ('08', 'hq'), ('03', 'rh'), ('09', 'itiandi'), ('02', 'tpq'), ('07', 'fstd'), ('05', 'cqtd'))
    AS sources (code, label)
  LEFT JOIN people p ON p.edition = e.edition AND member_source = code
  GROUP BY ALL
), by_mall AS (
  SELECT edition, coalesce(malls.name_sc, '0') AS row_key, '' AS prefix,
         count(DISTINCT member_id) FILTER (in_week) AS n_uniq_member,
         coalesce(sum(sales_settlement_amount) FILTER (in_week), 0) AS total_purchase,
         count(*) FILTER (in_week) AS n_transaction,
         CAST(coalesce(sum(points) FILTER (in_week), 0) AS BIGINT) AS total_point_issue,
         count(DISTINCT member_id) AS cum_unique_purchaser
  FROM counted JOIN shops USING (shop_id) JOIN malls USING (mall_id) LEFT JOIN points USING (edition, sales_id)
  WHERE shop_id NOT IN (49, 58, 160, 161)
  GROUP BY 1, 2
  QUALIFY sum(n_transaction) OVER (PARTITION BY edition) > 0
), ranged AS (
  SELECT 'last_' AS prefix, * FROM (FROM counted WHERE NOT in_week UNION FROM readmitted)
  UNION ALL SELECT 'current_', * FROM counted WHERE in_week
  UNION ALL SELECT 'cum_', * FROM (FROM counted UNION FROM readmitted)
), by_shop AS (
  SELECT edition, CAST(shop_id AS VARCHAR) AS row_key, prefix, count(DISTINCT member_id) AS unique_purchaser,
         coalesce(sum(sales_settlement_amount), 0) AS amount, count(sales_id) AS transactions
  FROM (FROM editions, (SELECT DISTINCT shop_id FROM tenant_directory), unnest(['last_', 'current_', 'cum_']) r (prefix))
  LEFT JOIN ranged USING (edition, shop_id, prefix)
  GROUP BY ALL
), figures AS (
  SELECT 'member_report' AS report, * FROM (UNPIVOT signups ON COLUMNS(* EXCLUDE (edition, row_key, prefix)))
  UNION ALL SELECT 'sales_report', * FROM (UNPIVOT by_mall ON COLUMNS(* EXCLUDE (edition, row_key, prefix)))
  UNION ALL SELECT 'tenant_report', * FROM (UNPIVOT by_shop ON COLUMNS(* EXCLUDE (edition, row_key, prefix)))
)
SELECT report, row_key, prefix || name AS column_name,
       CAST(max(value) FILTER (edition = 'old') AS DECIMAL(28,4)) AS old_value,
       CAST(max(value) FILTER (edition = 'new') AS DECIMAL(28,4)) AS new_value,
       CAST(coalesce(new_value, 0) - coalesce(old_value, 0) AS DECIMAL(28,4)) AS difference
FROM figures
GROUP BY 1, 2, 3
HAVING old_value IS DISTINCT FROM new_value
