SELECT 'shop_sales' AS table_name, count(*) AS n_rows, count(DISTINCT t) AS n_distinct_rows,
       (SELECT CAST(list_sum([*COLUMNS(*)]) AS BIGINT)
        FROM (SELECT count(*) - count(COLUMNS(*)) FROM shop_sales)) AS n_null_values
FROM shop_sales t
UNION ALL
SELECT 'members' AS table_name, count(*) AS n_rows, count(DISTINCT t) AS n_distinct_rows,
       (SELECT CAST(list_sum([*COLUMNS(*)]) AS BIGINT)
        FROM (SELECT count(*) - count(COLUMNS(*)) FROM members)) AS n_null_values
FROM members t
UNION ALL
SELECT 'shops' AS table_name, count(*) AS n_rows, count(DISTINCT t) AS n_distinct_rows,
       (SELECT CAST(list_sum([*COLUMNS(*)]) AS BIGINT)
        FROM (SELECT count(*) - count(COLUMNS(*)) FROM shops)) AS n_null_values
FROM shops t
UNION ALL
SELECT 'malls' AS table_name, count(*) AS n_rows, count(DISTINCT t) AS n_distinct_rows,
       (SELECT CAST(list_sum([*COLUMNS(*)]) AS BIGINT)
        FROM (SELECT count(*) - count(COLUMNS(*)) FROM malls)) AS n_null_values
FROM malls t
UNION ALL
SELECT 'shop_categories' AS table_name, count(*) AS n_rows, count(DISTINCT t) AS n_distinct_rows,
       (SELECT CAST(list_sum([*COLUMNS(*)]) AS BIGINT)
        FROM (SELECT count(*) - count(COLUMNS(*)) FROM shop_categories)) AS n_null_values
FROM shop_categories t
UNION ALL
SELECT 'contracts' AS table_name, count(*) AS n_rows, count(DISTINCT t) AS n_distinct_rows,
       (SELECT CAST(list_sum([*COLUMNS(*)]) AS BIGINT)
        FROM (SELECT count(*) - count(COLUMNS(*)) FROM contracts)) AS n_null_values
FROM contracts t
UNION ALL
SELECT 'contract_shops' AS table_name, count(*) AS n_rows, count(DISTINCT t) AS n_distinct_rows,
       (SELECT CAST(list_sum([*COLUMNS(*)]) AS BIGINT)
        FROM (SELECT count(*) - count(COLUMNS(*)) FROM contract_shops)) AS n_null_values
FROM contract_shops t
UNION ALL
SELECT 'point_issues' AS table_name, count(*) AS n_rows, count(DISTINCT t) AS n_distinct_rows,
       (SELECT CAST(list_sum([*COLUMNS(*)]) AS BIGINT)
        FROM (SELECT count(*) - count(COLUMNS(*)) FROM point_issues)) AS n_null_values
FROM point_issues t
