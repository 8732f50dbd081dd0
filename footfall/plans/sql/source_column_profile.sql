WITH columns AS (
  SELECT 'members' AS table_name, *
  FROM (UNPIVOT (SELECT coalesce(list(CAST(COLUMNS(*) AS VARCHAR)), []) FROM members)
        ON COLUMNS(*) INTO NAME column_name VALUE cells)
  UNION ALL
  SELECT 'shop_sales' AS table_name, *
  FROM (UNPIVOT (SELECT coalesce(list(CAST(COLUMNS(*) AS VARCHAR)), []) FROM shop_sales)
        ON COLUMNS(*) INTO NAME column_name VALUE cells)
  UNION ALL
  SELECT 'point_issues' AS table_name, *
  FROM (UNPIVOT (SELECT coalesce(list(CAST(COLUMNS(*) AS VARCHAR)), []) FROM point_issues)
        ON COLUMNS(*) INTO NAME column_name VALUE cells)
)
SELECT table_name, column_name, len(cells) AS n_rows, len(cells) - list_count(cells) AS n_null,
       len(list_distinct(cells)) AS n_distinct,
       CAST(coalesce(list_max(map_values(list_histogram(cells))), 0) AS BIGINT) AS top_count
FROM columns
